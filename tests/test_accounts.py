"""Accounts that share emails become one, and their orders follow."""

from __future__ import annotations

import datetime as dt
import random

from martlet.operators.components import connected_components
from martlet.plans.accounts import merge_customer_accounts
from martlet.plans.integrity import current_version
from martlet.sources.store import TableStore
from tests.shop_rows import ORDERS, shop, ts


def groups(nodes, links):
    """Smallest reachable node of each node, by plain search."""
    found = {}
    for start in sorted(nodes):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += [b for a, b in links if a == node] + [a for a, b in links if b == node]
    return found


def test_components_match_a_plain_search(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(200, i) for i in range(201, 260)]
    loose = [(rng.randrange(1000, 1080), rng.randrange(1000, 1080)) for _ in range(50)]
    links = [*chain, *star, *loose, (7, 7), (100, 101)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = [(a, b) for a, b in links if a != b]
    assert got == groups({n for pair in linked for n in pair}, linked)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_orders_follow_a_chain_of_shared_emails(spark, tmp_path):
    # names and emails are made up for the test
    day, at = dt.date(2024, 1, 1), ts("2024-01-02 00:00:00")
    customers = [(2, "A", "A", " Ann@example.org", None, day), (3, "B", "B", "bo@example.org", None, day),
                 (5, "C", "C", "", None, day), (6, "D", "D", "", None, day), (7, "E", "E", None, None, day)]
    changes = [(1, 1, "insert", "A", "A", "ANN@example.org ", None, at), (2, 3, " Update", "B", "B", "ann2@example.org", None, at),
               (3, 2, "update", "A", "A", "Ann2@example.org", None, at), (4, 7, "delete", None, None, "bo@example.org", None, at)]
    orders = [*ORDERS, (9, 99, "paid", at)]
    data = shop(spark, customers=customers, customer_changes=changes, shop_orders=orders)
    got = {tuple(r) for r in merge_customer_accounts(spark, data, str(tmp_path)).collect()}
    # orders 1 and 5 were customer 1's, orders 4 and 6 customer 3's
    assert got == {(1, 2, 3, 2), (2, 2, 3, 0), (3, 2, 3, 2), (5, 5, 1, 0), (6, 6, 1, 0), (7, 7, 1, 0)}
    now = current_version(TableStore(spark, str(tmp_path)))
    assert sorted(now.read("customers").collect()) == sorted(data.customers.filter("customer_id <> 3").collect())
    owners = {r.order_id: r.customer_id for r in now.read("shop_orders").collect()}
    assert owners == {1: 2, 2: 2, 3: 2, 4: 2, 5: 2, 6: 2, 9: 99}
