"""Upserts on a loaded star: changed measures update facts in place, keys and
untouched rows stay; changed customers are overwritten and restamped."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martlet.plans import warehouse as H
from tests.shop_rows import CUSTOMERS, ITEMS, shop

T1 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def test_replay_with_changed_lines_updates_facts(spark, tmp_path):
    wh = H.StarWarehouse(spark, str(tmp_path))
    H.load_increment(shop(spark), wh, now=T1)
    before = {r["order_item_id"]: r for r in wh.table("fact_sales").collect()}
    # line 5's quantity was corrected at the source; customer 3 changed country
    items = [(i, o, p, 5 if i == 5 else q, u) for i, o, p, q, u in ITEMS]
    customers = [c if c[0] != 3 else (3, "Cy", "Three", "cy@example.org", "Austria", c[5]) for c in CUSTOMERS]
    report = H.load_increment(shop(spark, order_items=items, customers=customers), wh, mark=0, now=T2)
    after = {r["order_item_id"]: r for r in wh.table("fact_sales").collect()}
    assert report.facts == 1 and report.customers == 1
    assert after[5]["quantity"] == 5 and after[5]["revenue"] == Decimal("31.75")
    assert all(after[k]["sale_key"] == before[k]["sale_key"] for k in before)
    assert all(after[k] == before[k] for k in before if k != 5)
    stamps = {r["customer_key"]: (r["country"], r["loaded_at"]) for r in wh.table("dim_customer").collect()}
    assert stamps[3][0] == "Austria" and stamps[3][1] != stamps[1][1]
    # replaying the same corrected batch changes nothing
    again = H.load_increment(shop(spark, order_items=items, customers=customers), wh, mark=0)
    assert (again.facts, again.customers, again.products, again.dates) == (0, 0, 0, 0)
