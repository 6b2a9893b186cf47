"""Price changes and status stays on a few hand-checked rows."""

from __future__ import annotations

import random

from martlet import schema as S
from martlet.plans import timelines as L
from tests.shop_rows import D, shop, ts

PRODUCT_CHANGES = ("change_id long, product_id long, op string, category_id long, sku string, name string, "
                   "unit_price decimal(10,2), changed_at timestamp_ntz")


def test_sales_around_a_price_change(spark):
    at = ts("2024-03-31 10:00:00")
    rows = [(1, 3, " Update ", 2, None, None, D("18.00"), at), (2, 3, "update", 2, None, None, D("18.00"), at),
            (3, 3, "delete", None, None, None, None, ts("2024-04-02 00:00:00")),
            (4, 3, "insert", 2, None, None, D("9.00"), ts("2024-04-03 00:00:00")),
            (5, 3, "update", 2, None, None, D("8.00"), ts("2024-05-05 09:00:00")),
            (6, 77, "update", 2, None, None, D("8.00"), at)]
    changes = spark.createDataFrame([*rows, rows[0]], PRODUCT_CHANGES)
    data = shop(spark).with_table("product_changes", changes)
    got = {r.change_id: tuple(r)[3:] for r in L.price_change_effect(spark, data).collect()}
    # order 3 sold one at the very moment of change 1, which is after it; order 1 is over 28 days older
    assert got == {1: (D("20.00"), D("18.00"), 0, 1, D("0.00"), D("18.00")),
                   5: (D("9.00"), D("8.00"), 0, 0, D("0.00"), D("0.00"))}
    wider = {r.change_id: r for r in L.price_change_effect(spark, data, days=36).collect()}
    assert (wider[1].units_before, wider[1].revenue_before, wider[5].units_before) == (1, D("18.00"), 1)


def test_stays_follow_event_times(spark):
    def event(n, order, op, status, at):
        return (n, order, op, status, 1, ts(f"2024-05-{at}:00:00"))

    events = [event(1, 3, "update", "Pending", "01 00"), event(2, 3, "update", "shipped", "02 00"),
              event(9, 3, "update", "paid", "01 12"), event(3, 3, "update", None, "01 13"),
              event(4, 50, "insert", "pending", "01 00"), event(5, 50, "delete", None, "01 06"),
              event(6, 50, "insert", "pending", "01 08")]
    found = L.status_stays(shop(spark).orders, spark.createDataFrame([*events, events[0]], S.SPECS["order_events"].schema))
    hours = {(r.order_id, r.status, r.since.hour): r.until and (r.until - r.since).total_seconds() / 3600
             for r in found.collect()}
    assert hours == {(3, "paid", 12): 12, (3, "shipped", 0): None, (50, "pending", 0): 6, (50, "pending", 8): None}


def test_percentiles_match_sorted_values(spark):
    rng = random.Random(5)
    values = {g: [rng.choice([rng.randrange(50), rng.randrange(10**6)]) for _ in range(n)] for g, n in
              (("a", 1), ("b", 2), ("c", 10), ("d", 777))}
    rows = [(g, v) for g, vs in values.items() for v in vs] + [("a", None), ("e", None)]
    shares = {"p10": 0.1, "half": 0.5, "p90": 0.9, "all": 1.0}
    got = L.exact_percentiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", shares, 100).collect()
    want = {g: tuple(next(v for i, v in enumerate(sorted(vs), 1) if i >= round(s * len(vs), 6)) for s in shares.values())
            for g, vs in values.items()}
    assert {r.g: tuple(r)[1:] for r in got} == want
