"""Stored order totals follow added and removed lines without reading the others."""

from __future__ import annotations

from decimal import Decimal

from martlet import schema as S
from martlet.plans import changes as C
from tests.shop_rows import ITEMS, ORDERS, D, shop


def totals(df) -> dict[int, Decimal]:
    return {r.order_id: r.total_amount for r in df.collect()}


def test_totals_follow_changed_lines(spark, tmp_path):
    data, target = shop(spark), str(tmp_path / "totals")
    first = {1: D("30.30"), 2: D("12.30"), 3: D("18.00"), 4: D("12.70"), 5: D("0.00"), 6: D("100.00")}
    assert totals(C.denormalize_order_total(spark, data, target)) == first

    def lines(*rows):
        return spark.createDataFrame(rows, S.ORDER_ITEMS.schema)

    # from here on the stored lines are out of reach: only the changes count
    later = shop(spark, order_items=[], shop_orders=ORDERS)
    added = lines((8, 5, 1, 2, D("1.25")), (9, 5, 1, 1, None), (1, 1, 1, 4, D("4.10")))
    removed = lines(ITEMS[0], ITEMS[3])
    want = {**first, 1: D("34.40"), 3: D("0.00"), 5: D("2.50")}
    for _ in range(2):  # the second time as after a stop
        assert totals(C.denormalize_order_total(spark, later, target, added, removed, batch=1)) == want
    assert totals(C.denormalize_order_total(spark, later, target, removed=lines((8, 5, 1, 2, D("1.25"))), batch=2)) == {
        **want, 5: D("0.00")}
