"""Hand-checked results on the tiny shop (see tests/shop_rows.py)."""

from __future__ import annotations

from decimal import Decimal

from martlet.plans import analytics as A
from martlet.plans import warehouse as H
from martlet.plans import windows as W
from tests.shop_rows import shop


def test_flagship_star_query(spark):
    rows = [tuple(r) for r in H.star_monthly_category_revenue(spark, shop(spark)).collect()]
    assert rows == [
        (2024, "February", "Tools", Decimal("18.00")), (2024, "February", "Tea", Decimal("12.30")),
        (2024, "March", "Tools", Decimal("18.00")), (2024, "March", "Tea", Decimal("12.30")),
        (2024, "April", "Tools", Decimal("12.70")),
    ]


def test_flagship_from_loaded_star_equals_lazy_form(spark, tmp_path):
    data = shop(spark)
    H.load_increment(data, H.StarWarehouse(spark, str(tmp_path)), full=True)
    loaded = H.star_monthly_category_revenue(spark, data, warehouse=str(tmp_path)).collect()
    assert loaded == H.star_monthly_category_revenue(spark, data).collect()


def test_full_load(spark, tmp_path):
    data = shop(spark)
    wh = H.StarWarehouse(spark, str(tmp_path))
    report = H.load_increment(data, wh, full=True)
    assert (report.facts, report.dates, report.customers, report.products, report.mark_after) == (5, 3, 3, 4, 7)
    revenue = wh.table("fact_sales").agg({"revenue": "sum"}).first()[0]
    assert revenue == Decimal("73.30")
    dates = {r["date_key"]: r for r in wh.table("dim_date").collect()}
    leap = dates[20240229]
    assert (leap["month_name"], leap["day_of_week"], leap["is_weekend"], leap["quarter"]) == (
        "February", "Thursday", False, 1)
    assert dates[20240331]["is_weekend"] and dates[20240331]["day_of_week"] == "Sunday"
    assert dates[20240401]["quarter"] == 2


def test_load_from_mark_5_moves_only_the_mark(spark, tmp_path):
    data = shop(spark)
    wh = H.StarWarehouse(spark, str(tmp_path))
    report = H.load_increment(data, wh, mark=5)
    assert report.outcome == "all cancelled" and report.mark_after == 7
    assert not wh.exists("fact_sales")
    assert wh.mark() == 7


def test_category_revenue_includes_cancelled(spark):
    rows = {r["category_name"]: r["revenue"] for r in A.revenue_by_category(spark, shop(spark)).collect()}
    assert rows == {"Tools": Decimal("148.70"), "Tea": Decimal("24.60")}


def test_average_order_value(spark):
    assert A.average_order_value(spark, shop(spark)).first()[0] == 18.325


def test_running_total(spark):
    rows = [r["running_revenue"] for r in W.running_daily_revenue(spark, shop(spark)).orderBy("day").collect()]
    assert rows == [Decimal("30.30"), Decimal("60.60"), Decimal("73.30")]


def test_rank_and_dense_rank_share_ties(spark):
    ranks = {r["customer_id"]: r["spend_rank"] for r in W.customer_spend_rank(spark, shop(spark)).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3}


def test_anti_joins_and_correlated_subquery(spark):
    data = shop(spark)
    assert [r[0] for r in A.customers_without_orders(spark, data).collect()] == [4]
    assert [r[0] for r in A.products_never_ordered(spark, data).collect()] == [5]
    assert [r[0] for r in A.above_category_average(spark, data).collect()] == [3]
    assert sorted(r[0] for r in A.orders_without_lines(spark, data).collect()) == [5]


def test_lag_breaks_ties_on_order_id(spark):
    rows = {r["order_id"]: r["previous_ordered_at"] for r in W.previous_order_lag(spark, shop(spark)).collect()}
    assert rows[2] is None and rows[3] is not None and str(rows[3]) == "2024-03-31 10:00:00"
    numbers = {r["order_id"]: r["order_number"] for r in W.order_sequence_number(spark, shop(spark)).collect()}
    assert (numbers[2], numbers[3]) == (1, 2)


def test_top_with_ties_keeps_everyone_at_the_cut(spark):
    rows = W.top_customers_with_ties(spark, shop(spark), n=1).collect()
    assert sorted(r["customer_id"] for r in rows) == [1, 2]
    exact = W.top_customers_by_spend(spark, shop(spark), n=1).collect()
    assert [r["customer_id"] for r in exact] == [1]


def test_order_cancelled_after_loading_keeps_its_facts_until_retracted(spark, tmp_path):
    import datetime as dt
    from martlet.plans import changes as C
    wh = H.StarWarehouse(spark, str(tmp_path))
    H.load_increment(shop(spark), wh)
    # order 2 is cancelled after its line was loaded
    events = [(1, 2, "update", "cancelled", None, dt.datetime(2024, 5, 1))]
    later = shop(spark, order_events=events)
    assert H.load_increment(later, wh).outcome == "nothing new"
    assert 2 in {r["order_id"] for r in wh.table("fact_sales").collect()}
    current = C.apply_order_summary(later.orders, C.order_event_summary(later.order_events))
    assert H.retract_cancelled(wh, current) == 1
    assert 2 not in {r["order_id"] for r in wh.table("fact_sales").collect()}
    assert H.retract_cancelled(wh, current) == 0


def test_retract_cancelled_facts_matches_sql(spark, tmp_path):
    import os
    from tests.conftest import data_root
    from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark
    folder = os.path.join(data_root(), "odd")
    got = H.retract_cancelled_facts(spark, folder, warehouse=str(tmp_path)).drop("sale_key")
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(folder), H.RETRACT_CANCELLED_FACTS_SQL))
