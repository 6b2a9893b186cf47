"""General operators against plain single-partition windows, and the
integrity rules' refusals."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martlet.operators import integrity as I
from martlet.operators.changes import apply_defaults, delete_where, update_where, upsert
from martlet.operators.dedupe import first_by_key
from martlet.operators.ranking import number_rows, rank_by
from martlet import schema as S
from martlet.plans import changes as C
from martlet.plans import integrity as PI
from tests.shop_rows import shop


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    # many ties, a hot group holding a third of the rows, nulls in the group key
    rows = [(i, rng.choice([None, 1, 2, 2, 2, 3]), rng.randint(0, 40), rng.random()) for i in range(3000)]
    return spark.createDataFrame(rows, "id long, g long, v long, w double")


def collect(df, cols):
    def key(row):
        return [(True, 0) if v is None else (False, v) for v in row]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=key)


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("by", [[], ["g"]])
def test_rank_by_equals_window_rank(spark, values, dense, by):
    fn = F.dense_rank() if dense else F.rank()
    w = Window.partitionBy(*by).orderBy(F.desc("v")) if by else Window.orderBy(F.desc("v"))
    want = values.withColumn("r", fn.over(w))
    got = rank_by(values, "v", out="r", by=by, dense=dense, buckets=8)
    assert collect(got, ["id", "r"]) == collect(want, ["id", "r"])


def test_number_rows_equals_row_number(spark, values):
    want = values.withColumn("p", F.row_number().over(Window.orderBy("v", "id")))
    assert collect(number_rows(values, ["v", "id"], out="p", buckets=8), ["id", "p"]) == collect(want, ["id", "p"])
    ranged = number_rows(values, ["id"], out="p", value_range=(0, 2999))
    assert collect(ranged, ["id", "p"]) == [(i, i + 1) for i in range(3000)]


def test_first_by_key(spark, values):
    got = first_by_key(values, ["g"], ["v", "id"])
    w = Window.partitionBy("g").orderBy("v", "id")
    want = values.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    assert collect(got, ["g", "id", "v", "w"]) == collect(want, ["g", "id", "v", "w"])


def test_update_delete_defaults_and_upsert(spark):
    t = spark.createDataFrame([(1, "a", 10), (2, None, 20), (3, "c", None)], "k long, s string, n long")
    up = update_where(t, {"n": F.lit(0)}, F.col("s") == "a")
    assert collect(up, ["k", "n"]) == [(1, 0), (2, 20), (3, None)]
    # a null condition keeps the row
    assert collect(delete_where(t, F.col("n") > 15), ["k"]) == [(1,), (3,)]
    filled = apply_defaults(spark.createDataFrame([(9, 1)], "order_id long, customer_id long"),
                            S.SHOP_ORDERS.schema, S.SHOP_ORDERS.defaults)
    assert filled.first()["status"] == "pending"
    src = spark.createDataFrame([(2, "b", 99), (4, "d", 40)], "k long, s string, n long")
    merged = upsert(t, src, ["k"], ["s"])
    # only the listed column changes for an existing key; new keys come whole
    assert collect(merged, ["k", "s", "n"]) == [(1, "a", 10), (2, "b", 20), (3, "c", None), (4, "d", 40)]


def test_unique_email_rejects_a_colliding_batch(spark):
    data = shop(spark)
    # made-up customer whose email differs from an existing one only in case and spaces
    batch = spark.createDataFrame([(9, "Eve", "Nine", " ADA@example.org ", "Spain", None)], S.CUSTOMERS.schema)
    with pytest.raises(I.IntegrityError):
        I.reject_duplicates(data.customers, batch, ["email"], normalize=lambda c: F.lower(F.trim(c)))


def test_publish_fails_before_writing(spark, tmp_path):
    rows = spark.createDataFrame([(1, None)], "order_item_id long, quantity int")
    violations = I.null_violations(rows, "order_items", ["quantity"])
    with pytest.raises(I.IntegrityError):
        PI.publish_checked(rows, str(tmp_path / "out"), violations, "not null")
    assert not (tmp_path / "out").exists()


def test_quantity_guard_accepts_the_limit_and_rejects_above(spark, tmp_path):
    ok = spark.createDataFrame([(1, 1, 1, 100, None)], S.ORDER_ITEMS.schema)
    PI.strict_line_load(ok, str(tmp_path / "ok"))
    bad = spark.createDataFrame([(1, 1, 1, 100, None), (2, 1, 1, 101, None)], S.ORDER_ITEMS.schema)
    with pytest.raises(Exception, match="Quantity cannot exceed 100"):
        PI.strict_line_load(bad, str(tmp_path / "bad"))
    assert not (tmp_path / "bad" / "_SUCCESS").exists()


def test_delete_restrict_keeps_the_table(spark):
    data = shop(spark)
    after, blockers = PI.delete_customers_restrict(data.customers, data.orders, F.col("customer_id") == 1)
    assert blockers.count() == 1 and after.count() == 4
    after, blockers = PI.delete_customers_restrict(data.customers, data.orders, F.col("customer_id") == 4)
    assert blockers.count() == 0 and after.count() == 3


def test_purge_restrict_refuses_while_lines_reference(spark, tmp_path):
    data = shop(spark)
    with pytest.raises(I.IntegrityError):
        C.purge_old_cancelled_orders(spark, data, cutoff="2025-01-01 00:00:00", lines="restrict",
                                     target=str(tmp_path))


def test_append_all_or_nothing(spark, tmp_path):
    import datetime as dt
    events = [(1, 7, "insert", None, 1, dt.datetime(2024, 5, 1)), (2, 8, "INSERT ", "paid", 99, dt.datetime(2024, 5, 2))]
    data = shop(spark, order_events=events)
    with pytest.raises(I.IntegrityError):
        C.append_new_orders(spark, data, all_or_nothing=True, target=str(tmp_path / "a"))
    out = {r["order_id"]: r["status"] for r in C.append_new_orders(spark, data, target=str(tmp_path / "b")).collect()}
    assert out[7] == "pending" and 8 not in out


def test_no_python_in_the_plans(spark):
    from martlet.plans import analytics, warehouse, windows
    data = shop(spark)
    for df in (warehouse.star_monthly_category_revenue(spark, data), analytics.customer_360(spark, data),
               windows.previous_order_lag(spark, data)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_refresh_order_totals_recomputes_only_touched_orders(spark):
    from decimal import Decimal
    data = shop(spark)
    stored = C.denormalize_order_total(spark, data)
    lines = data.items
    # order 4 gets a new line; order 1's stored total is deliberately stale and must stay untouched
    new_line = spark.createDataFrame([(8, 4, 1, 1, Decimal("1.00"))], S.ORDER_ITEMS.schema)
    stale = update_where(stored, {"total_amount": F.lit(0).cast("decimal(22,2)")}, F.col("order_id") == 1)
    refreshed = C.refresh_order_totals(stale, lines.unionByName(new_line), new_line)
    totals = {r["order_id"]: r["total_amount"] for r in refreshed.collect()}
    assert totals[4] == Decimal("13.70") and totals[1] == Decimal("0.00") and totals[5] == Decimal("0.00")
