"""Physical plans: filters reach the Parquet scan, only the columns used are
read, and per-customer sequences never gather a table in one partition."""

from __future__ import annotations

import os

import pytest

from martlet.plans import analytics as A
from martlet.plans import warehouse as H
from martlet.plans import windows as W
from martlet.sources.tables import ShopTables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_is_pushed_as_a_range(spark, folder):
    p = plan(A.orders_in_year(spark, folder, year=2025))
    assert "PushedFilters: [IsNotNull(ordered_at), GreaterThanOrEqual(ordered_at" in p
    assert "LessThan(ordered_at" in p


def test_load_mark_is_pushed_and_columns_pruned(spark, folder):
    p = plan(H.extract_lines(ShopTables(spark, folder), 1000))
    assert "GreaterThan(order_item_id,1000)" in p
    # the customer scan reads the key only
    assert "ReadSchema: struct<customer_id:bigint>" in p


def test_sequences_do_not_use_a_single_partition(spark, folder):
    for df in (W.previous_order_lag(spark, folder), W.order_sequence_number(spark, folder)):
        assert "SinglePartition" not in plan(df)


def test_cte_form_equals_semi_join(spark, folder):
    a = sorted(tuple(r) for r in A.customers_with_cancelled_orders(spark, folder).collect())
    b = sorted(tuple(r) for r in A.customers_with_cancelled_orders(spark, folder, form="cte").collect())
    assert a == b and a
