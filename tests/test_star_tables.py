"""The star schema's tables on data with nulls, repeats and orphans, against SQL."""

from __future__ import annotations

import os

import pytest

from martlet.plans import warehouse as H
from martlet.sources.tables import ShopTables
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

DIM_CUSTOMER_SQL = ("SELECT DISTINCT cu.customer_id, cu.first_name, cu.last_name, cu.email, cu.country "
                    + H._FACT_LINES)
DIM_PRODUCT_SQL = ("SELECT DISTINCT p.product_id, p.sku, p.name, c.name, p.unit_price " + H._FACT_LINES)
INCREMENT_SQL = H.FULL_LOAD_FACTS_SQL + """
AND l.order_item_id > (SELECT coalesce(max(last_watermark), 0) FROM etl_control
                       WHERE job_name = 'shop_to_warehouse_sales')
"""


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def loaded(spark, folder, tmp_path_factory):
    wh = H.StarWarehouse(spark, str(tmp_path_factory.mktemp("star")))
    H.load_increment(ShopTables(spark, folder), wh, full=True)
    return wh


def test_dimensions(spark, folder, loaded):
    con = duck(folder)
    assert_same_rows(rows_of_spark(loaded.table("dim_customer").drop("loaded_at")),
                     rows_of_duck(con, DIM_CUSTOMER_SQL))
    assert_same_rows(rows_of_spark(loaded.table("dim_product").drop("loaded_at")), rows_of_duck(con, DIM_PRODUCT_SQL))
    assert_same_rows(rows_of_spark(loaded.table("dim_date")), rows_of_duck(con, H.DIM_DATE_SQL))


def test_facts_and_mark(spark, folder, loaded):
    assert_same_rows(rows_of_spark(loaded.table("fact_sales").drop("sale_key")),
                     rows_of_duck(duck(folder), H.FULL_LOAD_FACTS_SQL))


def test_incremental_from_the_stored_mark(spark, folder, tmp_path):
    got = H.star_incremental_load(spark, folder, warehouse=str(tmp_path)).drop("sale_key")
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(folder), INCREMENT_SQL))


def test_category_dimension(spark, folder, tmp_path):
    got = H.etl_dim_category(spark, folder, warehouse=str(tmp_path))
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(folder), H.DIM_CATEGORY_SQL))
    with_category = H.StarWarehouse(spark, str(tmp_path)).store.read("fact_sales_by_category")
    assert with_category.filter("category_key IS NULL").count() == 0
