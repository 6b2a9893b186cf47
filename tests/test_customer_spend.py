"""Monthly customer spend from the star: lazily, from a loaded warehouse, and in SQL."""

from __future__ import annotations

import os

import pytest

from martlet.plans import warehouse as H
from martlet.sources.tables import ShopTables
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_monthly_customer_spend(spark, folder_name, tmp_path):
    folder = os.path.join(data_root(), folder_name)
    want = rows_of_duck(duck(folder), H.STAR_CUSTOMER_MONTHLY_SPEND_SQL)
    assert_same_rows(rows_of_spark(H.star_customer_monthly_spend(spark, folder)), want)
    H.load_increment(ShopTables(spark, folder), H.StarWarehouse(spark, str(tmp_path)), full=True)
    loaded = H.star_customer_monthly_spend(spark, folder, warehouse=str(tmp_path))
    assert_same_rows(rows_of_spark(loaded), want)
