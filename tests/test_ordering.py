"""Queries that promise an order return their rows in that order."""

from __future__ import annotations

import os

import pytest

from martlet.plans import analytics as A
from martlet.plans import warehouse as H
from martlet.plans import windows as W
from tests.conftest import data_root
from tests.oracle import duck, rows_of_duck, rows_of_spark

ORDERED = [
    (A.revenue_by_category, A.REVENUE_BY_CATEGORY_SQL),
    (A.revenue_by_product, A.REVENUE_BY_PRODUCT_SQL),
    (A.revenue_by_month, A.REVENUE_BY_MONTH_SQL),
    (W.latest_orders, W.LATEST_ORDERS_SQL),
    (W.top_customers_by_spend, W.TOP_CUSTOMERS_BY_SPEND_SQL),
    (W.products_by_price, W.PRODUCTS_BY_PRICE_SQL),
    (H.star_monthly_category_revenue, H.STAR_MONTHLY_CATEGORY_REVENUE_SQL),
]


@pytest.mark.parametrize("query,sql", ORDERED, ids=[q.__name__ for q, _ in ORDERED])
def test_rows_come_in_order(spark, query, sql):
    folder = os.path.join(data_root(), "sf0.01")
    assert rows_of_spark(query(spark, folder)) == rows_of_duck(duck(folder), sql)
