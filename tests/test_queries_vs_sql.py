"""Each query that has reference SQL returns exactly the rows DuckDB returns
for that SQL over the same files, on the regular data and on the copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from martlet.plans import analytics as A
from martlet.plans import changes as C
from martlet.plans import windows as W
from martlet.plans import warehouse as H
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

PAIRS = [
    (A.count_customers, A.COUNT_CUSTOMERS_SQL),
    (A.revenue_by_category, A.REVENUE_BY_CATEGORY_SQL),
    (A.frequent_customers, A.FREQUENT_CUSTOMERS_SQL),
    (A.revenue_by_product, A.REVENUE_BY_PRODUCT_SQL),
    (A.revenue_by_month, A.REVENUE_BY_MONTH_SQL),
    (A.distinct_buyers_by_category, A.DISTINCT_BUYERS_BY_CATEGORY_SQL),
    (A.average_order_value, A.AVERAGE_ORDER_VALUE_SQL),
    (A.average_price_by_category, A.AVERAGE_PRICE_BY_CATEGORY_SQL),
    (A.customers_in_country, A.CUSTOMERS_IN_COUNTRY_SQL),
    (A.emails_in_countries, A.EMAILS_IN_COUNTRIES_SQL),
    (A.category_products_above_price, A.CATEGORY_PRODUCTS_ABOVE_PRICE_SQL),
    (A.orders_in_time_range, A.ORDERS_IN_TIME_RANGE_SQL),
    (A.orders_in_year, A.ORDERS_IN_YEAR_SQL),
    (A.orders_without_lines, A.ORDERS_WITHOUT_LINES_SQL),
    (A.distinct_countries, A.DISTINCT_COUNTRIES_SQL),
    (A.all_known_countries, A.ALL_KNOWN_COUNTRIES_SQL),
    (A.first_line_per_product, A.FIRST_LINE_PER_PRODUCT_SQL),
    (A.order_customer_names, A.ORDER_CUSTOMER_NAMES_SQL),
    (A.customers_with_their_orders, A.CUSTOMERS_WITH_THEIR_ORDERS_SQL),
    (A.products_with_their_lines, A.PRODUCTS_WITH_THEIR_LINES_SQL),
    (A.customers_full_join_orders, A.CUSTOMERS_FULL_JOIN_ORDERS_SQL),
    (A.customers_without_orders, A.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (A.products_never_ordered, A.PRODUCTS_NEVER_ORDERED_SQL),
    (A.order_line_details, A.ORDER_LINE_DETAILS_SQL),
    (A.lines_below_list_price, A.LINES_BELOW_LIST_PRICE_SQL),
    (A.customers_with_cancelled_orders, A.CUSTOMERS_WITH_CANCELLED_ORDERS_SQL),
    (A.above_category_average, A.ABOVE_CATEGORY_AVERAGE_SQL),
    (A.view_order_totals, A.VIEW_ORDER_TOTALS_SQL),
    (A.view_product_revenue, A.VIEW_PRODUCT_REVENUE_SQL),
    (A.customer_order_count, A.CUSTOMER_ORDER_COUNT_SQL),
    (A.products_created_local_time, A.PRODUCTS_CREATED_LOCAL_TIME_SQL),
    (A.customer_360, A.CUSTOMER_360_SQL),
    (A.reorder_interval_stats, A.REORDER_INTERVAL_STATS_SQL),
    (A.daily_product_sales, A.DAILY_PRODUCT_SALES_SQL),
    (A.price_drift_by_product, A.PRICE_DRIFT_BY_PRODUCT_SQL),
    (A.country_monthly_sales, A.COUNTRY_MONTHLY_SALES_SQL),
    (A.order_status_summary, A.ORDER_STATUS_SUMMARY_SQL),
    (A.products_bought_together, A.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (A.customer_cohort_retention, A.CUSTOMER_COHORT_RETENTION_SQL),
    (C.scd2_dim_product_history, C.SCD2_DIM_PRODUCT_HISTORY_SQL),
    (W.running_daily_revenue, W.RUNNING_DAILY_REVENUE_SQL),
    (W.customer_spend_rank, W.CUSTOMER_SPEND_RANK_SQL),
    (W.top_customers_with_ties, W.TOP_CUSTOMERS_WITH_TIES_SQL),
    (W.top_customers_by_spend, W.TOP_CUSTOMERS_BY_SPEND_SQL),
    (W.previous_order_lag, W.PREVIOUS_ORDER_LAG_SQL),
    (W.order_sequence_number, W.ORDER_SEQUENCE_NUMBER_SQL),
    (W.product_revenue_dense_rank, W.PRODUCT_REVENUE_DENSE_RANK_SQL),
    (W.priciest_product_per_category, W.PRICIEST_PRODUCT_PER_CATEGORY_SQL),
    (W.latest_orders, W.LATEST_ORDERS_SQL),
    (W.products_by_price, W.PRODUCTS_BY_PRICE_SQL),
    (H.star_monthly_category_revenue, H.STAR_MONTHLY_CATEGORY_REVENUE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_sql(spark, query, sql, folder_name):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    got = rows_of_spark(query(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert got, "expected a non-empty result"
    assert_same_rows(got, want)
