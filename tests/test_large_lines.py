"""Queries over the order lines deal them out to as many tasks as the session's shuffles have, however well they compress."""

from __future__ import annotations

import pytest

from martlet.plans import analytics, integrity
from tests.shop_rows import shop


@pytest.mark.parametrize("query", [
    integrity.check_line_key_unique,
    analytics.distinct_buyers_by_category,
    analytics.average_order_value,
    analytics.order_status_summary,
    integrity.line_integrity_report,
    analytics.order_line_details,
    analytics.daily_product_sales,
])
def test_lines_keep_their_number_of_partitions(spark, query):
    plan = query(spark, shop(spark))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan
