"""Lines and orders bucketed on order_id join and de-duplicate without a
shuffle, with the same results as the plain files."""

from __future__ import annotations

import os

from martlet.plans import analytics as A
from martlet.plans import warehouse as H
from martlet.plans.lines import lines_with_orders
from martlet.sources.layout import bucket_by_order
from martlet.sources.tables import ShopTables
from tests.conftest import data_root
from tests.oracle import assert_same_rows, rows_of_spark


def test_bucketed_lines_need_no_shuffle(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    bucketed = bucket_by_order(spark, folder, target=str(tmp_path), buckets=4)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lines_with_orders(bucketed)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert_same_rows(rows_of_spark(joined), rows_of_spark(lines_with_orders(ShopTables(spark, folder))))
        assert_same_rows(rows_of_spark(A.revenue_by_month(spark, bucketed)),
                         rows_of_spark(A.revenue_by_month(spark, folder)))
        assert_same_rows(rows_of_spark(H.star_monthly_category_revenue(spark, bucketed)),
                         rows_of_spark(H.star_monthly_category_revenue(spark, folder)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
