"""Jobs on the star beyond the load: versions of their time, following changes, recall and reconciliation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.plans import  star_sync
from martlet.plans import warehouse as H
from martlet.sources.tables import ShopTables
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (star_sync.star_change_sync, star_sync.STAR_CHANGE_SYNC_SQL),
])
def test_job_matches_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    rows = rows_of_spark(job(spark, folder))
    assert rows
    assert_same_rows(rows, rows_of_duck(duck(folder), sql))


def test_slices_of_the_feeds_give_the_same_star(spark, sf0001, tmp_path):
    shop = ShopTables(spark, sf0001)
    wh = H.StarWarehouse(spark, str(tmp_path), fact_span=500)
    H.load_increment(shop, wh, full=True)
    keys = {r.order_item_id: r.sale_key for r in wh.table("fact_sales").collect()}
    ends = {feed: shop.table(feed).agg(F.max(seq)).first()[0] for feed, (seq, _) in star_sync.FEEDS.items()}
    for part in (0.3, 0.7, 1.0):
        star_sync.follow_changes(shop, wh, {feed: int(end * part) for feed, end in ends.items()})
    assert_same_rows(rows_of_spark(star_sync.sales_today(wh)), rows_of_duck(duck(sf0001), star_sync.STAR_CHANGE_SYNC_SQL))
    now = {r.order_item_id: r.sale_key for r in wh.table("fact_sales").collect()}
    assert len(set(now.values())) == len(now) and keys.keys() - now.keys() and now.keys() - keys.keys()
    assert star_sync.follow_changes(shop, wh) == {"insert": 0, "update": 0, "delete": 0}


def rows_scanned(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_filters_on_any_key_skip_most_facts(spark, sf001, tmp_path):
    shop = ShopTables(spark, sf001)
    wh = H.StarWarehouse(spark, str(tmp_path), row_group_bytes=1 << 13)
    cut = shop.items.approxQuantile("order_item_id", [0.7], 0.01)[0]
    H.load_increment(shop, wh, full=True, upto=int(cut))
    H.load_increment(shop, wh)  # an increment keeps the access paths
    facts = wh.table("fact_sales").select("order_item_id", "revenue", "date_key", "customer_key", "product_key")
    total = rows_scanned(facts)
    customer, product = facts.groupBy("customer_key", "product_key").count().orderBy("count").first()[:2]
    for filtered in (F.col("date_key").between(20240301, 20240331), F.col("customer_key") == customer,
                     F.col("product_key") == product):
        assert rows_scanned(facts.filter(filtered)) < 0.6 * total
