"""Tables by key range: a change leaves the files of all other ranges as they were,
a stopped change is finished, and filters on any key column skip most of the facts."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from martlet import schema as S
from martlet.plans import warehouse as H
from martlet.sources.ranged import RangedTable
from tests.shop_rows import ITEMS, shop


def files(folder) -> dict[str, float]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_one_changed_fact_leaves_other_ranges_untouched(spark, tmp_path):
    wh = H.StarWarehouse(spark, str(tmp_path), fact_span=2, dim_span=2)
    H.load_increment(shop(spark), wh)
    before, rows = files(tmp_path / "fact_sales"), {r.order_item_id: r for r in wh.table("fact_sales").collect()}
    items = [(i, o, p, 5 if i == 5 else q, u) for i, o, p, q, u in ITEMS]
    assert H.load_increment(shop(spark, order_items=items), wh, mark=0).facts == 1
    after, now = files(tmp_path / "fact_sales"), {r.order_item_id: r for r in wh.table("fact_sales").collect()}
    assert now[5].revenue == Decimal("31.75") and now[5].sale_key == rows[5].sale_key
    assert {k: r for k, r in now.items() if k != 5} == {k: r for k, r in rows.items() if k != 5}
    changed = {f for f in before.keys() | after.keys() if before.get(f) != after.get(f)}
    assert changed and all("key_range=2" in f for f in changed)


def test_emptied_ranges_and_stopped_changes(spark, tmp_path):
    table = RangedTable(spark, f"{tmp_path}/t", S.CATEGORIES.schema, "category_id", span=10)
    table.create(spark.createDataFrame([(i, f"c{i}") for i in (1, 2, 11, 25)], S.CATEGORIES.schema))
    table.change(spark.createDataFrame([(11,)], "category_id long"), lambda rows: rows.filter("category_id <> 11"))
    assert sorted(r.category_id for r in table.read().collect()) == [1, 2, 25]
    # the new content of a range was written, but the run stopped before it replaced the old one
    staged = spark.createDataFrame([(1, "new", 0)], "category_id long, name string, key_range long")
    staged.write.parquet(f"{tmp_path}/t.changes/stopped")
    table.append(spark.createDataFrame([(12, "c12")], S.CATEGORIES.schema))
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "new"), (12, "c12"), (25, "c25")]
    # it is finished once only
    table.change(spark.createDataFrame([(1,)], "category_id long"), lambda rows: rows.withColumn("name", F.lit("newer")))
    assert [r.name for r in table.between(0, 9).collect()] == ["newer"]


def test_rows_near_keys_come_from_their_ranges_only(spark, tmp_path):
    table = RangedTable(spark, str(tmp_path / "log"), spark.range(1).schema, "id", span=10)
    table.append(spark.range(0, 100))
    near = table.near(spark.createDataFrame([(3,), (3,), (57,), (None,)], "id long"))
    assert sorted(r.id for r in near.collect()) == [*range(0, 10), *range(50, 60)]
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [key_range" in plan
