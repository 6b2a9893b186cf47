"""The sales load: any split into increments equals one full load, reruns and
replays change nothing, a stop after any write heals on restart, and the
streaming load ends equal to the batch load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martlet.plans import warehouse as H
from martlet.sources.tables import ShopTables
from martlet.streaming import star_stream
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

NO_KEY = ["order_item_id", "order_id", "date_key", "customer_key", "product_key", "quantity", "unit_price", "revenue"]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def full(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("full"))
    wh = H.StarWarehouse(spark, root)
    report = H.load_increment(ShopTables(spark, folder), wh, full=True)
    return wh, report


def facts(wh):
    return sorted(tuple(r) for r in wh.table("fact_sales").select(*NO_KEY).collect())


def test_full_load_matches_sql(spark, folder, full):
    wh, report = full
    assert_same_rows(rows_of_spark(wh.table("fact_sales").select(*NO_KEY)),
                     rows_of_duck(duck(folder), H.FULL_LOAD_FACTS_SQL))
    assert_same_rows(rows_of_spark(wh.table("dim_date")), rows_of_duck(duck(folder), H.DIM_DATE_SQL))
    keys = wh.table("fact_sales").select("sale_key")
    assert keys.distinct().count() == keys.count() and keys.agg(F.min("sale_key")).first()[0] > 0
    # every fact's keys are in the dimensions
    f = wh.table("fact_sales")
    assert f.join(wh.table("dim_date"), "date_key", "left_anti").count() == 0
    assert f.join(wh.table("dim_customer"), "customer_key", "left_anti").count() == 0
    assert f.join(wh.table("dim_product"), "product_key", "left_anti").count() == 0
    assert report.facts == f.count()


def test_rerun_and_replay_change_nothing(spark, folder, tmp_path):
    shop = ShopTables(spark, folder)
    wh = H.StarWarehouse(spark, str(tmp_path))
    H.load_increment(shop, wh, full=True)
    before = {t: sorted(tuple(r) for r in wh.table(t).collect())
              for t in ("fact_sales", "dim_customer", "dim_product", "dim_date")}
    assert H.load_increment(shop, wh).outcome == "nothing new"
    replay = H.load_increment(shop, wh, mark=0)
    assert (replay.facts, replay.customers, replay.products, replay.dates) == (0, 0, 0, 0)
    after = {t: sorted(tuple(r) for r in wh.table(t).collect()) for t in before}
    assert before == after


def test_increments_equal_full_load(spark, folder, full, tmp_path):
    wh = H.star_load_in_increments(spark, folder, batch_lines=1500, warehouse=str(tmp_path))
    assert sorted(tuple(r) for r in wh.select(*NO_KEY).collect()) == facts(full[0])


@pytest.mark.parametrize("step", H.WRITE_STEPS)
def test_restart_after_each_write_heals(spark, folder, step, tmp_path):
    shop = ShopTables(spark, folder)
    wh = H.StarWarehouse(spark, str(tmp_path))
    with pytest.raises(H.LoadStopped):
        H.load_increment(shop, wh, stop_after=step)
    kept = {r["order_item_id"]: r["sale_key"] for r in wh.table("fact_sales").collect()}
    H.load_increment(shop, wh)
    clean = H.StarWarehouse(spark, str(tmp_path / "clean"))
    H.load_increment(shop, clean)
    assert facts(wh) == facts(clean)
    after = {r["order_item_id"]: r["sale_key"] for r in wh.table("fact_sales").collect()}
    assert all(after[k] == v for k, v in kept.items())


def test_incremental_load_moves_the_mark_past_cancelled_lines(spark, folder, tmp_path):
    shop = ShopTables(spark, folder)
    wh = H.StarWarehouse(spark, str(tmp_path))
    report = H.load_increment(shop, wh)
    top = H.extract(shop, report.mark_before).agg(F.max("order_item_id")).first()[0]
    assert wh.mark() == top
    others = {r["job_name"]: r["last_watermark"] for r in wh.table("etl_control").collect()}
    source = {r["job_name"]: r["last_watermark"] for r in shop.etl_control.collect()}
    assert {k: v for k, v in others.items() if k != H.SALES_JOB} == {
        k: v for k, v in source.items() if k != H.SALES_JOB}


def test_stream_load_equals_batch_load(spark, folder, full, tmp_path):
    # split the lines into several files, newest first, with one file repeated
    lines_dir = tmp_path / "lines"
    items = ShopTables(spark, folder).items
    parts = items.withColumn("_p", F.col("order_item_id") % 4)
    for i in (3, 2, 1, 0, 2):
        (parts.filter(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append")
         .parquet(str(lines_dir / "order_items.parquet")))
    shop = ShopTables(spark, str(lines_dir), {name: ShopTables(spark, folder).table(name) for name in
                                             ("categories", "products", "customers", "shop_orders")})
    wh = H.StarWarehouse(spark, str(tmp_path / "wh"))
    star_stream.follow_order_lines(spark, shop, wh, str(tmp_path / "ckpt"), files_per_trigger=1)
    assert facts(wh) == facts(full[0])
    # a restart with the same checkpoint finds nothing new
    star_stream.follow_order_lines(spark, shop, wh, str(tmp_path / "ckpt"), files_per_trigger=1)
    assert facts(wh) == facts(full[0])
