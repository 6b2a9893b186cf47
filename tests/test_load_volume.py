"""Loads of new lines write each fact once."""

from __future__ import annotations

import os

import pytest
from martlet.plans import warehouse as H
from martlet.plans.star_sync import follow_changes
from martlet.sources import ranged
from martlet.sources.ranged import RangedTable
from martlet.sources.store import TableStore
from tests.shop_rows import ITEMS, shop, ts


def test_facts_above_all_stored_ones_are_not_staged_for_comparison(spark, tmp_path):
    facts = H.star_load_in_increments(spark, shop(spark), batch_lines=2, warehouse=str(tmp_path))
    assert sorted(r[0] for r in facts.select("order_item_id").collect()) == [1, 2, 3, 4, 5]
    assert facts.select("sale_key").distinct().count() == 5
    assert not [f for f in os.listdir(tmp_path / "_staging") if f.startswith("fact_sales-delta")]


@pytest.mark.parametrize("query", [
    H.star_incremental_load,
    H.star_load_watermark,
    H.etl_dim_category,
    H.star_full_load,
])
def test_facts_of_several_ranges_are_written_without_another_shuffle(spark, tmp_path, monkeypatch, query):
    dealt_out, write, frame = [], RangedTable._write, type(spark.range(1))
    hint = frame.hint

    def noted_write(table, rows, path, *args, **options):
        monkeypatch.setattr(frame, "hint", lambda df, *how: dealt_out.append(path) or hint(df, *how))
        return write(table, rows, path, *args, **options)

    monkeypatch.setattr(RangedTable, "_write", noted_write)
    far_apart = [(i << 24, *rest) for i, *rest in ITEMS]
    query(spark, shop(spark, order_items=far_apart), warehouse=str(tmp_path))
    facts = H.StarWarehouse(spark, str(tmp_path)).table("fact_sales")
    assert sorted(r[0] >> 24 for r in facts.select("order_item_id").collect()) == [1, 2, 3, 4, 5]
    assert not [path for path in dealt_out if path.endswith("fact_sales")]


@pytest.mark.parametrize("query", [H.star_full_load, H.star_load_watermark, H.etl_dim_category])
def test_a_task_sorts_the_facts_of_few_bytes_of_files(spark, tmp_path, monkeypatch, query):
    tables, setting = shop(spark), "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    monkeypatch.setattr(ranged, "SORTED_BYTES", 1 << 12)
    monkeypatch.setattr(H.StarWarehouse, "stage_counted", lambda wh, df, *args, stage=H.StarWarehouse.stage_counted: stage(
        wh, df.repartition(16, "order_item_id"), *args))
    query(spark, tables, warehouse=str(tmp_path))
    # the lines are staged in a file each, and each file goes to a task of its own
    facts = H.StarWarehouse(spark, str(tmp_path)).table("fact_sales").count()
    assert len(list((tmp_path / "fact_sales").glob("*/*.parquet"))) == facts > 3
    assert spark.conf.get(setting) == before


def test_categories_are_looked_up_once_for_each_product_sold(spark, tmp_path, monkeypatch):
    plans, replace = {}, TableStore.replace
    monkeypatch.setattr(TableStore, "replace", lambda store, name, df, *args: plans.setdefault(
        name, df._jdf.queryExecution().optimizedPlan().toString()) and replace(store, name, df, *args))
    H.etl_dim_category(spark, shop(spark), warehouse=str(tmp_path))
    assert "Aggregate [product_key" in plans["dim_category"]


@pytest.fixture
def plans_of_changes(spark, monkeypatch):
    """The plans by which changes to the facts find the rows that stay, without automatic broadcasts."""
    plans, change = [], RangedTable.change

    def noted_change(table, keys, next_rows):
        def noted(current):
            rows = next_rows(current)
            if table.key == "order_item_id":
                plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return rows
        change(table, keys, noted)

    monkeypatch.setattr(RangedTable, "change", noted_change)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield plans
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_retraction_does_not_shuffle_the_facts_that_stay(spark, tmp_path, plans_of_changes):
    wh = H.StarWarehouse(spark, str(tmp_path))
    H.load_increment(shop(spark), wh, full=True)
    assert H.retract_cancelled(wh, shop(spark).orders.filter("order_id <> 1")) == 2
    assert sorted(r.order_item_id for r in wh.table("fact_sales").collect()) == [3, 4, 5]
    assert len(plans_of_changes) == 1 and "hashpartitioning" not in plans_of_changes[0]


def test_restarted_runs_share_one_extract(spark, tmp_path):
    facts = H.star_load_restart(spark, shop(spark), warehouse=str(tmp_path))
    assert sorted(r[0] for r in facts.select("order_item_id").collect()) == [1, 2, 3, 4, 5]
    assert not [f for f in os.listdir(tmp_path / "_staging") if f.startswith("extract")]


PRODUCT_CHANGES = ("change_id long, product_id long, op string, category_id long, sku string, name string, "
                   "unit_price decimal(10,2), changed_at timestamp_ntz")


def test_followed_changes_do_not_shuffle_the_facts_that_stay(spark, tmp_path, plans_of_changes):
    wh = H.StarWarehouse(spark, str(tmp_path))
    # a made-up cancellation of order 1, which has the lines 1 and 2
    now = shop(spark, order_events=[(1, 1, "update", "cancelled", 1, ts("2024-05-01 00:00:00"))])
    now = now.with_table("product_changes", spark.createDataFrame([], PRODUCT_CHANGES))
    H.load_increment(now, wh, full=True)
    assert follow_changes(now, wh)["delete"] == 2
    assert sorted(r.order_item_id for r in wh.table("fact_sales").collect()) == [3, 4, 5]
    assert len(plans_of_changes) == 1 and "hashpartitioning(order_item_id" not in plans_of_changes[0]


CUSTOMER_CHANGES = ("change_id long, customer_id long, op string, first_name string, last_name string, email string, "
                    "country string, changed_at timestamp_ntz")
