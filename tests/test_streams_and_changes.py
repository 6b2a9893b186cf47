"""Streaming jobs end equal to their batch forms, whatever the file order,
repeats and restarts; type 2 history matches a plain row-by-row replay."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martlet.operators import cdc
from martlet.plans import changes as C
from martlet.sources.store import TableStore
from martlet.sources.tables import ShopTables
from martlet.streaming import audit_stream, cdc_stream, revenue_stream
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.shop_rows import shop as shop_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def split_files(spark, df, target, key, parts=(3, 1, 0, 2, 1)):
    """Write ``df`` as several files, later ids first, one part twice."""
    tagged = df.withColumn("_p", F.col(key) % 4)
    for i in parts:
        tagged.filter(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(target)


def test_stream_cdc_equals_batch(spark, folder, tmp_path):
    shop = ShopTables(spark, folder)
    events_dir = tmp_path / "events"
    split_files(spark, shop.order_events, str(events_dir / "order_events.parquet"), "event_id")
    store = TableStore(spark, str(tmp_path / "store"))
    cdc_stream.follow_order_events(spark, str(events_dir), store, str(tmp_path / "ckpt"), files_per_trigger=1)
    streamed = C.apply_order_summary(shop.orders, cdc_stream.merged_summary(store))
    assert_same_rows(rows_of_spark(streamed), rows_of_duck(duck(folder), C.CDC_APPLY_ORDERS_SQL))
    # applying the feed twice gives the same table
    twice = C.apply_order_summary(streamed, C.order_event_summary(shop.order_events))
    assert_same_rows(rows_of_spark(twice), rows_of_spark(streamed))


def test_stream_audit_equals_batch(spark, folder, tmp_path):
    shop = ShopTables(spark, folder)
    events_dir = tmp_path / "events"
    split_files(spark, shop.order_events, str(events_dir / "order_events.parquet"), "event_id")
    store = TableStore(spark, str(tmp_path / "store"))
    streamed_shop = ShopTables(spark, str(events_dir), {"shop_orders": shop.orders})
    audit_stream.follow_status_changes(spark, streamed_shop, store, str(tmp_path / "ckpt"), files_per_trigger=1)
    got = audit_stream.audit_table(store)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(folder), C.STATUS_CHANGE_AUDIT_SQL))


def test_stream_daily_revenue_equals_sql(spark, folder, tmp_path):
    shop = ShopTables(spark, folder)
    lines_dir = tmp_path / "lines"
    split_files(spark, shop.items, str(lines_dir / "order_items.parquet"), "order_item_id")
    data = ShopTables(spark, str(lines_dir), {"shop_orders": shop.orders})
    got = revenue_stream.stream_daily_revenue(spark, data, target=str(tmp_path / "out"), files_per_trigger=1)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(folder), revenue_stream.DAILY_REVENUE_SQL))


def test_audit_replay_appends_nothing(spark, folder, tmp_path):
    shop = ShopTables(spark, folder)
    store = TableStore(spark, str(tmp_path))
    rows = C.status_audit_rows(shop.orders, shop.order_events)
    C.append_audit(store, rows)
    n = store.read("order_audit").count()
    C.append_audit(store, rows)
    assert store.read("order_audit").count() == n


def replay_history(customers: pd.DataFrame, changes: pd.DataFrame) -> set:
    """Type 2 history by replaying each customer's changes one at a time."""
    attrs = ["first_name", "last_name", "email", "country"]
    out = set()
    changes = changes.drop_duplicates().copy()
    changes["op"] = changes["op"].str.strip().str.lower()
    base = {r.customer_id: tuple(getattr(r, a) for a in attrs) for r in customers.itertuples()}
    keys = set(base) | set(changes["customer_id"])
    by_key = {k: g.sort_values(["changed_at", "change_id"]) for k, g in changes.groupby("customer_id")}
    for key in keys:
        versions = []
        current = None
        if key in base:
            current = [base[key], None, None]
            versions.append(current)
        for r in (by_key[key].itertuples() if key in by_key else []):
            state = tuple(getattr(r, a) for a in attrs)
            if r.op == "delete":
                if current is not None:
                    current[2] = r.changed_at
                    current = None
            elif current is None or tuple(map(_norm, current[0])) != tuple(map(_norm, state)):
                if current is not None:
                    current[2] = r.changed_at
                current = [state, r.changed_at, None]
                versions.append(current)
        for i, (state, start, end) in enumerate(versions, 1):
            out.add((key, i, *map(_norm, state), _ts(start), _ts(end), end is None))
    return out


def _norm(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _ts(v):
    return None if v is None or pd.isna(v) else pd.Timestamp(v).isoformat(sep=" ")


def test_scd2_matches_row_by_row_replay(spark, folder):
    shop = ShopTables(spark, folder)
    changes = cdc.normalized_changes(shop.customer_changes)
    history = cdc.scd2_history(shop.customers, changes, "customer_id", C.CUSTOMER_ATTRS, "change_id", "changed_at")
    got = {(r[0], r[1], *r[2:6], _ts(r[6]), _ts(r[7]), r[8]) for r in history.collect()}
    customers = shop.customers.toPandas()
    raw = shop.customer_changes.toPandas()
    want = replay_history(customers, raw)
    assert got == want


def test_scd2_merge_rerun_adds_nothing(spark, folder, tmp_path):
    shop = ShopTables(spark, folder)
    first = C.scd2_customer_history(spark, shop, target=str(tmp_path))
    n = first.count()
    again = C.scd2_customer_history(spark, shop, target=str(tmp_path))
    assert again.count() == n


def test_scd2_in_two_runs_with_a_late_change_equals_one_run(spark, tmp_path):
    # made up for the test: the change of February arrives after that of June
    def change(change_id, country, at):
        return (change_id, 1, "update", "Ada", "One", "ada@example.org", country, dt.datetime.fromisoformat(at))

    early = [change(1, "Norway", "2024-01-01"), change(2, "Spain", "2024-06-01"), change(3, "Italy", "2024-07-01")]
    every = [*early, change(4, "Chile", "2024-02-01")]
    C.scd2_customer_history(spark, shop_rows(spark, customer_changes=early), target=str(tmp_path / "two"))
    two = C.scd2_customer_history(spark, shop_rows(spark, customer_changes=every), target=str(tmp_path / "two"))
    one = C.scd2_customer_history(spark, shop_rows(spark, customer_changes=every), target=str(tmp_path / "one"))
    assert_same_rows(rows_of_spark(two), rows_of_spark(one))
    assert two.filter("customer_id = 1 AND valid_to <= valid_from").isEmpty()
