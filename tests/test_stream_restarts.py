"""Restarting a stream from its checkpoint neither loses nor repeats anything,
and files that arrive after a restart are picked up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from martlet.plans import changes as C
from martlet.sources.store import TableStore
from martlet.sources.tables import ShopTables
from martlet.streaming import audit_stream, cdc_stream
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_audit_and_cdc_streams_resume_after_a_restart(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    shop = ShopTables(spark, folder)
    events = shop.order_events.withColumn("_half", F.col("event_id") % 2)
    target = str(tmp_path / "events" / "order_events.parquet")
    # first half of the feed (odd ids: late events interleave with the even ones)
    events.filter("_half = 1").drop("_half").write.parquet(target)
    streamed = ShopTables(spark, str(tmp_path / "events"), {"shop_orders": shop.orders})
    audit = TableStore(spark, str(tmp_path / "audit"))
    changes = TableStore(spark, str(tmp_path / "changes"))
    audit_stream.follow_status_changes(spark, streamed, audit, str(tmp_path / "ck_audit"))
    cdc_stream.follow_order_events(spark, str(tmp_path / "events"), changes, str(tmp_path / "ck_cdc"))
    # restart with nothing new, then the second half arrives
    audit_stream.follow_status_changes(spark, streamed, audit, str(tmp_path / "ck_audit"))
    events.filter("_half = 0").drop("_half").write.mode("append").parquet(target)
    audit_stream.follow_status_changes(spark, streamed, audit, str(tmp_path / "ck_audit"))
    cdc_stream.follow_order_events(spark, str(tmp_path / "events"), changes, str(tmp_path / "ck_cdc"))

    assert_same_rows(rows_of_spark(audit_stream.audit_table(audit)),
                     rows_of_duck(duck(folder), C.STATUS_CHANGE_AUDIT_SQL))
    applied = C.apply_order_summary(shop.orders, cdc_stream.merged_summary(changes))
    assert_same_rows(rows_of_spark(applied), rows_of_duck(duck(folder), C.CDC_APPLY_ORDERS_SQL))
