"""Streams take many small files in one micro-batch, as each micro-batch has fixed costs."""

from __future__ import annotations

import os

import pytest

from martlet.sources.tables import ShopTables
from martlet.streaming import audit_stream, cdc_stream, revenue_stream, star_stream
from tests.shop_rows import ORDERS, shop, ts

#: Made up for the test: order 2 is paid, then shipped.
EVENTS = [(1, 2, "update", "paid", 2, ts("2024-04-01 10:00:00")), (2, 2, "update", "shipped", 2, ts("2024-04-02 10:00:00"))]


@pytest.mark.parametrize("stream, feed, rows", [
    (star_stream.stream_star_load, "order_items", 5), (revenue_stream.stream_daily_revenue, "order_items", 3),
    (audit_stream.stream_status_change_audit, "order_events", 1), (cdc_stream.stream_cdc_orders, "order_events", 6)])
def test_small_files_share_a_micro_batch(spark, tmp_path, stream, feed, rows):
    tables = shop(spark, order_events=EVENTS)
    tables.table(feed).repartition(4, tables.table(feed).columns[0]).write.parquet(str(tmp_path / f"{feed}.parquet"))
    streamed = ShopTables(spark, str(tmp_path), {t: tables.table(t) for t in (
        "categories", "products", "customers", "shop_orders")})
    result = stream(spark, streamed, str(tmp_path / "out"))
    assert result.count() == rows
    commits = [f for f in os.listdir(tmp_path / "out" / "_checkpoint" / "commits") if f.isdigit()]
    assert commits == ["0"]
