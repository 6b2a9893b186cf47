"""The order change feed applied as a stream.

Each micro-batch is reduced to a per-order change summary (winning event,
latest insert, first non-delete) and appended to a change log. Summaries merge
by max, so the log can hold replays, out-of-order files and late events: the
merged summary, and with it the orders table, is the same. Deleted orders stay
in the summary as tombstones, so a stale event cannot bring them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans.changes import apply_order_summary, order_event_summary
from martlet.session import new_work_dir
from martlet.sources.store import TableStore
from martlet.sources.tables import ShopTables, shop_tables
from martlet.streaming.common import read_stream, run_available

LOG = "order_change_log"


def merged_summary(store: TableStore) -> DataFrame:
    """The per-order summary of every event logged so far."""
    log = store.read(LOG)
    return log.groupBy("order_id").agg(F.max("_win").alias("_win"), F.max("_ins").alias("_ins"),
                                       F.min("_first").alias("_first"))


def compact(store: TableStore) -> None:
    """Replace the log by its merged summary (one row per order)."""
    store.replace(LOG, merged_summary(store))


def follow_order_events(spark: SparkSession, events_folder: str, store: TableStore, checkpoint: str,
                        files_per_trigger: int | None = None) -> None:
    """Consume every available order event file into the change log."""
    def batch(df: DataFrame, epoch: int) -> None:
        store.append(LOG, order_event_summary(df))

    run_available(read_stream(spark, events_folder, "order_events", files_per_trigger), checkpoint, batch)


def stream_cdc_orders(spark: SparkSession, data: "str | ShopTables", target: str | None = None) -> DataFrame:
    """Apply the order change feed, read as a stream, to the orders table;
    returns the resulting table (equal to the batch application)."""
    shop = shop_tables(spark, data)
    root = target or new_work_dir(spark, "orders-stream")
    store = TableStore(spark, root)
    follow_order_events(spark, shop.folder, store, f"{root}/_checkpoint")
    if not store.exists(LOG):
        return shop.orders
    compact(store)
    store.replace("shop_orders", apply_order_summary(shop.orders, merged_summary(store)))
    return store.read("shop_orders")
