"""The order status audit trail kept up to date from the change feed stream.

Each micro-batch appends its events to an event log kept by ranges of order
ids, then recomputes the audit rows of just the orders it touched, from all of
their logged events, and appends them tagged with the micro-batch id. Only the
ranges of these orders are read, so a micro-batch doesn't slow down as the log
grows with new orders. The audit table shows, per
order, the rows of the latest recomputation, so a late event that lands
between two earlier ones corrects the rows already written. Replayed
micro-batches carry the same id and rows, so they add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet import schema as S
from martlet.plans.changes import status_audit_rows
from martlet.session import new_work_dir
from martlet.sources.ranged import RangedTable
from martlet.sources.store import TableStore
from martlet.sources.tables import ShopTables, shop_tables
from martlet.streaming.common import read_stream, run_available

#: Order ids of a range of the event log.
LOG_SPAN = 1 << 20


def audit_table(store: TableStore) -> DataFrame:
    """The current audit trail: per order, the rows of its latest recomputation."""
    if not store.exists("audit_touched"):
        return store.spark.createDataFrame([], S.ORDER_AUDIT)
    latest = store.read("audit_touched").groupBy("order_id").agg(F.max("epoch").alias("epoch"))
    rows = store.read("audit_rows").join(latest, ["order_id", "epoch"], "left_semi") if store.exists(
        "audit_rows") else store.spark.createDataFrame([], S.ORDER_AUDIT)
    return rows.select(*S.ORDER_AUDIT.fieldNames()).distinct()


def follow_status_changes(spark: SparkSession, shop: ShopTables, store: TableStore, checkpoint: str,
                          files_per_trigger: int | None = None) -> None:
    orders = shop.orders
    log = RangedTable(spark, store.path("event_log"), S.SPECS["order_events"].schema, "order_id", span=LOG_SPAN)

    def batch(df: DataFrame, epoch: int) -> None:
        log.append(df.distinct())
        touched = df.select("order_id").distinct()
        events = log.near(touched).join(touched, "order_id", "left_semi")
        rows = status_audit_rows(orders.join(touched, "order_id", "left_semi"), events)
        store.append("audit_touched", touched.withColumn("epoch", F.lit(epoch).cast("long")))
        store.append("audit_rows", rows.withColumn("epoch", F.lit(epoch).cast("long")))

    run_available(read_stream(spark, shop.folder, "order_events", files_per_trigger), checkpoint, batch)


def stream_status_change_audit(spark: SparkSession, data: "str | ShopTables",
                               target: str | None = None) -> DataFrame:
    """Follow the order change feed as a stream and return the audit table."""
    shop = shop_tables(spark, data)
    root = target or new_work_dir(spark, "audit-stream")
    store = TableStore(spark, root)
    follow_status_changes(spark, shop, store, f"{root}/_checkpoint")
    return audit_table(store)
