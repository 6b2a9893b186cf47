"""Daily sales revenue maintained from the order-line stream.

Each micro-batch joins its lines to the static orders table and adds those not
counted before to a small table with one row per day, so a late line for an old
day updates that day. The ids of counted lines are remembered for good, at one bit
each: a line is never dropped for arriving late and never counts twice.

The days are published before the ids. A micro-batch that stopped in between is
replayed with the same number, which the days carry: it then only adds its ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import expressions as X
from martlet.operators.seen import SeenIds
from martlet.session import new_work_dir
from martlet.sources.store import TableStore
from martlet.sources.tables import ShopTables, shop_tables
from martlet.streaming.common import read_stream, run_available

DAILY = "daily_revenue"
DAILY_SCHEMA = "day date, lines bigint, revenue decimal(31,2), batch bigint"

DAILY_REVENUE_SQL = """
SELECT CAST(o.ordered_at AS DATE) AS day, count(*) AS lines, sum(l.quantity * l.unit_price) AS revenue
FROM (SELECT DISTINCT * FROM order_items) l JOIN shop_orders o ON o.order_id = l.order_id
WHERE coalesce(lower(trim(o.status)) = 'cancelled', false) = false
GROUP BY 1
"""


def daily_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each sale line once, with its id, day and exact revenue."""
    unique = lines.dropDuplicates(["order_item_id"])
    sales = unique.join(orders.select("order_id", "status", "ordered_at"), "order_id").filter(X.is_sale("status"))
    return sales.select("order_item_id", X.date_of("ordered_at").alias("day"), X.line_revenue().alias("revenue"))


def add_to_days(store: TableStore, counted: SeenIds, sales: DataFrame, batch: int) -> None:
    """Add the sales not counted before to their days. Repeating the last ``batch`` changes nothing."""
    days = store.read(DAILY, store.spark.createDataFrame([], DAILY_SCHEMA).schema)
    if days.filter(F.col("batch") == batch).isEmpty():
        new = counted.unseen(sales, "order_item_id").select("day", F.lit(1).cast("long").alias("lines"), "revenue")
        store.replace(DAILY, days.drop("batch").unionByName(new).groupBy("day").agg(
            F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(31,2)").alias("revenue"),
            F.lit(batch).cast("long").alias("batch")))
    counted.add(sales, "order_item_id")


def stream_daily_revenue(spark: SparkSession, data: "str | ShopTables", target: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily revenue stream over everything available; return the table."""
    shop = shop_tables(spark, data)
    root = target or new_work_dir(spark, "daily-revenue")
    store, counted = TableStore(spark, root), SeenIds(spark, f"{root}/counted_lines")

    def batch(df: DataFrame, epoch: int) -> None:
        sales = daily_sales(df, shop.orders).persist()
        add_to_days(store, counted, sales, epoch)
        sales.unpersist()

    run_available(read_stream(spark, shop.folder, "order_items", files_per_trigger), f"{root}/_checkpoint", batch)
    return store.read(DAILY, spark.createDataFrame([], DAILY_SCHEMA).schema).drop("batch")
