"""The sales load run continuously as order lines arrive.

Every micro-batch of order lines is extracted against the static orders,
customers, products and categories, staged, and written with the same
idempotent steps as the batch load (dimensions first, then facts). There is
no id mark: a line arriving after a higher id is still loaded, and a replayed
micro-batch finds its facts already present and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans.warehouse import StarWarehouse, extract_lines, load_batch
from martlet.session import new_work_dir
from martlet.sources.tables import ShopTables, shop_tables
from martlet.streaming.common import read_stream, run_available


def follow_order_lines(spark: SparkSession, shop: ShopTables, wh: StarWarehouse, checkpoint: str,
                       files_per_trigger: int | None = None) -> None:
    """Load every available order-line file into the warehouse."""
    def batch(df: DataFrame, epoch: int) -> None:
        staged = wh.stage(extract_lines(shop.with_table("order_items", df)), f"stream-{epoch}")
        if staged.isEmpty():
            return
        stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        load_batch(wh, shop, staged, stamp)

    run_available(read_stream(spark, shop.folder, "order_items", files_per_trigger), checkpoint, batch)


def stream_star_load(spark: SparkSession, data: "str | ShopTables", warehouse: str | None = None) -> DataFrame:
    """Run the streaming sales load over everything available; return the fact table."""
    shop = shop_tables(spark, data)
    root = warehouse or new_work_dir(spark, "star-stream")
    wh = StarWarehouse(spark, root)
    follow_order_lines(spark, shop, wh, f"{root}/_checkpoint")
    return wh.table("fact_sales")
