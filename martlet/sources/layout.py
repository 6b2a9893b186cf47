"""Clustered table layout: the Spark counterpart of an index on (a, b).

Rows are range-partitioned on the leading columns and sorted within each
file, so every file and Parquet row group covers a narrow range of the first
column. A filter on that column then skips whole files and row groups through
their min/max statistics, as an index range scan would; like an index, the
layout only helps filters on a leading prefix of the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import new_work_dir
from martlet.sources.tables import ShopTables, shop_tables


def clustered_write(df: DataFrame, path: str, columns: Sequence[str], files: int | None = None,
                    rows_per_group: int = 1 << 17) -> None:
    """Write ``df`` to ``path`` clustered by ``columns``.

    ``files`` defaults to the session's shuffle partition count; the range
    bounds come from a sample, so a hot value never forces one huge file
    beyond its own size.
    """
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *columns).sortWithinPartitions(*columns)
     .write.option("parquet.block.size", rows_per_group * 64).parquet(path))


def interleaved(date_key: str, *keys: str, bits: int = 6) -> list[Column]:
    """Sort columns that keep rows of near months and of the same classes of each key together.

    The bits of the month and of each key's hash alternate (a Z-order), so a
    part of the file holds few months and few values of every key. A filter on
    the date then skips parts by their lowest and highest date, and a filter on
    one key by their dictionaries or Bloom filters; no column has to come first.
    """
    month = (F.floor(F.col(date_key) / 10000) * 12 + F.floor(F.col(date_key) / 100) % 100).cast("long")
    places = [month, *[F.xxhash64(k) for k in keys]]
    order = F.shiftright(month, bits)
    for bit in reversed(range(bits)):
        for place in places:
            order = F.shiftleft(order, 1).bitwiseOR(F.shiftright(place, bit).bitwiseAND(F.lit(1).cast("long")))
    return [order * 100 + F.col(date_key) % 100]


def access_paths(*keys: str, row_group_bytes: int = 16 << 20) -> dict[str, str]:
    """Parquet options for a table that is looked up by any of ``keys``: Bloom filters in small row groups."""
    options = {"parquet.block.size": str(row_group_bytes), "parquet.bloom.filter.adaptive.enabled": "true"}
    return options | {f"parquet.bloom.filter.enabled#{k}": "true" for k in keys}


def bucket_by_order(spark: SparkSession, data: "str | ShopTables", target: str | None = None,
                    buckets: int | None = None, prefix: str | None = None) -> ShopTables:
    """Store order_items and shop_orders as catalog tables bucketed and sorted
    by ``order_id`` (files below ``target``), and return the data set reading
    them.

    Both tables are split into the same number of buckets on the join key, so
    the lines' de-duplication and their join to orders run bucket by bucket
    without shuffling either table: the layout is paid once, every later
    query saves two shuffles of the largest tables.
    """
    import uuid

    shop = shop_tables(spark, data)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = target or new_work_dir(spark, "bucketed")
    prefix = prefix or f"shop_{uuid.uuid4().hex[:8]}"
    frames = {}
    for name in ("order_items", "shop_orders"):
        table = f"{prefix}_{name}"
        (shop.table(name).write.bucketBy(n, "order_id").sortBy("order_id")
         .option("path", f"{target}/{name}").saveAsTable(table))
        frames[name] = spark.table(table)
    others = {name: shop.table(name) for name in ("categories", "products", "customers")}
    return ShopTables(spark, shop.folder, {**others, **frames}, lines_bucketed=True)


def clustered_order_write(spark: SparkSession, data: "str | ShopTables", target: str | None = None,
                          files: int | None = None) -> DataFrame:
    """Rewrite the orders table clustered by order time, then customer, and
    read it back (same rows, new layout)."""
    shop = shop_tables(spark, data)
    path = target or new_work_dir(spark, "orders-clustered")
    clustered_write(shop.orders, path, ["ordered_at", "customer_id"], files=files)
    return spark.read.schema(shop.orders.schema).parquet(path)
