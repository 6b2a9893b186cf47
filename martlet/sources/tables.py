"""Reading the shop's tables with their declared schemas (table scan).

``ShopTables`` is the entry point of every query: it reads each table lazily
from a folder of Parquet files (``<folder>/<table>.parquet``), or wraps
DataFrames a caller already has, so the same query code runs over files, test
rows or the output of an earlier job.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.schema import SPECS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference).

    Columns are cast to the declared types, so a file written with narrower
    or wider physical types still yields the documented schema. Projection and
    filters on the result are pushed into the Parquet scan by Catalyst.
    """
    path = os.path.join(folder, f"{name}.parquet")
    df = spark.read.parquet(path)
    spec = SPECS.get(name)
    if spec is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


class ShopTables:
    """The shop data set: categories, products, customers, shop_orders,
    order_items, the order and customer change feeds and the job-state table."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, lines_bucketed: bool = False):
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames or {})
        #: True when order_items and shop_orders are bucketed tables on
        #: order_id (see ``martlet.sources.layout.bucket_by_order``): their
        #: scans are already partitioned by order, so de-duplication and the
        #: join of lines to orders need no shuffle.
        self.lines_bucketed = lines_bucketed

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "ShopTables":
        """A copy of this data set with one table replaced."""
        frames = dict(self._frames)
        frames[name] = df
        bucketed = self.lines_bucketed and name not in ("order_items", "shop_orders")
        return ShopTables(self.spark, self.folder, frames, lines_bucketed=bucketed)

    categories = property(lambda self: self.table("categories"))
    products = property(lambda self: self.table("products"))
    customers = property(lambda self: self.table("customers"))
    orders = property(lambda self: self.table("shop_orders"))
    items = property(lambda self: self.table("order_items"))
    order_events = property(lambda self: self.table("order_events"))
    customer_changes = property(lambda self: self.table("customer_changes"))
    etl_control = property(lambda self: self.table("etl_control"))


def shop_tables(spark: SparkSession, data: "str | ShopTables") -> ShopTables:
    """Accept either a folder of Parquet files or an existing ``ShopTables``."""
    if isinstance(data, ShopTables):
        return data
    return ShopTables(spark, data)
