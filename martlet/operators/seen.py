"""Remembering which integer ids were seen, at one bit an id.

The ids are kept as bitmaps of 32,768 neighbouring ids each, stored by ranges, so
a look-up or an addition reads and rewrites only the ranges of the ids at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.sources.ranged import RangedTable

BITMAPS = T.StructType([T.StructField("bitmap", T.LongType()), T.StructField("bits", T.BinaryType())])
#: Bitmaps of a range: at most 16 MB, for 134 million ids.
SPAN = 1 << 12
#: So many bitmaps are sent to every task at most: 128 MB, for a billion neighbouring ids.
SENT_BITMAPS = 1 << 15


def id_bitmaps(rows: DataFrame, column: str) -> DataFrame:
    """The ids in ``column`` as bitmaps; nulls are ignored."""
    return (rows.filter(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(column).alias("bitmap"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("bits")))


def with_ids(rows: DataFrame, column: str, bitmaps: DataFrame, present: bool = True) -> DataFrame:
    """The rows whose id in ``column`` is in ``bitmaps``, or, unless ``present``, those whose id is not.
    Rows without an id are in none."""
    at = f"bitmap_bit_position({column})"
    byte = f"cast(conv(hex(substring(bits, cast({at} div 8 AS int) + 1, 1)), 16, 10) AS int)"
    found = F.expr(f"bits IS NOT NULL AND getbit({byte}, cast({at} % 8 AS int)) = 1")
    return (rows.withColumn("bitmap", F.bitmap_bucket_number(column)).join(bitmaps, "bitmap", "left")
            .filter(found if present else ~found).select(*rows.columns))


class SeenIds:
    """A set of integer ids below ``path``. Adding ids again changes nothing, so an addition may be repeated."""

    def __init__(self, spark: SparkSession, path: str):
        self.bitmaps = RangedTable(spark, path, BITMAPS, "bitmap", span=SPAN)

    def unseen(self, rows: DataFrame, column: str) -> DataFrame:
        """The rows whose id in ``column`` is not in the set. Rows without an id are never in it."""
        known = self.bitmaps.near(rows.select(F.bitmap_bucket_number(column).alias("bitmap")))
        return with_ids(rows, column, known, present=False)

    def add(self, rows: DataFrame, column: str) -> None:
        """Add the ids in ``column``; nulls are ignored."""
        new = id_bitmaps(rows, column)
        self.bitmaps.change(new.select("bitmap"), lambda current: (
            current.union(new).groupBy("bitmap").agg(F.bitmap_or_agg("bits").alias("bits"))))
