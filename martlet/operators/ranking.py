"""Ranking and numbering over a whole table without funnelling it into one task.

A window without ``partitionBy`` moves every row into a single partition. The
operators here split the value range into buckets instead: each bucket is
ranked on its own (in parallel) and shifted by the number of rows in the
buckets before it, which come from a table with one row per bucket. Ties
never straddle two buckets because the bucket is a function of the value.
Before ranking, equal values collapse into one row with a multiplicity, so a
value held by a third of all rows costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.joins import join_null_safe
from martlet.session import shared_root


def _in_ranges(df: DataFrame, order: Sequence[Column], ranges: int | None) -> DataFrame:
    """``df`` written in ranges of ``order``, each row with its range's number ``_b``.

    There are as many ranges as shuffle partitions, so their size follows the
    cluster's settings for the data. Equal rows share a range. The checkpoint
    fixes the numbers: a lost executor can't deal the rows anew.
    """
    spark = df.sparkSession
    shared_root(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(ranges, *order).withColumn("_b", F.spark_partition_id()).checkpoint()


def rank_by(df: DataFrame, value: str, out: str = "rank", by: Sequence[str] = (),
            descending: bool = True, dense: bool = False,
            buckets: int | None = None) -> DataFrame:
    """Add ``out``: 1 plus the number of rows (``dense``: distinct values) in the
    same ``by`` group with a strictly better value.

    Equal values share a rank; ``rank`` leaves gaps after ties, ``dense`` does
    not. Rows with a null value get a null rank.
    """
    by = list(by)
    # the input is read several times below (ranges, counts, the final join):
    # materialise it once in the shared checkpoint folder
    shared_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    counted = (df.filter(F.col(value).isNotNull())
               .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n")))
    order = F.col(value).desc() if descending else F.col(value).asc()
    counted = _in_ranges(counted, [order], buckets)
    if dense:
        counted = counted.withColumn("_n", F.lit(1).cast("long"))

    # rows of the same group in earlier buckets
    totals = counted.groupBy(*by, "_b").agg(F.sum("_n").alias("_bn"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0)))

    within = Window.partitionBy(*by, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = join_null_safe(counted.withColumn("_in", F.coalesce(F.sum("_n").over(within), F.lit(0))),
                            totals.select(*by, "_b", "_off"), [*by, "_b"])
    ranked = ranked.select(*by, value, (F.col("_off") + F.col("_in") + 1).cast("int").alias(out))
    return join_null_safe(df, ranked, [*by, value], "left")


def number_rows(df: DataFrame, order: Sequence[str], out: str = "position",
                buckets: int | None = None, value_range: tuple[int, int] | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` (ascending).

    ``order`` must be unique per row. Rows are split into ranges of ``order``,
    numbered within each, and shifted by the size of the earlier ones. For an
    integer first column whose ``value_range`` is known, the ranges are equal
    slices of it. There are as many as shuffle partitions, or ``buckets``.
    """
    order = list(order)
    if value_range is not None:
        low, high = value_range
        buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        width = max(1, -(-(high - low + 1) // buckets))
        df = df.withColumn("_b", F.floor((F.col(order[0]) - F.lit(low)) / F.lit(width)).cast("int"))
    else:
        df = _in_ranges(df, [F.col(c).asc() for c in order], buckets)
    sizes = df.groupBy("_b").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # one row per bucket: a bounded table, safe to rank in one partition
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
    within = Window.partitionBy("_b").orderBy(*order)
    numbered = df.withColumn("_in", F.row_number().over(within))
    numbered = numbered.join(F.broadcast(sizes.select("_b", "_off")), "_b")
    return numbered.withColumn(out, (F.col("_off") + F.col("_in")).cast("long")).drop("_b", "_in", "_off")
