"""Removing duplicates: whole rows, or one row per key by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned on ``keys`` into as many partitions as the session's shuffles have.

    This number is kept. Left to itself, adaptive execution merges partitions by
    their compressed size, until a task's hash tables take many times that.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_rows(df: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Drop exact repeated rows.

    With ``cluster_by`` the rows are first hash-partitioned on those columns;
    the de-duplication then reuses that partitioning (it is a subset of the
    row), and so does a following join or aggregate on the same columns,
    saving one shuffle of the table.
    """
    if cluster_by:
        df = spread_by(df, *cluster_by)
    return df.distinct()


def first_by_key(df: DataFrame, key: Sequence[str], order: Sequence["str | Column"],
                 descending: bool = False) -> DataFrame:
    """Keep one row per key: the one first in ``order`` (last with ``descending``).

    ``order`` must be unique within a key for a deterministic result. Written
    as a min/max over a struct, so it aggregates partially on the map side and
    a hot key (say a best-selling product) never lands whole in one task.
    """
    key = list(key)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    rest = [c for c in df.columns if c not in key]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)],
                      *[F.col(c) for c in rest])
    pick = F.max(packed) if descending else F.min(packed)
    out = df.groupBy(*key).agg(pick.alias("_row"))
    return out.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest])


def latest_by_key(df: DataFrame, key: Sequence[str], sequence: str) -> DataFrame:
    """The row with the highest ``sequence`` per key (change feeds: later wins)."""
    return first_by_key(df, key, [sequence], descending=True)
