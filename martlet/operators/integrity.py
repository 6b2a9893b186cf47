"""Integrity rules as set-based checks.

Each check returns the violating rows with a rule or column name instead of
failing row by row; ``require_none`` turns a non-empty result into an error
before anything is published. Exact repeated rows report once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.schema import TableSpec


class IntegrityError(ValueError):
    """A write was refused because rows break a rule."""


def require_none(violations: DataFrame, what: str, sample: int = 5) -> None:
    """Raise ``IntegrityError`` if ``violations`` has any row (reads at most ``sample``)."""
    rows = violations.limit(sample).collect()
    if rows:
        raise IntegrityError(f"{what}: rows break the rule, e.g. {[r.asDict() for r in rows]}")


def _one_row_per_hit(df: DataFrame, table: str, hits: Column) -> DataFrame:
    """Explode an array of (column_name, value) hits into (table_name, row_id,
    column_name, value), one pass over the table."""
    rid = df.columns[0]
    return (df.select(F.col(rid).cast("long").alias("row_id"), F.explode(hits).alias("_h"))
            .select(F.lit(table).alias("table_name"), "row_id", F.col("_h.c").alias("column_name"),
                    F.col("_h.v").alias("value")))


def null_violations(df: DataFrame, table: str, required: Sequence[str]) -> DataFrame:
    """(table_name, row_id, column_name) for every null in a required column."""
    hits = F.filter(F.array(*[F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("c"),
                                                                 F.lit(None).cast("string").alias("v")))
                              for c in required]), lambda h: h.isNotNull())
    return _one_row_per_hit(df, table, hits).drop("value").distinct()


def foreign_key_violations(child: DataFrame, table: str, column: str, parent: DataFrame,
                           parent_column: str) -> DataFrame:
    """Orphans: (table_name, row_id, column_name, missing_id) of non-null
    references without a parent (a null reference passes)."""
    rid = child.columns[0]
    keys = parent.select(F.col(parent_column).alias(column))
    # distinct references first: a parent that very many rows name costs one row
    missing = child.select(column).filter(F.col(column).isNotNull()).distinct().join(keys, column, "left_anti")
    return (child.join(missing, column)
            .select(F.lit(table).alias("table_name"), F.col(rid).alias("row_id"),
                    F.lit(column).alias("column_name"), F.col(column).cast("long").alias("missing_id"))
            .distinct())


def check_violations(df: DataFrame, table: str, checks: Mapping[str, str]) -> DataFrame:
    """(rule, table_name, row_id) of rows whose check is false; unknown (null) passes."""
    rid = df.columns[0]
    hits = F.filter(F.array(*[F.when(F.expr(expr) == F.lit(False), F.lit(rule)) for rule, expr in checks.items()]),
                    lambda h: h.isNotNull())
    return (df.select(F.col(rid).alias("row_id"), F.explode(hits).alias("rule"))
            .select("rule", F.lit(table).alias("table_name"), "row_id").distinct())


def domain_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, row_id, column_name, value) of values outside their
    declared domain, range or length; nulls pass."""
    hits = []
    for c, allowed in spec.domains.items():
        hits.append(F.when(~F.col(c).isin(list(allowed)), F.struct(F.lit(c).alias("c"),
                                                                    F.col(c).cast("string").alias("v"))))
    for c, (lo, hi) in spec.ranges.items():
        hits.append(F.when(~F.col(c).between(lo, hi), F.struct(F.lit(c).alias("c"),
                                                               F.col(c).cast("string").alias("v"))))
    for c, n in spec.max_length.items():
        hits.append(F.when(F.length(c) > n, F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))))
    if not hits:
        return df.sparkSession.createDataFrame(
            [], "table_name string, row_id bigint, column_name string, value string")
    arr = F.filter(F.array(*hits), lambda h: h.isNotNull())
    return _one_row_per_hit(df, spec.name, arr).distinct()


def duplicate_values(df: DataFrame, columns: Sequence[str], normalize=None) -> DataFrame:
    """Rows whose value of ``columns`` (after ``normalize``) is shared with
    another row, with ``holders``: how many rows share it. Nulls never collide."""
    norm = [normalize(F.col(c)) if normalize else F.col(c) for c in columns]
    keyed = df.select("*", *[n.alias(f"_k{i}") for i, n in enumerate(norm)])
    keys = [f"_k{i}" for i in range(len(norm))]
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    keyed = keyed.filter(nonnull)
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("holders")).filter(F.col("holders") > 1)
    return keyed.join(counts, keys).drop(*keys)


def reject_duplicates(table: DataFrame, batch: DataFrame, columns: Sequence[str], normalize=None) -> None:
    """Refuse a batch whose values of ``columns`` collide within the batch or
    with the table (UNIQUE on insert)."""
    norm = [normalize(F.col(c)) if normalize else F.col(c) for c in columns]
    keys = [f"_k{i}" for i in range(len(norm))]
    b = batch.select(*[n.alias(k) for n, k in zip(norm, keys)]).dropna()
    t = table.select(*[n.alias(k) for n, k in zip(norm, keys)]).dropna()
    within = b.groupBy(*keys).count().filter(F.col("count") > 1)
    require_none(within, f"duplicate {columns} within the batch")
    require_none(b.join(t, keys, "left_semi"), f"{columns} already in the table")


def guard_limit(df: DataFrame, column: str, limit: int, message: str) -> DataFrame:
    """Strict guard: evaluating the result raises ``message`` at the first row
    with ``column`` above ``limit`` (an insert trigger as an expression)."""
    return df.withColumn(column, F.when(F.col(column) > limit, F.raise_error(F.lit(message)).cast(
        df.schema[column].dataType)).otherwise(F.col(column)))


def restrict_delete(doomed_keys: DataFrame, key: str, children: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """ON DELETE RESTRICT: the doomed parent keys that some child row still
    references, as (key, child table, references)."""
    out = None
    for name, (child, column) in children.items():
        refs = (child.groupBy(F.col(column).alias(key)).agg(F.count(F.lit(1)).alias("references"))
                .join(doomed_keys.select(key), key, "left_semi")
                .withColumn("child_table", F.lit(name)))
        out = refs if out is None else out.unionByName(refs)
    return out
