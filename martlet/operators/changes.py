"""Set-based table changes: defaults, update, delete, upsert, surrogate keys.

Each operator takes a table as a DataFrame and returns its next state (or the
rows to add), so a caller can check rules and audit the difference before
publishing anything.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.operators.ranking import number_rows


def apply_defaults(df: DataFrame, schema: T.StructType, defaults: Mapping[str, str]) -> DataFrame:
    """Complete rows given only some columns: omitted columns take their
    default (SQL text) or null; an explicit null stays null for the
    not-null check to find."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.expr(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)


def update_where(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """UPDATE t SET c = e [WHERE p]: one projection; rows where ``where`` is not
    true keep their values."""
    cond = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    return df.select([F.when(cond, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                      else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """DELETE FROM t WHERE p: a row whose predicate is null (unknown) stays."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def differs(cols: Sequence[str], left: str = "_t", right: str = "_s") -> Column:
    """True when any column differs between two aliased sides, null-safely."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def classify_upsert(target: DataFrame, source: DataFrame, key: Sequence[str],
                    compare: Sequence[str]) -> DataFrame:
    """Source rows tagged with ``_action``: 'insert' (new key), 'update' (key
    exists and a ``compare`` column differs, null-safely) or 'same'.

    A match is detected with a marker column, not by testing target columns
    for null, so an update that sets a value to null is still an update.
    ``source`` must hold one row per key.
    """
    key = list(key)
    t = target.select(*key, *compare).withColumn("_hit", F.lit(True)).alias("_t")
    s = source.alias("_s")
    cond = None
    for k in key:
        c = F.col(f"_s.{k}") == F.col(f"_t.{k}")
        cond = c if cond is None else cond & c
    joined = s.join(t, cond, "left")
    action = (F.when(F.col("_t._hit").isNull(), F.lit("insert"))
              .when(differs(compare), F.lit("update")).otherwise(F.lit("same")))
    return joined.select(*[F.col(f"_s.{c}").alias(c) for c in source.columns], action.alias("_action"))


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str], update: Sequence[str],
           stamp: str | None = None, now: Column | None = None) -> DataFrame:
    """INSERT ... ON DUPLICATE KEY UPDATE ``update``: the table's next state.

    New keys are inserted whole (columns missing from ``source`` become
    null); for existing keys only the ``update`` columns are overwritten, even
    with nulls; other columns keep their values. With ``stamp``, that column
    is set to ``now`` on inserted rows and on rows whose values really change
    (restamp on change only), so replaying the same source changes nothing.
    ``source`` must hold one row per key.
    """
    key, update = list(key), list(update)
    now = now if now is not None else F.current_timestamp()
    src = source.select(*key, *update, *[c for c in source.columns if c not in key and c not in update])
    t = target.withColumn("_hit", F.lit(True)).alias("_t")
    s = src.withColumn("_src", F.lit(True)).alias("_s")
    cond = None
    for k in key:
        c = F.col(f"_s.{k}") == F.col(f"_t.{k}")
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full")
    matched = F.col("_t._hit").isNotNull() & F.col("_s._src").isNotNull()
    inserted = F.col("_t._hit").isNull()
    changed = matched & differs(update)
    cols = []
    for f in target.schema.fields:
        c = f.name
        if c in key:
            v = F.coalesce(F.col(f"_t.{c}"), F.col(f"_s.{c}"))
        elif c == stamp:
            v = F.when(inserted | changed, now).otherwise(F.col(f"_t.{c}"))
        elif c in update:
            v = F.when(matched | inserted, F.col(f"_s.{c}")).otherwise(F.col(f"_t.{c}"))
        elif c in src.columns:
            v = F.when(inserted, F.col(f"_s.{c}")).otherwise(F.col(f"_t.{c}"))
        else:
            v = F.col(f"_t.{c}")
        cols.append(v.cast(f.dataType).alias(c))
    return joined.select(cols)


def assign_surrogate_keys(rows: DataFrame, out: str, order: Sequence[str], start: Column | int = 0,
                          id_range: tuple[int, int] | None = None, gapless: bool = True) -> DataFrame:
    """Give new rows unique ids above ``start``, increasing in ``order``
    (which must be unique per row).

    ``gapless``: ids ``start + 1``, ``start + 2``, ... Numbering is bucketed
    by ranges of the first order column and shifted by the bucket sizes, so
    it never gathers the rows into one partition; with ``id_range`` (the
    column's known lowest and highest value) the ranges are equal slices of
    that span and need no sampling pass. Otherwise, for a unique integer
    first column with known ``id_range``, the id is ``start + 1 + (value -
    lowest)``: unique, increasing and computed row by row with no shuffle at
    all, leaving the gaps the column has (as an auto-increment does).
    """
    start = start if isinstance(start, Column) else F.lit(start)
    if not gapless:
        if id_range is None:
            raise ValueError("keys with gaps need the id range of the first order column")
        first = list(order)[0]
        return rows.withColumn(out, (start + F.lit(1) + F.col(first) - F.lit(id_range[0])).cast("long"))
    numbered = number_rows(rows, list(order), out="_pos", value_range=id_range)
    return numbered.withColumn(out, (start + F.col("_pos")).cast("long")).drop("_pos")
