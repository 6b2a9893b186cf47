"""Change feeds: applying inserts, updates and deletes, and type 2 history.

A change feed is summarised per key as a few ``max(struct(sequence, ...))``
values: the winning change (highest sequence), the latest insert, the first
non-delete. Such summaries merge by taking the max again, which is
associative, commutative and idempotent, so a feed can be summarised in any
split (micro-batches, files in any order, replays) and the merged summary is
the same. Deleted keys stay in the summary as tombstones: a stale change for
them carries a lower sequence and loses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.expressions import wall_micros
from martlet.functions.expressions import normalized
from martlet.operators.sequence import sequence_in_groups
from martlet.session import shared_root


def normalized_changes(changes: DataFrame, op: str = "op") -> DataFrame:
    """Exact repeats once; op trimmed and lower-cased."""
    return changes.distinct().withColumn(op, normalized(op))


def summarize_changes(changes: DataFrame, key: str, seq: str, values: Sequence[str],
                      time: str | None = None, op: str = "op") -> DataFrame:
    """Per key: ``_win`` the winning change (seq, op, values) and ``_ins`` the
    latest insert and ``_first`` the earliest non-delete change (seq, time,
    values). Input ops must be normalized."""
    values = list(values)
    win = F.max(F.struct(F.col(seq).alias("seq"), F.col(op).alias("op"), *[F.col(v) for v in values]))
    payload = [F.col(seq).alias("seq")]
    if time:
        payload.append(F.col(time).alias("time"))
    payload += [F.col(v) for v in values]
    ins = F.max(F.when(F.col(op) == "insert", F.struct(*payload)))
    first = F.min(F.when(F.col(op) != "delete", F.struct(*payload)))
    return changes.groupBy(key).agg(win.alias("_win"), ins.alias("_ins"), first.alias("_first"))


def merge_summaries(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Combine two change summaries of the same feed (max of each part)."""
    return (a.unionByName(b).groupBy(key)
            .agg(F.max("_win").alias("_win"), F.max("_ins").alias("_ins"), F.min("_first").alias("_first")))


def apply_summary(table: DataFrame, summary: DataFrame, key: str, values: Sequence[str],
                  for_new: dict[str, Column] | None = None) -> DataFrame:
    """The table after its change summary: keys whose winning change is a
    delete are gone; keys whose winner is an insert or update take its
    ``values``; other columns keep the table's values, or for keys new to the
    table come from ``for_new`` (expressions over the summary's ``_ins`` and
    ``_first``). Keys without changes are unchanged."""
    for_new = for_new or {}
    t = table.withColumn("_in_table", F.lit(True))
    joined = t.join(summary, key, "full")
    live = joined.filter(F.col("_win").isNull() | (F.col("_win.op") != "delete"))
    cols = []
    for f in table.schema.fields:
        c = f.name
        if c == key:
            v = F.col(key)
        elif c in values:
            v = F.when(F.col("_win").isNotNull(), F.col(f"_win.{c}")).otherwise(F.col(c))
        elif c in for_new:
            v = F.when(F.col("_in_table"), F.col(c)).otherwise(for_new[c])
        else:
            v = F.col(c)
        cols.append(v.cast(f.dataType).alias(c))
    return live.select(cols)


# ------------------------------------------------------------------ SCD type 2


def scd2_history(base: DataFrame, changes: DataFrame, key: str, attrs: Sequence[str], seq: str,
                 time: str, op: str = "op", slice_micros: int = 30 * 86400 * 10**6) -> DataFrame:
    """Type 2 history: one version per distinct state of each key.

    ``base`` holds the starting rows (version 1, valid from null); changes
    apply in ``time`` order, ties by ``seq``. An insert or update that differs
    from the current state (null-safely) opens a version; a delete closes the
    current one. ``valid_to`` is the time of the event that ends the version.
    Per-key sequences are split into time slices so a key with very many
    changes is spread over many tasks.
    """
    attrs = list(attrs)
    start = base.select(key, *attrs, F.lit(None).cast("timestamp_ntz").alias("_t"),
                        F.lit(None).cast("long").alias("_s"), F.lit("insert").alias("_op"))
    ev = changes.select(key, *attrs, F.col(time).cast("timestamp_ntz").alias("_t"), F.col(seq).alias("_s"),
                        F.col(op).alias("_op"))
    events = start.unionByName(ev)
    micros = wall_micros("_t")
    events = events.withColumn("_ord", F.coalesce(micros, F.lit(-(2**62))))
    state = F.when(F.col("_op") == "delete", F.lit(None)).otherwise(F.struct(*[F.col(a) for a in attrs]))
    events = events.withColumn("_state", state)
    seqd = sequence_in_groups(events, [key], ["_ord", "_s"], F.floor(F.col("_ord") / slice_micros),
                              previous={"_prev": "_state"})
    opens = (F.col("_op") != "delete") & (F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_state")))
    closes = (F.col("_op") == "delete") & F.col("_prev").isNotNull()
    # the very first event of a key has no previous state: it opens when it is not a delete
    bounds = seqd.filter(opens | closes).withColumn("_opens", opens)
    # written once: the steps below read them several times
    shared_root(base.sparkSession)
    bounds = bounds.checkpoint()
    # next boundary of each boundary: reverse the order and take the previous one
    bounds = bounds.withColumn("_rev", -F.col("_ord")).withColumn("_rs", -F.coalesce(F.col("_s"), F.lit(-(2**62))))
    nxt = sequence_in_groups(bounds, [key], ["_rev", "_rs"], F.floor(F.col("_rev") / slice_micros),
                             previous={"valid_to": "_t"})
    versions = nxt.filter(F.col("_opens")).checkpoint()
    numbered = sequence_in_groups(versions, [key], ["_ord", "_s"], F.floor(F.col("_ord") / slice_micros),
                                  number="version")
    return numbered.select(key, "version", *attrs, F.col("_t").alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def latest_live_change(changes: DataFrame, key: str, seq: str, op: str = "op") -> DataFrame:
    """Per key, its insert or update with the highest sequence (deletes ignored)."""
    live = changes.filter(F.col(op).isin("insert", "update"))
    cols = [c for c in live.columns if c != key]
    best = live.groupBy(key).agg(F.max(F.struct(F.col(seq).alias("_k"), *[F.col(c) for c in cols])).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in cols])
