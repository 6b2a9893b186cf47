"""Removing byte strings that occur more than once, with longest-previous-factor arrays.

Suffixes are sorted by their first `length` bytes. The longest previous factor
of a position reaches `length` when the neighbour in suffix order with a smaller
position shares all these bytes; the longest next factor likewise with a larger
position. Only texts around anchors that occur more than once enter the sort,
and each distinct such text only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.groups import whole_groups
from martlet.llm.repeats import (copied_ranges, covered, only_with_ranges, path_classes, ranges_of,
                                 repeated_paths, with_ranges)
from martlet.llm.spans import small_batches
from martlet.llm.tables import by_row, read_table

GRAM = 32
#: Distinct texts around one anchor that are sorted together; more are split into blocks, and every two blocks are sorted together.
BLOCK = 10_000
SORT_BYTES = 2 << 20


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix of a byte array by its first `length` bytes; equal strings share a rank.

    Ranks are doubled: the order by 2n bytes follows from the order by n bytes.
    Suffixes whose rank is already unique are left out of later sorts. Past the
    end, bytes count as smaller than all others.
    """
    n = len(text)
    rank = np.zeros(n + length, np.int64)
    rank[:n] = text.astype(np.int64) + 1
    live, known = np.arange(n), 1
    while len(live):
        step = min(known, length - known)
        key = (rank[live] << 32) | rank[live + step]
        order = np.argsort(key, kind="stable")
        live, key = live[order], key[order]
        new = np.r_[True, key[1:] != key[:-1]]
        # a group's rank is the smallest place that its members take among all suffixes
        base = rank[live]
        fresh = np.r_[True, base[1:] != base[:-1]]
        at = np.arange(len(live))
        inside = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(fresh, at, 0))
        if known == 1:
            base = np.ones(len(live), np.int64)
            inside = np.maximum.accumulate(np.where(new, at, 0))
        rank[live] = base + inside
        known += step
        if known >= length:
            break
        alone = new & np.r_[new[1:], True]
        live = live[~alone]
    return rank[:n]


def has_factor(rank: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For positions in text order: is there one of equal rank and group before it, and after it?

    These are the previous and next smaller positions in suffix order, as far
    as the common prefix reaches the whole length that the ranks compare.
    """
    key = rank * (int(group.max(initial=0)) + 1) + group
    order = np.argsort(key, kind="stable")
    same = np.diff(key[order]) == 0
    before, after = np.zeros(len(key), bool), np.zeros(len(key), bool)
    before[order[1:]] = same
    after[order[:-1]] = same
    return before, after


def repeated_strings(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """(doc_id, start, windows): runs of `length`-byte strings that also start elsewhere.

    With `keep_first`, only those that also start earlier (in a smaller doc_id,
    or further left in the same text).
    """
    paths = repeated_paths(docs, "byte", length, min(GRAM, length))
    classes = path_classes(paths)
    forked = classes.where("paths > 1").select("first.*", "anchor", "paths")
    blocks = F.ceil(F.col("paths") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id", "start"), blocks).cast("int")
    around = (_texts_around(docs, forked, length)
              .withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    found = (around.select("anchor", "low", "high", "doc_id", "start", "piece")
             .repartition("anchor", "low", "high")
             .sortWithinPartitions("anchor", "low", "high", "doc_id", "start")
             .mapInArrow(_matches(length, keep_first), "doc_id long, start int, windows int"))
    return copied_ranges(paths, classes, keep_first).union(found)


def _texts_around(docs: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """The ranges (doc_id, start, windows, anchor, paths) with the bytes that their windows cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(only_with_ranges(batches)):
            rows = [(i, s, text[s:s + w + length - 1]) for i, (text, starts, windows) in enumerate(ranges_of(batch))
                    for s, w in zip(starts.tolist(), windows.tolist())]
            doc, start, piece = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start, pa.int32()),
                 batch.column("anchor").flatten(), batch.column("paths").flatten(), pa.array(piece, pa.binary())],
                names=["doc_id", "start", "anchor", "paths", "piece"])

    return with_ranges(docs, ranges).mapInArrow(
        cut, "doc_id long, start int, anchor long, paths long, piece binary")


def _matches(length: int, keep_first: bool):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ("anchor", "low", "high"), SORT_BYTES):
            pieces = table.column("piece").to_pylist()
            sizes = np.array([len(p) for p in pieces])
            first = np.cumsum(sizes) - sizes
            windows = sizes - length + 1
            rank = suffix_order(np.frombuffer(b"".join(pieces), np.uint8), length)
            row = np.repeat(np.arange(len(pieces)), windows)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            before, after = has_factor(rank[first[row] + inside], group[row])
            hit = np.flatnonzero(before if keep_first else before | after)
            new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0))
            start = np.asarray(table.column("start"))[row[hit[new]]] + inside[hit[new]]
            yield pa.RecordBatch.from_arrays(
                [table.column("doc_id").combine_chunks().take(pa.array(row[hit[new]])),
                 pa.array(start.astype(np.int32)), pa.array(np.diff(np.r_[new, len(hit)]).astype(np.int32))],
                names=["doc_id", "start", "windows"])
    return match


def remove_repeated_strings(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """(doc_id, kept bytes, n_bytes, n_removed, n_spans) for every document.

    Every byte covered by a `length`-byte string that also starts elsewhere (with
    `keep_first`: earlier) is removed. What is left may end inside a character,
    so `kept` is binary. Null and empty texts give empty bytes. Other columns of
    `docs` are ignored. Each input row is a document of its own, also where it repeats another or its id, or
    has none; among equal ids the order is any.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, removed, spans = [], [], []
            for text, starts, windows in ranges_of(batch):
                if len(starts):
                    gone = covered(len(text), starts, windows, length)
                    removed.append(int(gone.sum()))
                    spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                    kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                else:
                    removed.append(0)
                    spans.append(0)
                    kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()),
                 *(pa.array(x, pa.int64()) for x in ([len(t) for t in batch.column("text").to_pylist()], removed, spans))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return by_row(docs, lambda rows: with_ranges(rows, repeated_strings(rows, length, keep_first)).mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def repeated_bytes(spark: SparkSession, data: str) -> DataFrame:
    """What is left of each document once 200-byte strings that occur elsewhere are removed, as a digest."""
    return remove_repeated_strings(read_table(spark, data, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
