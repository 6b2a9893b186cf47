"""Finding texts' repeated windows, and cutting ranges out of texts.

A *path* is a run of neighbouring windows that share an anchor (see `spans`).
Equal windows have equal anchors, so only paths whose anchor occurs more than
once can hold a repeat, and only these few are moved and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.spans import Layout, anchored_runs, byte_layout, prefix_sums, small_batches, span_hashes, word_layout
from martlet.llm.tables import stored, texts

LAYOUTS: dict[str, Callable[[list[bytes]], Layout]] = {"word": word_layout, "byte": byte_layout}
PATH = "anchor long, path long, doc_id long, start int, windows int, times int"


def repeated_paths(docs: DataFrame, unit: str, window: int, gram: int) -> DataFrame:
    """All paths of the texts whose anchor occurs at least twice, stored.

    `path` is a hash of everything the path's windows cover; `start` counts
    units (words or bytes) from the beginning of the text. Where a path follows
    itself (a word said over and over), one row holds it with its number of
    `times`.
    """
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            layout = LAYOUTS[unit](batch.column("text").to_pylist())
            sums = prefix_sums(layout.values)
            start, count, anchor = anchored_runs(layout, sums, window, gram)
            doc = np.searchsorted(layout.first, start, "right") - 1
            path = span_hashes(sums, start, start + count + window - 1)
            new = np.flatnonzero((np.diff(path, prepend=~path[:1]) != 0) | (np.diff(doc, prepend=-1) != 0))
            times = np.diff(np.r_[new, len(path)])
            start, count, anchor, path, doc = (x[new] for x in (start, count, anchor, path, doc))
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), pa.array(path.view(np.int64)),
                batch.column("doc_id").take(pa.array(doc)),
                pa.array((start - layout.first[doc]).astype(np.int32)),
                pa.array(count.astype(np.int32)), pa.array(times.astype(np.int32)),
            ], names=["anchor", "path", "doc_id", "start", "windows", "times"])

    found = texts(docs).mapInArrow(paths, PATH)
    # stored, so that the join's other side is free for Spark to split where an anchor is very frequent
    often = stored(found.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor"), "anchors")
    return stored(found.join(often, "anchor"), "repeated-paths")


def path_classes(paths: DataFrame) -> DataFrame:
    """One row per distinct path, stored: its first occurrence, how often it occurs, and its anchor's number of paths."""
    classes = paths.groupBy("anchor", "path").agg(
        F.min(F.struct("doc_id", "start", "windows")).alias("first"), F.sum("times").alias("copies"))
    forks = classes.groupBy("anchor").agg(F.count("*").alias("paths"))
    return stored(classes.join(forks, "anchor").select("anchor", "path", "first", "copies", "paths"), "path-classes")


def copied_ranges(paths: DataFrame, classes: DataFrame, keep_first: bool) -> DataFrame:
    """(doc_id, start, windows) of the paths that occur more than once, with `keep_first` without the first occurrence."""
    often = classes.where("copies > 1").select("anchor", "path", "first")
    spared = F.when(F.expr("doc_id = first.doc_id AND start = first.start"), 1).otherwise(0) if keep_first else F.lit(0)
    return (paths.join(often, ["anchor", "path"]).withColumn("spared", spared).where("times > spared")
            .selectExpr("doc_id", "start + windows * spared AS start", "windows * (times - spared) AS windows"))


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """All texts with their ranges (doc_id, start, windows, ...): one array for each column but doc_id, or null.

    The texts are joined in the same way each time, so that a plan that needs
    them several times shuffles them once.
    """
    columns = [c for c in ranges.columns if c != "doc_id"]
    per_doc = ranges.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("r"))
    return texts(docs).join(per_doc, "doc_id", "left").select("doc_id", "text", *(F.col(f"r.{c}").alias(c) for c in columns))


def only_with_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of `with_ranges` that have any."""
    for batch in batches:
        yield batch.filter(batch.column("start").is_valid())


def ranges_of(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Each row's text, range starts and range lengths."""
    for text, starts, windows in zip(batch.column("text"), batch.column("start"), batch.column("windows")):
        values = [np.asarray(x.values, np.int64) if x.is_valid else np.zeros(0, np.int64) for x in (starts, windows)]
        yield text.as_py(), *values


def covered(n: int, starts: np.ndarray, windows: np.ndarray, window: int) -> np.ndarray:
    """Which of n units are covered by the windows of the given ranges."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + windows + window - 1, -1)
    return np.cumsum(change)[:n] > 0

