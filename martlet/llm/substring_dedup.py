"""Removing long word passages that occur earlier in the corpus.

The windows of k words are the edges of a de Bruijn graph over (k-1)-word
nodes. Edges that follow each other under one anchor form a path. Where every
occurrence of an anchor lies on one and the same path, the path does not branch
and is compared as a single row; where paths fork, their edges are compared one
by one. Spark joins bring the first occurrence of each path or edge back to
the coordinates of the others, which are then cut from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.repeats import (copied_ranges, covered, only_with_ranges, path_classes, ranges_of,
                                 repeated_paths, with_ranges)
from martlet.llm.spans import prefix_sums, small_batches, span_hashes, word_layout
from martlet.llm.tables import by_row, read_table

GRAM = 5


def earlier_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, start, windows): runs of `window`-word windows whose words also start earlier.

    Earlier means in a smaller doc_id, or further left in the same text.
    `start` counts words.
    """
    paths = repeated_paths(docs, "word", window, min(GRAM, window))
    classes = path_classes(paths)
    forked = classes.where("paths > 1").select("first.*")
    edges = with_ranges(docs, forked).mapInArrow(_edges(window), "edge long, check long, doc_id long, start int")
    first = (edges.groupBy("edge", "check").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    later = (edges.join(first, ["edge", "check"]).where("struct(doc_id, start) != first")
             .select("doc_id", "start", F.lit(1).alias("windows")))
    return copied_ranges(paths, classes, keep_first=True).union(later)


def _edges(window: int):
    """Explode ranges into windows, each with two hashes: of all its words, and of its first half."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(only_with_ranges(batches)):
            layout = word_layout(batch.column("text").to_pylist())
            sums = prefix_sums(layout.values)
            docs, at = [], []
            for i, (_, starts, windows) in enumerate(ranges_of(batch)):
                inside = np.repeat(starts - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                at.append(inside)
                docs.append(np.full(len(inside), i))
            doc, start = np.concatenate(docs), np.concatenate(at)
            here = layout.first[doc] + start
            yield pa.RecordBatch.from_arrays([
                pa.array(span_hashes(sums, here, here + window).view(np.int64)),
                pa.array(span_hashes(sums, here, here + (window + 1) // 2).view(np.int64)),
                batch.column("doc_id").take(pa.array(doc)), pa.array(start.astype(np.int32)),
            ], names=["edge", "check", "doc_id", "start"])
    return explode


def remove_earlier_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, kept_text, n_words, n_removed) for every document.

    Every word covered by a `window`-word window that also starts earlier is
    removed; the words kept are joined by one space. A text without removals
    keeps all its words. Null and empty texts have no words. Other columns of
    `docs` are ignored. A document's repeats are judged on the input, so the
    result does not depend on the order of removal. Each input row is a document of its own, also where it repeats another or its id, or
    has none; among equal ids the order is any. Rows without id count as
    the last.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, total, removed = [], [], []
            for text, starts, windows in ranges_of(batch):
                words = text.split()
                total.append(len(words))
                if len(starts):
                    gone = covered(len(words), starts, windows, window)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "kept_text", "n_words", "n_removed"])

    return by_row(docs, lambda rows: with_ranges(rows, earlier_passages(rows, window)).mapInArrow(
        cut, "doc_id long, kept_text string, n_words long, n_removed long"))


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """What is left of each document once passages of 20 words seen earlier are removed, as a digest."""
    return remove_earlier_passages(read_table(spark, data, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
