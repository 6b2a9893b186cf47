"""Ranked word search over a corpus, with a K2-treap over the grid of terms and documents.

The documents are dealt into segments. In each segment the grid's rows are the
terms that the queries use and its columns the documents; a point holds what the
term adds to the document's score. A quadtree over the grid leaves out empty
cells and stores the highest value in each. A query follows the paths of all its
terms at once: the sum of their cells' values bounds the score of every document
in a range. Ranges with the highest bounds are opened first, and a range is left
out once its bound is below the scores already found. So the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.spans import small_batches
from martlet.llm.tables import read_table, stored, texts

#: Letters, digits and all other than ASCII characters make up terms; A-Z are lower-cased.
FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
SEGMENT_DOCUMENTS = 16_384
SEGMENT_POINTS = 4_000_000
#: Bytes of query texts that are searched for in one pass over the documents.
QUERY_BYTES = 16 << 20
#: Ranges opened at once before the first results are found.
BEAM = 64


def terms(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class ImpactTreap:
    """Points (row, column, value) of a grid under a quadtree whose cells hold their highest value."""

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, rows: int, columns: int):
        high, wide = (max(n - 1, 1).bit_length() for n in (rows, columns))
        self.depth = max(high, wide)
        # the shorter side is stretched, so that its cells become single rows or columns early
        self.row_shift, self.column_shift = self.depth - high, self.depth - wide
        code = np.zeros(len(row), np.int64)
        for bit in reversed(range(self.depth)):
            for place, shift in ((row, self.row_shift), (column, self.column_shift)):
                code = code << 1 | (place >> bit - shift & 1 if bit >= shift else 0)
        order = np.argsort(code)
        code, best = code[order], value[order]
        self.best, self.child = [best], []
        for _ in range(self.depth):
            first = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            child = np.full((len(first), 4), -1, np.int32)
            child[np.repeat(np.arange(len(first)), np.diff(first, append=len(code))), code & 3] = np.arange(len(code))
            code, best = code[first] >> 2, np.maximum.reduceat(best, first)
            self.best.append(best)
            self.child.append(child)
        self.best.reverse()
        self.child.reverse()

    def search(self, rows: np.ndarray, k: int, ids: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The `k` columns with the highest sums of values over `rows`, if at least `least`, and their sums.

        Among equal sums those with smaller `ids` come first.
        """
        rows = rows << self.row_shift
        column, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # groups of ranges: for every range and term, the range's first column, the term and its cell
        start = (np.zeros(len(rows), np.int64), np.arange(len(rows)), np.zeros(len(rows), np.int64))
        groups, made = [(-math.inf, 0, 0, *start)], 0
        while groups and -groups[0][0] >= least:
            _, _, level, at, term, cell = heapq.heappop(groups)
            down = rows[term] >> self.depth - level - 1 & 1
            children = self.child[level][cell]
            each = np.arange(len(cell))
            cell = np.r_[children[each, 2 * down], children[each, 2 * down + 1]]
            there = cell >= 0
            at, term, cell = np.r_[2 * at, 2 * at + 1][there], np.r_[term, term][there], cell[there]
            level += 1
            while len(at):
                first = np.flatnonzero(np.diff(at, prepend=-1))
                bound = np.add.reduceat(self.best[level][cell], first)
                near = bound >= least
                if level == self.depth:
                    column = np.r_[column, at[first[near]] >> self.column_shift]
                    score = np.r_[score, bound[near]]
                    top = np.lexsort((ids[column], -score))[:k]
                    column, score = column[top], score[top]
                    least = max(least, int(score[-1])) if len(score) == k else least
                    break
                if len(score) < k and near.sum() > BEAM:
                    near &= bound >= np.partition(bound, -BEAM)[-BEAM]
                size = np.diff(first, append=len(at))
                now = np.repeat(near, size)
                if near.any():
                    made += 1
                    heapq.heappush(groups, (-int(bound[near].max()), made, level, at[now], term[now], cell[now]))
                rest = np.repeat(~near & (bound >= least), size)
                at, term, cell = at[rest], term[rest], cell[rest]
        return column, score


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): each document's number of terms, and those of `numbers` with their counts."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in small_batches(batches):
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                words = terms(text)
                sizes.append(len(words))
                held = Counter(map(number, words))
                held.pop(None, None)
                found.append(held)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array([list(h) for h in found], pa.list_(pa.int32())),
                 pa.array([list(h.values()) for h in found], pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "counts"])

    return texts(docs).mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _search_segments(counted: DataFrame, queries: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int,
                     length: int, k: int) -> DataFrame:
    """(item, doc_id, score): the `k` best documents of every segment for each query."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, points = [], 0
        for batch in batches:
            held.append(batch)
            points += len(batch.column("terms").flatten())
            if points >= SEGMENT_POINTS:
                yield pa.Table.from_batches(held).combine_chunks()
                held, points = [], 0
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        for table in segments(batches):
            # documents of near lengths lie together, so that bounds are tight
            table = table.sort_by("n")
            n = np.asarray(table.column("n"))
            ids = np.asarray(table.column("doc_id").fill_null(2**63 - 1))
            lists = table.column("terms").combine_chunks()
            column = np.repeat(np.arange(len(n)), np.asarray(lists.value_lengths()))
            row = np.asarray(lists.flatten()).astype(np.int64)
            tf = np.asarray(table.column("counts").combine_chunks().flatten())
            norm = 10 + 90 * n * documents // length
            value = weights[row] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[column]))
            some = value > 0
            if not some.any():
                continue
            treap = ImpactTreap(row[some], column[some], value[some], len(weights), len(n))
            for item, rows in queries:
                found, score = treap.search(rows, k, ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), item)), table.column("doc_id").combine_chunks().take(pa.array(found)),
                     pa.array(score)], names=["item", "doc_id", "score"])

    parts = max(1, -(-documents // SEGMENT_DOCUMENTS))
    return counted.repartition(parts).mapInArrow(search, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the `k` best documents of `docs` for each text of `items`.

    Terms are runs of letters, digits and other than ASCII characters. A term's
    weight falls with the number of documents that hold it; its share of a score
    grows with its count in the document, less so in long documents. All is
    integer arithmetic, so equal documents score equally; ties go to the smaller
    doc_id, rows without one last. Only scores above 0 are returned.

    Every row of either table counts on its own, also if it repeats another, and
    an item that occurs twice gives its results twice. A null or empty text has no
    terms: such an item finds nothing, such a document is never found. Other
    columns are ignored.
    """
    asked = stored(items.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
                   .withColumn("item", F.monotonically_increasing_id()), "search-items")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    found = []
    for block in range(blocks):
        numbers: dict[bytes, int] = {}
        queries = []
        for item, text in asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text").collect():
            wanted = {numbers.setdefault(t, len(numbers)) for t in terms(bytes(text))}
            if wanted:
                queries.append((item, np.array(sorted(wanted), np.int64)))
        if not queries:
            continue
        counted = stored(count_terms(docs, numbers), "term-counts").where("n > 0")
        documents, length = counted.agg(F.count("*"), F.sum("n")).first()
        holding = np.zeros(len(numbers), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = df
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()],
                           np.int64)
        found.append(_search_segments(counted, queries, weights, documents, length or 1, k))
    if not found:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, data, "documents"), read_table(spark, data, "benchmark"))
