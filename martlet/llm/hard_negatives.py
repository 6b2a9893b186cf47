"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

Vectors are dealt to the nearest of several split points, again and again. Each
split point knows the lowest and highest distance to the vectors under every one of
its siblings. A search wants scores in a window, which is a ring of distances around
the query; a sibling whose distance range the ring cannot meet is left out. The
leaves are compared exactly, so the results are exact.

The first split is made for the whole table: its parts are cut into blocks that one
task can hold, and queries go to the blocks that are not left out. Scores are
integer inner products, so ties are the same everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.tables import stored

#: Split points are chosen from so many vectors; every vector is indexed.
SAMPLE = 2048
SPLITS, LEAF = 16, 512
#: The most vectors, and queries, that one task holds.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 32_768
#: Distances are rounded; a ring is widened by this share, so that nothing at its edge is lost.
SLACK = 1e-9
ANY = 2**52


def matrix(column: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows of doubles; shorter ones end with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = np.asarray(column.value_lengths()).astype(np.int64)
    values = np.asarray(column.flatten()).astype(float)
    if (size == width).all():
        return values.reshape(len(size), width)
    rows = np.zeros((len(size), width))
    rows[np.arange(width) < size[:, None]] = values
    return rows


class Split:
    """Split points, and how far the vectors under each of them are from all of them."""

    def __init__(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, short: np.ndarray, long: np.ndarray):
        self.points, self.low, self.high, self.short, self.long = points, low, high, short, long

    @classmethod
    def of(cls, points: np.ndarray, vectors: np.ndarray, part: np.ndarray) -> Split:
        apart, size = distances(vectors, points), (vectors**2).sum(1)
        parts = [np.flatnonzero(part == j) for j in range(len(points))]
        low, high = (np.array([f(apart[p], axis=0) if len(p) else np.full(len(points), none) for p in parts])
                     for f, none in ((np.min, np.inf), (np.max, -np.inf)))
        short, long = (np.array([f(size[p]) if len(p) else 0.0 for p in parts]) for f in (np.min, np.max))
        return cls(points, low, high, short, long)

    def meets(self, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each query and part: whether a vector there may have a score from `least` to `most`."""
        size = (queries**2).sum(1)[:, None]
        apart = distances(queries, self.points)[:, None, :]
        outer = np.sqrt(np.maximum(size + self.long - 2 * least[:, None], 0))[:, :, None]
        inner = np.sqrt(np.maximum(size + self.short - 2 * most[:, None], 0))[:, :, None]
        slack = SLACK * (1 + apart + outer)
        met = (self.low <= apart + outer + slack) & (self.high >= np.maximum(apart - outer, inner - apart) - slack)
        return met.all(2) & (size + self.long - 2 * least[:, None] >= -SLACK * (1 + size))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def spread(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to `n` of the vectors, each the farthest from those before it."""
    chosen, apart = [0], distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < n and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


class Found:
    """The best results so far of every query: highest scores, then smallest ids."""

    def __init__(self, queries: int, k: int, least: np.ndarray):
        self.k, self.least = k, least.copy()
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = np.r_[self.query, query], np.r_[self.id, ids], np.r_[self.score, score]
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        first = np.flatnonzero(np.diff(query, prepend=-1))
        place = np.arange(len(query)) - np.repeat(first, np.diff(first, append=len(query)))
        last = place == self.k - 1
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])
        kept = place < self.k
        self.query, self.id, self.score = query[kept], ids[kept], score[kept]


def search(vectors: np.ndarray, label: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_label: np.ndarray,
           query_id: np.ndarray, least: np.ndarray, most: np.ndarray, k: int, same: bool) -> Found:
    """Build the tree over `vectors` and find each query's `k` best others of the same label, or of another
    one, with scores from `least` to `most`."""
    found = Found(len(queries), k, least)

    def visit(rows: np.ndarray, asked: np.ndarray) -> None:
        points = spread(vectors[rows[:: max(1, len(rows) // SAMPLE)]], SPLITS) if len(rows) > LEAF else rows[:1]
        if len(points) == 1:
            for start in range(0, len(rows), LEAF):
                part = rows[start:start + LEAF]
                score = queries[asked] @ vectors[part].T
                fits = (score >= found.least[asked, None]) & (score <= most[asked, None])
                fits &= (query_label[asked, None] == label[part]) == same
                q, v = np.nonzero(fits & (query_id[asked, None] != ids[part]))
                if len(q):
                    found.add(asked[q], ids[part[v]], score[q, v].astype(np.int64))
            return
        nearest = distances(vectors[rows], points).argmin(1)
        split = Split.of(points, vectors[rows], nearest)
        for j in range(len(points)):
            near = asked[split.meets(queries[asked], found.least[asked], most[asked])[:, j]]
            if len(near) and (nearest == j).any():
                visit(rows[nearest == j], near)

    visit(np.arange(len(vectors)), np.arange(len(queries)))
    return found


class VectorIndex:
    """All vectors in blocks under a common split."""

    def __init__(self, rows: DataFrame, copies: int):
        """`rows` are (vec_id, label, vector); of equal vectors with one label, the `copies` smallest ids are
        enough for any result, so no group of copies grows beyond that."""
        first = Window.partitionBy("label", "vector").orderBy("vec_id")
        rows = stored(rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= copies).drop("n"), "vectors")
        self.width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
        sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
        self.sample = matrix(sample.column("vector"), self.width), np.asarray(sample.column("label")), np.asarray(
            sample.column("vec_id"))
        points = spread(self.sample[0], SPLITS) if len(sample) else np.zeros((1, self.width))
        width = self.width

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                part = distances(matrix(batch.column("vector"), width), points).argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], names=[*batch.schema.names, "part"])

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                part = np.asarray(batch.column("part"))
                split = Split.of(points, matrix(batch.column("vector"), width), part)
                for j in np.unique(part).tolist():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(points), j)), pa.array(np.arange(len(points))), pa.array(split.low[j]),
                         pa.array(split.high[j]), pa.array(np.full(len(points), split.short[j])),
                         pa.array(np.full(len(points), split.long[j]))], names=["part", "point", "low", "high", "short", "long"])

        dealt = stored(rows.mapInArrow(deal, "vec_id long, label long, vector array<long>, part long"), "vector-parts")
        ranges = (dealt.mapInArrow(measure, "part long, point long, low double, high double, short double, long double")
                  .groupBy("part", "point").agg(F.min("low"), F.max("high"), F.min("short"), F.max("long")).collect())
        n = len(points)
        low, high, short, long = np.full((n, n), np.inf), np.full((n, n), -np.inf), np.zeros(n), np.zeros(n)
        for part, point, *values in ranges:
            low[part, point], high[part, point], short[part], long[part] = values
        self.split = Split(points, low, high, short, long)
        sizes = {r.part: r["count"] for r in dealt.groupBy("part").count().collect()}
        #: blocks of each part
        self.blocks = np.array([-(-sizes.get(j, 0) // BLOCK_ROWS) for j in range(n)])
        first = np.cumsum(self.blocks) - self.blocks
        place = F.element_at(F.array(*[F.struct(F.lit(int(a)).alias("first"), F.lit(int(b)).alias("n"))
                                       for a, b in zip(first, np.maximum(self.blocks, 1))]), F.col("part").cast("int") + 1)
        self.rows = dealt.withColumn("block", place["first"] + F.pmod(F.xxhash64("vec_id"), place["n"])).drop("part")

    def best(self, queries: DataFrame, k: int, same: bool) -> DataFrame:
        """(query, rank, vec_id, score) for queries (query, anchor_id, label, vector, least, most): the `k` best vectors
        with the query's label, or with another, and a score in the window."""
        split, blocks, width, (sample, labels, ids) = self.split, self.blocks, self.width, self.sample
        first = np.cumsum(blocks) - blocks
        slices = max(1, -(-queries.count() // BLOCK_QUERIES))

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1024):
                    part = batch.slice(start, 1024)
                    asked, low, high = (matrix(part.column("vector"), width), np.asarray(part.column("least")),
                                        np.asarray(part.column("most")))
                    # the sample already tells how good the last of the k results is at least
                    known = search(sample, labels, ids, asked, np.asarray(part.column("label")),
                                   np.asarray(part.column("anchor_id")), low, high, k, same).least
                    query, to = np.nonzero(split.meets(asked, known, high) & (blocks > 0))
                    n = blocks[to]
                    query, block = np.repeat(query, n), np.repeat(first[to] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    out = part.take(pa.array(query))
                    at = out.schema.names.index("least")
                    columns = [*out.columns[:at], pa.array(known[query]), *out.columns[at + 1:], pa.array(block)]
                    yield pa.RecordBatch.from_arrays(columns, names=[*out.schema.names, "block"])

        def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
            if not len(asked) or not len(rows):
                query = vec = score = np.zeros(0, np.int64)
            else:
                columns = {c: np.asarray(asked.column(c)) for c in ("query", "label", "anchor_id", "least", "most")}
                found = search(matrix(rows.column("vector"), width), np.asarray(rows.column("label")),
                               np.asarray(rows.column("vec_id")), matrix(asked.column("vector"), width), columns["label"],
                               columns["anchor_id"], columns["least"], columns["most"], k, same)
                query, vec, score = columns["query"][found.query], found.id, found.score
            return pa.table({"query": query, "vec_id": vec, "score": score})

        routed = queries.select("query", "anchor_id", "label", "vector", "least", "most").mapInArrow(
            route, "query long, anchor_id long, label long, vector array<long>, least long, most long, block long")
        routed = routed.withColumn("slice", F.pmod(F.xxhash64("query"), F.lit(slices)))
        rows = self.rows.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
        found = routed.groupBy("block", "slice").cogroup(rows.groupBy("block", "slice")).applyInArrow(
            compare, "query long, vec_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector): components times `scale`, rounded down. Rows without id, label or vector, or with
    a null or non-finite component, are left out; of rows with one id the first by label and vector stays."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    whole.alias("vector"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


def hard_negatives(vectors: DataFrame, anchor_step: int = 50, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, label, embedding).

    Anchors are the vectors whose vec_id `anchor_step` divides. An anchor's positives
    are the `positives` others of its label with the highest scores. For each of them
    the `negatives` best vectors of other labels are returned whose score lies within
    `window`, in per cent of the positive's score. Equal scores go by vec_id. Where
    there are fewer, all are returned.

    `integer_vectors` says which rows take part. Vectors of unequal length are
    compared as if the shorter ended with zeros. Scores are exact below 2**52. Other
    columns are ignored.
    """
    rows = stored(integer_vectors(vectors), "integer-vectors")
    index = VectorIndex(rows, max(positives + 1, negatives))
    anchors = rows.where(F.col("vec_id") % anchor_step == 0).withColumn("anchor_id", F.col("vec_id"))
    asked = anchors.withColumns({"query": F.col("vec_id"), "least": F.lit(-ANY), "most": F.lit(ANY)})
    best = index.best(asked, positives, same=True).select(
        F.col("query").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = stored(best.withColumn("query", F.monotonically_increasing_id()), "positives")
    low, high = window
    asked = anchors.join(pairs, "anchor_id").withColumns({
        "least": F.ceil(F.col("positive_score") * low / 100), "most": F.floor(F.col("positive_score") * high / 100)})
    found = index.best(asked, negatives, same=False).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    return found.join(pairs, "query").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                             "negative_score")
