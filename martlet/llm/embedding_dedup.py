"""Near-duplicate vectors by NN-descent.

Equal vectors are searched as one. A neighbour graph starts from groups that
random hyperplanes form and is refined by comparing the neighbours of each vector
with each other. The links found join vectors into components, and the search
goes on for neighbours outside each vector's own component, so that close copies
never hide a link to others. It ends when it finds no more links and an exact
search with a sample of vectors finds none either. The links of each vector are
then counted exactly in its component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.llm.groups import whole_groups
from martlet.llm.tables import read_table, stored

NEIGHBOURS = 8
TABLES = 8  # groupings by random hyperplanes
CELL = 64  # vectors in a group, about
BLOCK = 512  # vectors compared at once; larger groups are split
AUDIT_QUERIES = 1024
TABLE_BYTES = 8 << 20
#: A search goes on while more than this share of all vectors gain their first link in a step.
SETTLED = 0.001
GRAPH = "vec_id long, other long, cosine double"


def points(vectors: DataFrame) -> DataFrame:
    """(vec_id, space, vector): usable vectors as bytes; those of one label and length share a space."""
    usable = vectors.select("vec_id", "label", "embedding").where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity')) "
        "AND exists(embedding, x -> x != 0)")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.asarray(v.values, np.float64) for v in batch.column("vector")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("space"), pa.array([v.tobytes() for v in packed], pa.binary())],
                names=["vec_id", "space", "vector"])

    return usable.select("vec_id", F.xxhash64("label", F.size("embedding")).alias("space"), F.col("embedding").alias("vector")
                         ).mapInArrow(pack, "vec_id long, space long, vector binary")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Packed vectors of one length as rows of length one."""
    rows = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _compare(keys: tuple[str, ...], limit: int):
    """For each group of vectors, the nearest `limit` of every vector that belong to other components."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, keys, TABLE_BYTES):
            ids, part = (np.asarray(table.column(c)) for c in ("vec_id", "part"))
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for a, b in zip(bounds, bounds[1:]):
                rows = matrix(table.column("vector").slice(a, b - a))
                cosine = rows @ rows.T
                cosine[part[a:b, None] == part[None, a:b]] = -2
                k = min(limit, b - a - 1)
                if k:
                    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                    close = np.take_along_axis(cosine, near, 1).ravel()
                    others = close > -2
                    found.append((np.repeat(ids[a:b], k)[others], ids[a:b][near].ravel()[others], close[others]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["vec_id", "other", "cosine"])
    return compare


def _sliced(members: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Add `slice`, which splits groups of more than `size` rows at random."""
    large = members.groupBy(*keys).count().where(F.col("count") > size)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / size)
    return members.join(large, keys, "left").withColumn("slice", F.pmod(F.xxhash64("vec_id", *keys), parts).cast("int")).drop("count")


def _nearest(members: DataFrame, keys: list[str], limit: int) -> DataFrame:
    keys = [*keys, "slice"]
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(tuple(keys), limit), GRAPH)


def _trimmed(graph: DataFrame) -> DataFrame:
    """The nearest neighbours of each vector within its component (`own`), and as many outside."""
    place = F.row_number().over(Window.partitionBy("vec_id", "own").orderBy(F.desc("cosine"), "other"))
    return (graph.groupBy("vec_id", "other").agg(F.max("cosine").alias("cosine"), F.max("own").alias("own"))
            .withColumn("place", place).where(F.col("place") <= NEIGHBOURS).drop("place"))


def initial_graph(rows: DataFrame, seed: int) -> DataFrame:
    """Neighbours among vectors on the same side of several random hyperplanes."""
    spaces, count = rows.agg(F.countDistinct("space"), F.count("*")).first()
    planes = max(0, int(np.ceil(np.log2(max(1, count / max(1, spaces) / CELL)))))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector").to_pylist()])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                normals = np.random.default_rng(seed).normal(size=(size // 8, TABLES * planes))
                sides = (matrix(part.column("vector")) @ normals > 0).reshape(part.num_rows, TABLES, planes)
                cell = (sides * (1 << np.arange(planes))).sum(2)
                for t in range(TABLES):
                    yield pa.RecordBatch.from_arrays(
                        [part.column("vec_id"), part.column("space"), pa.array(np.full(part.num_rows, t, np.int32)),
                         pa.array(cell[:, t].astype(np.int64))], names=["vec_id", "space", "projection", "cell"])

    keys = ["space", "projection", "cell"]
    members = _sliced(rows.mapInArrow(cells, "vec_id long, space long, projection int, cell long"), keys, BLOCK)
    return _nearest(members.join(rows.select("vec_id", "part", "vector"), "vec_id"), keys, NEIGHBOURS)


def descend(graph: DataFrame, rows: DataFrame) -> DataFrame:
    """New neighbours: those of each vector, and those that have it as neighbour, are compared with each other."""
    near = graph.select(F.col("vec_id").alias("centre"), F.col("other").alias("vec_id"))
    members = near.union(graph.select("other", "vec_id")).union(graph.select("vec_id", "vec_id")).distinct()
    members = _sliced(members, ["centre"], BLOCK)
    return _nearest(members.join(rows.select("vec_id", "part", "vector"), "vec_id"), ["centre"], NEIGHBOURS)


def search(rows: DataFrame, graph: DataFrame | None, threshold: float, seed: int) -> DataFrame:
    """Refine `graph`, and new neighbours by random hyperplanes, until few vectors gain a first link outside their component."""
    start = initial_graph(rows, seed).withColumn("own", F.lit(False))
    graph = stored(_trimmed(start if graph is None else start.unionByName(graph)), "neighbours")
    first_link = F.countDistinct(F.when(~F.col("own") & (F.col("cosine") >= threshold), F.col("vec_id")))
    size, found = rows.count(), graph.agg(first_link).first()[0]
    while True:
        before = found
        graph = stored(_trimmed(descend(graph, rows).withColumn("own", F.lit(False)).unionByName(graph)), "neighbours")
        found = graph.agg(first_link).first()[0]
        if found <= before + SETTLED * size:
            return graph


def joined(rows: DataFrame, links: DataFrame) -> DataFrame:
    """`rows` with the components (`part`) that the links (a, b) merge."""
    groups = connected_components(links.union(rows.select("vec_id", "part")))
    merged = rows.drop("part").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    return stored(merged.withColumn("part", F.coalesce("component", "vec_id")).drop("component"), "vectors")


def relabelled(graph: DataFrame, rows: DataFrame) -> DataFrame:
    """`graph` with `own` by the present components."""
    return (graph.drop("own").join(rows.selectExpr("vec_id", "part AS a"), "vec_id")
            .join(rows.selectExpr("vec_id AS other", "part AS b"), "other")
            .select("vec_id", "other", "cosine", (F.col("a") == F.col("b")).alias("own")))


def missed_links(rows: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Links (a, b) between components that an exact search over all vectors finds for a sample of them."""
    sample = (rows.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(AUDIT_QUERIES)
              .select("vec_id", "space", "part", "vector").toArrow())
    queries = rows.sparkSession.sparkContext.broadcast(sample)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, spaces, parts = (np.asarray(queries.value.column(c)) for c in ("vec_id", "space", "part"))
        for batch in batches:
            here, part = np.asarray(batch.column("space")), np.asarray(batch.column("part"))
            for space in np.intersect1d(here, spaces):
                a, b = np.flatnonzero(spaces == space), np.flatnonzero(here == space)
                cosine = matrix(queries.value.column("vector").take(pa.array(a))) @ matrix(batch.column("vector").take(pa.array(b))).T
                left, right = np.nonzero((cosine >= threshold) & (parts[a, None] != part[None, b]))
                yield pa.RecordBatch.from_arrays([pa.array(ids[a[left]]), batch.column("vec_id").take(pa.array(b[right]))],
                                                 names=["a", "b"])

    return rows.select("vec_id", "space", "part", "vector").mapInArrow(compare, "a long, b long")


def count_links(rows: DataFrame, threshold: float) -> DataFrame:
    """(vec_id, n): exact numbers of links to other vectors of the same component, each as often as it has copies."""
    sizes = (rows.groupBy("part").agg(F.count("*").alias("size")).where("size > 1")
             .select("part", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    members = (rows.join(sizes, "part")
               .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    keys = ("part", "low", "high")

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, keys, TABLE_BYTES):
            links = np.zeros(table.num_rows, np.int64)
            block, low, high, copies = (np.asarray(table.column(c)) for c in ("block", "low", "high", "copies"))
            for a, b in zip(bounds, bounds[1:]):
                unit = matrix(table.column("vector").slice(a, b - a))
                near = unit @ unit.T >= threshold
                np.fill_diagonal(near, False)
                if low[a] != high[a]:  # links within a block count where it meets itself
                    near &= block[a:b, None] != block[None, a:b]
                links[a:b] = near @ copies[a:b]
            yield pa.RecordBatch.from_arrays([table.column("vec_id").combine_chunks(), pa.array(links)], names=["vec_id", "n"])

    return (members.select(*keys, "block", "copies", "vec_id", "vector").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(count_blocks, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n")))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors of equal label and length link at a cosine of `threshold` or more.
    component_id is the smallest vec_id reachable by links, and `kept` marks
    it. A null label and a vector that is null, zero, empty or has a null or
    non-finite component link with nothing. Other columns are ignored; vec_id
    must be unique.
    """
    usable = stored(points(vectors), "vectors")
    rows = stored(usable.groupBy("space", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                  .withColumn("part", F.col("vec_id")), "vectors")
    graph = None
    for attempt in count():
        graph = search(rows, graph, threshold, attempt)
        links = graph.where(~F.col("own") & (F.col("cosine") >= threshold)).selectExpr("vec_id AS a", "other AS b")
        if links.isEmpty():
            links = stored(missed_links(rows, threshold, attempt), "links")
            if links.isEmpty():
                break
        rows = joined(rows, links)
        graph = relabelled(graph, rows)
    counted = rows.join(count_links(rows, threshold), "vec_id", "left").withColumn(
        "n_links", F.coalesce("n", F.lit(0)) + F.col("copies") - 1)
    copied = usable.join(counted.where("copies > 1").drop("vec_id"), ["space", "vector"])
    linked = counted.where("copies = 1").select("vec_id", "n_links", "part").union(copied.select("vec_id", "n_links", "part"))
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("part", "vec_id").alias("component_id"),
        (F.coalesce("part", "vec_id") == F.col("vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """Every embedding's number of near duplicates with the same label, and its group."""
    return near_duplicate_vectors(read_table(spark, data, "embeddings"))
