"""Near-duplicate documents by SimHash, searched with a Gray-order hierarchical index.

Fingerprints sorted by their rank in the reflected Gray code lie next to others
that share many bits. Groups of neighbours become nodes that hold the bits all
members share; what a parent holds is factored out of its children. A search
adds up differences on the way down and leaves out a whole group as soon as the
sum exceeds the limit, so it finds exactly the fingerprints within that limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.components import connected_components, forest
from martlet.llm.groups import whole_groups
from martlet.llm.spans import small_batches
from martlet.llm.tables import read_table, stored, texts

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
FAN_OUT = 16
#: The most fingerprints that share a block and are still indexed together.
CROWD = 65_536
#: Bytes of sorted fingerprints that are indexed at once; only a larger block makes it more.
TABLE_BYTES = 1 << 20
QUERY_BLOCK = 512
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: A run of bits: the lowest, and how many.
Piece = tuple[int, int]


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: bit i is set where over half of the shingles' hashes have it."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    whole = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    votes = np.zeros(64, np.int64)
    hashed = xxhash.xxh64_intdigest
    for i in range(0, n, 1 << 16):
        part = np.fromiter((hashed(whole[a:b], 42) for a, b in zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])), ">u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every document; a text without words has fingerprint zero."""
    def simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return texts(docs).mapInArrow(simhash, "doc_id long, fingerprint long")


def gray_rank(value: F.Column) -> F.Column:
    """The place of a 64-bit value in the reflected Gray code, as a signed number in the same order."""
    rank = value
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank.bitwiseXOR(F.lit(-2**63).cast("long"))


class GrayIndex:
    """Patterns in Gray order under levels of nodes that hold their groups' shared bits.

    `mask` has the bits that count in each pattern: all of them in a
    fingerprint, the shared ones in a group of fingerprints.
    """

    def __init__(self, pattern: np.ndarray, mask: np.ndarray | None = None):
        mask = np.full(len(pattern), ALL) if mask is None else mask
        self.levels = []
        while len(pattern) > 1:
            starts = np.arange(0, len(pattern), FAN_OUT)
            differ = np.bitwise_or.reduceat(pattern ^ np.repeat(pattern[starts], FAN_OUT)[:len(pattern)], starts)
            shared = np.bitwise_and.reduceat(mask, starts) & ~differ
            rest = mask & ~np.repeat(shared, FAN_OUT)[:len(pattern)]
            self.levels.append((pattern, rest))
            pattern, mask = pattern[starts] & shared, shared
        self.levels.append((pattern, mask))
        self.levels.reverse()

    def search(self, queries: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, leaf) of at most `limit` differing bits, in blocks of queries."""
        for block in range(0, len(queries), QUERY_BLOCK):
            part = queries[block:block + QUERY_BLOCK]
            query, node = np.arange(len(part)), np.zeros(len(part), np.int64)
            apart = np.zeros(len(part), np.int64)
            for depth, (pattern, rest) in enumerate(self.levels):
                if depth:
                    query, apart = np.repeat(query, FAN_OUT), np.repeat(apart, FAN_OUT)
                    node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                    inside = node < len(pattern)
                    query, apart, node = query[inside], apart[inside], node[inside]
                apart = apart + np.bitwise_count((part[query] ^ pattern[node]) & rest[node])
                near = apart <= limit
                query, node, apart = query[near], node[near], apart[near]
            yield query + block, node


def cut(pieces: list[Piece], parts: int) -> list[list[Piece]]:
    """The bits of `pieces`, in `parts` lists of nearly equal size."""
    total = sum(width for _, width in pieces)
    found: list[list[Piece]] = [[] for _ in range(parts)]
    done = part = 0
    for low, width in pieces:
        while width:
            while done * parts >= (part + 1) * total:
                part += 1
            take = min(width, -(-(part + 1) * total // parts) - done)
            found[part].append((low + width - take, take))
            width -= take
            done += take
    return found


def gray_order(front: list[Piece], rest: list[Piece]) -> tuple[F.Column, F.Column]:
    """The front bits of a fingerprint as a number, and its rank in the Gray order that has them first."""
    value, top = F.lit(0).cast("long"), 64
    for low, width in front + rest:
        top -= width
        piece = F.shiftleft(F.shiftrightunsigned("fingerprint", low), 64 - width)
        value = value.bitwiseOR(F.shiftrightunsigned(piece, 64 - width - top))
    return F.shiftrightunsigned(value, 64 - sum(width for _, width in front)), gray_rank(value)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join the nodes of (fingerprint, node) within `max_bits` bits of each other.

    Fingerprints must be distinct. Only enough links to join each group are
    returned, not all pairs. The bits are cut into `max_bits` + 1 blocks, in one
    of which two near fingerprints must agree. So each fingerprint goes to that
    many Gray orders, each with another block in front, and is compared with those
    that share the block. Where more than CROWD share one, the remaining bits are
    cut again in the same way, until so few remain that no crowd is possible.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ("order", "prefix"), TABLE_BYTES):
            here = np.asarray(table.column("fingerprint")).view(np.uint64)
            node, root = np.asarray(table.column("node")), np.arange(len(here))
            for query, leaf in GrayIndex(here).search(here, max_bits):
                root = forest(query, leaf, root)
            joined = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(node[joined]), pa.array(node[root[joined]])], names=["a", "b"])

    orders: list[tuple[list[Piece], list[Piece]]] = [([], [(0, 64)])]
    rows, crowded, links = prints.withColumn("order", F.lit(0)), [0], []
    while crowded:
        cuts, parts = [], []
        for i in crowded:
            front, rest = orders[i]
            blocks = cut(rest, max_bits + 1)
            found = [(front + block, [p for other in blocks if other is not block for p in other]) for block in blocks]
            places = []
            for order, (prefix, rank) in enumerate((gray_order(*o) for o in found), len(cuts)):
                places.append(F.struct(F.lit(order).alias("order"), prefix.alias("prefix"), rank.alias("rank")))
            parts.append(rows.where(F.col("order") == i).select("fingerprint", "node", F.inline(F.array(*places))))
            cuts += found
        orders, rows = cuts, stored(reduce(DataFrame.union, parts), "gray-orders")
        large = [i for i, (_, rest) in enumerate(orders) if 2 ** sum(width for _, width in rest) > CROWD]
        crowds = stored(rows.where(F.col("order").isin(large)).groupBy("order", "prefix").count()
                        .where(F.col("count") > CROWD).select("order", "prefix"), "crowded-blocks")
        crowded = [r.order for r in crowds.select("order").distinct().collect()]
        alone = rows.join(crowds, ["order", "prefix"], "left_anti") if crowded else rows
        links.append(alone.repartition("order", "prefix").sortWithinPartitions("order", "prefix", "rank")
                     .mapInArrow(link, "a long, b long"))
        rows = rows.join(crowds, ["order", "prefix"], "left_semi")
    return reduce(DataFrame.union, links)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents whose fingerprints link, directly or through others.

    Fingerprints link at `max_bits` or fewer differing bits; component_id is the
    smallest doc_id reachable. Texts without words (null, empty, blank) have
    fingerprint zero and link like any other. Each input row gives a row, also where
    ids repeat. A row without id takes the group of its fingerprint's other rows, or
    has a null component_id. Other columns are ignored.
    """
    found = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(near_links(nodes.where("node is not null"), max_bits))
    labels = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, data, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
