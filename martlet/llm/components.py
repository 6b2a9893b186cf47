"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.tables import stored


def forest(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Merge the links a-b into `root`, which maps every node to the smallest node it is joined to."""
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == root[b]).all():
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: link larger neighbours to a
    node's smallest neighbour, then smaller ones likewise. Each is a minimum
    (combined before the shuffle) and a join whose skewed side Spark can split,
    so a node with very many links is never gathered in one task. A link from a
    node to itself is ignored.
    """
    pairs = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u > v").distinct(), "components")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        before = state
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(small.union(least).distinct(), "components")
