"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.session import new_work_dir


def _stored(pairs: DataFrame) -> DataFrame:
    folder = new_work_dir(pairs.sparkSession, "components")
    pairs.write.parquet(folder)
    return pairs.sparkSession.read.schema(pairs.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Every node points at a smaller or equal one, itself at first. In each round
    the pointers of both ends of a link are lowered to the smallest pointer at
    its other end, and then follow the pointer they point at, which halves long
    chains. Links and pointers are joined, and minima are combined before the
    shuffle, so no task gathers the links of one node.
    """
    edges = _stored(links.filter("a <> b").select("a", "b").union(links.filter("a <> b").select("b", "a")).distinct())
    total = F.sum(F.col("component").cast("decimal(38,0)"))
    low = _stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        far = low.select(F.col("node").alias("b"), F.col("component").alias("found"))
        # both the node and what it points at learn of the neighbour's pointer
        heard = edges.join(far, "b").groupBy(F.col("a").alias("node")).agg(F.min("found").alias("found")).join(low, "node")
        told = heard.select("node", "found").union(heard.select("component", "found")).union(low)
        hooked = _stored(told.groupBy("node").agg(F.min("found").alias("component")))
        above = hooked.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = _stored(hooked.join(above, "component").select("node", F.col("next").alias("component")))
        # pointers only ever get lower
        if new.agg(total).first() == low.agg(total).first():
            return new
        low = new
