"""Connected components of an undirected graph given as a table of links.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): O(log^2 n) rounds. Each step's tables are written to the shared
checkpoint folder. So lineage stays short, a lost executor re-reads a table, and both sides of every
join come straight from a scan: then adaptive execution can split the links of a hub over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.session import materialize


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _lowest(neighbours: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours."""
    lowest = neighbours.groupBy("u").agg(F.min("v").alias("m"))
    return materialize(lowest.select("u", F.least("m", "u").alias("m")), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's lowest neighbour."""
    both = _symmetric(edges)
    linked = both.filter(F.col("v") > F.col("u")).join(_lowest(both), "u")
    return materialize(linked.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(),
                       "components")


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the lowest of them; ``edges`` have u > v."""
    low = _lowest(edges)
    linked = edges.join(low, "u").filter(F.col("v") != F.col("m"))
    return materialize(
        linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "components")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) where root is the smallest node of the node's component.

    ``links`` has columns ``u`` and ``v``; links are undirected and self-links only add the node.
    """
    nodes = links.select(F.col("u").alias("node")).unionByName(
        links.select(F.col("v").alias("node"))).distinct()
    edges = materialize(links.filter(F.col("u") != F.col("v")).select("u", "v").distinct(),
                        "components")
    state = None
    while True:
        edges = _small_star(_large_star(edges))
        # Equal links give equal sums; the rounds only ever lower the linked nodes.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
