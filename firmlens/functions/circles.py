"""Strongly connected components of a directed graph given as a table of links.

Every node gets two labels: the smallest node that leads to it and the smallest that it leads to. Nodes of
one circle always have the same labels, so links between nodes with different ones are cut. If both labels
of a node are the same node, the two lie in one circle. The rest is labelled again until no link is left
outside of circles (after Orzan, "On Distributed Verification and Verified Distribution", 2004). Each
round's state is written, and labels jump over the nodes they have reached, so that long circles take few
rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.session import WrittenState, materialize


def _trimmed(links: DataFrame) -> DataFrame:
    """Links without those from nodes that nothing leads to, and to nodes that lead nowhere.

    They can't be part of a circle. Trimming goes on for as long as it pays.
    """
    state = WrittenState("trimmed-links")
    links = state.replace(links)
    before, left = None, links.count()
    while left and (before is None or left < 0.8 * before):
        links = state.replace(links.join(links.select(F.col("v").alias("u")).distinct(), "u", "left_semi")
                              .join(links.select(F.col("u").alias("v")).distinct(), "v", "left_semi").select("u", "v"))
        before, left = left, links.count()
    return links


def _labelled(links: DataFrame) -> DataFrame:
    """(node, low, high): the smallest node that leads to each node, and the smallest that it leads to."""
    both = links.select("u", "v", F.lit(True).alias("down")).unionByName(
        links.select(F.col("v").alias("u"), F.col("u").alias("v"), F.lit(False).alias("down")))
    both = materialize(both, "circle-links")
    written = WrittenState("circle-labels")
    labels = written.replace(both.groupBy(F.col("u").alias("node")).agg(
        F.least("u", F.min(F.when(~F.col("down"), F.col("v")))).alias("low"),
        F.least("u", F.min(F.when(F.col("down"), F.col("v")))).alias("high")))
    while True:
        at = labels.select(F.col("node").alias("u"), "low", "high")
        # From the neighbours, and from the labels' own labels.
        news = both.join(at, "u").select(
            F.col("v").alias("node"), F.when(F.col("down"), F.col("low")).alias("low"),
            F.when(~F.col("down"), F.col("high")).alias("high"))
        over = [labels.select("node", F.col(label).alias("u")).join(at, "u").select(
            "node", *[F.col(c) if c == label else F.lit(None).cast(at.schema[c].dataType).alias(c)
                      for c in ("low", "high")]) for label in ("low", "high")]
        best = news.unionByName(over[0]).unionByName(over[1]).groupBy("node").agg(
            F.min("low").alias("_low"), F.min("high").alias("_high"))
        moved = labels.join(best, "node").select(
            "node", F.least("low", "_low").alias("low"), F.least("high", "_high").alias("high"),
            ((F.col("_low") < F.col("low")) | (F.col("_high") < F.col("high"))).alias("moved"))
        labels = written.replace(moved)
        if not labels.filter("moved").limit(1).count():
            return labels.select("node", "low", "high")


def circles(links: DataFrame) -> DataFrame:
    """(node, circle) for all nodes that lie on a circle of two or more; circle is its smallest node.

    ``links`` has columns ``u`` and ``v``, each link leading from u to v. Links of a node to itself and
    repeated links change nothing.
    """
    links = _trimmed(links.select("u", "v").filter(F.col("u") != F.col("v")).distinct())
    found = links.select(F.col("u").alias("node"), F.col("u").alias("circle")).limit(0)
    while links.limit(1).count():
        labels = _labelled(links)
        # A node with only itself as both labels is on no circle, unless others have it as theirs.
        others = labels.filter((F.col("low") == F.col("high")) & (F.col("node") != F.col("low"))).select(
            "node", F.col("low").alias("circle"))
        found = found.unionByName(others).unionByName(
            others.select(F.col("circle").alias("node"), "circle").distinct())
        rest = labels.filter(F.col("low") != F.col("high"))
        ends = [rest.select(F.col("node").alias(end), "low", "high") for end in ("u", "v")]
        links = _trimmed(links.join(ends[0], "u").join(ends[1], ["v", "low", "high"]).select("u", "v"))
    return materialize(found, "circles")
