"""Ownership graph: controllers, groups and indirect stakes over corporate shareholdings.

Links come from resolved holdings whose holder key also resolves to a company id. All three
operators are iterative DataFrame jobs: each round is a join and an aggregate, and the state is
written to the shared checkpoint folder after every round, so lineage stays short and a lost
executor re-reads one round's table instead of recomputing the whole history.

- ``ultimate_controller`` follows the majority parent by pointer doubling: O(log depth) rounds.
- ``ownership_groups`` are the connected components of the links.
- ``indirect_stakes`` extends simple paths one edge per round, accumulating the product of stakes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.functions.components import connected_components
from firmlens.functions.skew import lookup_join
from firmlens.functions.text import pct_ratio
from firmlens.operators.identity import resolve_keys
from firmlens.session import materialize

MAJORITY = 50


def holder_links(resolved_holdings: DataFrame, name_map: DataFrame) -> DataFrame:
    """(company_id, holder_id, ratio) for resolved holdings whose holder resolves to an id too."""
    rows = resolved_holdings.select("company_id", "holder_key", "ratio")
    return resolve_keys(rows, name_map, key="holder_key", out="holder_id", split_hot=True).select(
        "company_id", "holder_id", "ratio")


def majority_parents(links: DataFrame) -> DataFrame:
    """Each firm's parent: the holder above 50%; the largest stake, then the smallest id."""
    majority = links.withColumn("_pct", pct_ratio("ratio")).filter(F.col("_pct") > MAJORITY)
    best = F.min(F.struct((-F.col("_pct")).alias("_neg"), F.col("holder_id")))
    return majority.groupBy(F.col("company_id").alias("node")).agg(
        best.getField("holder_id").alias("parent"))


def _double(state: DataFrame) -> DataFrame:
    """One pointer-doubling round over (node, anc, steps, low, done)."""
    active = state.filter(~F.col("done")).alias("a")
    lookup = state.select(
        F.col("node").alias("_n"), F.col("anc").alias("_anc"), F.col("steps").alias("_steps"),
        F.col("low").alias("_low"), F.col("done").alias("_done"))
    jumped = active.join(lookup, F.col("a.anc") == F.col("_n")).select(
        F.col("a.node").alias("node"), F.col("_anc").alias("anc"),
        (F.col("a.steps") + F.col("_steps")).alias("steps"),
        F.least(F.col("a.low"), F.col("_low")).alias("low"), F.col("_done").alias("done"))
    return state.filter(F.col("done")).unionByName(jumped)


def _walk(nodes: DataFrame, parents: DataFrame, stop_at_cycles: bool) -> DataFrame:
    """Pointer doubling from every node towards its root.

    Returns (node, anc, steps, low, done). A done node reached root ``anc`` after ``steps`` steps.
    With ``stop_at_cycles`` the walk stops once no node finished in a round and 2^k covers every
    undone path, so each undone node's ``anc`` lies on its cycle and ``low`` is the cycle's
    smallest id.
    """
    has_parent = parents.select(F.col("node").alias("_p")).distinct().withColumn("_has", F.lit(True))
    start = (
        nodes.join(parents, "node", "left")
        .select("node", F.coalesce("parent", "node").alias("anc"),
                F.when(F.col("parent").isNotNull(), 1).otherwise(0).alias("steps"),
                F.least(F.col("node"), F.coalesce("parent", "node")).alias("low"))
    )
    state = (start.join(has_parent, start["anc"] == has_parent["_p"], "left")
             .select("node", "anc", "steps", "low",
                     (F.col("_has").isNull() | (F.col("steps") == 0)).alias("done"))
             .transform(lambda df: materialize(df, "controller-walk")))
    span = 1
    undone = state.filter(~F.col("done")).count()
    while undone:
        state = materialize(_double(state), "controller-walk")
        span *= 2
        now = state.filter(~F.col("done")).count()
        if stop_at_cycles and now == undone and span >= now:
            break
        undone = now
    return state


def ultimate_controller(links: DataFrame, companies: DataFrame) -> DataFrame:
    """The ultimate controlling firm of each company_id in ``companies`` and the number of steps to it.

    A company need not occur in ``links``. Depth 0 means the firm has no majority parent and
    controls itself. A path that enters a cycle gives controller NULL and, as depth, the number of
    distinct firms on the path.
    """
    parents = majority_parents(links)
    firms = companies.select(F.col("company_id").alias("node")).distinct()
    nodes = firms.unionByName(parents.select("node")).unionByName(
        parents.select(F.col("parent").alias("node"))).distinct()
    walked = _walk(nodes, parents, stop_at_cycles=True)

    cyclic = walked.filter(~F.col("done"))
    cycle_nodes = cyclic.select(F.col("anc").alias("node")).distinct()
    labelled = (cycle_nodes.join(cyclic.select("node", "low"), "node")
                .select("node", F.col("low").alias("cycle")))
    lengths = labelled.groupBy("cycle").agg(F.count(F.lit(1)).alias("cycle_length"))

    # Second walk: cycle nodes become roots, so every cyclic path stops where it enters its cycle.
    tail_parents = parents.join(cycle_nodes, "node", "left_anti")
    tails = _walk(cyclic.select("node"), tail_parents, stop_at_cycles=False)
    entered = (tails.join(labelled.select(F.col("node").alias("anc"), "cycle"), "anc")
                    .join(lengths, "cycle")
                    .select("node", (F.col("steps") + F.col("cycle_length")).alias("cyclic_depth")))

    result = (walked.join(entered, "node", "left")
              .select(F.col("node").alias("company_id"),
                      F.when(F.col("done"), F.col("anc")).alias("controller"),
                      F.when(F.col("done"), F.col("steps")).otherwise(F.col("cyclic_depth"))
                      .cast("int").alias("depth")))
    return result.join(firms.select(F.col("node").alias("company_id")), "company_id", "left_semi")


def ownership_groups(links: DataFrame) -> DataFrame:
    """Each linked firm's group (smallest id in its component) and the group's size."""
    pairs = links.select(F.col("company_id").alias("u"), F.col("holder_id").alias("v"))
    components = connected_components(pairs)
    sizes = components.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    # One group can hold most firms, so its size is looked up map-side.
    sizes = sizes.withColumnRenamed("root", "_root")
    return lookup_join(components, sizes, "root", "_root", how="inner").select(
        F.col("node").alias("company_id"), F.col("root").alias("group_id"), "size")


def indirect_stakes(links: DataFrame) -> DataFrame:
    """Effective stake of each holder in each firm through chains of corporate holdings.

    The stake of a path is the product of its stakes (pct_ratio / 100); a pair's effective stake
    is the sum over all simple paths from holder to firm. Returns (holder_id, company_id, stake,
    min_hops, paths). Paths extend one edge per round until none can be extended without
    revisiting a firm, so cycles terminate.
    """
    weighted = (links.withColumn("w", pct_ratio("ratio") / F.lit(100))
                .filter((F.col("w") > 0) & (F.col("holder_id") != F.col("company_id")))
                .groupBy("holder_id", "company_id").agg(F.sum("w").cast("double").alias("w")))
    edges = weighted.select(F.col("holder_id").alias("src"), F.col("company_id").alias("dst"), "w")
    frontier = edges.select(
        F.col("src").alias("holder_id"), F.col("dst").alias("company_id"),
        F.col("w").alias("stake"), F.lit(1).alias("hops"),
        F.array("src", "dst").alias("path")).transform(lambda df: materialize(df, "stakes"))
    found = [frontier]
    while frontier.limit(1).count():
        step = edges.select(F.col("src").alias("company_id"), F.col("dst").alias("_next"),
                            F.col("w").alias("_w"))
        frontier = (frontier.join(step, "company_id")
                    .filter(~F.array_contains("path", F.col("_next")))
                    .select("holder_id", F.col("_next").alias("company_id"),
                            (F.col("stake") * F.col("_w")).alias("stake"),
                            (F.col("hops") + 1).alias("hops"),
                            F.concat("path", F.array("_next")).alias("path"))
                    .transform(lambda df: materialize(df, "stakes")))
        found.append(frontier)
    paths = found[0]
    for more in found[1:]:
        paths = paths.unionByName(more)
    return paths.groupBy("holder_id", "company_id").agg(
        F.sum("stake").alias("stake"), F.min("hops").cast("int").alias("min_hops"),
        F.count(F.lit(1)).alias("paths"))
