"""Ownership through chains of holdings: integrated stakes, circles and final owners.

A holder's stake in a firm is the sum of the products of stakes over all chains between them. Where firms
own each other in circles there are endless chains, so circles are solved first: eliminating the firms of
a circle one by one gives the sum over all chains inside it (Kleene's algorithm). Every step only adds, multiplies
and divides positive numbers, so even the smallest stakes are right to many digits (as in Grassmann,
Taksar and Heyman, "Regenerative Analysis and Steady State Distributions for Markov Chains", 1985). With
each circle as one step, what is left has no circles, and stakes flow down it in as many rounds as its
longest chain has steps, one total for each pair and round.

A circle is solved in one task, which holds the square of its number of firms; the result has as many rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.functions.circles import circles
from firmlens.functions.skew import lookup_join
from firmlens.functions.text import missing_as_dash, pct_ratio
from firmlens.operators.cleaning import repair_holding_columns
from firmlens.operators.identity import resolve_keys
from firmlens.session import materialize

# What counts as nobody's share, beside rounding errors of shares that add up to 1.
_NOTHING = 1e-12


def direct_stakes(holdings: DataFrame, name_map: DataFrame) -> DataFrame:
    """(holder, is_firm, company_id, direct): each holder's positive share in each firm, from 0 to 1.

    ``holdings`` are rows as delivered. A holder is a company id, or the text of a holder that resolves to no
    firm. Where the shares in a firm exceed 1 together, each is divided by their sum.
    """
    # The other columns only tell repeated rows from different ones, so a hash of them is shuffled. Nulls don't
    # change a hash, so it also takes which values are null.
    others = [F.col(c) for c in ("holder_type", "amount", "holding_date")]
    needed = repair_holding_columns(holdings).select(
        "company_key", "holder_key", "ratio", F.xxhash64(*others, *[c.isNull() for c in others]).alias("others"))
    rows = resolve_keys(needed, name_map, by_id=True)
    # All holdings of a firm lie together here, so its shares are added up without another shuffle. A lookup
    # reads its rows several times, to find the hot keys first.
    share = F.greatest(pct_ratio("ratio"), F.lit(0)).alias("share")
    held = (rows.select("company_id", "holder_key", share).filter(F.col("share") > 0)
            .groupBy("company_id", "holder_key").agg(F.sum("share").alias("share"))
            .withColumn("total", F.sum("share").over(Window.partitionBy("company_id"))))
    mapped = name_map.select(F.col("name").alias("_name"), F.col("company_id").alias("_id"))
    holder = F.when(F.col("_name").isNotNull(), F.col("_id")).otherwise(F.col("holder_key"))
    is_firm = F.coalesce(F.char_length(holder) == 32, F.lit(False))
    direct = F.sum("share").cast("double") / F.greatest(F.first("total"), F.lit(100)).cast("double")
    return (lookup_join(materialize(held, "shares"), mapped, "holder_key", "_name")
            .select("company_id", is_firm.alias("is_firm"),
                    F.when(is_firm, holder).otherwise(missing_as_dash("holder_key")).alias("holder"), "share", "total")
            .groupBy("holder", "is_firm", "company_id").agg(direct.alias("direct")))


def firm_circles(stakes: DataFrame) -> DataFrame:
    """(company_id, circle) for firms on a circle, those that only hold themselves included.

    The other functions take this table as ``members``.
    """
    links = stakes.filter("is_firm").select(F.col("holder").alias("u"), F.col("company_id").alias("v"))
    found = circles(links).select(F.col("node").alias("company_id"), "circle")
    alone = (links.filter(F.col("u") == F.col("v")).select(F.col("u").alias("company_id"))
             .join(found, "company_id", "left_anti"))
    return materialize(found.unionByName(alone.withColumn("circle", F.col("company_id"))), "circle-members")


def _inside(stakes: DataFrame, members: DataFrame) -> DataFrame:
    """Stakes between firms of the same circle, with the circle."""
    holders = members.select(F.col("company_id").alias("holder"), "circle")
    return stakes.filter("is_firm").join(holders, "holder").join(members, ["company_id", "circle"])


def circular_holdings(stakes: DataFrame, members: DataFrame) -> DataFrame:
    """(company_id, circle_id, size, held_inside) for every firm that owns itself through others or directly."""
    sizes = members.groupBy("circle").agg(F.count(F.lit(1)).alias("size"))
    held = _inside(stakes, members).groupBy("company_id", "circle").agg(
        F.least(F.sum("direct"), F.lit(1.0)).alias("held_inside"))
    return held.join(sizes, "circle").select("company_id", F.col("circle").alias("circle_id"), "size", "held_inside")


def all_chains(direct: np.ndarray) -> np.ndarray:
    """Sums over all chains of one or more steps between the firms of a circle; rows are holders.

    A circle that nobody else has a share in would give endless sums. They are cut off at a size where
    they still have the right proportions.
    """
    chains = direct.copy()
    others = np.maximum(1 - direct.sum(axis=0), 0)
    others[others < _NOTHING] = 0
    for k in range(len(chains)):
        # 1 - chains[k, k], from what the firms not yet eliminated and those outside hold of k.
        left = others[k] + chains[k + 1:, k].sum() or _NOTHING
        row, column = chains[k].copy(), chains[:, k] / left
        # Through k, those outside hold more of the firms that k holds.
        others[k + 1:] += others[k] / left * row[k + 1:]
        chains += np.outer(column, row)
    return chains


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every two firms of each circle the sums over all chains, and over those that start but once."""
    for batch in batches:
        for links in batch.column("links"):
            holders, companies, direct = (links.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            firms, at = np.unique(np.concatenate([holders, companies]), return_inverse=True)
            matrix = np.zeros((len(firms), len(firms)))
            matrix[at[:len(holders)], at[len(holders):]] = direct
            chains = all_chains(matrix)
            once = chains / (1 + np.diag(chains))[:, None]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(firms, len(firms)), pa.string()), pa.array(np.tile(firms, len(firms)), pa.string()),
                 pa.array((chains + np.eye(len(firms))).reshape(-1)), pa.array(once.reshape(-1))],
                ["holder", "company_id", "chains", "once"])


class _Steps:
    """The stakes with every circle solved: ``inside`` for pairs in a circle, ``down`` for steps between."""

    def __init__(self, stakes: DataFrame, members: DataFrame):
        links = _inside(stakes, members).groupBy("circle").agg(
            F.collect_list(F.struct("holder", "company_id", "direct")).alias("links"))
        self.inside = materialize(links.select("links").mapInArrow(
            _solved, "holder string, company_id string, chains double, once double"), "circle-stakes")
        within = members.select(F.col("company_id").alias("holder"), F.col("circle").alias("_own"), F.lit(True).alias("is_firm"))
        between = (stakes.join(members, "company_id", "left").join(within, ["holder", "is_firm"], "left")
                   .filter(~F.coalesce(F.col("circle") == F.col("_own"), F.lit(False))))
        onward = self.inside.select(F.col("holder").alias("company_id"), F.col("company_id").alias("_reached"), "chains")
        self.down = materialize(
            between.join(onward, "company_id", "left")
            .groupBy("holder", "is_firm", F.coalesce("_reached", "company_id").alias("company_id"))
            .agg(F.sum(F.col("direct") * F.coalesce("chains", F.lit(1.0))).alias("stake")), "stake-steps")

    def flow(self, start: DataFrame) -> DataFrame:
        """(holder, company_id, stake) of ``start`` and all that follows from it, a row for each pair and round."""
        step = self.down.filter("is_firm").select(
            F.col("holder").alias("_through"), F.col("company_id").alias("_next"), F.col("stake").alias("_share"))
        current = materialize(start, "stake-round")
        total = current
        while current.limit(1).count():
            current = materialize(
                current.join(step, current["company_id"] == step["_through"])
                .groupBy("holder", F.col("_next").alias("company_id"))
                .agg(F.sum(F.col("stake") * F.col("_share")).alias("stake")), "stake-round")
            total = total.unionByName(current)
        return total


def integrated_ownership(stakes: DataFrame, members: DataFrame) -> DataFrame:
    """(holder_id, company_id, direct, stake) for every two firms that a chain of stakes leads between.

    The holder itself is only at the start of a chain, and at the end where the firm is the holder.
    """
    # What persons hold leads to no further firm.
    stakes = stakes.filter("is_firm")
    steps = _Steps(stakes, members)
    firsts = steps.down.select("holder", "company_id", "stake")
    # Chains that first go around in the holder's own circle.
    around = steps.inside.filter(F.col("holder") != F.col("company_id")).select(
        "holder", F.col("company_id").alias("_through"), "once")
    onward = firsts.select(F.col("holder").alias("_through"), "company_id", "stake")
    start = firsts.unionByName(around.join(onward, "_through").select(
        "holder", "company_id", (F.col("once") * F.col("stake")).alias("stake"))).groupBy(
        "holder", "company_id").agg(F.sum("stake").alias("stake"))
    found = steps.flow(start).unionByName(steps.inside.select("holder", "company_id", F.col("once").alias("stake")))
    # Every direct stake is a chain too, so both are put together in the shuffle that adds up the rounds.
    direct = stakes.select("holder", "company_id", "direct")
    return found.unionByName(direct, allowMissingColumns=True).groupBy("holder", "company_id").agg(
        F.coalesce(F.max("direct"), F.lit(0.0)).alias("direct"), F.least(F.sum("stake"), F.lit(1.0)).alias("stake")).select(
        F.col("holder").alias("holder_id"), "company_id", "direct", "stake")


def final_owners(stakes: DataFrame, members: DataFrame) -> DataFrame:
    """(company_id, owner, is_firm, share): what holders that nobody has a share in finally own of each firm."""
    steps = _Steps(stakes, members)
    held = stakes.select(F.col("company_id").alias("holder"), F.lit(True).alias("is_firm")).distinct()
    top = steps.down.join(held, ["holder", "is_firm"], "left_anti")
    # A text can look like an id, so owners that are no firms are marked while shares flow.
    start = top.select(F.concat(F.when(F.col("is_firm"), "=").otherwise("?"), "holder").alias("holder"),
                       "company_id", "stake")
    total = steps.flow(start).groupBy("holder", "company_id").agg(F.sum("stake").alias("stake"))
    return total.select(
        "company_id", F.expr("substring(holder, 2)").alias("owner"), F.col("holder").startswith("=").alias("is_firm"),
        # Rounding must not lift the shares in one firm above 1 together.
        (F.col("stake") * (1 - 1e-9)).alias("share"))
