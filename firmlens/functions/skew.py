"""Lookup joins whose left side may hold a few very hot keys.

One holder (a state holding firm) appears in about a tenth of all holdings, and at scale any single
key may hold a third of a table's rows. A shuffle join would send all rows of such a key to one
task. Here the hot keys are found first: a grouped count, which combines on the map side, keeps the
keys holding at least ``share`` of the rows. There can be at most 1/share of them, so their lookup
rows have a proven size bound and are broadcast; rows with a hot key join map-side, every other row
joins by shuffle, and no row is dropped or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of the left side's rows that makes a key hot; at most 1/HOT_SHARE keys can be hot.
HOT_SHARE = 0.001


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """(_hot_key) for the values of ``key`` carried by at least ``share`` of the rows."""
    counts = df.groupBy(F.col(key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_n"))
    # The total comes from the grouped counts, so the exchange of the counts is reused.
    total = counts.agg(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= total * F.lit(share)).select("_hot_key")


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                how: str = "left", share: float = HOT_SHARE) -> DataFrame:
    """``left`` joined to ``right`` on ``left_key == right_key`` with hot keys joined map-side.

    ``right`` holds each key at most once (a lookup table); ``right_key`` and the other right-side
    names must not occur in ``left``. ``how`` is 'left', 'inner' or 'left_semi'.
    """
    hot = F.broadcast(hot_keys(left, left_key, share))
    flagged = (left.join(hot.withColumn("_is_hot", F.lit(True)),
                         F.col(left_key) == F.col("_hot_key"), "left")
               .drop("_hot_key"))
    hot_right = right.join(hot, F.col(right_key) == F.col("_hot_key"), "left_semi")
    condition = F.col(left_key) == F.col(right_key)
    hot_rows = (flagged.filter(F.col("_is_hot")).drop("_is_hot")
                .join(F.broadcast(hot_right), condition, how))
    cold_rows = (flagged.filter(F.col("_is_hot").isNull()).drop("_is_hot")
                 .join(right, condition, how))
    return hot_rows.unionByName(cold_rows)
