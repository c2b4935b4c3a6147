"""The registration panel: registrations per city, tier, industry group and year, by class.

Counts are of company x class x code occurrences, not distinct firms: a firm with codes 1311 and
1312 counts twice under group 131, and a form listed in two classes counts under both.

City matching looks each value up among the substrings of the city dictionary, by equality. The only
shuffles are the count aggregation (with map-side partial aggregation) and the pivot to class columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.functions.skew import lookup_join
from firmlens.functions.substrings import pieces
from firmlens.functions.text import year_prefix
from firmlens.operators.cleaning import registration_years
from firmlens.session import materialize

CLASSES = tuple(range(1, 9))
PANEL_KEYS = ("city", "tier", "industry", "year")
FIRST_YEAR = 1940
LAST_YEAR = 2017


def match_city(df: DataFrame, cities: DataFrame, value_col: str = "city",
               out_city: str = "city", out_tier: str = "tier") -> DataFrame:
    """Rows whose city text is contained in a dictionary city, with that city and its tier.

    Candidates are dictionary cities containing the value ('青河' matches '青河市', '青河市东区'
    does not). The shortest city wins, then the smallest city, then the smallest tier. Empty, NULL
    and unmatched values give no row.
    """
    lengths = F.sequence(F.lit(1), F.char_length("city"))
    best = F.min(F.struct(F.char_length("city").alias("_length"), F.col("city"), F.col("tier")))
    lookup = (cities.filter(F.col("city") != "").select("city", "tier").distinct()
              .withColumn("_value", F.explode(pieces("city", lengths)))
              .groupBy("_value").agg(best.alias("_hit")))
    others = [df[c] for c in df.columns if c not in (out_city, out_tier)]
    return df.join(lookup, df[value_col] == lookup["_value"]).select(
        *others, F.col("_hit.city").alias(out_city), F.col("_hit.tier").alias(out_tier))


def industry_groups(df: DataFrame, codes_col: str = "industries", keep=("company_id",)) -> DataFrame:
    """One row per 3- or 4-character code, cut to its 3-character group; no deduplication."""
    return (
        df.select(*keep, F.explode(codes_col).alias("_code"))
        .filter(F.char_length("_code").isin(3, 4))
        .select(*keep, F.substring("_code", 1, 3).alias("industry"))
    )


def registration_counts(rows: DataFrame, cities: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR,
                        watch: Callable[[str, DataFrame], DataFrame] = lambda step, df: df) -> DataFrame:
    """Rows per (city, tier, industry, year, class) after the year, city and industry steps.

    ``watch`` gets the rows after each step, 'in_range' and 'exploded', and returns those to go on with.
    """
    in_range = watch("in_range", match_city(registration_years(rows, "registered", lo, hi), cities))
    exploded = watch("exploded", industry_groups(in_range, keep=("city", "tier", "year", "class")))
    return exploded.groupBy(*PANEL_KEYS, "class").agg(F.count(F.lit(1)).alias("n"))


def combined_counts(direct: DataFrame, inferred: DataFrame) -> DataFrame:
    """Bag union of the direct and inferred counts, tagged with their source."""
    return (direct.withColumn("source", F.lit("direct"))
            .unionByName(inferred.withColumn("source", F.lit("inferred"))))


def ownership_panel(counts: DataFrame) -> DataFrame:
    """Pivot classes into c1..c8 (0 when absent) with total as their sum."""
    sums = [F.sum(F.when(F.col("class") == c, F.col("n")).otherwise(F.lit(0))).cast("bigint")
            .alias(f"c{c}") for c in CLASSES]
    pivoted = counts.groupBy(*PANEL_KEYS).agg(*sums)
    total = sum((F.col(f"c{c}") for c in CLASSES[1:]), F.col("c1"))
    return pivoted.select(*PANEL_KEYS, total.cast("bigint").alias("total"),
                          *[f"c{c}" for c in CLASSES])


def dimension_grid(cities: DataFrame, industry_codes: DataFrame, lo: int = FIRST_YEAR,
                   hi: int = LAST_YEAR) -> DataFrame:
    """Every dictionary (city, tier) x industry group x year from ``lo`` to ``hi``.

    All three sides are fixed-size dictionaries, so the grid is bounded. Each place row expands
    into its cells inside its own task: the industry groups arrive as one sorted array (a scalar
    subquery evaluated once) and the years as a sequence, so building the grid needs no join.
    """
    places = cities.select("city", "tier").distinct()
    groups = (industry_codes.filter(F.char_length("code").isin(3, 4))
              .select(F.substring("code", 1, 3).alias("industry")).distinct()
              .agg(F.sort_array(F.collect_list("industry"))))
    return (places
            .withColumn("industry", F.explode(groups.scalar()))
            .withColumn("year", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
            .withColumn("year", F.col("year").cast("int")))


def dense_panel(panel: DataFrame, grid: DataFrame) -> DataFrame:
    """One row per grid cell with its panel values, zeros where the panel has none."""
    values = ["total", *[f"c{c}" for c in CLASSES]]
    joined = grid.join(panel, list(PANEL_KEYS), "left")
    return joined.select(*PANEL_KEYS, *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v)
                                        for v in values])


def panel_totals(panel: DataFrame) -> DataFrame:
    """Grand total and the unclassified (class 8) part; both 0 for an empty panel."""
    return panel.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("c8"), F.lit(0)).cast("bigint").alias("unclassified"),
    )


def active_firms(spans: DataFrame, cities: DataFrame, groups: DataFrame, hi: int = LAST_YEAR) -> DataFrame:
    """(city, tier, industry, year, entries, exits, active) from each combination's first entry to ``hi``.

    ``spans`` has one row per company id with its entry and exit year; a firm counts once in each combination
    of its ``cities`` and industry ``groups``.
    """
    keys = ["city", "tier", "industry"]
    firms = (spans.join(cities.select("company_id", "city", "tier").distinct(), "company_id")
             .join(groups.select("company_id", "industry").distinct(), "company_id"))
    events = F.explode(F.array(F.struct(F.col("entry").alias("year"), F.lit(1).alias("entries"), F.lit(0).alias("exits")),
                               F.struct(F.col("exit").alias("year"), F.lit(0).alias("entries"), F.lit(1).alias("exits"))))
    # At most one row per combination and year is left for the running totals.
    counted = (firms.select(*keys, events.alias("event")).select(*keys, "event.*").filter(F.col("year") <= hi)
               .groupBy(*keys, "year").agg(F.sum("entries").alias("entries"), F.sum("exits").alias("exits")))
    years = counted.groupBy(*keys).agg(F.min("year").alias("first")).select(
        *keys, F.explode(F.sequence("first", F.lit(hi))).alias("year"))
    filled = years.join(counted, [*keys, "year"], "left").fillna(0, ["entries", "exits"])
    so_far = Window.partitionBy(*keys).orderBy("year")
    return filled.select(*keys, F.col("year").cast("int").alias("year"), "entries", "exits",
                         F.sum(F.col("entries") - F.col("exits")).over(so_far).alias("active"))


def investment_flows(links: DataFrame, cities: DataFrame) -> DataFrame:
    """(investor_city, company_city, year, investments, investors), NULL for unknown cities and years.

    ``links`` has investor_id, company_id and holding_date; ``cities`` the matched city of firm rows.
    """
    home = cities.groupBy(F.col("company_id").alias("_id")).agg(F.min("city").alias("_city"))
    year = year_prefix("holding_date")
    pairs = links.select("investor_id", "company_id", F.when(year.between(FIRST_YEAR, LAST_YEAR), year).alias("year")).distinct()
    home = materialize(home, "home-cities")
    for key, name in (("investor_id", "investor_city"), ("company_id", "company_city")):
        # A lookup reads its rows several times, to find the hot keys first.
        pairs = lookup_join(materialize(pairs, "investments"), home, key, "_id").withColumnRenamed("_city", name).drop("_id")
    # Each investor's firms are added up first, so that only investors are left to count for a flow.
    by_investor = pairs.groupBy("investor_city", "company_city", "year", "investor_id").agg(F.count(F.lit(1)).alias("n"))
    return by_investor.groupBy("investor_city", "company_city", "year").agg(
        F.sum("n").alias("investments"), F.count(F.lit(1)).alias("investors"))
