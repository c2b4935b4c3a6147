"""Data-quality and dictionary-upkeep reports.

Frequencies use ``groupBy().count()``, which aggregates partially on the map side, so a hot value
is collapsed before the shuffle. Ranked reports get their positions from ``with_position``, which
sorts across partitions instead of funnelling rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.functions.skew import lookup_join
from firmlens.functions.ordering import with_position
from firmlens.functions.text import is_usable_text, missing_as_dash


def ranked(counts: DataFrame, label: str, n: str = "n") -> DataFrame:
    """Add position: n descending, then the label ascending, starting at 1."""
    return with_position(counts, [F.col(n).desc(), F.col(label).asc()], dtype="int")


def value_counts(df: DataFrame, col: str, out: str = "value") -> DataFrame:
    """Frequency of one field, '' counted as '-', NULL skipped, most frequent first."""
    counts = (df.filter(F.col(col).isNotNull())
              .groupBy(missing_as_dash(col).alias(out)).agg(F.count(F.lit(1)).alias("n")))
    return ranked(counts, out)


def group_size_histogram(nested: DataFrame, col: str, size_name: str = "holders",
                         count_name: str = "companies") -> DataFrame:
    """Number of rows for each list size."""
    return nested.groupBy(F.size(col).cast("int").alias(size_name)).agg(
        F.count(F.lit(1)).alias(count_name))


def code_frequency(industries: DataFrame) -> DataFrame:
    """Number of companies whose code list contains each code, most frequent first.

    ``industries`` has one row per company id, so counting rows counts companies.
    """
    counts = (industries.select("company_id", F.explode("codes").alias("code"))
              .groupBy("code").agg(F.count(F.lit(1)).alias("n")))
    return ranked(counts, "code")


def combination_frequency(industries: DataFrame) -> DataFrame:
    """Number of companies with exactly each whole code list, most frequent first."""
    counts = industries.groupBy("codes").agg(F.count(F.lit(1)).alias("n"))
    return ranked(counts, "codes")


def code_conflicts(firms: DataFrame, industries: DataFrame, codes: DataFrame) -> DataFrame:
    """Firm rows whose declared code is a 4-character taxonomy code missing from their scope codes.

    One row per distinct (company_id, declared code) with the scope's code list; firms whose scope
    classifies to nothing are listed with an empty list. Only 4-character codes are compared,
    since scope phrases classify to codes of every level.
    """
    valid = codes.filter(F.char_length("code") == 4).select(F.col("code").alias("declared")).distinct()
    declared = (firms.select("company_id", F.col("industry_code").alias("declared"))
                .join(valid, "declared").distinct())
    scoped = declared.join(industries, "company_id", "left").withColumn(
        "codes", F.coalesce("codes", F.array().cast("array<string>")))
    return (scoped.filter(~F.array_contains("codes", F.col("declared")))
            .select("company_id", "declared", "codes"))


def unmapped_labels(values: DataFrame, known: DataFrame, value_col: str = "value") -> DataFrame:
    """Counted labels that no known list holds exactly, except '-', most frequent first."""
    known_labels = known.select(F.col("legal_form").alias(value_col)).distinct()
    counts = (values.filter(F.col(value_col) != "-")
              .join(known_labels, value_col, "left_anti")
              .select(F.col(value_col).alias("label"), "n"))
    return ranked(counts, "label")


def first_holder_coverage(unclassified: DataFrame, name_map: DataFrame) -> DataFrame:
    """Unclassified rows whose first holder is a mapped company name, and the rest."""
    names = name_map.select(F.col("name").alias("_known")).distinct()
    first = unclassified.select(F.get("holders", 0).alias("_first"))
    joined = lookup_join(first, names, "_first", "_known", "left")
    return joined.agg(
        F.count_if(F.col("_known").isNotNull()).cast("bigint").alias("with_known"),
        F.count_if(F.col("_known").isNull()).cast("bigint").alias("without_known"),
    )


def holder_coverage(unclassified: DataFrame, slots: DataFrame, name_map: DataFrame) -> DataFrame:
    """Counts of rows, holder slots, slots naming a mapped company, and companies with one."""
    names = name_map.select(F.col("name").alias("_known")).distinct()
    looked_up = lookup_join(slots, names, "holder_key", "_known", "left")
    slot_counts = looked_up.agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(F.col("_known").isNotNull()).cast("bigint").alias("resolved"),
        F.count_distinct(F.when(F.col("_known").isNotNull(), F.col("company_id")))
        .alias("companies_resolved"),
    )
    companies = unclassified.agg(F.count(F.lit(1)))
    return slot_counts.select(
        companies.scalar().alias("companies"), "slots", "resolved", "companies_resolved")


def dictionary_coverage(firms: DataFrame, phrases: DataFrame, level_terms: DataFrame) -> DataFrame:
    """Per level and term: companies and phrase rows equal to the term; per-level and overall rows.

    Level 0 counts companies with a usable scope and all phrase rows.
    """
    terms = level_terms.select("level", "term").distinct()
    hits = phrases.join(terms, phrases["phrase"] == terms["term"]).select(
        "level", "term", "company_id")
    per_term = hits.groupBy("level", "term").agg(
        F.count_distinct("company_id").alias("companies"), F.count(F.lit(1)).alias("phrases"))
    per_level = hits.groupBy("level").agg(
        F.count_distinct("company_id").alias("companies"), F.count(F.lit(1)).alias("phrases"))
    levels = terms.select("level").distinct()
    per_level = (levels.join(per_level, "level", "left")
                 .select("level", F.lit(None).cast("string").alias("term"),
                         F.coalesce("companies", F.lit(0)).alias("companies"),
                         F.coalesce("phrases", F.lit(0)).alias("phrases")))
    usable = firms.filter(is_usable_text("scope")).agg(F.count_distinct("company_id"))
    all_rows = phrases.agg(F.count(F.lit(1)).alias("phrases"))
    overall = all_rows.select(
        F.lit(0).alias("level"), F.lit(None).cast("string").alias("term"),
        usable.scalar().alias("companies"), "phrases")
    return (per_term.unionByName(per_level).unionByName(overall)
            .select(F.col("level").cast("int"), "term",
                    F.col("companies").cast("bigint"), F.col("phrases").cast("bigint")))


def approx_distinct_holders(holders: DataFrame, matched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct holder keys per matched city and tier."""
    firms = matched.select("company_id", "city", "tier").distinct()
    joined = holders.select("company_id", "holder_key").join(firms, "company_id")
    return joined.groupBy("city", "tier").agg(
        F.approx_count_distinct("holder_key", rsd).cast("bigint").alias("holders"))


def approx_size_quantiles(nested: DataFrame, col: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of list sizes (rank error 1/accuracy)."""
    q = F.percentile_approx(F.size(col), [0.5, 0.9, 0.99], accuracy)
    return nested.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"))


def heavy_hitters(phrases: DataFrame, share: float = 0.001) -> DataFrame:
    """Phrases that make up at least ``share`` of all phrase rows, with their counts.

    Counts are exact (map-side partial aggregation), which satisfies any approximation bound.
    """
    counts = phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("n"))
    total = phrases.agg(F.count(F.lit(1)))
    return counts.filter(F.col("n") >= total.scalar() * F.lit(share)).select("phrase", "n")
