"""Ownership classes: directly from the legal form, else inferred from shareholders.

Classes: 1 foreign, 2 state, 3 private, 4 joint venture, 5 subsidiary, 6 listed, 7 sole trader,
8 unknown. The class lists are a small dictionary, which Spark broadcasts. The holder rules look holders
up by name in ``holder_classes``, which grows with the registry and is joined by shuffle; hot
holder names are found first and looked up map-side (``functions.skew``). Inference is one hop: inferred classes are not
fed back into the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.functions.skew import lookup_join
from firmlens.functions.text import pct_ratio
from firmlens.session import materialize

UNKNOWN_CLASS = 8
# Order in which a form listed in several classes is given one class by holder_classes.
HOLDER_CLASS_PRIORITY = (8, 1, 2, 3, 4, 5, 6, 7)
# Rule order of infer_ownership: the first rule that finds a firm decides its class.
RULES = ("subsidiary", "state_owned", "foreign_or_joint")

WIDE_NESTED = ("company_id", "name", "registered", "city", "industries", "holder_count", "holders",
               "top_ratio")


def ownership_dictionary(form_classes: DataFrame) -> DataFrame:
    """Distinct (class, legal_form); a form in several classes keeps one row per class."""
    return form_classes.select(F.col("class").cast("int").alias("class"), "legal_form").distinct()


def classify_legal_form(wide: DataFrame, forms: DataFrame) -> DataFrame:
    """One row per wide row and each class 1-7 that lists its legal form exactly."""
    direct = (forms.filter(F.col("class").between(1, 7))
              .select(F.col("legal_form").alias("_form"), "class").distinct())
    return wide.join(direct, wide["legal_form"] == direct["_form"]).select(
        "company_id", "registered", "city", "industries", "class")


def unclassified_companies(wide: DataFrame, forms: DataFrame) -> DataFrame:
    """Wide rows whose legal form is on the explicit class-8 list, repeats included."""
    unknown = (forms.filter(F.col("class") == UNKNOWN_CLASS)
               .select(F.col("legal_form").alias("_form")).distinct())
    return wide.join(unknown, wide["legal_form"] == unknown["_form"], "left_semi").select(
        *WIDE_NESTED)


def form_priority_class(forms: DataFrame) -> DataFrame:
    """One class per listed form: the first of 8, 1, 2, ..., 7 whose list holds it."""
    rank = F.array_position(F.array(*[F.lit(c) for c in HOLDER_CLASS_PRIORITY]), F.col("class"))
    return forms.groupBy("legal_form").agg(
        F.min(F.struct(rank.alias("_rank"), F.col("class"))).getField("class").alias("class"))


def holder_classes(wide: DataFrame, forms: DataFrame) -> DataFrame:
    """(name, class) for every wide row with a listed form; firms sharing a name each give a row."""
    one_class = form_priority_class(forms).select(F.col("legal_form").alias("_form"), "class")
    return wide.join(one_class, wide["legal_form"] == one_class["_form"]).select("name", "class")


def explode_holders(wide: DataFrame) -> DataFrame:
    """(company_id, rank, holder_key) for each filled holder slot; rank is its 1-based slot."""
    return (
        wide.select("company_id", F.posexplode("holders").alias("pos", "holder_key"))
        .filter(F.col("holder_key").isNotNull() & ~F.col("holder_key").isin("", "-"))
        .select("company_id", (F.col("pos") + 1).cast("int").alias("rank"), "holder_key")
    )


def candidates(unclassified: DataFrame) -> DataFrame:
    """Distinct unclassified rows that have at least one shareholder."""
    return unclassified.filter(F.col("holder_count") > 0).distinct()


def _names_with_class(classes: DataFrame, lo: int, hi: int) -> DataFrame:
    return (classes.filter(F.col("class").between(lo, hi))
            .select(F.col("name").alias("_holder_name")).distinct())


def infer_subsidiary(cands: DataFrame, classes: DataFrame) -> DataFrame:
    """Class 5 for a firm whose only shareholder is a company of class 1-6."""
    owners = _names_with_class(classes, 1, 6)
    sole = cands.filter(F.col("holder_count") == 1).withColumn("_first", F.get("holders", 0))
    return (
        lookup_join(sole, owners, "_first", "_holder_name", "left_semi")
        .select("company_id").distinct()
        .withColumn("class", F.lit(5))
    )


def infer_state_owned(cands: DataFrame, classes: DataFrame, threshold: float = 50) -> DataFrame:
    """Class 2 for a firm whose first shareholder is state-owned and holds more than half."""
    state = _names_with_class(classes, 2, 2)
    controlled = (cands.withColumn("_first", F.get("holders", 0))
                  .filter(pct_ratio("top_ratio") > F.lit(threshold)))
    return (
        lookup_join(controlled, state, "_first", "_holder_name", "left_semi")
        .select("company_id").distinct()
        .withColumn("class", F.lit(2))
    )


def infer_foreign_or_joint(cands: DataFrame, exploded: DataFrame, classes: DataFrame) -> DataFrame:
    """Class 1 when every holder class is 1; class 4 when there is a 1 and any of 2-7.

    A holder found nowhere contributes 8. ``exploded`` are the holder slots of the candidates.
    """
    lookup = classes.select(F.col("name").alias("_holder_name"), "class").distinct()
    slots = exploded.join(cands.select("company_id").distinct(), "company_id", "left_semi")
    # A lookup reads its rows several times, to find the hot keys first.
    looked_up = lookup_join(materialize(slots, "holder-slots"), lookup, "holder_key", "_holder_name", "left") \
        .select("company_id", F.coalesce("class", F.lit(UNKNOWN_CLASS)).alias("class"))
    per_firm = looked_up.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("class") == 1).alias("_foreign"),
        F.count_if(F.col("class").between(2, 7)).alias("_domestic"),
    )
    decided = (F.when(F.col("_foreign") == F.col("_n"), F.lit(1))
               .when((F.col("_foreign") > 0) & (F.col("_domestic") > 0), F.lit(4)))
    return per_firm.select("company_id", decided.alias("class")).filter(F.col("class").isNotNull())


def infer_ownership(subsidiary: DataFrame, state_owned: DataFrame,
                    foreign_or_joint: DataFrame) -> DataFrame:
    """One inferred class per firm: the first rule that found it, in rule order."""
    ranked = (
        subsidiary.withColumn("_rule", F.lit(1))
        .unionByName(state_owned.withColumn("_rule", F.lit(2)))
        .unionByName(foreign_or_joint.withColumn("_rule", F.lit(3)))
    )
    return ranked.groupBy("company_id").agg(
        F.min_by("class", "_rule").cast("int").alias("class"))


def apply_inferred_class(unclassified: DataFrame, inferred: DataFrame) -> DataFrame:
    """Every unclassified id once, with its inferred class or 8.

    An id with several different rows keeps the smallest (name, registered, city, industries).
    """
    first = F.min(F.struct("name", "registered", "city", "industries")).alias("_row")
    one_per_id = unclassified.groupBy("company_id").agg(first)
    return (
        one_per_id.join(inferred, "company_id", "left")
        .select("company_id", "_row.name", "_row.registered", "_row.city", "_row.industries",
                F.coalesce("class", F.lit(UNKNOWN_CLASS)).cast("int").alias("class"))
    )
