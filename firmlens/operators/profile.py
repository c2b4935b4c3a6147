"""Company profiles: one row per firm record with its nested child tables.

Each child table is aggregated per company id into a sorted array of structs, which gives it a hash
partitioning on company_id. The profile's four left joins on company_id then reuse that
partitioning, so the firm table is shuffled once. Arrays are sorted by value, not by arrival, so the
result does not depend on shuffle order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.functions.text import rank_ratio
from firmlens.operators.identity import keep_listed, resolve_keys, resolve_keys_lenient
from firmlens.sources.tables import FIRM_COLUMNS

SHAREHOLDER_FIELDS = ("holder_key", "holder_type", "amount", "holding_date", "ratio")
INVESTEE_FIELDS = ("amount", "ratio", "name", "legal_rep", "capital", "founded", "status", "approved")
CHANGE_FIELDS = ("change_type", "change_date", "before", "after")

# Holder types that denote natural persons; such holders never make investment edges.
PERSON_HOLDER_TYPES = ("自然人股东", "自然人", "境内中国公民", "非农民自然人")


def sorted_structs(fields, key=None) -> F.Column:
    """``sort_array(collect_list(struct))`` with an optional leading sort key, then dropped."""
    if key is None:
        return F.sort_array(F.collect_list(F.struct(*fields)))
    packed = F.sort_array(F.collect_list(F.struct(key.alias("_key"), *fields)))
    return F.transform(packed, lambda x: F.struct(*[x[f].alias(f) for f in fields]))


def nest_shareholders(holdings: DataFrame) -> DataFrame:
    """All holders of each company, largest stake (first number of the ratio) first.

    Ties are ordered by the holder fields ascending, NULL first. ``holdings`` are resolved and
    repaired rows keyed by company_id.
    """
    return holdings.groupBy("company_id").agg(
        sorted_structs(SHAREHOLDER_FIELDS, key=-rank_ratio("ratio")).alias("shareholders"))


def corporate_holdings(holdings: DataFrame, holder_labels: DataFrame) -> DataFrame:
    """Holdings whose holder type is a listed corporate type, never a natural person."""
    corporate = holdings.filter(~F.col("holder_type").isin(*PERSON_HOLDER_TYPES))
    return keep_listed(corporate, "holder_type", holder_labels)


def investment_edges(corporate: DataFrame, firms: DataFrame, name_map: DataFrame) -> DataFrame:
    """Investor -> investee edges carrying the investee's registry details.

    The investee key is mapped leniently and joined to every firm row with that id; the investor
    (holder) key is resolved strictly. Rows are distinct on investor and payload.
    """
    investee = resolve_keys_lenient(corporate, name_map, key="company_key")
    details = firms.select(F.col("company_id").alias("_investee_id"),
                           *[c for c in INVESTEE_FIELDS if c not in ("amount", "ratio")])
    with_details = investee.join(details, investee["company_key"] == details["_investee_id"])
    edges = with_details.select(F.col("holder_key"), *INVESTEE_FIELDS)
    return resolve_keys(edges, name_map, key="holder_key", out="investor_id")


def nest_investees(edges: DataFrame) -> DataFrame:
    """Each investor's investments as one sorted list; nothing is capped."""
    return edges.groupBy(F.col("investor_id").alias("company_id")).agg(
        sorted_structs(INVESTEE_FIELDS).alias("investees"))


def filter_changes(changes: DataFrame, labels: DataFrame) -> DataFrame:
    """Resolved change rows whose type is listed (address changes in the profile)."""
    return keep_listed(changes, "change_type", labels)


def nest_changes(changes: DataFrame) -> DataFrame:
    """Each company's listed changes as one list sorted by all four fields."""
    return changes.groupBy("company_id").agg(sorted_structs(CHANGE_FIELDS).alias("changes"))


# Type of each nested table's column in the profile.
NESTED_TYPES = {
    "shareholders": f"array<struct<{', '.join(f'{c}: string' for c in SHAREHOLDER_FIELDS)}>>",
    "investees": f"array<struct<{', '.join(f'{c}: string' for c in INVESTEE_FIELDS)}>>",
    "changes": f"array<struct<{', '.join(f'{c}: string' for c in CHANGE_FIELDS)}>>",
    "industries": "array<string>",
}


def with_nested(firms: DataFrame, **nested: DataFrame) -> DataFrame:
    """Every firm row with the given nested tables, or empty lists; repeated firm rows stay repeated."""
    joined = firms.select(*FIRM_COLUMNS)
    for name, table in nested.items():
        values = table.withColumnRenamed("codes", name) if name == "industries" else table
        joined = joined.join(values.select("company_id", name), "company_id", "left")
    return joined.select(*FIRM_COLUMNS, *[
        F.coalesce(name, F.array().cast(NESTED_TYPES[name])).alias(name) for name in nested])


def company_profile(firms: DataFrame, shareholders: DataFrame, investees: DataFrame,
                    changes: DataFrame, industries: DataFrame) -> DataFrame:
    """One row per firm row, with its four nested tables or empty lists.

    Repeated firm rows stay repeated; child rows of unknown ids vanish.
    """
    return with_nested(firms, shareholders=shareholders, investees=investees, changes=changes, industries=industries)


def attach_branches(firms: DataFrame, branches: DataFrame) -> DataFrame:
    """(company_id, name, branches): each firm row with its resolved branch names, nested first."""
    nested = branches.groupBy("company_id").agg(
        F.sort_array(F.collect_set("branch_name")).alias("branches"))
    return firms.select("company_id", "name").join(nested, "company_id", "left").select(
        "company_id", "name", F.coalesce("branches", F.array().cast("array<string>")).alias("branches"))


def flatten_profile(firms: DataFrame, shareholders: DataFrame, industries: DataFrame, registered: str = "founded",
                    legal_form: str = "legal_form", city: str = "city", slots: int = 10) -> DataFrame:
    """The wide row the panel uses: first ``slots`` codes and holders, holder count, top ratio.

    Lists are cut before they are joined to the firms, so that only what the row shows is shuffled and sorted.
    """
    holders = F.col("shareholders")
    leading = shareholders.select(
        "company_id", F.size(holders).cast("int").alias("holder_count"),
        F.transform(F.slice(holders, 1, slots), lambda h: h["holder_key"]).alias("holders"),
        F.get(holders, 0).getField("ratio").alias("top_ratio"))
    codes = industries.select("company_id", F.slice("codes", 1, slots).alias("industries"))
    rows = firms.select("company_id", "name", F.col(registered).alias("registered"),
                        F.col(legal_form).alias("legal_form"), F.col(city).alias("city"))
    none = F.array().cast("array<string>")
    return rows.join(leading, "company_id", "left").join(codes, "company_id", "left").select(
        *rows.columns, F.coalesce("industries", none).alias("industries"),
        F.coalesce("holder_count", F.lit(0)).alias("holder_count"), F.coalesce("holders", none).alias("holders"),
        "top_ratio")
