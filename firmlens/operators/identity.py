"""Company identity: resolve current and former names to one stable company id.

Renames come from the change log. A name that one firm gave up and another took is contested and
never becomes an alias. The name map keeps only names that point at exactly one id; every child
table (holdings, changes, branches) is then re-keyed through it.

Joins against the name map are shuffle joins on the name: the map grows with the registry, so it
is never broadcast. Skewed keys (a placeholder or a very common name) are split by adaptive
execution's skew-join handling because the map side is unique on name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.functions.skew import lookup_join


def list_labels(type_lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct labels of one type list, as a single ``label`` column."""
    return type_lists.filter(F.col("list_name") == list_name).select("label").distinct()


def keep_listed(df: DataFrame, col: str, labels: DataFrame) -> DataFrame:
    """Rows whose ``col`` equals a label exactly; a label listed twice does not duplicate rows."""
    listed = labels.select(F.col("label").alias("_label")).distinct()
    return df.join(listed, df[col] == listed["_label"], "left_semi")


def rename_events(changes: DataFrame, rename_labels: DataFrame) -> DataFrame:
    """Id-keyed renames as (company_id, before, after); name-keyed renames are ignored.

    ``changes`` must already have the date-position repair.
    """
    id_keyed = changes.filter(F.char_length("company_key") == 32)
    return keep_listed(id_keyed, "change_type", rename_labels).select(
        F.col("company_key").alias("company_id"), "before", "after")


def former_names(renames: DataFrame) -> DataFrame:
    """Distinct (company_id, name) pairs of names a firm gave up."""
    return renames.select("company_id", F.col("before").alias("name")).distinct()


def _sides(renames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (name, taker_id) and (name, former_id): who took each name, and who gave it up."""
    named = [renames.select(F.col(col).alias("name"), F.col("company_id").alias(out)).filter("name is not null").distinct()
             for col, out in (("after", "taker_id"), ("before", "former_id"))]
    return named[0], named[1]


def name_conflicts(renames: DataFrame) -> DataFrame:
    """Distinct (name, taker_id, former_id): one firm took a name a different firm gave up.

    Both sides are deduplicated first, so the join emits each result row exactly once.
    """
    takers, givers = _sides(renames)
    return (
        takers.join(givers, "name")
        .filter(F.col("taker_id") != F.col("former_id"))
        .select("name", "taker_id", "former_id")
    )


def conflict_counts(renames: DataFrame) -> DataFrame:
    """Number of (taker, former) pairs per contested name, without listing them.

    All takers times all givers of a name, less the firms that are both.
    """
    takers, givers = _sides(renames)
    sides = (takers.select("name", F.col("taker_id").alias("id"), F.lit(1).alias("took"), F.lit(0).alias("gave"))
             .unionByName(givers.select("name", F.col("former_id").alias("id"), F.lit(0).alias("took"), F.lit(1).alias("gave")))
             .groupBy("name", "id").agg(F.sum("took").alias("took"), F.sum("gave").alias("gave")))
    pairs = F.sum("took") * F.sum("gave") - F.sum(F.col("took") * F.col("gave"))
    return sides.groupBy("name").agg(pairs.alias("n")).filter(F.col("n") > 0)


def clean_aliases(former: DataFrame, renames: DataFrame) -> DataFrame:
    """Former names contested by no other firm, as (company_id, name)."""
    return former.join(conflict_counts(renames), "name", "left_anti").select("company_id", "name").distinct()


def all_names(firms: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every (company_id, name) a firm is known by: current names and clean aliases."""
    return (
        firms.select("company_id", "name")
        .unionByName(aliases.select("company_id", "name"))
        .distinct()
    )


def build_name_map(names: DataFrame) -> DataFrame:
    """Names that occur with exactly one company id, mapped to it; unique on name."""
    return (
        names.groupBy("name")
        .agg(F.min("company_id").alias("company_id"), F.max("company_id").alias("_other"))
        .filter(F.col("company_id") == F.col("_other"))
        .select("name", "company_id")
    )


def _map_side(name_map: DataFrame) -> DataFrame:
    return name_map.select(F.col("name").alias("_mapped_name"), F.col("company_id").alias("_mapped_id"))


def resolve_keys(df: DataFrame, name_map: DataFrame, key: str = "company_key",
                 out: str = "company_id", split_hot: bool = False, by_id: bool = False) -> DataFrame:
    """Replace a key by a company id, dropping rows that cannot be resolved.

    A mapped name becomes its id when that id has 32 characters (else the row is dropped); an
    unmapped key is kept when it has 32 characters. Whole rows are then deduplicated. With
    ``split_hot`` (holder keys, where one holder carries a large share of rows) the hot keys are
    looked up map-side. With ``by_id`` all rows of an id come out in one partition, so that grouping
    them by id needs no further shuffle.
    """
    mapped = _map_side(name_map)
    if split_hot:
        joined = lookup_join(df, mapped, key, "_mapped_name", "left")
    else:
        # Names are looked up in a hash table of their partition: whole rows need no sorting, which would
        # fight with the deduplication for memory and make both spill.
        joined = df.join(mapped.hint("shuffle_hash"), df[key] == mapped["_mapped_name"], "left")
    resolved = F.when(F.col("_mapped_name").isNotNull(), F.col("_mapped_id")).otherwise(F.col(key))
    others = [c for c in df.columns if c != key]
    if by_id:
        # Copies with the same key already lie together, so most are dropped before the shuffle.
        keyed = joined.select(F.col(key).alias("_key"), resolved.alias(out), *others)
        return keyed.filter(F.char_length(out) == 32).distinct().drop("_key").repartition(out).distinct()
    return (
        joined.select(resolved.alias(out), *others)
        .filter(F.char_length(out) == 32)
        .distinct()
    )


def resolve_keys_lenient(df: DataFrame, name_map: DataFrame, key: str = "company_key") -> DataFrame:
    """Map a key to its id where the name map knows it; every other key passes unchanged."""
    mapped = _map_side(name_map)
    joined = df.join(mapped, df[key] == mapped["_mapped_name"], "left")
    return joined.select(*[F.coalesce(F.col("_mapped_id"), F.col(key)).alias(key) if c == key
                           else F.col(c) for c in df.columns])
