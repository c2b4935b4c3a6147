"""Firms over time: when they entered and left the registry, and what they were called and where they sat."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlens.functions.text import year_prefix
from firmlens.operators.identity import keep_listed
from firmlens.operators.panel import FIRST_YEAR, LAST_YEAR

# Status of a firm that was struck off, whose last approval then dates its exit.
STRUCK_OFF = "注销"
# A date at the start of a text, as 2013-3-12, 2013/3/12 or 2013年03月12日.
LEADING_DATE = r"^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|年([0-9]{1,2})月([0-9]{1,2})日)"


def life_spans(firms: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """(company_id, entry, exit): earliest entry and latest exit year; exit is NULL for active firms.

    Firms without an entry from ``lo`` to ``hi`` are dropped; an exit before the entry falls in its year.
    """
    def year(column: str) -> Column:
        found = year_prefix(column)
        return F.when(found.between(lo, hi), found)

    left = F.coalesce(year("revoked_on"), F.when(F.col("status") == STRUCK_OFF, year("approved")))
    spans = firms.groupBy("company_id").agg(F.min(year("founded")).alias("entry"), F.max(left).alias("exit"))
    return spans.filter(F.col("entry").isNotNull()).withColumn(
        "exit", F.when(F.col("exit").isNotNull(), F.greatest("entry", "exit")))


def leading_date(text: str) -> Column:
    """The real date that a text starts with, whatever follows, or NULL."""
    part = lambda *groups: F.concat(*[F.regexp_extract(text, LEADING_DATE, g) for g in groups])
    return F.concat_ws("-", part(1), F.lpad(part(2, 4, 6), 2, "0"), F.lpad(part(3, 5, 7), 2, "0")).try_cast("date")


def company_history(changes: DataFrame, firms: DataFrame, labels: Mapping[str, DataFrame]) -> DataFrame:
    """(company_id, attribute, value, valid_from, valid_to) for each attribute of ``labels``, a column of ``firms``.

    ``changes`` are resolved; ``labels`` has the change types of each attribute. An interval ends on the day
    of the next change, exclusive; the value before the first change has no valid_from. Of several changes on
    one day the one with the largest after, then before, counts. Firms without changes keep their present value.
    """
    dated = reduce(DataFrame.unionByName, [
        keep_listed(changes, "change_type", types).withColumn("attribute", F.lit(name)) for name, types in labels.items()])
    daily = (dated.withColumn("day", leading_date("change_date")).filter(F.col("day").isNotNull())
             .groupBy("company_id", "attribute", "day").agg(F.max(F.struct("after", "before")).alias("change")))
    order = Window.partitionBy("company_id", "attribute").orderBy("day")
    changed = daily.withColumns({"next": F.lead("day").over(order), "previous": F.lag("day").over(order)})
    since = F.struct(F.col("change.after").alias("value"), F.col("day").alias("valid_from"), F.col("next").alias("valid_to"))
    before = F.struct(F.col("change.before").alias("value"), F.lit(None).cast("date").alias("valid_from"),
                      F.col("day").alias("valid_to"))
    intervals = changed.select("company_id", "attribute", F.inline(
        F.when(F.col("previous").isNull(), F.array(before, since)).otherwise(F.array(since))))
    present = firms.groupBy("company_id").agg(*[F.min(name).alias(name) for name in labels]).select(
        "company_id", F.inline(F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value"))
                                         for name in labels])))
    unchanged = present.join(daily.select("company_id", "attribute").distinct(), ["company_id", "attribute"], "left_anti")
    nothing = F.lit(None).cast("date")
    return intervals.unionByName(unchanged.withColumns({"valid_from": nothing, "valid_to": nothing}))


def name_bearers(names: DataFrame, wanted: DataFrame) -> DataFrame:
    """(name, day, company_id) for each (name, day) of ``wanted`` on which exactly one firm bears the name.

    ``names`` has the intervals (company_id, value, valid_from, valid_to), which don't overlap within a firm.
    Per name the days on which a firm takes it up, gives it up or is asked for are put in order. A running
    number of bearers, and an exclusive-or of their hashes, which is the firm's own where one is left, then
    answer every day. So firms and days of a common name are never paired.
    """
    firm = F.xxhash64("company_id")
    taken = names.select(F.col("value").alias("name"), F.col("valid_from").alias("day"), F.lit(1).alias("n"), firm.alias("firm"))
    given_up = names.filter(F.col("valid_to").isNotNull()).select(
        F.col("value").alias("name"), F.col("valid_to").alias("day"), F.lit(-1).alias("n"), firm.alias("firm"))
    asked = wanted.select("name", "day", F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("firm"))
    # One row per name and day is left for the running totals; a name since ever has no day and comes first.
    days = taken.unionByName(given_up).unionByName(asked).groupBy("name", "day").agg(
        F.sum("n").alias("n"), F.bit_xor("firm").alias("firm"), F.max(F.col("n") == 0).alias("asked"))
    so_far = Window.partitionBy("name").orderBy(F.col("day").asc_nulls_first())
    alone = days.withColumns({"n": F.sum("n").over(so_far), "firm": F.bit_xor("firm").over(so_far)}).filter(
        F.col("asked") & (F.col("n") == 1)).select("name", "day", "firm")
    firms = names.select(F.col("value").alias("name"), firm.alias("firm"), "company_id").distinct()
    return alone.join(firms, ["name", "firm"]).select("name", "day", "company_id")


def resolve_by_date(holdings: DataFrame, names: DataFrame, name_map: DataFrame) -> DataFrame:
    """Distinct ``holdings`` with company_id and how: 'date', 'key' or NULL.

    A company key belongs to the only firm that bore it as its name on the day of the holding. Without such a
    firm or day it is resolved as by ``resolve_keys``; keys that this drops keep NULL.
    """
    holdings = holdings.distinct()
    day = leading_date("holding_date")
    asked = holdings.select(F.col("company_key").alias("name"), day.alias("day")).filter("day is not null").distinct()
    bearers = name_bearers(names, asked).select(
        F.col("name").alias("_name"), F.col("day").alias("_day"), F.col("company_id").alias("_bearer"))
    mapped = name_map.select(F.col("name").alias("_mapped"), F.col("company_id").alias("_mapped_id"))
    found = (holdings.join(bearers, (F.col("company_key") == F.col("_name")) & (day == F.col("_day")), "left")
             .join(mapped, F.col("company_key") == F.col("_mapped"), "left"))
    by_key = F.when(F.col("_mapped").isNotNull(), F.col("_mapped_id")).otherwise(F.col("company_key"))
    by_key = F.when(F.char_length(by_key) == 32, by_key)
    return found.select(
        *holdings.columns, F.coalesce("_bearer", by_key).alias("company_id"),
        F.when(F.col("_bearer").isNotNull(), "date").when(by_key.isNotNull(), "key").alias("how"))


def survival(spans: DataFrame, classes: DataFrame, groups: DataFrame, hi: int = LAST_YEAR) -> DataFrame:
    """(class, industry, age, at_risk, exits, survival): the Kaplan-Meier estimate of how long firms last.

    ``spans`` has one row per company id; a firm counts once in each combination of its ``classes`` and
    industry ``groups``. Firms still active in ``hi`` leave at_risk at their present age without an exit.
    """
    keys = ["class", "industry"]
    lifetimes = spans.select("company_id", (F.coalesce("exit", F.lit(hi)) - F.col("entry")).alias("age"),
                             F.col("exit").isNotNull().cast("bigint").alias("exits"))
    counted = (lifetimes.join(classes.select("company_id", "class").distinct(), "company_id")
               .join(groups.select("company_id", "industry").distinct(), "company_id")
               .groupBy(*keys, "age").agg(F.count(F.lit(1)).alias("firms"), F.sum("exits").alias("exits")))
    ages = counted.groupBy(*keys).agg(F.max("age").alias("last")).select(
        *keys, F.explode(F.sequence(F.lit(0), F.col("last").cast("int"))).alias("age"))
    filled = ages.join(counted, [*keys, "age"], "left").fillna(0, ["firms", "exits"])
    by_age = Window.partitionBy(*keys).orderBy("age")
    at_risk = F.sum("firms").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return filled.withColumn("at_risk", at_risk).select(
        *keys, "age", "at_risk", "exits",
        F.product(1 - F.col("exits") / F.col("at_risk")).over(by_age).alias("survival"))
