"""Validation and repair of raw registry rows.

Raw extracts are tab-separated lines whose fields can be missing, extra or shifted. Each operator
here is a narrow transformation (no shuffle): it runs inside the scan's stage on every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.functions.text import (
    field_count, pct_ratio, rank_ratio, split_fields, starts_like_dashed_date, year_prefix,
)
from firmlens.sources.tables import CHANGE_COLUMNS, FIRM_COLUMNS, HOLDING_COLUMNS, LANDING_LAYOUTS


def filter_by_width(lines: DataFrame, width: int, line_col: str = "line") -> DataFrame:
    """Keep lines with exactly ``width`` tab-separated fields, counting trailing empty ones."""
    return lines.filter(field_count(F.col(line_col)) == width)


def landing_source(file_name_col: str = "file_name"):
    """The landing folder of a line: the text of its file name before the first '/'."""
    return F.substring_index(F.col(file_name_col), "/", 1)


def validate_lines(landing: DataFrame, source: str) -> DataFrame:
    """Lines of one landing folder that have exactly its width, with fields named by position.

    Change lines also get the date-position repair. Re-delivered copies keep their own line_id.
    """
    columns = LANDING_LAYOUTS[source]
    width = len(columns)
    parts = split_fields(F.col("line"))
    rows = (
        landing.filter(F.col("file_name").startswith(f"{source}/"))
        .withColumn("_parts", parts)
        .filter(F.size("_parts") == width)
        .select("line_id", "file_name",
                *[F.col("_parts").getItem(i).alias(c) for i, c in enumerate(columns)])
    )
    if source == "changeinfo":
        rows = repair_change_columns(rows, guarded=False)
    return rows


def quarantine_bad_lines(landing: DataFrame) -> DataFrame:
    """Every landing line that fails width validation, with its field count and expected width.

    Lines of an unknown folder are rejected with expected NULL.
    """
    source = landing_source()
    expected = F.lit(None).cast("int")
    for name, columns in LANDING_LAYOUTS.items():
        expected = F.when(source == name, F.lit(len(columns))).otherwise(expected)
    return (
        landing.select(
            "line_id",
            source.alias("source"),
            field_count(F.col("line")).cast("int").alias("fields"),
            expected.alias("expected"),
        )
        .filter(F.col("expected").isNull() | (F.col("fields") != F.col("expected")))
    )


def repair_change_columns(changes: DataFrame, guarded: bool = False) -> DataFrame:
    """Move a date found in the last field back to change_date.

    When change_date does not start like a dashed date, (change_date, before, after) become
    (after, change_date, before). With ``guarded`` the rotation needs ``after`` to look like a date.
    """
    date_in_place = starts_like_dashed_date("change_date")
    rotate = ~date_in_place
    if guarded:
        rotate = rotate & starts_like_dashed_date("after")
    replaced = {
        "change_date": F.when(rotate, F.col("after")).otherwise(F.col("change_date")),
        "before": F.when(rotate, F.col("change_date")).otherwise(F.col("before")),
        "after": F.when(rotate, F.col("before")).otherwise(F.col("after")),
    }
    return changes.select(*[replaced[c].alias(c) if c in replaced else F.col(c)
                            for c in changes.columns])


def repair_holding_columns(holdings: DataFrame) -> DataFrame:
    """Swap amount and ratio where the amount holds an ASCII '%'."""
    swapped = F.coalesce(F.col("amount").contains("%"), F.lit(False))
    replaced = {
        "amount": F.when(swapped, F.col("ratio")).otherwise(F.col("amount")),
        "ratio": F.when(swapped, F.col("amount")).otherwise(F.col("ratio")),
    }
    return holdings.select(*[replaced[c].alias(c) if c in replaced else F.col(c)
                             for c in holdings.columns])


def filter_valid_ids(df: DataFrame, col: str = "company_id") -> DataFrame:
    """Keep rows whose key has exactly 32 characters, whatever they are."""
    return df.filter(F.char_length(F.col(col)) == 32)


def with_share_ratio(holdings: DataFrame, col: str = "ratio") -> DataFrame:
    """Add rank_ratio (first number, for ranking) and pct_ratio (text before '%', for control)."""
    return holdings.withColumns({
        "rank_ratio": rank_ratio(col),
        "pct_ratio": pct_ratio(col),
    })


def registration_years(df: DataFrame, date_col: str = "founded", lo: int = 1940,
                       hi: int = 2017, year_col: str = "year") -> DataFrame:
    """Add the registration year and keep rows registered from ``lo`` to ``hi``."""
    return (
        df.withColumn(year_col, year_prefix(date_col))
        .filter(F.col(year_col).between(lo, hi))
    )


__all__ = [
    "CHANGE_COLUMNS", "FIRM_COLUMNS", "HOLDING_COLUMNS", "filter_by_width", "filter_valid_ids",
    "quarantine_bad_lines", "registration_years", "repair_change_columns",
    "repair_holding_columns", "validate_lines", "with_share_ratio",
]
