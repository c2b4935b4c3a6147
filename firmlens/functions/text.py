"""Column expressions for the registry's text fields.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# A field "starts like a dashed date" when it begins with three dash-joined integers, each
# optionally signed and preceded by spaces. \p{Nd} is any Unicode decimal digit. This is looser than
# a real date parser on purpose: '2010-13-45' passes, '2010/1/2' and '2010年1月2日' do not.
DASHED_DATE_PREFIX = r"^ *-?\p{Nd}+- *-?\p{Nd}+- *-?\p{Nd}+"

# The first unsigned decimal number inside a ratio such as '约30%' or '15.25%'.
FIRST_NUMBER = r"([0-9]+(\.[0-9]+)?)"

# A plain signed decimal, as accepted for the percentage before '%'. No exponent, no NaN.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Bracketed notes in either width, closed only by a bracket of the same width, and the two
# connectives 和 ("and") and 及 ("as well as"); removed in one left-to-right pass.
PHRASE_NOISE = r"（[^）]*）|\([^)]*\)|和|及"

RATIO_TYPE = "decimal(18,6)"


def split_fields(line: Column | str, sep: str = TAB) -> Column:
    """Split on a literal separator, keeping empty and trailing empty fields."""
    pattern = "\\t" if sep == TAB else _regex_literal(sep)
    return F.split(_col(line), pattern, -1)


def field_count(line: Column | str, sep: str = TAB) -> Column:
    """Number of fields, counting empty ones; an empty line has one field."""
    return F.size(split_fields(line, sep))


def starts_like_dashed_date(c: Column | str) -> Column:
    """True when the text starts like a dashed date; NULL counts as not a date."""
    return F.coalesce(_col(c).rlike(DASHED_DATE_PREFIX), F.lit(False))


def rank_ratio(c: Column | str) -> Column:
    """The first number in a ratio, as decimal(18,6); 0 when there is none."""
    digits = F.regexp_extract(_col(c), FIRST_NUMBER, 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast(RATIO_TYPE), F.lit(0).cast(RATIO_TYPE))


def pct_ratio(c: Column | str) -> Column:
    """The text before the first '%', spaces trimmed, as decimal(18,6); 0 unless a plain decimal."""
    text = F.trim(F.substring_index(_col(c), "%", 1))
    parsed = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(RATIO_TYPE))
    return F.coalesce(parsed, F.lit(0).cast(RATIO_TYPE))


def year_prefix(c: Column | str) -> Column:
    """The integer before the first '/' or '-', only when it is all ASCII digits; else NULL."""
    head = F.split(_col(c), "[/-]", 2).getItem(0)
    return F.when(head.rlike(r"^[0-9]+\z"), head.try_cast("int"))


def normalize_phrase(c: Column | str) -> Column:
    """Delete bracketed notes and the connectives 和 and 及 in one left-to-right pass."""
    return F.regexp_replace(_col(c), PHRASE_NOISE, "")


def missing_as_dash(c: Column | str) -> Column:
    """Map '' to '-' so that both spellings of a missing value form one group."""
    col = _col(c)
    return F.when(col == "", F.lit("-")).otherwise(col)


def is_usable_text(c: Column | str) -> Column:
    """Not NULL, not '' and not '-'."""
    col = _col(c)
    return col.isNotNull() & ~col.isin("", "-")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$|?*+()[]{}\\" else ch for ch in text)
