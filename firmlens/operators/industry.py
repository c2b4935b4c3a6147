"""Industry codes from free-text business scope.

A scope is split into phrases. Each phrase gets at most one code: an exact dictionary hit on the
raw phrase first, else the best keyword contained in its normalized form. Preference among
candidates is longest code (the most specific level), then longest term, then smallest code.

Firms share most of their phrases. So every distinct phrase is classified once, keywords are found by an
equi-join with the phrase's substrings (``functions.substrings``), and the result is written and joined
back to the rows. Both sides of that join come from a scan, so adaptive execution can split the rows of
a very common phrase over tasks, and dictionaries may have any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.functions.substrings import containing
from firmlens.functions.text import normalize_phrase
from firmlens.session import materialize

FULL_WIDTH_SEMICOLON = "；"
# Separators of the industry taxonomy's descriptions.
TAXONOMY_SEPARATORS = "[。，；：\t]"
# Separators of exact dictionary terms: the taxonomy's plus ASCII and ideographic spaces.
EXACT_SEPARATORS = "[。，；：\t 　]"
# Exact terms that are too generic to classify on their own ("manufacturing").
EXACT_STOP_TERMS = ("制造",)
# Separators of the tokens that are checked for ambiguity across taxonomy entries.
TOKEN_SEPARATORS = "[，、]"
DICTIONARY_CODE_LENGTHS = (2, 3, 4)


def scope_phrases(firms: DataFrame) -> DataFrame:
    """(company_id, piece, phrase) for each phrase of each firm row's scope.

    Only the full-width '；' splits. Pieces '' and '-' are dropped, nothing is trimmed, and piece is
    the 1-based position among all pieces before dropping.
    """
    return (
        firms.select("company_id", F.posexplode(F.split("scope", FULL_WIDTH_SEMICOLON, -1)))
        .filter(~F.col("col").isin("", "-"))
        .select("company_id", (F.col("pos") + 1).cast("int").alias("piece"),
                F.col("col").alias("phrase"))
    )


def normalize_phrases(phrases: DataFrame) -> DataFrame:
    """Add the normalized form of each phrase: bracketed notes, 和 and 及 removed."""
    return phrases.withColumn("normalized", normalize_phrase("phrase"))


def _split_terms(df: DataFrame, text_col: str, pattern: str) -> DataFrame:
    return df.select("code", F.explode(F.split(F.col(text_col), pattern, -1)).alias("term"))


def split_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Distinct (code, term) from industry descriptions; terms of two or more characters."""
    return (
        _split_terms(taxonomy, "description", TAXONOMY_SEPARATORS)
        .filter(F.char_length("term") >= 2)
        .distinct()
    )


def _usable_codes(scope_terms: DataFrame, kind: str) -> DataFrame:
    return scope_terms.filter(
        (F.col("kind") == kind) & F.char_length("code").isin(*DICTIONARY_CODE_LENGTHS))


def exact_dictionary(scope_terms: DataFrame) -> DataFrame:
    """Distinct (code, term) exact terms: two or more characters, stop terms removed."""
    return (
        _split_terms(_usable_codes(scope_terms, "exact"), "terms", EXACT_SEPARATORS)
        .filter((F.char_length("term") >= 2) & ~F.col("term").isin(*EXACT_STOP_TERMS))
        .distinct()
    )


def keyword_dictionary(scope_terms: DataFrame) -> DataFrame:
    """Distinct (code, term) keywords split on ASCII commas; empty terms dropped, no trimming."""
    return (
        _split_terms(_usable_codes(scope_terms, "keyword"), "terms", ",")
        .filter(F.col("term") != "")
        .distinct()
    )


def exact_lookup(exact: DataFrame) -> DataFrame:
    """One code per exact term: the longest code, then the smallest."""
    best = F.min(F.struct(-F.char_length("code"), F.col("code"))).getField("code")
    return exact.groupBy("term").agg(best.alias("code"))


def keyword_lookup(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """(phrase, code) for the distinct ``phrase`` values whose normalized form contains a keyword.

    The longest code wins, then the longest keyword, then the smallest code.
    """
    hits = containing(texts.select("phrase", normalize_phrase("phrase").alias("_normalized")), "_normalized",
                      keywords, "term")
    best = F.min(F.struct(-F.char_length("code"), -F.char_length("term"), F.col("code"))).getField("code")
    return hits.groupBy("phrase").agg(best.alias("code"))


def _distinct_phrases(phrases: DataFrame) -> DataFrame:
    return phrases.select("phrase").distinct()


def _joined_back(phrases: DataFrame, by_phrase: DataFrame, how: str = "inner") -> DataFrame:
    """The phrase rows with what ``by_phrase`` says about each distinct phrase."""
    found = materialize(by_phrase, "phrases")
    added = [c for c in found.columns if c != "phrase"]
    return phrases.join(found, "phrase", how).select(*phrases.columns, *added)


def match_exact(phrases: DataFrame, exact: DataFrame) -> DataFrame:
    """Phrase rows whose raw text equals an exact term, with the preferred code."""
    lookup = exact_lookup(exact).withColumnRenamed("term", "phrase")
    return phrases.join(lookup, "phrase").select(*phrases.columns, "code")


def match_keyword(phrases: DataFrame, keywords: DataFrame) -> DataFrame:
    """Phrase rows whose normalized text contains a keyword, with the preferred code."""
    return _joined_back(phrases, keyword_lookup(_distinct_phrases(phrases), keywords))


def classify_phrases(phrases: DataFrame, exact: DataFrame, keywords: DataFrame) -> DataFrame:
    """At most one code per phrase row: an exact hit first, else a keyword hit.

    ``how`` says which. Rows with neither are absent. Keywords are only searched in phrases without an
    exact hit.
    """
    texts, lookup = _distinct_phrases(phrases), exact_lookup(exact).withColumnRenamed("term", "phrase")
    by_term = texts.join(lookup, "phrase").withColumn("how", F.lit("exact"))
    by_keyword = keyword_lookup(texts.join(lookup, "phrase", "left_anti"), keywords).withColumn(
        "how", F.lit("keyword"))
    return _joined_back(phrases, by_term.unionByName(by_keyword))


def phrase_outcomes(phrases: DataFrame, classified: DataFrame) -> DataFrame:
    """How many phrase rows were classified: one row each for 'exact', 'keyword' and 'none'."""
    hits = classified.agg(*[F.count_if(F.col("how") == how).alias(how) for how in ("exact", "keyword")])
    total = phrases.agg(F.count(F.lit(1))).scalar()
    return hits.select(F.inline(F.array(
        *[F.struct(F.lit(how).alias("how"), F.col(how).alias("n")) for how in ("exact", "keyword")],
        F.struct(F.lit("none").alias("how"), (total - F.col("exact") - F.col("keyword")).alias("n")))))


def company_industries(classified: DataFrame) -> DataFrame:
    """The sorted distinct codes of each company id; ids with no classified phrase are absent."""
    return classified.groupBy("company_id").agg(
        F.sort_array(F.collect_set("code")).alias("codes"))


def unmatched_phrases(phrases: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct raw phrases that contain no keyword, with the number of rows carrying each."""
    counts = phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("n"))
    matched = containing(_distinct_phrases(phrases), "phrase", keywords.select("term").distinct(), "term")
    return counts.join(matched, "phrase", "left_anti")


def first_keyword(phrases: DataFrame, level_terms: DataFrame, level: int) -> DataFrame:
    """Each phrase row with the first term of ``level`` it contains, longest term first."""
    terms = level_terms.filter(F.col("level") == level).select("term").distinct()
    best = F.min(F.struct(-F.char_length("term"), F.col("term"))).getField("term")
    found = containing(_distinct_phrases(phrases), "phrase", terms, "term")
    return _joined_back(phrases, found.groupBy("phrase").agg(best.alias("term")), "left")


def ambiguous_keywords(taxonomy: DataFrame) -> DataFrame:
    """Per taxonomy row, its description tokens found inside two or more descriptions.

    Tokens keep their order and repeats; a row with none gets an empty list.
    """
    tokens = taxonomy.select("description", "code", F.filter(
        F.split("description", TOKEN_SEPARATORS, -1), lambda t: t != "").alias("tokens"))
    used = tokens.select("description", F.explode("tokens").alias("token")).distinct()
    ambiguous = (containing(taxonomy.select("description"), "description", used.select("token").distinct(), "token")
                 .groupBy("token").agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") >= 2))
    kept = used.join(ambiguous, "token", "left_semi").groupBy("description").agg(
        F.collect_set("token").alias("_ambiguous"))
    found = F.filter("tokens", lambda t: F.array_contains("_ambiguous", t))
    return tokens.join(kept, "description", "left").select(
        "code", F.coalesce(found, F.array().cast("array<string>")).alias("tokens"))


def suggest_codes(phrases: DataFrame, firms: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(phrase, code, firms, support, share): the code that most firms using each phrase declare.

    Only codes of the taxonomy count. ``firms`` is the number of firms with the phrase and a declared code,
    ``support`` how many of them declare this code; ties go to the smallest. Phrases without such a firm are absent.
    """
    declared = (firms.select("company_id", F.col("industry_code").alias("code"))
                .join(taxonomy.select("code").distinct(), "code", "left_semi").distinct())
    uses = phrases.select("company_id", "phrase").distinct()
    # Votes are added up for each phrase and code first, so a very common phrase is a few rows per task.
    votes = uses.join(declared, "company_id").groupBy("phrase", "code").agg(F.count(F.lit(1)).alias("support"))
    best = votes.groupBy("phrase").agg(F.min(F.struct((-F.col("support")).alias("_rank"), "code")).alias("best"))
    users = (uses.join(declared.select("company_id").distinct(), "company_id", "left_semi")
             .groupBy("phrase").agg(F.count(F.lit(1)).alias("firms")))
    support = -F.col("best._rank")
    return best.join(users, "phrase").select("phrase", F.col("best.code").alias("code"), "firms",
                                             support.alias("support"), (support / F.col("firms")).alias("share"))
