"""Substring search as an equi-join, for texts and dictionaries of any size.

A condition like ``instr(text, term) > 0`` makes Spark compare every text with every term. Instead each
text is cut into its pieces of just those lengths that the terms have, and pieces are joined to terms by
equality. The work grows with the length of the texts, not with the size of the dictionary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pieces(text: str | Column, lengths: Column) -> Column:
    """The distinct substrings of ``text`` that have one of ``lengths``."""
    text = F.col(text) if isinstance(text, str) else text
    fitting = F.filter(lengths, lambda n: n <= F.char_length(text))
    return F.array_distinct(F.flatten(F.transform(fitting, lambda n: F.transform(
        F.sequence(F.lit(1), F.char_length(text) - n + 1), lambda start: F.substring(text, start, n)))))


def containing(texts: DataFrame, text: str, terms: DataFrame, term: str) -> DataFrame:
    """Every row of ``texts`` beside every row of ``terms`` whose ``term`` occurs in its ``text``.

    Characters are compared exactly; NULL contains nothing and occurs nowhere. Pass distinct texts:
    each row is cut up on its own.
    """
    # One number for each length that occurs, so at most as many as the longest term has characters.
    lengths = terms.agg(F.sort_array(F.collect_set(F.char_length(term)))).scalar()
    cut = texts.withColumn("_lengths", lengths).withColumn("_piece", F.explode(pieces(text, F.col("_lengths"))))
    return cut.join(terms, F.col("_piece") == F.col(term)).drop("_lengths", "_piece")
