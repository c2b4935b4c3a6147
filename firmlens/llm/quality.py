"""Quality rules: text statistics, and bands of perplexity for each language.

A Kneser-Ney model of characters, counted apart for each language, gives every document's perplexity.
Text that is much harder to predict than is usual in its language (symbols, markup, random strings) is
as suspicious as text that is much easier (repetition). A model counted on junk would find it easy to
predict, so a first model finds the middle half of each language by perplexity, and the model that judges
counts only that half. The bands lie a number of interquartile ranges beyond the quartiles of all documents of
a language, so they follow the corpus and leave ordinary documents alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.llm.language_model import Found, KneserNey, character_events, score_events, train
from firmlens.llm.text_arrays import (
    IS_SPACE, STARTS_CHARACTER, blocks, byte_values, lines, mix, span_hashes, sums, utf8, words,
)
from firmlens.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Interquartile ranges beyond the quartiles that are still ordinary.
BAND = 10.0
# Characters repeat far more than words, so the pairs of more text fit into one task.
SHARD_BYTES = 32 << 20

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines and words in repeated windows."""
    data, offsets = utf8(texts)
    starts, ends, first = words(data, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(first)).astype(np.uint64)
    values = byte_values(data, lower=False)

    at, until, first_line = lines(data, offsets)
    of = np.repeat(np.arange(len(texts)), np.diff(first_line)).astype(np.uint64)
    worded = np.searchsorted(starts, until) > np.searchsorted(starts, at)
    once = np.unique(span_hashes(values, at, until)[worded] ^ mix(of[worded]), return_index=True)[1]
    again = worded.copy()
    again[np.flatnonzero(worded)[once]] = False

    hashes = span_hashes(values, starts, ends)
    window = np.arange(max(len(hashes) - 2, 0))
    window = window[owner[window] == owner[window + 2]]
    same, count = np.unique(span_hashes(hashes, window, window + 3) ^ mix(owner[window]),
                            return_inverse=True, return_counts=True)[1:]
    repeated = np.zeros(len(hashes), bool)
    for step in range(3):
        repeated[window[count[same] > 1] + step] = True
    return [np.diff(first), sums(STARTS_CHARACTER[data] & ~IS_SPACE[data], offsets),
            sums(_SYMBOLS[data], offsets), sums(again, first_line), sums(repeated, first)]


def _surprise(model: KneserNey, found: Found) -> pa.Array:
    """The negative log10 probability per byte of each text; null without text.

    Rounded, so that a text has the same value in any block.
    """
    score, n = score_events(model, found)
    return pa.array(np.round(-score / np.maximum(n, 1), 7), mask=n == 0)


def _quartiles(scored: DataFrame) -> DataFrame:
    """(_lang, _q): the first and third quartile of surprise in each language."""
    # Written, so that Spark knows how small it is before it plans a join with texts.
    return materialize(scored.groupBy(F.col("lang").alias("_lang")).agg(
        F.percentile_approx("surprise", [0.25, 0.75], 10_000).alias("_q")), "quality")


def _with_quartiles(table: DataFrame, quartiles: DataFrame) -> DataFrame:
    return table.join(quartiles, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")


def ordinary_model(texts: DataFrame) -> KneserNey:
    """A model of those ``texts`` (text, lang) that lie between the quartiles of a model of all.

    The second count scores each text again with the first model to see whether it lies there. That takes
    less than to write or shuffle all texts with their scores.
    """
    everything = train(texts, character_events, shard_bytes=SHARD_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), _surprise(everything, character_events(part))], ["lang", "surprise"])

    def ordinary(part: pa.RecordBatch, found: Found) -> np.ndarray:
        surprise = _surprise(everything, found).to_numpy(zero_copy_only=False)
        low, high = (part.column(name).to_numpy(zero_copy_only=False) for name in ("low", "high"))
        return (surprise >= low) & (surprise <= high)

    quartiles = _quartiles(texts.mapInArrow(run, "lang string, surprise double"))
    return train(_with_quartiles(texts, quartiles).select(
        "text", "lang", F.col("_q")[0].alias("low"), F.col("_q")[1].alias("high")), character_events, ordinary,
        SHARD_BYTES)


def judge(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Statistics of every document, its perplexity and whether it is kept.

    Takes doc_id, text and lang; other columns are ignored. Returns doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, perplexity (per byte; null without text), base_failed
    (under 50 words, or over half of the words in repeated windows) and kept. Null texts count as
    empty; documents without a language are one language.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "lang")
    model = ordinary_model(texts.select("text", "lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("lang"), *map(pa.array, text_statistics(part.column("text"))),
                     _surprise(model, character_events(part))], names)

    names = ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "surprise"]
    scored = materialize(texts.mapInArrow(
        run, "doc_id bigint, lang string, " + ", ".join(f"{n} bigint" for n in names[2:7])
        + ", surprise double"), "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    low, high = F.col("_q")[0], F.col("_q")[1]
    usual = F.coalesce(F.col("surprise").between(
        low - band * (high - low), high + band * (high - low)), F.lit(True))
    return _with_quartiles(scored, _quartiles(scored.filter(~failed))).select(
        *[n for n in names if n not in ("lang", "surprise")],
        F.pow(F.lit(10.0), "surprise").alias("perplexity"), "base_failed",
        (~F.col("base_failed") & usual).alias("kept"))
