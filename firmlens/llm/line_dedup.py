"""Removing passages that repeat across or within documents, as runs of whole lines.

A document is a sequence of line ids, one for each line that has words. Distributed prefix doubling
sorts its suffixes into groups with a common prefix: knowing the groups for runs of w lines, one join
and one aggregate give those for runs of 2w. Only runs that repeat go on, so the tables shrink.

A passage is the shortest run of lines with enough words from a given line on, or back from a given line.
All lines from which the same passage starts are an interval of the suffix array whose common prefix is
at least that long. The first of them stays and the later ones are deleted. Every line of a longer
repeated run begins or ends a passage within the run, or lies inside one, so together they delete all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.llm.text_arrays import (
    blocks, byte_values, lines, ranges, span_hashes, utf8, words,
)
from firmlens.session import materialize


def _worded_lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The bytes of all texts; then of each line with words its text, start, end and word count."""
    data, offsets = utf8(texts)
    starts, ends, first = lines(data, offsets)
    begins = words(data, offsets)[0]
    count = np.searchsorted(begins, ends) - np.searchsorted(begins, starts)
    owner, kept = np.repeat(np.arange(len(texts)), np.diff(first)), count > 0
    return data, owner[kept], starts[kept], ends[kept], count[kept]


def _numbered(owner: np.ndarray, texts: int) -> np.ndarray:
    """Each line's number within its text, from 0."""
    return ranges(np.bincount(owner, minlength=texts))


def _line_table(min_words: int):
    """(doc, doc_id, pos, run, lines): each line's id and the lengths of the passages that start there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                data, owner, starts, ends, count = _worded_lines(part.column("text"))
                total, line = np.cumsum(count), np.arange(len(count))
                last = np.searchsorted(total, total - count + min_words)
                start = np.searchsorted(total - count, total - min_words, side="right") - 1
                start, last = np.concatenate([line, start]), np.concatenate([last, line])
                inside = (start >= 0) & (last < len(line))
                inside[inside] = owner[start[inside]] == owner[last[inside]]
                start, last = np.unique(np.stack([start[inside], last[inside]]), axis=1)
                lengths = pa.ListArray.from_arrays(
                    np.searchsorted(start, np.arange(len(line) + 1)).astype(np.int32), last - start + 1)
                ids = span_hashes(byte_values(data, lower=False), starts, ends).view(np.int64)
                at = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(at), part.column("doc_id").take(at),
                     pa.array(_numbered(owner, part.num_rows)), pa.array(ids), lengths],
                    ["doc", "doc_id", "pos", "run", "lines"])
    return run


def _repeated(runs: DataFrame) -> DataFrame:
    """The rows of ``runs`` whose run occurs more than once."""
    # Both sides are read from tables, so adaptive execution can split a very common run over tasks.
    runs = materialize(runs, "line-runs")
    often = materialize(runs.groupBy("run").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1"),
                        "line-runs")
    return runs.join(often.select("run"), "run")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc, pos, lines) of every passage of at least ``min_words`` words that an earlier one equals.

    ``docs`` has doc (an id of the row), doc_id and text; earlier means a smaller doc_id, then an
    earlier line. Lines without words don't count.
    """
    order = F.struct("doc_id", "doc", "pos")
    table = docs.select("doc", "doc_id", "text").mapInArrow(
        _line_table(min_words), "doc bigint, doc_id bigint, pos bigint, run bigint, lines array<bigint>")
    # Rows that are the same in id and text are one document here.
    runs = materialize(_repeated(table).dropDuplicates(["doc", "pos"]), "line-runs")
    width, found = 1, None
    while True:
        # A run of up to twice the width is known by the runs at its two ends.
        starts = runs.withColumn("lines", F.explode("lines")).filter(
            F.col("lines").between(width, 2 * width - 1))
        ends = runs.select("doc", F.col("pos").alias("_end"), F.col("run").alias("_last"))
        passages = starts.withColumn("_end", F.col("pos") + F.col("lines") - width).join(
            ends, ["doc", "_end"]).select(
            "doc", "doc_id", "pos", "lines", F.xxhash64("lines", "run", "_last").alias("run"))
        found = passages if found is None else found.unionByName(passages)
        if not runs.filter(F.array_max("lines") >= 2 * width).limit(1).count():
            break
        after = runs.select("doc", (F.col("pos") - width).alias("pos"), F.col("run").alias("_next"))
        runs = materialize(_repeated(runs.join(after, ["doc", "pos"]).select(
            "doc", "doc_id", "pos", F.xxhash64("run", "_next").alias("run"), "lines")), "line-runs")
        width *= 2
    found = materialize(found, "passages")
    first = materialize(found.groupBy("run").agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_n"))
                        .filter("_n > 1"), "passages")
    return found.join(first, "run").filter(order != F.col("_first")).select("doc", "pos", "lines")


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines that their deletions, the last column, cover."""
    # In blocks, so that a task never holds a whole batch of texts twice.
    for part in (part for batch in batches for part in blocks(batch, "text")):
        texts, removed = [], []
        for text, cuts in zip(part.column("text"), part.columns[-1]):
            if not cuts.is_valid:
                texts.append(text.as_py())
                removed.append(0)
                continue
            data, _, starts, ends, _ = _worded_lines(pa.array([text.as_py()], pa.string()))
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, cuts.values.field(0).to_numpy(), 1)
            np.add.at(change, cuts.values.field(0).to_numpy() + cuts.values.field(1).to_numpy(), -1)
            gone = np.cumsum(change)[:-1] > 0
            keep = np.ones(len(data) + 1, bool)
            for start, end in zip(starts[gone], ends[gone]):
                keep[start:end + 1] = False  # with its line break
            texts.append(data[keep[:-1]].tobytes().decode())
            removed.append(int(gone.sum()))
        names = part.schema.names[:-1]
        columns = [pa.array(texts, pa.string()) if name == "text" else column
                   for name, column in zip(names, part.columns)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*names, "removed_lines"])


def delete_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the later copies of repeated passages, and how many lines each text lost.

    Takes doc_id and text and keeps all other columns; a column named removed_lines is replaced. Null
    and empty texts stay as they are. A text of which every line is a copy becomes empty. Rows with
    equal doc_id and text are treated alike.
    """
    others = [name for name in docs.columns if name != "removed_lines"]
    # The row's id is computed where it is needed, so no name is taken from the input's columns.
    row_id = F.xxhash64(F.col("doc_id"), F.col("text"))
    cuts = repeated_passages(docs.select(
        row_id.alias("doc"), F.col("doc_id").cast("bigint").alias("doc_id"), "text"), min_words)
    cuts = materialize(cuts.groupBy("doc").agg(F.collect_list(F.struct("pos", "lines")).alias("_cuts"))
                       .select(F.col("doc").alias("_doc"), "_cuts"), "passages")
    texts = docs.select(*others)
    # The deletions grow with the corpus, so they are joined by a shuffle at any size, never broadcast.
    joined = texts.join(cuts.hint("merge"), row_id == cuts["_doc"], "left").select(
        *[texts[name] for name in others], cuts["_cuts"].alias("_".join(["_cuts", *others])))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in texts.dtypes)
    return joined.mapInArrow(_without_lines, f"{schema}, removed_lines bigint")
