"""Packing tokenized documents into as few training sequences of a fixed length as possible.

Only a table of lengths decides how pieces are combined: how many pieces there are of each length up
to the sequence length, a few thousand numbers at any scale. Starting from the longest piece, the gap
behind it is filled exactly where one, two or three available lengths add up to it; else the longest
piece that fits goes in and the smaller gap is tried again. One combination is used as many times as
its lengths last.

Spark then numbers the pieces within each length, and a number leads to its place in a sequence.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.llm.bpe import encoded_blocks, vocabulary
from firmlens.llm.text_arrays import gather
from firmlens.session import materialize

# About this many pieces of one length are numbered in one task.
NUMBERED_TOGETHER = 100_000


def _largest_pair(free: np.ndarray, gap: int) -> tuple[int, int] | None:
    """Two available lengths that add up to ``gap``, the longer one as long as possible."""
    if gap < 2:
        return None
    shorter = np.arange(1, gap // 2 + 1)
    fits = (free[shorter] > 0) & (free[gap - shorter] > (shorter * 2 == gap))
    at = int(np.argmax(fits))
    return (gap - at - 1, at + 1) if fits[at] else None


def _exact_fill(free: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``."""
    if free[gap]:
        return (gap,)
    if pair := _largest_pair(free, gap):
        return pair
    for longest in np.flatnonzero(free[:gap])[::-1].tolist():
        if longest * 3 < gap:
            break
        free[longest] -= 1
        pair = _largest_pair(free, gap - longest)
        free[longest] += 1
        if pair:
            return (longest, *pair)
    return None


def combine_lengths(counts: np.ndarray) -> list[tuple[int, Counter]]:
    """(times, how many pieces of each length) for sequences that use up all ``counts``.

    ``counts[n]`` is the number of pieces of length n; the last index is the sequence length.
    """
    free, capacity, combinations = counts.copy(), len(counts) - 1, []
    while len(lengths := np.flatnonzero(free)):
        parts = Counter([int(lengths[-1])])
        free[lengths[-1]] -= 1
        gap = capacity - int(lengths[-1])
        while gap:
            exact = _exact_fill(free, gap)
            fitting = exact or np.flatnonzero(free[:gap + 1])[-1:].tolist()
            if not fitting:
                break
            for length in fitting:
                free[length] -= 1
                gap -= length
                parts[length] += 1
        more = min(int(free[length]) // n for length, n in parts.items())
        for length, n in parts.items():
            free[length] -= more * n
        combinations.append((more + 1, parts))
    return combinations


def _places(counts: np.ndarray) -> np.ndarray:
    """Rows of length, first number, pieces per sequence, first sequence and first offset, sorted."""
    used, sequence, rows = np.zeros(len(counts), np.int64), 0, []
    for times, parts in combine_lengths(counts):
        offset = 0
        for length, n in parts.items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += times * n
            offset += length * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, tokenizer: str, sequence_tokens: int = 2048, end_id: int = 0,
               keep_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``sequence_tokens`` token ids, ``end_id`` behind each document.

    Returns doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers) and, if asked for, ids. Only longer documents are
    cut; their first piece takes what is left over, so all others are full.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, at in encoded_blocks(batches, vocabulary(shared.value)):
            ids = np.insert(ids, at[1:], np.uint32(end_id)).astype("<u4")
            at = at + np.arange(len(at))
            totals = np.diff(at)
            pieces = -(-totals // sequence_tokens)
            owner, piece = np.repeat(np.arange(len(totals)), pieces), gather(0 * pieces, pieces)
            first = (totals - 1) % sequence_tokens + 1
            start = np.where(piece > 0, first[owner] + (piece - 1) * sequence_tokens, 0)
            length = np.where(piece > 0, sequence_tokens, first[owner])
            begin = at[owner] + start
            sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(begin.tolist(), length.tolist())]
            columns = [part.column("doc_id").take(pa.array(owner)), pa.array(piece.astype(np.int32)),
                       pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            if keep_ids:
                edges = np.append(begin, at[-1]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(edges, ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    schema += ", ids array<int>" if keep_ids else ""
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)


def pack(pieces: DataFrame, sequence_tokens: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset, their place in sequences of ``sequence_tokens``.

    ``pieces`` comes from ``cut_pieces``. Pieces lie in a sequence without gaps from offset 0.
    Sequences are numbered from 0. Repeated rows are packed as often as they occur.
    """
    pieces = materialize(pieces, "pieces")
    lengths = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for row in lengths:
        counts[row["length"]] = row["n"]
    places = _places(counts)

    # Numbers within a length: within a bucket of its pieces first, then behind the buckets before.
    buckets = int(counts.max()) // NUMBERED_TOGETHER + 1
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets))
    numbered = pieces.withColumn("bucket", bucket).withColumn("within", F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")) - 1)
    before = (pieces.groupBy("length", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
              .select("length", "bucket", (F.sum("n").over(
                  Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before")))
    numbered = numbered.join(before, ["length", "bucket"]).withColumn(
        "number", F.col("before") + F.col("within"))
    # Each combination uses up a length or nearly so: a few thousand entries in all, at any scale.
    by_length: dict[int, list[tuple[int, ...]]] = {}
    for length, *entry in places.tolist():
        by_length.setdefault(length, []).append(tuple(entry))
    table = pieces.sparkSession.createDataFrame(
        list(by_length.items()), "length bigint, entries array<struct<first: bigint, n: bigint, sequence: bigint, at: bigint>>")
    placed = numbered.join(F.broadcast(table), "length").withColumn(
        "entry", F.element_at(F.filter("entries", lambda x: x["first"] <= F.col("number")), -1))
    turn = F.col("number") - F.col("entry.first")
    return placed.select(
        *pieces.columns, (F.col("entry.sequence") + F.expr("(number - entry.first) div entry.n")).alias("sequence_id"),
        (F.col("entry.at") + turn % F.col("entry.n") * F.col("length")).alias("offset"))
