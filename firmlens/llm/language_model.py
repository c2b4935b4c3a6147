"""An interpolated modified Kneser-Ney model, counted in Spark and memory-mapped by the workers.

The model predicts a symbol from its context: a word from the word before it, or a character from
those before it. Tasks count pairs of context and symbol per block of texts and deal the counts out
by context hash as packed arrays. Each receiving task merges one range of hashes and writes sorted
arrays into one file of the shared checkpoint folder: the pairs' hashes and counts, and each context's
totals. Continuation counts of symbols are dealt out and written the same way.

Nothing of the model passes through Spark's driver but file names and a few sums. Workers map only the
pages they look up, so the model may be larger than their memory.

The discounts follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1999).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.llm.text_arrays import blocks, byte_values, mix, span_hashes, utf8, words
from firmlens.session import new_work_folder

# Bytes of text whose pairs are merged in one task.
SHARD_BYTES = 8 << 20
COUNT_BLOCK = 4 << 20
START, END = np.uint64(1), np.uint64(2)
# The arrays of a file in their order; wider ones come first, so that all are aligned.
KINDS = {"pair": np.uint64, "context": np.uint64, "total": np.uint64, "symbol": np.uint64,
         "n": np.uint32, "ones": np.uint32, "twos": np.uint32, "more": np.uint32}
# Every block of texts looks into every file, so a worker keeps the files of a whole model mapped.
MAPPED_FILES = 1 << 14

# For a block of texts: the distinct pairs' contexts and symbols, each event's pair, and where each
# text's events start, then their number.
Found = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
Events = Callable[[pa.RecordBatch], Found]


def word_events(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word after the word before it, and an end after the last; A-Z count as a-z."""
    data, offsets = utf8(batch.column("text"))
    starts, ends, first = words(data, offsets)
    hashes = span_hashes(byte_values(data, lower=True), starts, ends)
    symbols, contexts = np.insert(hashes, first[1:], END), np.insert(hashes, first[:-1], START)
    _, at, which = np.unique(pair_hashes(contexts, symbols), return_index=True, return_inverse=True)
    return contexts[at], symbols[at], which, first + np.arange(len(first))


def character_events(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of UTF-8 after the three before it, apart for each language (column lang)."""
    data, offsets = utf8(batch.column("text"))
    names, at = utf8(batch.column("lang"))
    language = span_hashes(byte_values(names, lower=True), at[:-1], at[1:]) << np.uint64(32)
    codes = np.repeat(language, np.diff(offsets)) | data
    for back in (1, 2, 3):
        codes[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    # A hash table is many times faster here than sorting every byte's code.
    coded = pa.array(codes).dictionary_encode()
    codes, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    language, last = codes >> np.uint64(32) << np.uint64(32), codes & np.uint64(0xFF)
    return mix(codes ^ last), mix(language | last | np.uint64(0x100)), which, offsets


def pair_hashes(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Hashes of pairs that keep the order of their contexts' first 16 bits."""
    return (contexts >> np.uint64(48) << np.uint64(48)) | (mix(contexts + mix(symbols)) >> np.uint64(16))


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(48)) * np.uint64(shards) >> np.uint64(16)).astype(np.int64)


def _save(folder: str, **arrays: np.ndarray) -> str:
    """Write arrays into one file with a name of its own, so that a repeated task can't disturb a reader."""
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
        fs.LocalFileSystem(), folder)
    store.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(np.array([len(arrays.get(kind, ())) for kind in KINDS], np.uint64).tobytes())
        for kind, dtype in KINDS.items():
            if kind in arrays:
                out.write(arrays[kind].astype(dtype).tobytes())
    return name


@lru_cache(maxsize=MAPPED_FILES)
def _mapped(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of one file, mapped from the shared folder or else from an unnamed local copy."""
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
        fs.LocalFileSystem(), folder)
    path = f"{path}/{name}"
    if isinstance(store, fs.LocalFileSystem):
        whole = np.memmap(path, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
            while chunk := source.read(1 << 24):
                copy.write(chunk)
            copy.flush()
            whole = np.memmap(copy, np.uint8, "r")
    # Plain arrays, because slices of a memmap cost several times as much.
    whole, arrays, at = np.asarray(whole), {}, 8 * len(KINDS)
    for (kind, dtype), size in zip(KINDS.items(), whole[:at].view(np.uint64).tolist()):
        arrays[kind] = whole[at:(at := at + size * np.dtype(dtype).itemsize)].view(dtype)
    return arrays


def _merge(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    one, two, three, four = (max(float(n), 1.0) for n in counts)
    share = one / (one + 2 * two)
    return np.clip([0, 1 - 2 * share * two / one, 2 - 3 * share * three / two,
                    3 - 4 * share * four / three], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


@dataclass
class KneserNey:
    """The model's files and sums. ``ends`` is the number of texts that it was counted on."""
    folder: str
    events: Events
    pairs: list[str]
    symbols: list[str]
    pair_counts: np.ndarray
    symbol_counts: np.ndarray
    tokens: int
    distinct: int
    ends: int
    discounts: np.ndarray = field(init=False)
    symbol_discounts: np.ndarray = field(init=False)

    def __post_init__(self):
        self.discounts = _discounts(self.pair_counts[:4])
        self.symbol_discounts = _discounts(self.symbol_counts[:4])

    def look_up(self, names: list[str], key: str, wanted: np.ndarray, *kinds: str) -> list[np.ndarray]:
        """The values of each kind for the wanted hashes, 0 where there is none."""
        distinct, which = np.unique(wanted, return_inverse=True)
        found = [np.zeros(len(distinct)) for _ in kinds]
        edges = np.searchsorted(_shard(distinct, len(names)), np.arange(len(names) + 1))
        for name, start, end in zip(names, edges[:-1], edges[1:]):
            if start < end and len(keys := (arrays := _mapped(self.folder, name))[key]):
                at = np.minimum(np.searchsorted(keys, distinct[start:end]), len(keys) - 1)
                hit = keys[at] == distinct[start:end]
                for values, kind in zip(found, kinds):
                    values[start:end][hit] = arrays[kind][at[hit]]
        return [values[which] for values in found]

    def log10(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The log10 probability of each symbol in its context."""
        count, = self.look_up(self.pairs, "pair", pair_hashes(contexts, symbols), "n")
        total, *follow = self.look_up(self.pairs, "context", contexts, "total", "ones", "twos", "more")
        before, = self.look_up(self.symbols, "symbol", symbols, "n")
        lower, all_pairs = self.symbol_discounts, max(int(self.pair_counts[4]), 1)
        spared = float(lower[1:] @ [*self.symbol_counts[:2], self.symbol_counts[4] - self.symbol_counts[:2].sum()])
        single = (np.maximum(before - lower[np.minimum(before, 3).astype(int)], 0)
                  + max(spared, 1) / (self.symbol_counts[4] + 1)) / all_pairs
        rest = sum(d * n for d, n in zip(self.discounts[1:], follow))
        known = np.maximum(total, 1)
        seen = np.maximum(count - self.discounts[np.minimum(count, 3).astype(int)], 0) / known
        return np.log10(np.where(total > 0, seen + rest / known * single, single))


def _dealt(keys: np.ndarray, shards: int, *arrays: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Arrays in the order of ``keys``, cut into the ranges of the shards."""
    edges = np.searchsorted(_shard(keys, shards), np.arange(shards + 1))
    for shard, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
        if start < end:
            yield shard, [a[start:end].tobytes() for a in arrays]


def _joined(row: pa.Scalar, *dtypes: type) -> list[np.ndarray]:
    """The arrays of one shard from all tasks, end to end."""
    return [np.frombuffer(b"".join(x.as_buffer() for x in row.values.field(i)), dtype)
            for i, dtype in enumerate(dtypes)]


def _tail(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, and how many there are."""
    return [*np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist(), len(counts)]


def train(texts: DataFrame, events: Events,
          chosen: Callable[[pa.RecordBatch, Found], np.ndarray] | None = None,
          shard_bytes: int | None = None) -> KneserNey:
    """Count a model on the rows of ``texts``, which have the columns that ``events`` reads.

    ``chosen`` may decide from a block and its events which of its texts count (for models without end
    events). Null texts count as empty. Without rows every symbol is equally likely. ``shard_bytes`` of text
    have their pairs merged in one task, SHARD_BYTES unless given.
    """
    size = texts.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    shards = min((size[0] or 0) // (shard_bytes or SHARD_BYTES) + 1, 1 << 16)
    folder = new_work_folder(texts.sparkSession, "language-model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", COUNT_BLOCK):
                contexts, symbols, which, first = found = events(part)
                if chosen:
                    which = which[np.repeat(chosen(part, found), np.diff(first))]
                n = np.bincount(which, minlength=len(contexts)).astype(np.uint32)
                contexts, symbols, n = contexts[n > 0], symbols[n > 0], n[n > 0]
                order = np.argsort(contexts)
                rows = list(_dealt(contexts[order], shards, contexts[order], symbols[order], n[order]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()),
                     *(pa.array([r[1][i] for r in rows], pa.binary()) for i in range(3))], ["shard", "a", "b", "c"])

    def merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, row in zip(batch.column("shard").to_pylist(), batch.column("parts")):
                contexts, symbols, n = _joined(row, np.uint64, np.uint64, np.uint32)
                pairs, at = np.unique(pair_hashes(contexts, symbols), return_index=True)
                merged, n = _merge(pair_hashes(contexts, symbols), n.astype(np.int64))
                contexts, symbols = contexts[at], symbols[at]
                keys, total, *follow = _merge(contexts, n, n == 1, n == 2, n > 2) if len(n) else [contexts] * 5
                name = _save(folder, pair=merged, n=n, context=keys, total=total,
                             **dict(zip(("ones", "twos", "more"), follow)))
                before, contexts_of = np.unique(symbols, return_counts=True)
                rows = list(_dealt(before, shards, before, contexts_of.astype(np.uint32)))
                words_, starts = int(total.sum()), int(total[keys == START].sum())
                first = [name, shard, [*_tail(n), words_ - starts, int((keys != START).sum())]]
                table = [[*first, -1, b"", b""], *([None, None, None, s, a, b] for s, (a, b) in rows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*table), (
                        pa.string(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()))],
                    ["name", "shard", "sums", "to", "a", "b"])

    def merge_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, row in zip(batch.column("to").to_pylist(), batch.column("parts")):
                keys, n = _merge(*_joined(row, np.uint64, np.uint32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_save(folder, symbol=keys, n=n)]), pa.array([shard]),
                     pa.array([_tail(n)], pa.list_(pa.int64()))], ["name", "shard", "sums"])

    counted = texts.mapInArrow(count, "shard bigint, a binary, b binary, c binary").groupBy("shard").agg(
        F.collect_list(F.struct("a", "b", "c")).alias("parts"))
    merged_path = f"{folder}-merged"
    counted.mapInArrow(merge_pairs, "name string, shard bigint, sums array<bigint>, to bigint, a binary, "
                       "b binary").write.parquet(merged_path)
    merged = texts.sparkSession.read.parquet(merged_path)
    pair_files = merged.filter("name is not null").select("name", "shard", "sums").collect()
    symbol_files = merged.filter("to >= 0").groupBy("to").agg(
        F.collect_list(F.struct("a", "b")).alias("parts")).mapInArrow(
        merge_symbols, "name string, shard bigint, sums array<bigint>").collect()

    def in_order(files: list) -> list[str]:
        names = {row["shard"]: row["name"] for row in files}
        empty = _save(folder) if len(names) < shards else ""
        return [names.get(shard, empty) for shard in range(shards)]

    pair_sums = np.sum([row["sums"] for row in pair_files] or [[0] * 7], axis=0)
    symbol_sums = np.sum([row["sums"] for row in symbol_files] or [[0] * 5], axis=0)
    return KneserNey(folder, events, in_order(pair_files), in_order(symbol_files), pair_sums[:5],
                     symbol_sums, int(pair_sums[5]), int(pair_sums[6]), size[1])


def score_events(model: KneserNey, found: Found) -> tuple[np.ndarray, np.ndarray]:
    """The log10 probability of each text and its number of events, given the events of a block."""
    contexts, symbols, which, first = found
    total = np.concatenate([[0], np.cumsum(model.log10(contexts, symbols)[which])])
    return total[first[1:]] - total[first[:-1]], np.diff(first)


def score_block(model: KneserNey, part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The same for a block of texts."""
    return score_events(model, model.events(part))
