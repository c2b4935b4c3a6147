"""Short codes for vectors: every part of a vector becomes the index of its nearest codebook entry.

Codebooks come from k-means over the parts at each position. Most parts keep their entry from round to
round, and adaptive distance bounds (Drake and Hamerly, "Accelerated k-means with adaptive distance
bounds", 2012) prove it without computing distances. With every part are stored its nearest entries in
order: an upper bound for the distance to the first, lower bounds for the others, and one outer bound for
all that are not listed. When the entries move, the bounds give way by as much. Only where a lower bound
falls to the upper one are distances computed, for the listed entries if the outer bound allows it. Lists
shrink as the codebooks settle. Near ties are decided in whole numbers, so rounding never matters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.session import WrittenState

SCALE = 4096
# Scaled components beyond this count as this: their errors are beyond 64 bits anyway.
LARGEST = 1 << 40
BLOCK_VECTORS = 1024
MAX_ERROR = (1 << 63) - 1
# Bounds are stored as 32-bit numbers; they give way by this share to stay on the safe side.
_SLACK = 1e-6
# Distances closer than this share may be a tie.
_TIE = 1e-9
# Below this size, squared distances of 64 components fit into 64-bit integers.
_SMALL = 1 << 27


@dataclass
class Codebooks:
    """``entries`` has the axes part, entry and component; ``moved`` is how far each entry moved last."""
    entries: np.ndarray
    moved: np.ndarray

    def updated(self, totals: dict[tuple[int, int, int], tuple[int, int]]) -> "Codebooks":
        """Codebooks of the parts' averages, rounded down; ``totals`` has sum and count by place."""
        entries = self.entries.copy()
        for place, (total, count) in totals.items():
            entries[place] = total // count
        moved = np.sqrt(((entries - self.entries).astype(float) ** 2).sum(axis=2))
        return Codebooks(entries, moved * (1 + _SLACK))


@dataclass
class Bounds:
    """For each part its nearest entries in order, and a bound for each, then the outer bound."""
    near: np.ndarray
    limit: np.ndarray

    def cut(self, width: int) -> "Bounds":
        """Lists of ``width`` entries; the others' bounds become part of the outer bound."""
        outer = self.limit[:, width:].min(axis=1, keepdims=True)
        return Bounds(self.near[:, :width], np.hstack([self.limit[:, :width], outer]))


def whole_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """The scaled components of all parts, one row for each part of each vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    rows = len(vectors) * parts
    return values.reshape(rows, len(values) // max(rows, 1))


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances, as Python's integers if they need more than 64 bits."""
    difference = parts - entries
    if difference.size and np.abs(difference).max() > _SMALL:
        difference = difference.astype(object)
    return (difference * difference).sum(axis=-1)


def search_all(values: np.ndarray, entries: np.ndarray, width: int) -> Bounds:
    """The nearest entries of each part from all distances; ``entries`` has each part's own codebook."""
    distance = ((values[:, None] - entries).astype(np.float64) ** 2).sum(axis=2)
    order = np.argsort(distance, axis=1, kind="stable")
    if distance.shape[1] > 1:
        first, second = np.take_along_axis(distance, order[:, :2], axis=1).T
        close = np.flatnonzero(second - first <= _TIE * second)
        exact = squared(values[close, None], entries[close])
        ranked = distance.copy()
        ranked[close, exact.argmin(axis=1).astype(np.int64)] = -1
        order[close] = np.argsort(ranked[close], axis=1, kind="stable")
    distance = np.sqrt(np.take_along_axis(distance, order, axis=1))
    limit = np.hstack([distance[:, :1] * (1 + _SLACK), distance[:, 1:] * (1 - _SLACK),
                       np.full((len(values), 1), np.inf)])
    return Bounds(order.astype(np.uint8), limit).cut(width)


def reassign(values: np.ndarray, bounds: Bounds, codebooks: Codebooks) -> np.ndarray:
    """Brings ``bounds`` up to date after the entries moved; returns how many entries each part needed."""
    near, limit = bounds.near, bounds.limit
    width = near.shape[1]
    book = np.arange(len(values)) % len(codebooks.entries)
    moved = np.hstack([codebooks.moved[book[:, None], near], codebooks.moved.max(axis=1)[book, None]])
    give = _SLACK * (np.where(np.isfinite(limit), limit, 0) + moved)
    limit[:, 0] += moved[:, 0] + give[:, 0]
    limit[:, 1:] -= moved[:, 1:] + give[:, 1:]
    needed = np.ones(len(values), np.int8)

    open_ = np.flatnonzero(limit[:, 0] >= limit[:, 1:].min(axis=1))
    own = codebooks.entries[book[open_], near[open_, 0]]
    limit[open_, 0] = np.sqrt(((values[open_] - own).astype(np.float64) ** 2).sum(axis=1)) * (1 + _SLACK)
    open_ = open_[limit[open_, 0] >= limit[open_, 1:].min(axis=1)]

    inside = open_[limit[open_, 0] < limit[open_, width]]
    if len(inside):
        needed[inside] = width - (limit[inside, 0, None] >= limit[inside, width - 1:0:-1]).argmax(axis=1)
    distance = np.sqrt(((values[inside, None] - codebooks.entries[book[inside, None], near[inside]])
                        .astype(np.float64) ** 2).sum(axis=2))
    order = np.argsort(distance, axis=1, kind="stable")
    distance = np.take_along_axis(distance, order, axis=1)
    near[inside] = np.take_along_axis(near[inside], order, axis=1)
    limit[inside, 0] = distance[:, 0] * (1 + _SLACK)
    limit[inside, 1:width] = distance[:, 1:] * (1 - _SLACK)

    # Near ties may go to an entry with a lower index, so they need all distances too.
    tied = inside[limit[inside, 0] >= limit[inside, 1:].min(axis=1)]
    outside = np.union1d(open_[limit[open_, 0] >= limit[open_, width]], tied)
    found = search_all(values[outside], codebooks.entries[book[outside]], width)
    near[outside], limit[outside] = found.near, found.limit
    needed[outside] = width
    return needed


def _lists(values: np.ndarray, rows: int) -> pa.Array:
    """``values`` as one list for each of ``rows`` vectors."""
    offsets = np.linspace(0, values.size, rows + 1).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(values).reshape(-1))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_VECTORS):
            yield batch.slice(start, BLOCK_VECTORS)


def _assigned(codebooks: Codebooks, before: int, width: int) -> Callable:
    """Assigns all parts and stores lists of ``width`` entries; ``before`` is their width so far, or 0."""
    parts = len(codebooks.entries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            values = whole_parts(batch.column("embedding"), parts)
            if before:
                near, limit = (batch.column(c).flatten().to_numpy() for c in ("near", "bounds"))
                bounds = Bounds(near.reshape(len(values), -1).astype(np.uint8),
                                limit.reshape(len(values), -1).astype(np.float64)).cut(width)
                needed = reassign(values, bounds, codebooks)
            else:
                bounds = search_all(values, codebooks.entries[np.arange(len(values)) % parts], width)
                needed = np.full(len(values), width, np.int8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("embedding"),
                 _lists(bounds.near.astype(np.int16), batch.num_rows),
                 _lists(bounds.limit.astype(np.float32), batch.num_rows),
                 pa.array(needed.reshape(batch.num_rows, parts).max(axis=1))],
                ["vec_id", "label", "embedding", "near", "bounds", "needed"])
    return run


def _totals(parts: int) -> Callable:
    """Sums and counts of the parts that each entry has, by part, entry and component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            values = whole_parts(batch.column("embedding"), parts)
            entry = batch.column("near").flatten().to_numpy().reshape(len(values), -1)[:, 0]
            place = (np.arange(len(values)) % parts) * 256 + entry
            used, slot, count = np.unique(place, return_inverse=True, return_counts=True)
            # Exact: no sum of a block's components reaches 2^53.
            total = np.stack([np.bincount(slot, column, len(used)) for column in values.T], axis=1)
            size = values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(used // 256, size)), pa.array(np.repeat(used % 256, size)),
                 pa.array(np.tile(np.arange(size), len(used))), pa.array(total.reshape(-1).astype(np.int64)),
                 pa.array(np.repeat(count, size))], ["part", "entry", "component", "total", "n"])
    return run


def _coded(codebooks: Codebooks, before: int, width: int) -> Callable:
    """The vectors' codes, and their squared distances from what the codes stand for."""
    parts = len(codebooks.entries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _assigned(codebooks, before, width)(batches):
            values = whole_parts(batch.column("embedding"), parts)
            codes = batch.column("near").flatten().to_numpy().reshape(len(values), -1)[:, 0]
            errors = squared(values, codebooks.entries[np.arange(len(values)) % parts, codes])
            errors = [min(int(e), MAX_ERROR) for e in errors.astype(object).reshape(-1, parts).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([row.tobytes() for row in codes.astype(np.uint8).reshape(-1, parts)], pa.binary()),
                 pa.array(errors, pa.int64())], ["vec_id", "label", "code", "error"])
    return run


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6
             ) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``parts`` bytes for all vectors, and the codebooks (part, entry, component) in whole numbers.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Components are scaled to
    floor(4096 * x). At most 256 ``entries`` start as the parts of the vectors with the smallest vec_id, are
    fewer if there are fewer vectors, and change in ``rounds`` rounds. Ties go to the entry with the lower index.

    Returns vec_id, label, code and error, the squared distance in all (at most 2^63 - 1), for every row
    but those whose vector is null or empty, holds null or non-finite components, can't be cut into equal
    parts, or has another length than the first.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", "embedding").filter(
        (F.size("embedding") > 0) & (F.size("embedding") % parts == 0) & finite)
    order = [F.col("vec_id").asc_nulls_last(), "embedding"]
    length = usable.orderBy(*order).select(F.size("embedding")).limit(1).toArrow()[0].to_pylist()
    usable = usable.filter(F.size("embedding") == (length[0] if length else 0))
    first = usable.orderBy(*order).select("embedding").limit(entries).toArrow()[0].combine_chunks()
    start = whole_parts(first, parts)
    start = start.reshape(len(first), parts, start.shape[1]).transpose(1, 0, 2)
    codebooks = Codebooks(start, np.zeros(start.shape[:2]))

    kept = ", ".join(f"{c} {usable.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    schema = (f"{kept}, embedding {usable.schema['embedding'].dataType.simpleString()}, near array<smallint>, "
              "bounds array<float>, needed tinyint")
    written, state, before = WrittenState("vector-bounds"), usable, 0
    width = min(max(entries // 2, 2), max(len(first), 1))
    for _ in range(rounds if len(first) else 0):
        state = written.replace(state.mapInArrow(_assigned(codebooks, before, width), schema))
        before = width
        totals = state.select("embedding", "near").mapInArrow(
            _totals(parts), "part bigint, entry bigint, component bigint, total bigint, n bigint").groupBy(
            "part", "entry", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).collect()
        codebooks = codebooks.updated({tuple(row[:3]): (int(row[3]), row[4]) for row in totals})
        # The next lists are as long as nine of ten vectors needed them to be.
        needed = state.agg(F.percentile_approx("needed", 0.9)).first()[0]
        width = min(width, max(needed, entries // 8, 2))
    coded = state.mapInArrow(_coded(codebooks, before, width), f"{kept}, code binary, error bigint")
    return coded, codebooks.entries
