"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every document gets a bottom-k sketch: the k smallest values of one hash function over its shingles.
Inverted lists of the retained values bring together documents that may be similar, the sketch of
two documents' union estimates their similarity, and the full shingle sets decide.

1. Documents with equal shingle sets form a class; from here on a class is one row.
2. Similar classes share at least a certain part of their sketches. So it is enough to look into the
   lists of each sketch's rarest values; values that occur in one class only cost nothing, and very
   common ones (shared boilerplate) are hardly ever needed.
3. Within a list, pairs pass whose estimated similarity is not far below the limit. The classes
   that they connect form a cluster.
4. Within a cluster, the exact similarity of the full sets decides. Connected components of these
   links are the groups of near-duplicates.

Lists and clusters of any size are cut into blocks of bounded size and every two blocks meet in a
task of their own. Small tables are written before they are joined: then adaptive execution can split
the rows of a hot key over tasks. A task compares its members as matrices and returns a spanning forest, never
pairs: at most one row for each member. Retaining 32 values misses a pair at the very limit with a
chance below one in 10^5, and more similar pairs with a far smaller one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions.components import connected_components
from firmlens.llm.text_arrays import (
    blocks, byte_values, gather, mix, span_hashes, utf8, words,
)
from firmlens.session import materialize

SKETCH_SIZE = 32
# Estimates may lie this far below the limit, in percentage points.
ESTIMATE_MARGIN = 35
# Bounds of one block: members, and shingles over all members.
BLOCK_MEMBERS = 2048
BLOCK_SHINGLES = 500_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes; A-Z count as a-z.

    A text with fewer than ``width`` words has one shingle, all its words; without words it has none.
    """
    data, offsets = utf8(texts)
    starts, ends, first = words(data, offsets)
    hashes = span_hashes(byte_values(data, lower=True), starts, ends)
    counts = np.diff(first)
    counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    begin = gather(first[:-1], counts)
    shingles = span_hashes(hashes, begin, np.minimum(begin + width, np.repeat(first[1:], counts)))
    for part in np.split(shingles.view(np.int64), np.cumsum(counts)[:-1]):
        yield np.unique(part)


def _signature(values: np.ndarray) -> int:
    return int(mix(np.array([mix(values.view(np.uint64)).sum()], np.uint64) + np.uint64(len(values)))
               .view(np.int64)[0])


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*parts, np.zeros(0, np.int64)]))


def _sketches(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                sets = list(shingle_sets(part.column("text"), width))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_signature(s) for s in sets], pa.int64()),
                     _lists([s[:SKETCH_SIZE] for s in sets])],
                    ["doc_id", "n_shingles", "class", "sketch"])
    return run


def _full_sets(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                sets = list(shingle_sets(part.column("text"), width))
                # Another document may carry the same id; its set belongs to another class.
                own = np.array([_signature(s) for s in sets]) == part.column("class").to_numpy()
                part = part.filter(pa.array(own)).drop_columns(["text"])
                yield part.append_column("values", _lists([s for s, k in zip(sets, own) if k]))
    return run


def _common(values: np.ndarray, owner: np.ndarray, members: int) -> np.ndarray:
    """How many values every two members share."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    same = ordered[1:] == ordered[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    column = (np.cumsum(np.concatenate([[True], ~same])) - 1)[shared]
    column, row = np.unique(column, return_inverse=True)[1], owner[order][shared]
    overlap = np.zeros((members, members), np.float32)
    width = max(64, 4_000_000 // members)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        span = slice(*np.searchsorted(column, [begin, begin + width]))
        present = np.zeros((members, min(width, int(column[-1]) + 1 - begin)), np.float32)
        present[row[span], column[span] - begin] = 1
        overlap += present @ present.T
    return overlap


def _union_sizes(sets: list[np.ndarray], sizes: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    """Size of every two members' union, as far as both sketches reach; whole sets reach all values."""
    top = np.iinfo(np.int64).max
    reach = np.array([s[-1] if n > len(s) else top for s, n in zip(sets, sizes)])
    within = np.empty(overlap.shape, np.float32)
    for row, values in zip(within, sets):
        row[:] = np.searchsorted(values, reach, side="right")
    return within + within.T - overlap


def _spanning_links(adjacent: np.ndarray) -> list[tuple[int, int]]:
    """(first member, member) for all members that links connect with an earlier one."""
    links, open_ = [], np.ones(len(adjacent), bool)
    for root in range(len(adjacent)):
        if open_[root]:
            open_[root] = False
            reached = np.array([root])
            while len(reached):
                reached = np.flatnonzero(adjacent[reached].any(axis=0) & open_)
                open_[reached] = False
                links += [(root, int(x)) for x in reached]
    return links


def _links_within(percent: float) -> Callable:
    """Links of at least ``percent`` similarity within each row's members."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                members = batch.column("members")[row].values
                ids, sizes = (members.field(i).to_numpy() for i in (0, 1))
                flat, at = members.field(2).flatten().to_numpy(), members.field(2).value_lengths()
                lengths = at.to_numpy()
                overlap = _common(flat, np.repeat(np.arange(len(ids)), lengths), len(ids))
                union = _union_sizes(np.split(flat, np.cumsum(lengths)[:-1]), sizes, overlap)
                found += [(ids[a], ids[b])
                          for a, b in _spanning_links(100 * overlap >= percent * union)]
            u, v = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])
    return run


def _linked(members: DataFrame, size: Column, percent: float) -> DataFrame:
    """(u, v) that connect the similar members of every group, two blocks at a time.

    ``members`` has group, class, n_shingles and values; ``size`` is the group's size in blocks.
    """
    # Two blocks fit into a task, so a group of that size stays whole.
    count = F.when(size <= 2, F.lit(1)).otherwise(F.ceil(size)).cast("long")
    block = F.pmod(F.xxhash64("class"), F.col("_blocks"))
    met = (members.withColumn("_blocks", count).withColumn("_block", block)
           .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))))
    gathered = met.groupBy("group", F.least("_block", "_other").alias("_low"),
                           F.greatest("_block", "_other").alias("_high")).agg(
        F.collect_list(F.struct("class", "n_shingles", "values")).alias("members"))
    return (gathered.filter(F.size("members") > 1).select("members")
            .mapInArrow(_links_within(percent), "u bigint, v bigint"))


def _candidate_lists(classes: DataFrame, share: float) -> DataFrame:
    """(group, class, n): members of the inverted lists that similar classes must have in common."""
    postings = classes.select("class", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    frequent = materialize(postings.groupBy("value").agg(F.count(F.lit(1)).alias("df"))
                           .filter("df > 1"), "shingle-counts")
    shared = postings.join(frequent, "value")
    needed = F.greatest(F.ceil(F.col("size") * F.lit(share)), F.lit(1))
    # Values in one class only come first and need no list.
    listed = F.greatest(F.size("found") - needed + 1, F.lit(0)).cast("int")
    rarest = (shared.groupBy("class", "size")
              .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("found"))
              .select("class", F.explode(F.slice("found", F.lit(1), listed)).alias("entry"))
              .select("class", F.col("entry.value").alias("value")))
    rarest = materialize(rarest, "shingle-lists")
    # Lists with the same members say the same; one of them is enough.
    lists = materialize(
        rarest.groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"),
             F.sum(F.xxhash64("class").cast("decimal(38,0)")).alias("who"))
        .filter("n > 1").groupBy("n", "who").agg(F.min("value").alias("value")), "shingle-lists")
    return rarest.join(lists, "value").select(F.col("value").alias("group"), "class", "n")


def near_duplicates(docs: DataFrame, width: int = 5, similarity: int = 80) -> DataFrame:
    """Groups of documents that links of at least ``similarity`` percent connect.

    Takes doc_id (bigint) and text; other columns are ignored. Returns for each input row doc_id,
    n_shingles, component_id (the smallest doc_id of its group) and kept (doc_id = component_id).
    Null texts count as empty. Documents without words are alone in their group. Repeated rows, and
    different texts under one id, are each a row of the result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = materialize(texts.mapInArrow(
        _sketches(width), "doc_id bigint, n_shingles bigint, class bigint, sketch array<bigint>"),
        "shingle-sketches")
    classes = materialize(
        sets.filter("n_shingles > 0").groupBy("class").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
            F.first("sketch").alias("sketch")), "shingle-classes")

    estimate = similarity - ESTIMATE_MARGIN
    lists = _candidate_lists(classes, estimate / 100).join(
        classes.select("class", "n_shingles", F.col("sketch").alias("values")), "class")
    clusters = connected_components(
        _linked(lists, F.col("n") / BLOCK_MEMBERS, estimate))

    wanted = materialize(
        classes.drop("sketch").join(clusters, F.col("class") == F.col("node"))
        .select("doc_id", "class", "n_shingles", F.col("root").alias("group")), "shingle-clusters")
    sizes = materialize(wanted.groupBy("group").agg(F.greatest(
        F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES).alias("n")),
        "shingle-clusters")
    wanted = wanted.join(sizes, "group")
    members = texts.join(wanted, "doc_id").select(
        "text", "group", "class", "n_shingles", "n").mapInArrow(
        _full_sets(width),
        "group bigint, class bigint, n_shingles bigint, n double, values array<bigint>")
    groups = connected_components(_linked(members, F.col("n"), similarity))

    joined = materialize(
        classes.select("class", "doc_id").join(groups, F.col("class") == F.col("node"), "left")
        .select("class", "doc_id", F.coalesce("root", "class").alias("root")), "near-duplicates")
    first = materialize(joined.groupBy("root").agg(F.min("doc_id").alias("component_id")),
                        "near-duplicates")
    named = materialize(joined.join(first, "root").select("class", "component_id"),
                        "near-duplicates")
    result = sets.select("doc_id", "n_shingles", "class").join(named, "class", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
