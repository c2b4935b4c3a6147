"""Exact top-k search by inner product, without ranking all scores.

For every query, histograms of its scores over all candidates narrow down the k-th best score: each
round counts the scores per bin, keeps the one bin that holds the k-th score and divides it again.
Once the value is known, a last pass returns the better scores and as many ties as are still needed,
those with the smallest ids.

Candidates and queries come in blocks of vectors, so a task multiplies two matrices and returns one
histogram per query. Scores are computed anew in each round; nothing as long as queries times
candidates is ever stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.session import materialize

SCALE = 256
BINS = 64
BLOCK_VECTORS = 2048
# Scores beyond this count as this; they don't fit into 64 bits.
LARGEST = 1 << 62
# Below every score: a query with fewer candidates than asked for takes them all.
_LOWEST = -(1 << 60)


def _scaled(vectors: DataFrame) -> DataFrame:
    """(id, dims, values): whole-numbered components of the vectors whose components are all finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
            .select(F.col("vec_id").cast("bigint").alias("id"), F.size("embedding").alias("dims"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
                    .alias("values")))


def _paired(state: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Every block of queries beside every block of candidates with vectors of the same length."""
    size = F.lit(state.count() // BLOCK_VECTORS + 1)
    queries = (state.groupBy("dims", F.pmod(F.xxhash64("id"), size).alias("part"))
               .agg(F.collect_list(F.struct("id", "values", "low", "need")).alias("queries"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))))
    # Vectors take many times their size in files, so a table that looks small must not be broadcast.
    return queries.join(candidates.hint("merge"), ["dims", "block"]).select("queries", "candidates")


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Query ids, their lower limits and needed counts, candidate ids in order, and all scores."""
    for batch in batches:
        for row in range(batch.num_rows):
            queries, candidates = (batch.column(c)[row].values for c in ("queries", "candidates"))
            query_ids, low, need = (queries.field(i).to_numpy() for i in (0, 2, 3))
            ids = candidates.field(0).to_numpy()
            left, right = (x.field(1).flatten().to_numpy().reshape(len(x), -1).astype(np.float64)
                           for x in (queries, candidates))
            order = np.argsort(ids)
            ids, scores = ids[order], left @ right[order].T
            np.clip(scores, -LARGEST, LARGEST, out=scores)
            scores[query_ids[:, None] == ids[None, :]] = -np.inf
            yield query_ids, low, need, ids, scores


def _histograms(width: int):
    """Counts of scores in each query's BINS bins of ``width`` values from its lower limit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_ids, low, _, _, scores in _scores(batches):
            bins = np.floor((scores - low[:, None]) / width)
            inside = (bins >= 0) & (bins < BINS)
            flat = (bins + np.arange(len(low))[:, None] * BINS)[inside].astype(np.int64)
            counts = np.bincount(flat, minlength=len(low) * BINS)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[used // BINS]), pa.array(used % BINS), pa.array(counts[used])],
                ["id", "bin", "n"])
    return run


def _best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores above each query's k-th value, and of those equal to it the needed smallest ids."""
    for query_ids, low, need, ids, scores in _scores(batches):
        ties = scores == low[:, None]
        taken = (scores > low[:, None]) | ties & (np.cumsum(ties, axis=1) <= need[:, None])
        query, candidate = np.nonzero(taken & np.isfinite(scores))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[query]), pa.array(ids[candidate]),
             pa.array(scores[query, candidate].astype(np.int64))], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query vector with the rows of ``vectors``.

    Both have vec_id and embedding; other columns are ignored. Components are scaled to whole numbers
    by floor(256 * x), so scores are whole, exact below 2^53 and at most 2^62. Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id. Rows with a query's own id are no candidates of
    it, a repeated query counts once, and vectors of another length are not compared. Vectors that
    are null, empty or hold null or non-finite components take no part.
    """
    scaled = materialize(_scaled(vectors), "vectors")
    norm = F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    size = scaled.agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("norm")).first()
    count = size["n"] // BLOCK_VECTORS + 1
    candidates = materialize(
        scaled.groupBy("dims", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block"))
        .agg(F.collect_list(F.struct("id", "values")).alias("candidates")), "vector-blocks")

    asked = _scaled(queries).dropDuplicates(["id"])
    # No score of two vectors is beyond the largest product of a vector with itself.
    largest = min(int(max(size["norm"] or 0, asked.agg(F.max(norm)).first()[0] or 0)), LARGEST)
    width = 1
    while width * BINS <= 2 * largest:
        width *= BINS
    state = materialize(asked.withColumn("low", F.lit(-largest).cast("bigint"))
                        .withColumn("need", F.lit(k).cast("bigint")), "vector-queries")
    while width:
        counts = _paired(state, candidates, count).mapInArrow(
            _histograms(width), "id bigint, bin bigint, n bigint").groupBy("id", "bin").agg(
            F.sum("n").alias("n"))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        # The bin where the count from the top reaches what is needed.
        reached = (counts.withColumn("above", F.sum("n").over(down) - F.col("n"))
                   .join(state.select("id", "need"), "id")
                   .filter((F.col("above") < F.col("need")) & (F.col("above") + F.col("n") >= F.col("need")))
                   .select("id", "bin", "above"))
        state = materialize(
            state.join(reached, "id", "left").select(
                "id", "dims", "values",
                F.coalesce(F.col("low") + F.col("bin") * width, F.lit(_LOWEST)).alias("low"),
                (F.col("need") - F.coalesce("above", F.lit(0))).alias("need")), "vector-queries")
        width //= BINS

    found = _paired(state, candidates, count).mapInArrow(
        _best, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
