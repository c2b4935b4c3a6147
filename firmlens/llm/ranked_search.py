"""Ranked full-text search: the best documents for each query by BM25-like whole-numbered scores.

Best Position Algorithm (Akbarinia et al., "Best Position Algorithms for Top-k Queries", VLDB 2007).
Every term has a list of documents in order of impact. The search goes down the lists of a query's terms,
looks up each document it meets in all other lists at once, and remembers which positions it has seen. Up
to a list's best position everything is seen, whether the search read that far or met the documents
elsewhere. So no unseen document can score more than the sum of the impacts at the best positions, and
the search ends when that sum lies strictly below the k-th best score; an equal one could still win a tie.

Documents are tokenized once, into blocks of postings of the terms that the queries use. Each task goes
through its blocks with the k-th best scores of the blocks before as a floor, so later ones end sooner,
and returns at most k documents for each query. Spark ranks those.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.llm.text_arrays import blocks, byte_values, gather, span_hashes, terms, utf8
from firmlens.session import materialize

# Queries that are searched together: their terms and best scores are held in every task.
QUERIES_AT_ONCE = 1000
# Postings that are searched together.
BLOCK_POSTINGS = 2_000_000
# Documents that the search takes from each list before it computes the limit anew.
STEP = 16


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the index of each text's first, then their number.

    Terms are the runs of letters and digits, with A-Z as a-z.
    """
    data, offsets = utf8(texts)
    starts, ends, first = terms(data, offsets)
    return span_hashes(byte_values(data, lower=True), starts, ends), first


@dataclass(frozen=True)
class Postings:
    """Documents with their lengths in terms; posting i says that ``term`` i is ``tf`` times in ``doc`` i.

    Postings lie in the order of their documents.
    """
    ids: np.ndarray
    lengths: np.ndarray
    term: np.ndarray
    doc: np.ndarray
    tf: np.ndarray


def _tokenized(vocabulary: np.ndarray):
    """One row of postings for each block of documents; a term is its index in ``vocabulary``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                hashes, first = term_hashes(part.column("text"))
                index = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                used = vocabulary[index] == hashes
                doc = np.repeat(np.arange(part.num_rows), np.diff(first))[used]
                pairs, tf = np.unique(doc * len(vocabulary) + index[used], return_counts=True)
                columns = [part.column("doc_id").to_numpy(), np.diff(first), pairs % len(vocabulary),
                           pairs // len(vocabulary), tf]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c.astype(np.int64)], pa.list_(pa.int64())) for c in columns],
                    list(Postings.__dataclass_fields__))
    return run


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the batch's documents hold each term."""
    for batch in batches:
        term, n = np.unique(batch.column("term").flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n)], ["term", "n"])


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[Postings]:
    """Blocks of about BLOCK_POSTINGS postings; a document is never cut."""
    def joined(rows: list[list[np.ndarray]]) -> Postings:
        start = np.cumsum([0, *(len(row[0]) for row in rows)])
        ids, lengths, term, doc, tf = (np.concatenate(c) for c in zip(*(
            (row[0], row[1], row[2], row[3] + at, row[4]) for row, at in zip(rows, start))))
        return Postings(ids, lengths, term, doc, tf)

    held, postings = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            held.append([column[i].values.to_numpy() for column in batch.columns])
            postings += len(held[-1][2])
            if postings >= BLOCK_POSTINGS:
                yield joined(held)
                held, postings = [], 0
    if held:
        yield joined(held)


class ImpactLists:
    """One block's postings by document, and for each term its documents by falling impact.

    A term's impact in a document is 10^9 tf div (1000 tf + 20 m), where m grows with the document's length
    from 50, and is 100 for a document of average length.
    """

    def __init__(self, postings: Postings, n_terms: int, documents: int, all_terms: int):
        self.ids = postings.ids
        # In Python's integers: the product can pass 64 bits in a large corpus.
        m = 50 + np.array([50 * int(n) * documents // all_terms for n in postings.lengths], np.int64)
        self.term = postings.term
        self.impact = 1_000_000_000 * postings.tf // (1000 * postings.tf + 20 * m[postings.doc])
        self.first = np.searchsorted(postings.doc, np.arange(len(self.ids) + 1))
        order = np.lexsort((-self.impact, self.term))
        self.docs_down, self.impact_down = postings.doc[order], self.impact[order]
        self.list_start = np.searchsorted(self.term[order], np.arange(n_terms + 1))

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Direct access: the documents' whole scores, from all their postings."""
        lengths = self.first[docs + 1] - self.first[docs]
        at = gather(self.first[docs], lengths)
        total = np.concatenate([[0], np.cumsum(weights[self.term[at]] * self.impact[at])])
        end = np.cumsum(lengths)
        return total[end] - total[end - lengths]

    def best(self, query: np.ndarray, weights: np.ndarray, k: int, top: tuple[np.ndarray, np.ndarray]
             ) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the k best documents of this block and of ``top``, the best ones so far.

        ``query`` are the query's terms; ``weights`` holds the weight of every term, 0 for other terms.
        """
        lists = [(self.docs_down[a:b], self.impact_down[a:b], weights[term]) for term in query
                 for a, b in [self.list_start[term:term + 2]] if b > a and weights[term] > 0]
        position = [0] * len(lists)
        seen = np.zeros(len(self.ids), bool)
        while lists:
            limit = 0
            for i, (docs, impact, weight) in enumerate(lists):
                # The best position moves over all documents seen since.
                while position[i] < len(docs):
                    ahead = seen[docs[position[i]:position[i] + 4 * STEP]]
                    unseen = int(ahead.argmin())
                    if not ahead[unseen]:
                        position[i] += unseen
                        limit += int(weight * impact[position[i]])
                        break
                    position[i] += len(ahead)
            if limit == 0 or len(top[0]) >= k and limit < top[0][-1]:
                break
            met = np.unique(np.concatenate([docs[at:at + STEP] for (docs, _, _), at in zip(lists, position)]))
            met = met[~seen[met]]
            seen[met] = True
            scores = np.concatenate([top[0], self.scores(met, weights)])
            ids = np.concatenate([top[1], self.ids[met]])
            order = np.lexsort((ids, -scores))[:k]
            top = scores[order], ids[order]
        return top


def _searched(queries: list[np.ndarray], weights: np.ndarray, k: int, documents: int, all_terms: int):
    """The k best documents of each query among a task's documents, as (query, doc_id, score)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        own = np.zeros(len(weights), np.int64)
        for postings in _joined(batches):
            lists = ImpactLists(postings, len(weights), documents, all_terms)
            for i, query in enumerate(queries):
                own[query] = weights[query]
                top[i] = lists.best(query, own, k, top[i])
                own[query] = 0
        for i, (scores, ids) in enumerate(top):
            found = scores > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(found.sum(), i)), pa.array(ids[found]), pa.array(scores[found])],
                ["query", "doc_id", "score"])
    return run


def _search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``search`` for queries that fit into every task."""
    spark = docs.sparkSession
    rows = queries.select("item_id", "text").toArrow()
    hashes, first = term_hashes(rows["text"].combine_chunks())
    of_item: dict[int, list[np.ndarray]] = {}
    for item, a, b in zip(rows["item_id"].to_pylist(), first[:-1], first[1:]):
        of_item.setdefault(item, []).append(hashes[a:b])
    vocabulary = np.unique(np.append(hashes, np.uint64(0)))
    asked = [np.searchsorted(vocabulary, np.unique(np.concatenate(parts))) for parts in of_item.values()]

    schema = ", ".join(f"{name} array<bigint>" for name in Postings.__dataclass_fields__)
    postings = materialize(docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(
        _tokenized(vocabulary), schema), "postings")
    size = postings.select(F.explode("lengths").alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("terms"), F.count_if(F.col("n") > 0).alias("documents")).first()
    counts = postings.select("term").mapInArrow(_document_counts, "term bigint, n bigint").groupBy("term").agg(
        F.sum("n").alias("n")).toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[counts["term"].to_numpy()] = [
        math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * n + 1))) for n in counts["n"].to_pylist()]

    found = postings.mapInArrow(_searched(asked, weights, k, size["documents"], max(size["terms"], 1)),
                                "query bigint, doc_id bigint, score bigint")
    items = spark.createDataFrame(list(enumerate(of_item)), f"query bigint, item_id {queries.schema['item_id'].dataType.simpleString()}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that best match each query, as (item_id, rank, doc_id, score), rank from 1.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are ignored. Null texts are
    empty. Only documents with a score above 0 are returned; equal scores go to the smaller doc_id. A
    repeated document counts each time, one without doc_id takes no part. Rows with the same item_id are
    one query with the terms of all of them.
    """
    rounds = queries.count() // QUERIES_AT_ONCE + 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(rounds))
    found = [_search(docs, queries.filter(part == i), k) for i in range(rounds)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
