"""Ranked search against scores of all documents, on made-up texts with ties, copies and odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from firmlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, queries, k):
    """Every document's score for every query, sorted."""
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text, *_ in docs if doc_id is not None]
    total, n_docs = sum(c.total() for _, c in counts), sum(c.total() > 0 for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    wanted = {}
    for item, text, *_ in queries:
        wanted.setdefault(item, set()).update(_terms(text))
    result = []
    for item, asked in wanted.items():
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if c[t])
            scores += [(-score, doc_id)] if score > 0 else []
        result += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result, key=str)


def test_equals_the_scores_of_all_documents(spark):
    draw = random.Random(4)
    words = [a + b for a in "ba ce Di fo gu été 中".split() for b in "x y z 1 22".split()]
    common = words[:6]
    text = lambda n: ", ".join(draw.choice(draw.choice([words, common])) for _ in range(n))
    docs = [(i, text(draw.choice([1, 5, 60])), "clash") for i in range(300)]
    docs += [(300 + i, docs[i % 3][1], None) for i in range(40)]
    docs += [(400, None, None), (401, "", "x"), (402, "?!", "x"), (None, words[0], "x"), (5, docs[5][1], "x")]
    queries = [(i, text(9), "x") for i in range(12)] + [(20, None, "x"), (21, "nowhere", "x"), (3, words[7], "x")]
    queries += [(22, docs[0][1], "x"), (22, docs[0][1], "x")]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id bigint, text string, term string").repartition(3),
                                 spark.createDataFrame(queries, "item_id bigint, text string, query string"), k=7)
    assert sorted(map(tuple, found.collect()), key=str) == _ranked(docs, queries, 7)


def test_queries_in_rounds_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 2)
    docs = [(i, f"a{i % 5} b{i % 3}") for i in range(30)]
    queries = [(i, f"a{i} b1") for i in range(5)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    assert sorted(map(tuple, ranked_search.search(table, asked, 4).collect()), key=str) == _ranked(docs, queries, 4)
    assert ranked_search.search(table.limit(0), asked).count() == 0
    assert ranked_search.search(table, asked.limit(0)).count() == 0


@pytest.mark.parametrize("block, step", [(1, 1), (300, 2), (10**6, 50)])
def test_blocks_keep_the_best_of_all(monkeypatch, block, step):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(ranked_search, "STEP", step)
    draw = np.random.default_rng(block)
    counts = draw.poisson(np.linspace(0.02, 3, 20), (500, 20))
    counts[100:150] = counts[7]
    weights, ids = draw.integers(0, 2000, 20), draw.permutation(500)
    batches = [pa.RecordBatch.from_arrays(
        [pa.array([c.astype(np.int64)], pa.list_(pa.int64())) for c in (
            ids[rows], counts[rows].sum(axis=1), np.nonzero(counts[rows])[1], np.nonzero(counts[rows])[0],
            counts[rows][np.nonzero(counts[rows])])], ["ids", "lengths", "term", "doc", "tf"])
        for rows in np.array_split(np.arange(500), 9)]
    m = 50 + 50 * counts.sum(axis=1) * 480 // counts.sum()
    queries = [np.sort(draw.choice(20, 6, replace=False)) for _ in range(8)]
    found = ranked_search._searched(queries, weights, 12, 480, int(counts.sum()))(iter(batches))
    for query, batch in zip(queries, found):
        scores = (weights * (10**9 * counts // (1000 * counts + 20 * m[:, None])))[:, query].sum(axis=1)
        best = sorted((-int(score), int(doc)) for score, doc in zip(scores, ids) if score)[:12]
        assert list(zip(batch["doc_id"].to_pylist(), batch["score"].to_pylist())) == [(d, -s) for s, d in best]
