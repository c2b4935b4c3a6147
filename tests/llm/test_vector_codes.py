"""Vector codes against plain k-means in Python's integers, on made-up vectors with copies and ties."""

import numpy as np
import pytest

from firmlens.llm import vector_codes


def _plain(rows, parts, entries, rounds):
    """(code, error) of every vector, from all distances in every round."""
    whole = [np.floor(4096 * np.array(v)).astype(np.int64).astype(object).reshape(parts, -1) for _, v in rows]
    starts = [whole[i] for i in sorted(range(len(rows)), key=lambda i: rows[i])[:entries]]
    books = [[s[p] for s in starts] for p in range(parts)]

    def assigned():
        return [[min((int(((part - e) ** 2).sum()), i) for i, e in enumerate(book))
                 for part, book in zip(v, books)] for v in whole]

    for _ in range(rounds):
        near = assigned()
        for p, book in enumerate(books):
            for i in range(len(book)):
                own = [v[p] for v, n in zip(whole, near) if n[p][1] == i]
                book[i] = sum(own) // len(own) if own else book[i]
    return [(bytes(i for _, i in n), sum(d for d, _ in n)) for n in assigned()], books


@pytest.mark.parametrize("spread, entries", [(0.2, 16), (0.002, 16), (2e5, 5), (0.0, 3)])
def test_equals_plain_k_means(spark, spread, entries):
    draw = np.random.default_rng(entries)
    centers = draw.normal(0, 1, (6, 8))
    rows = [(int(i), (centers[draw.integers(6)] + draw.normal(0, spread, 8)).tolist()) for i in draw.permutation(300)]
    rows += [(300 + i, rows[i % 2][1]) for i in range(60)] + [(7, rows[0][1])]
    table = spark.createDataFrame([(i, v, None, "x") for i, v in rows],
                                  "vec_id bigint, embedding array<double>, label int, near string")
    coded, codebooks = vector_codes.compress(table.repartition(3), parts=4, entries=entries, rounds=5)
    wanted, books = _plain(rows, 4, entries, 5)
    assert codebooks.tolist() == [[list(e) for e in book] for book in books]
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == sorted(
        (i, code, error) for (i, _), (code, error) in zip(rows, wanted))


def test_odd_vectors(spark):
    rows = [(1, None, 1), (2, [1.0, None], 1), (3, [float("nan"), 1.0], 1), (4, [float("inf"), 1.0], 1), (5, [], 1),
            (6, [1e30, -1e30], None), (7, [0.5, 0.25], 2), (8, [1.0] * 4, 2), (9, [1.0] * 3, 2), (None, [1.0, 2.0], 2)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_codes.compress(table, parts=2, entries=2)[0].collect()}
    assert set(found) == {6, 7, None} and found[6].label is None and found[6].error == 0
    for count in (0, 1):
        few = table.filter("vec_id = 7").limit(count)
        assert vector_codes.compress(few, parts=2)[0].count() == count
