"""Approximate profiling jobs against exact counts over the same stages, within their error bounds."""

import collections

import pytest
from pyspark.sql import functions as F

from firmlens.plans import catalog


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_holders_within_five_percent(spark, folders, scale):
    folder = folders[scale]
    holders = catalog.nest_shareholders(spark, folder).select(
        "company_id", F.explode("shareholders.holder_key").alias("holder_key"))
    cities = catalog.match_city(spark, folder).select("company_id", "city", "tier").distinct()
    exact = {(r.city, r.tier): r.n for r in holders.join(cities, "company_id")
             .groupBy("city", "tier").agg(F.count_distinct("holder_key").alias("n")).collect()}
    approx = {(r.city, r.tier): r.holders
              for r in catalog.approx_distinct_holders_by_city(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, folders, scale):
    folder = folders[scale]
    phrases = [r.phrase for r in catalog.scope_phrases(spark, folder).collect()]
    total = len(phrases)
    counts = collections.Counter(phrases)
    got = {r.phrase: r.n for r in catalog.approx_phrase_heavy_hitters(spark, folder).collect()}
    assert {p for p, n in counts.items() if n >= 0.001 * total} <= set(got)
    assert all(counts[p] >= 0.0009 * total for p in got)
    assert all(abs(n - counts[p]) <= 0.0001 * total for p, n in got.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_holder_count_quantile_ranks(spark, folders, scale):
    folder = folders[scale]
    sizes = sorted(len(r.shareholders) for r in catalog.nest_shareholders(spark, folder).collect())
    m = len(sizes)
    row = catalog.approx_holder_count_quantiles(spark, folder).first()
    for q, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        below = sum(1 for s in sizes if s < value)
        at_most = sum(1 for s in sizes if s <= value)
        # Some rank of ``value`` among the sizes lies within 1% of the requested rank.
        assert below <= (q + 0.01) * m and at_most >= (q - 0.01) * m, (q, value)
