"""Lookup joins that split hot keys give the same rows as a plain join."""

import collections

import pytest

from firmlens.functions.skew import hot_keys, lookup_join


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up rows for the test: key 'hot' carries 40% of the left rows, plus NULL and
    # unmatched keys.
    keys = ["hot"] * 40 + [f"k{i % 30}" for i in range(50)] + [None] * 5 + ["none"] * 5
    left = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id int, key string")
    right = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(20)],
                                  "_rkey string, value string")
    return left, right


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_hot_keys_found(tables):
    left, _ = tables
    assert {r._hot_key for r in hot_keys(left, "key", share=0.2).collect()} == {"hot"}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_same_rows_as_plain_join(tables, how):
    left, right = tables
    plain = left.join(right, left["key"] == right["_rkey"], how)
    split = lookup_join(left, right, "key", "_rkey", how, share=0.2)
    assert split.columns == plain.columns
    assert _rows(split) == _rows(plain)
