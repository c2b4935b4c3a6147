"""Rows that several ownership jobs read are written once, not joined anew by each of them."""

import pytest

from firmlens.plans.registry import Registry


@pytest.fixture
def registry(spark, folders):
    """Only the small dictionaries are broadcast, as with large tables."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "10k")
    yield Registry(spark, folders["sf0.01"])
    spark.conf.set(key, before)


def test_ownership_rows_are_not_joined_anew(registry, capsys):
    for stage in (registry.direct, registry.unclassified, registry.holder_classes):
        stage().explain()
    assert "hashpartitioning(company_id#" not in capsys.readouterr().out


def test_candidates_are_read_from_a_written_table(registry, capsys):
    registry.candidates().explain()
    assert "Exchange" not in capsys.readouterr().out
