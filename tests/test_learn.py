"""The learned industry classifier: its output shape and its accuracy on held-out firms."""

from pyspark.sql import functions as F

from firmlens.plans import catalog
from firmlens.plans.registry import Registry


def test_predictions_cover_targets_with_valid_codes(spark, folders):
    folder = folders["sf0.01"]
    reg = Registry.open(spark, folder)
    firms = reg.firms()
    targets = {r.company_id for r in firms.filter(
        F.col("industry_code").isNull() | F.col("industry_code").isin("", "-")
        | F.col("company_id").endswith("f")).select("company_id").distinct().collect()}
    codes = {r.code for r in reg.tables.industry_codes.filter(F.char_length("code") == 4).collect()}
    rows = catalog.learned_industry_classifier(spark, folder).collect()
    assert [r.company_id for r in rows].count(rows[0].company_id) == 1
    assert {r.company_id for r in rows} == targets
    assert len(rows) == len(targets)
    assert all(r.code in codes and 0.0 <= r.score <= 1.0 for r in rows)


def test_held_out_accuracy_reaches_sixty_percent(spark, folders):
    row = catalog.learned_industry_accuracy(spark, folders["sf0.01"]).first()
    assert row.held_out > 50
    assert row.accuracy >= 0.6


def test_code_conflicts_match_brute_force(spark, folders):
    folder = folders["odd"]
    reg = Registry.open(spark, folder)
    valid = {r.code for r in reg.tables.industry_codes.collect() if len(r.code) == 4}
    scope_codes = {r.company_id: set(r.codes) for r in reg.industries().collect()}
    expected = {(r.company_id, r.industry_code) for r in reg.firms().collect()
                if r.industry_code in valid
                and r.industry_code not in scope_codes.get(r.company_id, set())}
    got = catalog.code_conflicts(spark, folder).collect()
    assert {(r.company_id, r.declared) for r in got} == expected
    assert len(got) == len(expected)
    assert all(list(r.codes) == sorted(scope_codes.get(r.company_id, set())) for r in got)
