"""Observed row counts and written reports equal counts of the tables themselves."""

import pytest
from pyspark.sql import functions as F

from firmlens.functions.observed import RowCounts
from firmlens.operators import cleaning, panel
from firmlens.plans import catalog
from firmlens.plans.registry import Registry


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stage_counts(spark, folders, scale):
    folder = folders[scale]
    found = {r.stage: r.n for r in catalog.stage_counts(spark, folder).collect()}
    reg = Registry.open(spark, folder)
    wanted = {"name_map": reg.name_map(), "firms_coded": reg.industries(), "direct_groups": reg.counts_direct(),
              "inferred_groups": reg.counts_inferred(), "unclassified": reg.unclassified(), "direct_classified": reg.direct()}
    for kind, rows in (("direct", reg.direct()), ("inferred", reg.applied())):
        in_range = panel.match_city(cleaning.registration_years(rows, "registered"), reg.tables.city_tiers)
        wanted |= {f"{kind}_in_range": in_range, f"{kind}_exploded": panel.industry_groups(in_range)}
    wanted |= {f"rule_{r}": reg.rule(r) for r in ("subsidiary", "state_owned", "foreign_or_joint")}
    assert found == {stage: df.count() for stage, df in wanted.items()}


def test_written_reports(spark, folders):
    folder = folders["odd"]
    reg = Registry.open(spark, folder)
    names, codes = catalog.build_name_map(spark, folder), catalog.classify_scope(spark, folder)
    classes, _ = catalog.infer_ownership(spark, folder), catalog.validate_firm_lines(spark, folder)
    read = lambda name: spark.read.parquet(reg.written_stages()[name])
    assert [tuple(r) for r in read("name_map_report").collect()] == [("mapped names", names.count())]
    phrases = {r.how: r.n for r in read("scope_report").collect()}
    assert set(phrases) == {"exact", "keyword", "none"} and sum(phrases.values()) == reg.phrases().count()
    assert codes.count() and phrases["exact"] == reg.classified().filter("how = 'exact'").count()
    assert classes.count() <= sum(r.n for r in read("rule_report").collect())
    assert read("validated_baseinfo").count() + read("quarantine").filter("source = 'baseinfo'").count() == (
        reg.tables.landing_lines.filter("file_name like 'baseinfo/%'").count())


def test_counts_of_skipped_plans(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "ids"))
    ids, rows = spark.read.parquet(str(tmp_path / "ids")), RowCounts()
    plan = rows.watch("none", ids.filter("id > 100")).join(rows.watch("all", ids), "id").groupBy("id").agg(F.count("id"))
    rows.watch("joined", plan).collect()
    assert (rows["none"], rows["all"], rows["joined"]) == (0, 10, 0)
