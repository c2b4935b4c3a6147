"""What is sorted and shuffled where large tables are joined."""

import re

import pytest

from firmlens.operators import learn, stakes
from firmlens.operators.identity import resolve_keys
from firmlens.operators.profile import NESTED_TYPES, flatten_profile, nest_shareholders
from firmlens.plans.registry import Registry
from firmlens.session import materialize
from firmlens.sources.tables import FIRM_COLUMNS, HOLDING_COLUMNS

A, B = "a" * 32, "b" * 32


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_are_not_sorted_to_look_names_up(spark, large_tables, capsys):
    rows = spark.createDataFrame([("one", "x"), (A, "x"), ("two", "y"), ("none", "z")], "company_key string, v string")
    names = spark.createDataFrame([("one", A), ("two", B)], "name string, company_id string")
    resolved = resolve_keys(rows, names)
    resolved.explain()
    assert "Sort" not in capsys.readouterr().out
    assert sorted(map(tuple, resolved.collect())) == [(A, "x"), (B, "y")]


def test_wide_rows_do_not_shuffle_whole_lists(spark, large_tables, capsys):
    firms = spark.createDataFrame([[i] + ["f"] * (len(FIRM_COLUMNS) - 1) for i in (A, B)],
                                  ", ".join(f"{c} string" for c in FIRM_COLUMNS))
    holders = [(f"h{i}", "t", "1", "d", f"{50 - i}%") for i in range(12)]
    wide = flatten_profile(
        firms, spark.createDataFrame([(A, holders)], f"company_id string, shareholders {NESTED_TYPES['shareholders']}"),
        spark.createDataFrame([(B, ["1311"])], "company_id string, codes array<string>"))
    wide.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not any("shareholders" in columns for columns in shuffled)
    found = {r.company_id: (r.holder_count, r.holders, r.top_ratio, r.industries) for r in wide.collect()}
    assert found == {A: (12, [f"h{i}" for i in range(10)], "50%", []), B: (0, [], None, ["1311"])}


def test_shareholders_are_nested_where_repeated_holdings_are_dropped(spark, large_tables, capsys):
    rows = [("one", "x", "t", "1", "d", "5%"), (A, "x", "t", "1", "d", "5%"), (A, "y", "t", "1", "d", "9%"),
            (A, "y", "t", "1", "d", "9%"), ("two", None, "t", "1", "d", "1%"), (None, "x", "t", "1", "d", "5%")]
    holdings = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in HOLDING_COLUMNS))
    names = spark.createDataFrame([("one", A), ("two", B)], "name string, company_id string")
    nested = nest_shareholders(resolve_keys(holdings, names, by_id=True))
    nested.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    # By name once and by id once; the third table is that of the names.
    assert len(shuffled) == 3
    found = {r.company_id: [h.holder_key for h in r.shareholders] for r in nested.collect()}
    assert found == {A: ["y", "x"], B: [None]}


def test_holdings_are_resolved_once_for_stakes(spark, large_tables, monkeypatch, capsys):
    plans = []
    monkeypatch.setattr(stakes, "materialize", lambda df, label: plans.append(df) or materialize(df, label))
    holdings = spark.createDataFrame([("one", "x", "t", "1", "d", "5%"), (A, "two", "t", "1", "d", "9%")],
                                     ", ".join(f"{c} string" for c in HOLDING_COLUMNS))
    names = spark.createDataFrame([("one", A), ("two", B)], "name string, company_id string")
    plans.append(stakes.direct_stakes(holdings, names))
    for plan in plans:
        plan.explain()
    assert len(re.findall(r"Scan[^\[\n]*\[company_key", capsys.readouterr().out)) == 1
    assert {(r.holder, r.company_id): r.direct for r in plans[-1].collect()} == {("x", A): 0.05, (B, A): 0.09}


def test_stakes_shuffle_only_what_they_need(spark, large_tables, monkeypatch, capsys):
    plans = []
    monkeypatch.setattr(stakes, "materialize", lambda df, label: plans.append(df) or materialize(df, label))
    # The first two holdings are one repeated row; in the third, other values are null.
    holdings = spark.createDataFrame(
        [(A, "x", "t", None, "d", "5%"), (A, "x", "t", None, "d", "5%"), (A, "x", None, "t", "d", "5%")],
        ", ".join(f"{c} string" for c in HOLDING_COLUMNS))
    names = spark.createDataFrame([("two", B)], "name string, company_id string")
    found = stakes.direct_stakes(holdings, names)
    plans[0].explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not any("holder_type" in columns or "holding_date" in columns for columns in shuffled)
    assert [(r.holder, r.direct) for r in found.collect()] == [("x", 0.1)]


def test_links_do_not_write_whole_holdings(spark, folders):
    folder = folders["sf0.001"]
    links, whole = Registry(spark, folder), Registry(spark, folder)
    whole.resolved_holdings()
    assert sorted(map(tuple, links.links().collect())) == sorted(map(tuple, whole.links().collect()))
    assert "resolved_holdings" not in links.written_stages()


def test_candidate_codes_are_counted_where_a_firms_phrases_lie(spark, large_tables, capsys):
    classified = spark.createDataFrame([(A, 0, "x", "1311"), (A, 1, "y", "1312"), (A, 1, "y", "1312"), (A, 2, "z", "1311")],
                                       "company_id string, piece int, phrase string, code string")
    codes = spark.createDataFrame([("1311",), ("1312",)], "code string")
    prior = spark.createDataFrame([("1311", -1.0)], "code string, log_prior double")
    rows = learn.candidate_rows(classified, codes, prior)
    rows.explain()
    assert not re.findall(r"hashpartitioning\(company_id#\d+, \w+#", capsys.readouterr().out)
    assert {r.code: (r.phrases, r.is_top, r.first_rank, r.log_prior) for r in rows.collect()} == {
        "1311": (2.0, 1.0, 1.0, -1.0), "1312": (1.0, 0.0, 2.0, -2.0)}
