"""Who bore a name on a day, and how long firms last, on small rows made up for the tests."""

from datetime import date

import pytest

from firmlens.operators import history

A, B, C = "a" * 32, "b" * 32, "c" * 32


def test_names_that_pass_from_firm_to_firm(spark):
    passed, shared = date(2005, 3, 1), date(2010, 1, 1)
    names = spark.createDataFrame(
        [(A, "North", None, passed), (B, "North", passed, None), (C, "North", shared, None),
         (A, "South", passed, None)], "company_id string, value string, valid_from date, valid_to date")
    name_map = spark.createDataFrame([("South", A), ("Short", "x")], "name string, company_id string")
    rows = [("North", "2005-02-28"), ("North", "2005/3/1 noon"), ("North", "2010年1月1日"), ("North", "2005-02-30"),
            ("South", "2001-01-01"), ("South", "2006-01-01"), ("South", "2006-01-01"), ("Short", "2006-01-01"),
            (C, ""), (None, "2006-01-01"), ("", None)]
    holdings = spark.createDataFrame(rows, "company_key string, holding_date string")
    found = history.resolve_by_date(holdings, names, name_map).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == {
        ("North", "2005-02-28"): (A, "date"), ("North", "2005/3/1 noon"): (B, "date"),
        ("North", "2010年1月1日"): (None, None), ("North", "2005-02-30"): (None, None),
        ("South", "2001-01-01"): (A, "key"), ("South", "2006-01-01"): (A, "date"), ("Short", "2006-01-01"): (None, None),
        (C, ""): (C, "key"), (None, "2006-01-01"): (None, None), ("", None): (None, None)}
    assert len(found) == len(set(rows))


def test_survival_of_three_firms(spark):
    spans = spark.createDataFrame([(A, 2017, 2017), (B, 2016, None), (C, 2010, 2012)],
                                  "company_id string, entry int, exit int")
    classes = spark.createDataFrame([(A, 1), (B, 1), (C, 1), (C, 1)], "company_id string, class int")
    groups = spark.createDataFrame([(A, "A01"), (B, "A01"), (C, "A01"), (C, "A01")], "company_id string, industry string")
    rows = history.survival(spans, classes, groups).orderBy("age").collect()
    assert [(r["age"], r["at_risk"], r["exits"]) for r in rows] == [(0, 3, 1), (1, 2, 0), (2, 1, 1)]
    assert [r["survival"] for r in rows] == pytest.approx([2 / 3, 2 / 3, 0])
    assert not history.survival(spans.limit(0), classes, groups).count()
