"""Merging landed batches: the stored tables after a merge, and after the same merge again."""

import collections
import re

import pytest

from firmlens.operators import cleaning, identity
from firmlens.plans import catalog
from firmlens.plans.registry import Registry
from firmlens.sources.tables import CHANGE_COLUMNS, FIRM_COLUMNS


def _rows(df, columns):
    return collections.Counter(tuple(r[c] for c in columns) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_merge_is_distinct_union_and_idempotent(spark, folders, scale):
    folder = folders[scale]
    reg = Registry.open(spark, folder)
    columns = ["company_id", *CHANGE_COLUMNS[1:]]
    landed = cleaning.validate_lines(reg.tables.landing_lines, "changeinfo").select(*CHANGE_COLUMNS)
    expected = set(_rows(reg.resolved_changes(), columns)) | set(
        _rows(identity.resolve_keys(landed, reg.name_map()), columns))
    first = _rows(catalog.merge_landed_changes(spark, folder), columns)
    assert set(first) == expected and all(n == 1 for n in first.values())
    again = _rows(catalog.merge_landed_changes(spark, folder), columns)
    assert again == first


def _latest_landed(lines):
    best = {}
    for r in lines:
        batch = re.search(r"dt=(\d{4}-\d{2}-\d{2})", r.file_name)
        order = (batch.group(1) if batch else "", r.line_id)
        if r.company_id not in best or order > best[r.company_id][0]:
            best[r.company_id] = (order, tuple(r[c] for c in FIRM_COLUMNS))
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_firm_upsert_replaces_landed_ids_and_is_idempotent(spark, folders, scale):
    folder = folders[scale]
    reg = Registry.open(spark, folder)
    latest = _latest_landed(cleaning.validate_lines(reg.tables.landing_lines, "baseinfo").collect())
    expected = collections.Counter(
        row for row in _rows(reg.firms(), FIRM_COLUMNS).elements() if row[0] not in latest)
    expected.update(latest.values())
    assert _rows(catalog.upsert_landed_firms(spark, folder), FIRM_COLUMNS) == expected
    assert _rows(catalog.upsert_landed_firms(spark, folder), FIRM_COLUMNS) == expected
