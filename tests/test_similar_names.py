"""Proposed firm names against a comparison of every key with every name."""

import random
import unicodedata
from collections import Counter

import pytest
from firmlens.plans import catalog
from firmlens.plans.registry import Registry


def _pairs(text):
    return {text[i:i + 2] for i in range(len(text) - 1)}


def _similarity(a, b):
    return len(a & b) / len(a | b) if a and b else 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_comparing_all_names(spark, folders, scale):
    reg = Registry.open(spark, folders[scale])
    known = {r.name for r in reg.names().collect()}
    plain = lambda t: _pairs("".join(unicodedata.normalize("NFKC", t).lower().split()))
    names = sorted((r.name, r.company_id) for r in reg.name_map().collect() if r.company_id and len(r.company_id) == 32)
    names = [(name, company_id, plain(name)) for name, company_id in names if name]
    by_piece = {}
    for i, (_, _, own) in enumerate(names):
        for piece in own:
            by_piece.setdefault(piece, []).append(i)
    keys = Counter(r.company_key for t in (reg.tables.holdings, reg.tables.change_log, reg.tables.branch_offices)
                   for r in t.select("company_key").collect())
    wanted = {}
    for key, n in keys.items():
        if key is None or len(key) == 32 or key in known:
            continue
        own = plain(key)
        shared = Counter(i for piece in own for i in by_piece.get(piece, []))
        best = min(((-s / (len(own) + len(names[i][2]) - s), names[i][:2]) for i, s in shared.items()), default=(0,))
        if best[0] <= -0.5:
            wanted[key] = (*best[1], -best[0], n)
    found = {r.company_key: tuple(r)[1:] for r in catalog.match_unresolved_keys(spark, folders[scale]).collect()}
    assert found == wanted and wanted
