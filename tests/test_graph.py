"""Ownership-graph operators against brute-force walks over the same links."""

import collections
from decimal import Decimal

from firmlens.functions.text import pct_ratio
from firmlens.operators import graph
from firmlens.plans.registry import Registry


def _controller_brute(links, companies):
    """Follow majority parents in plain Python: (company_id) -> (controller, depth)."""
    best = {}
    for company, holder, pct in links:
        if pct is not None and pct > 50:
            current = best.get(company)
            if current is None or (-pct, holder) < (-current[0], current[1]):
                best[company] = (pct, holder)
    parent = {company: holder for company, (_, holder) in best.items()}
    result = {}
    for company in companies:
        seen, node = [company], company
        while node in parent:
            node = parent[node]
            if node in seen:
                result[company] = (None, len(seen))
                break
            seen.append(node)
        else:
            result[company] = (node, len(seen) - 1)
    return result


def _groups_brute(pairs):
    """Union-find over undirected pairs: id -> (smallest id of component, component size)."""
    up = {}

    def find(x):
        up.setdefault(x, x)
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            up[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for node in list(up):
        members[find(node)].append(node)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def _stakes_brute(links):
    """Sum over simple paths of the product of stakes: (holder, company) -> stake."""
    weight = collections.defaultdict(float)
    for company, holder, pct in links:
        if pct and pct > 0 and company != holder:
            weight[(holder, company)] += float(pct) / 100
    out = collections.defaultdict(list)
    for (src, dst), w in weight.items():
        out[src].append((dst, w))
    stakes = collections.defaultdict(float)

    def extend(start, node, stake, path):
        for nxt, w in out.get(node, []):
            if nxt not in path:
                stakes[(start, nxt)] += stake * w
                extend(start, nxt, stake * w, path | {nxt})

    for src in list(out):
        extend(src, src, 1.0, {src})
    return stakes


# Made-up firm ids for the tests: a chain, a tie between two majority holders, a two-firm
# control cycle with a firm hanging off it, a self-holding, and ratios the parser must skip.
SMALL_LINKS = [
    ("a", "b", "60%"), ("b", "c", "75.5%"), ("c", "d", "30%"),
    ("e", "f", "55%"), ("e", "g", "55%"),
    ("x", "y", "80%"), ("y", "x", "90%"), ("z", "x", "51%"),
    ("s", "s", "100%"), ("t", "u", "NaN%"), ("t", "v", "-"), ("w", "a", "约30%"),
]


def _small(spark):
    return spark.createDataFrame(SMALL_LINKS, "company_id string, holder_id string, ratio string")


def _with_pct(df):
    return [(r.company_id, r.holder_id, r.pct)
            for r in df.withColumn("pct", pct_ratio("ratio")).collect()]


def test_controller_on_made_up_links(spark):
    links = _small(spark)
    # A firm whose holders are all persons has no links.
    companies = links.select("company_id").union(spark.createDataFrame([("alone",)], "company_id string"))
    got = {r.company_id: (r.controller, r.depth) for r in graph.ultimate_controller(links, companies).collect()}
    assert got == _controller_brute(_with_pct(links), {r.company_id for r in companies.collect()})
    assert got["alone"] == ("alone", 0)
    assert got["a"] == ("c", 2) and got["e"] == ("f", 1) and got["z"] == (None, 3)
    assert got["x"] == (None, 2) and got["s"] == (None, 1)


def test_groups_on_made_up_links(spark):
    links = _small(spark)
    got = {r.company_id: (r.group_id, r.size) for r in graph.ownership_groups(links).collect()}
    assert got == _groups_brute([(c, h) for c, h, _ in SMALL_LINKS])


def test_stakes_on_made_up_links(spark):
    links = _small(spark)
    got = {(r.holder_id, r.company_id): r.stake for r in graph.indirect_stakes(links).collect()}
    expected = _stakes_brute(_with_pct(links))
    assert set(got) == set(expected)
    for key, stake in expected.items():
        assert abs(got[key] - stake) < 1e-9, key


def test_graph_jobs_match_brute_force_on_tables(spark, folders):
    registry = Registry.open(spark, folders["sf0.01"])
    links, companies = registry.links(), registry.resolved_holdings().select("company_id").distinct()
    rows = _with_pct(links)
    controller = {r.company_id: (r.controller, r.depth)
                  for r in graph.ultimate_controller(links, companies).collect()}
    assert controller == _controller_brute(rows, {r.company_id for r in companies.collect()})
    groups = {r.company_id: (r.group_id, r.size) for r in graph.ownership_groups(links).collect()}
    assert groups == _groups_brute([(c, h) for c, h, _ in rows])
    stakes = {(r.holder_id, r.company_id): r.stake for r in graph.indirect_stakes(links).collect()}
    expected = _stakes_brute(rows)
    assert set(stakes) == set(expected)
    assert all(abs(stakes[k] - v) < 1e-9 for k, v in expected.items())
    assert all(isinstance(p, Decimal) or p is None for _, _, p in rows[:5])
