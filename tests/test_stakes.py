"""Circles and stakes through chains, against plain linear algebra on made-up groups and on the tables."""

import random
from collections import defaultdict

import numpy as np
import pytest

from firmlens.functions.circles import circles
from firmlens.operators import stakes
from firmlens.plans import catalog, reference_sql
from tests.compare import duckdb_rows


def _id(i):
    return f"{i:032d}"


def _table(spark, links):
    return spark.createDataFrame([(_id(h) if isinstance(h, int) else h, isinstance(h, int), _id(c), a)
                                  for (h, c), a in links.items()],
                                 "holder string, is_firm boolean, company_id string, direct double")


def _reach(links):
    """Every node's set of nodes that it leads to."""
    out = defaultdict(set)
    for u, v in links:
        out[u].add(v)
    reached = {}
    for node in {x for link in links for x in link}:
        seen, todo = set(), [node]
        while todo:
            todo = [y for y in out[todo.pop()] if y not in seen and not seen.add(y)] + todo
        reached[node] = seen
    return reached


def _plain_circles(links):
    reach = _reach([(u, v) for u, v in links if u != v])
    return {u: min(x for x in reach[u] if u in reach[x]) for u in reach if u in reach[u]}


@pytest.mark.parametrize("seed", range(3))
def test_circles_are_strongly_connected(spark, seed):
    draw = random.Random(seed)
    links = [(draw.randrange(40), draw.randrange(40)) for _ in range(45)]
    # A long ring, two circles that touch in one firm, one inside another, and a self-holding.
    ring = draw.sample(range(100, 130), 30)
    links += list(zip(ring, ring[1:] + ring[:1])) + [(200, 201), (201, 200), (201, 202), (202, 201)]
    links += [(5, ring[3]), (ring[9], 200), (300, 300), (ring[2], ring[20]), (ring[2], ring[20])]
    found = circles(spark.createDataFrame(links, "u long, v long"))
    assert {r.node: r.circle for r in found.collect()} == _plain_circles(links)


def _dense(links, nodes):
    at = {node: i for i, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (h, c), a in links.items():
        matrix[at[h], at[c]] = a
    return matrix


def _random_links(draw, closed):
    """Shares of random holders, made so that no firm's exceed 1; a closed circle has no other holder."""
    links = {}
    for c in range(14):
        for h in draw.sample([*range(14), "p", "q"], draw.choice([0, 1, 1, 2, 4])):
            links[h, c] = draw.choice([1e-7, 0.01, 0.2, 0.24])
    links |= {(20, 21): 0.5, (22, 21): 0.5, (21, 22): 1.0, (21, 20): 1 - closed, (3, 20): closed, (22, 23): 0.4,
              (24, 24): 0.9, (24, 25): 0.3, ("p", 24): 0.1}
    return {link: a for link, a in links.items() if a > 0}


@pytest.mark.parametrize("seed, closed", [(1, 0.0), (2, 1e-6), (3, 0.3)])
def test_stakes_are_sums_over_all_chains(spark, seed, closed):
    links = _random_links(random.Random(seed), closed)
    table = _table(spark, links)
    members = stakes.firm_circles(table)
    nodes = sorted({x for link in links for x in link}, key=str)
    firms = [x for x in nodes if isinstance(x, int)]
    reach = _reach([link for link in links])

    wanted = {}
    for h in firms:
        # Without the holder, nothing that it leads to is closed.
        rest = sorted(reach[h] - {h})
        between = np.linalg.inv(np.eye(len(rest)) - _dense(
            {(x, y): a for (x, y), a in links.items() if x in rest and y in rest}, rest))
        first = np.array([links.get((h, x), 0) for x in rest])
        for c in reach[h]:
            stake = (first @ between)[rest.index(c)] if c != h else links.get((h, h), 0) + first @ between @ np.array(
                [links.get((x, h), 0) for x in rest])
            wanted[_id(h), _id(c)] = (links.get((h, c), 0), stake)
    found = {(r.holder_id, r.company_id): (r.direct, r.stake) for r in stakes.integrated_ownership(table, members).collect()}
    assert found.keys() == wanted.keys() and max(s for _, s in found.values()) <= 1
    for pair, (direct, stake) in found.items():
        assert direct == pytest.approx(wanted[pair][0]) and stake == pytest.approx(wanted[pair][1], rel=1e-5)

    held = {c for _, c in links}
    tops = [x for x in nodes if x not in held]
    # A vanishing loss in every firm makes closed circles solvable and changes nothing else.
    chains = np.linalg.inv(np.eye(len(nodes)) - (1 - 1e-10) * _dense(links, nodes))
    owned = {(r.company_id, r.owner, r.is_firm): r.share for r in stakes.final_owners(table, members).collect()}
    assert owned.keys() == {(_id(c), _id(o) if o in firms else o, o in firms) for o in tops for c in reach[o]}
    totals = defaultdict(float)
    for (company, owner, is_firm), share in owned.items():
        o, c = nodes.index(int(owner) if is_firm else owner), nodes.index(int(company))
        assert share == pytest.approx(chains[o, c], rel=1e-3)
        totals[company] += share
    assert max(totals.values()) <= 1

    inside = _plain_circles(list(links)) | {h: h for h, c in links if h == c and h not in _plain_circles(list(links))}
    rows = {r.company_id: (r.circle_id, r.size, r.held_inside) for r in stakes.circular_holdings(table, members).collect()}
    assert rows.keys() == {_id(x) for x in inside}
    for c, circle in inside.items():
        own = [x for x in inside if inside[x] == circle]
        assert rows[_id(c)] == (_id(circle), len(own), pytest.approx(sum(links.get((x, c), 0) for x in own)))


def test_shares_are_repaired_resolved_and_scaled(spark):
    a, b = _id(1), _id(2)
    rows = [("Firm A", "P", "", "60%", "", "x"), ("Firm A", "P", "", "60%", "", "x"), (a, "", "", "1", "", "60%"),
            (a, "-", "", "1", "", "30%"), (b, "Firm A", "", "1", "", "40%"), (b, a, "", "2", "", "20%"),
            (b, "Q", "", "2", "", "-5%"), ("nobody", "Q", "", "2", "", "5%")]
    holdings = spark.createDataFrame(rows, "company_key string, holder_key string, holder_type string, amount string, "
                                           "holding_date string, ratio string")
    names = spark.createDataFrame([("Firm A", a)], "name string, company_id string")
    found = {(r.holder, r.is_firm, r.company_id): r.direct for r in stakes.direct_stakes(holdings, names).collect()}
    assert found == {("P", False, a): pytest.approx(0.4), ("-", False, a): pytest.approx(0.6), (a, True, b): pytest.approx(0.6)}
    empty = stakes.direct_stakes(holdings.limit(0), names)
    members = stakes.firm_circles(empty)
    assert stakes.integrated_ownership(empty, members).count() == stakes.final_owners(empty, members).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stakes_in_the_tables(spark, folders, scale):
    folder = folders[scale]
    _, rows = duckdb_rows(folder, reference_sql.DIRECT_STAKES)
    links = {((h if is_firm else "?" + h), c): a for h, is_firm, c, a in rows}
    nodes = sorted({x for link in links for x in link})
    at = {node: i for i, node in enumerate(nodes)}
    # A vanishing loss in every firm makes closed circles solvable and changes nothing else.
    chains = np.linalg.inv(np.eye(len(nodes)) - (1 - 1e-9) * _dense(links, nodes))
    reach = _reach(links)
    inside = _plain_circles(links)
    inside |= {h: h for h, c in links if h == c and h not in inside}

    found = catalog.circular_holdings(spark, folder).collect()
    assert {r.company_id: r.circle_id for r in found} == inside and inside
    assert all(r.held_inside == pytest.approx(sum(a for (h, c), a in links.items() if c == r.company_id and inside.get(h) == r.circle_id))
               and 0 < r.held_inside <= 1 for r in found)

    found = {(r.holder_id, r.company_id): r for r in catalog.integrated_ownership(spark, folder).collect()}
    assert found.keys() == {(h, c) for h in nodes if h[0] != "?" for c in reach[h]}
    for (h, c), r in found.items():
        own = chains[at[h], at[h]]
        assert r.stake == pytest.approx(chains[at[h], at[c]] / own if h != c else 1 - 1 / own, rel=1e-3)
        assert r.direct == pytest.approx(links.get((h, c), 0)) and r.stake <= 1

    held, totals = {c for _, c in links}, defaultdict(float)
    owned = {(r.company_id, r.owner if r.is_firm else "?" + r.owner): r.share for r in catalog.final_owners(spark, folder).collect()}
    assert owned.keys() == {(c, o) for o in nodes if o not in held for c in reach[o]}
    for (c, o), share in owned.items():
        assert share == pytest.approx(chains[at[o], at[c]], rel=1e-3)
        totals[c] += share
    assert max(totals.values()) <= 1
