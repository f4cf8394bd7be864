"""Graph and approximate queries against brute-force computations on the same data."""

import numpy as np
import pytest

from starhouse.plans import approximate as A
from starhouse.plans import network as N
from tests.oracle import duck


def _components_by_union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, dataset):
    con = duck(f"{data_root}/{dataset}")
    nodes = {r[0] for r in con.sql(
        "SELECT club_id FROM clubs UNION SELECT from_club_id FROM transfers "
        "UNION SELECT to_club_id FROM transfers").fetchall() if r[0] is not None}
    links = con.sql("SELECT from_club_id, to_club_id FROM transfers "
                    "WHERE from_club_id IS NOT NULL AND to_club_id IS NOT NULL").fetchall()
    expected = _components_by_union_find(nodes, links)
    got = {r[0]: (r[1], r[2]) for r in N.run_club_transfer_components(spark, f"{data_root}/{dataset}").collect()}
    assert got == expected


def test_components_on_a_chain(spark):
    # A made-up long path: plain label propagation needs many rounds; the star steps must not.
    n = 200
    vertices = spark.range(n + 5).withColumnRenamed("id", "id")
    edges = spark.createDataFrame([(i + 1, i) for i in range(n - 1)], "src bigint, dst bigint")
    from starhouse.operators.graph import connected_components
    rows = connected_components(vertices, edges).collect()
    comp = {r.id: r.component_id for r in rows}
    assert all(comp[i] == 0 for i in range(n))
    assert all(comp[i] == i for i in range(n, n + 5))


def _pagerank_dense(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[index[v], index[u]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        dangling = r[out == 0].sum()
        r = (1 - damping) / n + damping * (flow + dangling / n)
    return {v: r[index[v]] for v in nodes}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_fee_rank_matches_power_iteration(spark, data_root, dataset):
    con = duck(f"{data_root}/{dataset}")
    edges = con.sql(
        "SELECT to_club_id, from_club_id, sum(transfer_fee) FROM transfers "
        "WHERE transfer_fee > 0 AND from_club_id IS NOT NULL AND to_club_id IS NOT NULL "
        "AND from_club_id <> to_club_id GROUP BY ALL").fetchall()
    expected = _pagerank_dense(edges)
    got = {r.club_id: r.fee_rank for r in N.run_club_fee_rank(spark, f"{data_root}/{dataset}").collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-6 * v


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, dataset):
    exact = dict(duck(f"{data_root}/{dataset}").sql(A.EXACT_DISTINCT_PLAYERS_SQL).fetchall())
    got = {r[0]: r[1] for r in A.run_approx_distinct_players_per_competition(spark, f"{data_root}/{dataset}").collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, dataset):
    con = duck(f"{data_root}/{dataset}")
    values = {}
    for pos, v in con.sql("SELECT position, market_value_in_eur FROM players "
                          "WHERE market_value_in_eur IS NOT NULL").fetchall():
        values.setdefault(pos, []).append(v)
    got = {r.position: (r.p50, r.p90) for r in A.run_approx_market_value_quantiles(spark, f"{data_root}/{dataset}").collect()}
    assert set(got) == set(values)
    for pos, vals in values.items():
        vals = sorted(vals)
        n = len(vals)
        for q, est in zip((0.5, 0.9), got[pos]):
            ranks = [i + 1 for i, x in enumerate(vals) if x == est]
            assert ranks, "estimate must be one of the values"
            lo, hi = np.floor((q - 0.01) * n), np.ceil((q + 0.01) * n)
            assert any(lo <= r <= hi for r in ranks)


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_trading_core_matches_peeling(spark, data_root, dataset):
    con = duck(f"{data_root}/{dataset}")
    clubs = {r[0] for r in con.sql("SELECT club_id FROM clubs").fetchall()}
    partners = {}
    for a, b in con.sql("SELECT DISTINCT from_club_id, to_club_id FROM transfers").fetchall():
        if a in clubs and b in clubs and a != b:
            partners.setdefault(a, set()).add(b)
            partners.setdefault(b, set()).add(a)
    left, core, k = {c: set(p) for c, p in partners.items()}, {}, 0
    while left:
        weakest = min(left, key=lambda c: len(left[c]))
        k = max(k, len(left[weakest]))
        core[weakest] = k
        for other in left.pop(weakest):
            left[other].discard(weakest)
    found = {r.club_id: (r.partners, r.core) for r in N.run_club_trading_core(spark, f"{data_root}/{dataset}").collect()}
    assert found == {c: (len(p), core[c]) for c, p in partners.items()}


def test_core_numbers_of_nested_groups(spark):
    from itertools import combinations

    from starhouse.operators.graph import core_numbers

    # Made up: five nodes that all know each other, a ring around them and a chain that hangs on it.
    edges = [*combinations(range(5), 2), *[(i, i + 1) for i in range(10, 15)], (15, 10), (10, 0), (15, 20), (20, 21), (3, 3), (1, 0)]
    found = {r.id: r.core for r in core_numbers(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {**dict.fromkeys(range(5), 4), **dict.fromkeys(range(10, 16), 2), 20: 1, 21: 1}


def test_common_routes_match_a_count_of_all(spark, data_root):
    data_dir = f"{data_root}/odd"
    tables = [spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("transfers", "clubs")]
    careers = [r.leagues for r in N.league_careers(*tables).collect()]
    assert all(a != b for c in careers for a, b in zip(c, c[1:]))
    least = max(40, -(-len(careers) // 20))

    def followers(route):
        return sum(all(league in steps for league in route) for steps in map(iter, careers))

    leagues, want = {league for c in careers for league in c}, {}
    longer = [(league,) for league in leagues]
    while longer:  # a route is only common if its beginning is
        longer = [route + (league,) for route in longer for league in leagues]
        longer = [route for route in longer if followers(route) >= least]
        want |= {route: followers(route) for route in longer}
    found = N.common_career_moves(*tables, min_share=0.05, min_players=40).collect()
    assert want and {tuple(r.route): r.players for r in found} == want
    assert N.common_career_moves(*tables, min_players=10**6).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_rolling_players_are_close_to_exact(spark, data_root, dataset):
    exact = duck(f"{data_root}/{dataset}").sql("""
        WITH m AS (SELECT DISTINCT competition_id, CAST(date_trunc('month', date) AS DATE) AS m, player_id FROM appearances),
        l AS (SELECT competition_id, max(m) AS last FROM m GROUP BY competition_id),
        w AS (SELECT competition_id, player_id, CAST(unnest(generate_series(
                m, least(m + INTERVAL 11 MONTH, last), INTERVAL 1 MONTH)) AS DATE) AS month FROM m JOIN l USING (competition_id))
        SELECT competition_id, month, count(DISTINCT player_id) FROM w GROUP BY competition_id, month""").fetchall()
    found = {(r.competition_id, r.month): r.active_players for r in A.run_active_players_rolling(spark, f"{data_root}/{dataset}").collect()}
    assert found.keys() == {row[:2] for row in exact}
    assert all(found[c, m] == pytest.approx(n, rel=0.05) for c, m, n in exact)
