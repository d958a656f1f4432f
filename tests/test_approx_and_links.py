"""Sketch-based jobs within their tolerances; link rank and near duplicates against brute force."""

from __future__ import annotations

import math
import os
from itertools import combinations

import numpy as np

from tables import data_root, duck_for
from quadsift.jobs import links as jobs
from quadsift.plans import links
from quadsift.plans.profile import TRIPLES_PER_GRAPH_SQL
from quadsift.plans.sql_common import host, with_quads


def _folder(scale="sf0.01"):
    return os.path.join(data_root(), scale)


def test_distinct_pages_per_host_within_five_percent(spark):
    folder = _folder()
    exact = dict(duck_for(folder).execute(with_quads(
        f"SELECT {host('graph')}, count(DISTINCT graph) FROM quads GROUP BY 1")).fetchall())
    est = {r.host: r.n_graphs_est for r in jobs.approx_distinct_graphs_per_host(spark, folder).collect()}
    assert set(est) == set(exact)
    for h, n in exact.items():
        assert abs(est[h] - n) <= 0.05 * n, h


def test_size_quantiles_within_rank_tolerance(spark):
    folder = _folder()
    sizes = sorted(n for _, n in duck_for(folder).execute(TRIPLES_PER_GRAPH_SQL).fetchall())
    g = len(sizes)
    rows = jobs.approx_graph_size_quantiles(spark, folder).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        v, p = r.n_triples, r.quantile
        assert v in sizes
        assert sum(1 for n in sizes if n < v) <= (p + 0.01) * g
        assert sum(1 for n in sizes if n <= v) >= (p - 0.01) * g


def test_frequent_predicates(spark):
    folder = _folder()
    con = duck_for(folder)
    from quadsift.plans.sql_common import SPO_CTE
    total = con.execute(with_quads("SELECT count(*) FROM quads")).fetchall()[0][0]
    shares = {p: n / total for p, n in con.execute(
        with_quads("SELECT predicate, count(*) FROM spo GROUP BY 1", SPO_CTE)).fetchall()}
    got = {r.predicate: r.share_est for r in jobs.approx_frequent_predicates(spark, folder).collect()}
    for p, s in shares.items():
        if s >= 0.01:
            assert p in got and abs(got[p] - s) <= 0.1 * s
        if s < 0.005:
            assert p not in got


def test_frequent_predicates_stay_distributed(spark):
    found = jobs.approx_frequent_predicates(spark, _folder())
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Window" not in plan and "ReusedExchange" in plan


def test_sample_keeps_whole_pages_and_is_repeatable(spark):
    folder = _folder()
    con = duck_for(folder)
    sizes = dict(con.execute(TRIPLES_PER_GRAPH_SQL).fetchall())
    n = len(sizes)
    for fraction in (0.01, 0.3):
        rows = jobs.sample_graphs(spark, folder, fraction=fraction, seed=11).collect()
        kept = {}
        for r in rows:
            kept[r.graph] = kept.get(r.graph, 0) + 1
        assert all(kept[g] == sizes[g] for g in kept)
        mean = n * fraction
        assert abs(len(kept) - mean) <= 4 * math.sqrt(mean * (1 - fraction))
        again = jobs.sample_graphs(spark, folder, fraction=fraction, seed=11).collect()
        assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in rows)


def test_link_rank_matches_power_iteration(spark):
    folder = _folder()
    edges = {(a, b) for a, b, _ in duck_for(folder).execute(links.CROSS_HOST_LINKS_SQL).fetchall()}
    nodes = sorted({x for e in edges for x in e})
    idx = {h: i for i, h in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(20):
        nxt = np.zeros(n)
        for a, b in edges:
            nxt[idx[b]] += r[idx[a]] / out[idx[a]]
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (nxt + dangling / n)
    got = {row.host: row.rank for row in jobs.host_link_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    for h in nodes:
        assert math.isclose(got[h], r[idx[h]], rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_near_duplicates_against_exact_jaccard(spark):
    folder = _folder()
    rows = duck_for(folder).execute(with_quads(
        "SELECT DISTINCT graph, regexp_replace(triple, '_:[^ ]*', '_:', 'g') FROM quads")).fetchall()
    sets = {}
    for g, s in rows:
        sets.setdefault(g, set()).add(s)
    sets = {g: s for g, s in sets.items() if len(s) >= 10}
    exact = {}
    for a, b in combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        if inter:
            exact[(a, b)] = inter / len(sets[a] | sets[b])
    got = {(r.graph_a, r.graph_b): r.similarity for r in jobs.near_duplicate_pages(spark, folder).collect()}
    assert got
    for pair, j in exact.items():
        if j >= 0.9:
            assert pair in got
    for pair, s in got.items():
        assert exact.get(pair, 0.0) >= 0.7
        assert abs(s - exact[pair]) <= 0.1


def test_a_long_chain_is_one_component(spark):
    from quadsift.operators.graphs import connected_components

    # The chain 1, n, n - 1, ..., 2: labels that only move along edges would need n rounds.
    n = 500
    order = [1, *range(n, 1, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (2000, 2000)], "src long, dst long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, n + 1)}, 1000: 1000, 1001: 1000, 2000: 2000}
