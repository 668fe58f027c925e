"""Approximate reports, route-network algorithms and models against brute force."""

import math
import os
from collections import defaultdict, deque

import numpy as np
import pandas as pd
import pytest

from aeroflux.plans import flight_reports


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def flights(folder):
    df = pd.read_parquet(os.path.join(folder, "flight_records.parquet"))
    df = df[~(df == "FL_DATE").any(axis=1)].drop_duplicates()
    for c in ("origin", "dest", "carrier"):
        df[c] = df[c].str.strip().str.upper()
    for c in ("dep_delay", "arr_delay"):
        df[c] = pd.to_numeric(df[c].str.strip().replace("", None), errors="coerce")
    return df


def test_quantiles_within_rank_tolerance(spark, folder, flights):
    got = {r.ORIGIN: r for r in flight_reports.delay_quantiles_by_airport(spark, folder).collect()}
    for origin, g in flights.dropna(subset=["dep_delay"]).groupby("origin"):
        v = np.sort(g["dep_delay"].to_numpy())
        n = len(v)
        r = got[origin]
        assert r.N == n
        for q, p in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            assert (v < p).sum() <= q * n + 0.01 * n
            assert (v <= p).sum() >= q * n - 0.01 * n


def test_distinct_counts_within_tolerance(spark, folder, flights):
    got = {r.CARRIER: r for r in flight_reports.approx_distinct_routes_by_carrier(spark, folder).collect()}
    for carrier, g in flights.groupby("carrier"):
        for est, exact in ((got[carrier].N_ROUTES, len(set(zip(g.origin, g.dest)))),
                           (got[carrier].N_FLIGHT_NUMBERS, g.fl_num.str.strip().nunique())):
            assert abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def _edges(flights):
    ok = flights[flights.cancelled != "1.00"]
    return ok.groupby(["origin", "dest"]).size().to_dict()


def test_pagerank_matches_power_iteration(spark, folder, flights):
    w = _edges(flights)
    nodes = sorted({a for a, _ in w} | {b for _, b in w})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for (a, _), c in w.items():
        out[a] += c
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.zeros(n)
        for (a, b), c in w.items():
            new[idx[b]] += r[idx[a]] * c / out[a]
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        new = 0.15 / n + 0.85 * (new + dangling / n)
        done = np.abs(new - r).sum() < 1e-10
        r = new
        if done:
            break
    got = {x.AIRPORT: x.RANK_SCORE for x in flight_reports.route_network_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for v in nodes:
        assert math.isclose(got[v], r[idx[v]], rel_tol=1e-6, abs_tol=1e-12)


def test_components_and_hops_match_graph_search(spark, folder, flights):
    w = _edges(flights)
    adj, und = defaultdict(set), defaultdict(set)
    for a, b in w:
        adj[a].add(b)
        und[a].add(b)
        und[b].add(a)
    comp = {}
    for v in sorted(und):
        if v in comp:
            continue
        seen, todo = {v}, [v]
        while todo:
            for u in und[todo.pop()]:
                if u not in seen:
                    seen.add(u)
                    todo.append(u)
        for u in seen:
            comp[u] = min(seen)
    got = {r.AIRPORT: r for r in flight_reports.airport_connected_components(spark, folder).collect()}
    sizes = defaultdict(int)
    for v in comp.values():
        sizes[v] += 1
    assert {k: (r.COMPONENT, r.COMPONENT_SIZE) for k, r in got.items()} == {
        v: (c, sizes[c]) for v, c in comp.items()}
    outw = defaultdict(int)
    for (a, _), c in w.items():
        outw[a] += c
    start = sorted(outw, key=lambda v: (-outw[v], v))[0]
    hops, q = {start: 0}, deque([start])
    while q:
        v = q.popleft()
        for u in adj[v]:
            if u not in hops:
                hops[u] = hops[v] + 1
                q.append(u)
    got = {r.AIRPORT: r.HOPS for r in flight_reports.min_hops_from_hub(spark, folder).collect()}
    assert got == hops


def test_classifier_auc(spark, folder):
    rows = flight_reports.arrival_delay_classifier(spark, folder).select("LABEL", "PROB").toPandas()
    assert len(rows) > 100 and rows.PROB.between(0, 1).all()
    pos, neg = rows[rows.LABEL == 1].PROB.to_numpy(), rows[rows.LABEL == 0].PROB.to_numpy()
    ranks = pd.Series(np.concatenate([pos, neg])).rank().to_numpy()
    auc = (ranks[: len(pos)].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.85


def test_regression_rmse(spark, folder):
    rows = flight_reports.arrival_delay_regression(spark, folder).select("ARR_DELAY", "PRED").toPandas()
    rmse = float(np.sqrt(((rows.PRED - rows.ARR_DELAY) ** 2).mean()))
    assert len(rows) > 100 and rmse <= 0.5 * rows.ARR_DELAY.std(ddof=0)


def test_repeated_rows_are_dropped_without_sorting(spark, folder):
    report = flight_reports.daily_airport_delay_summary(spark, folder)
    assert "SortAggregate" not in report._jdf.queryExecution().toString()
