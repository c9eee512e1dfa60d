"""Graph jobs against brute-force Python versions over the same cleaned rows."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from conftest import data_root
from rewardlens import jobs
from rewardlens.operators.graph import connected_components
from rewardlens.plans import graphs
from pyspark.sql import functions as F


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def prefix(request):
    return str(data_root() / request.param)


def _edges(spark, prefix):
    refs = jobs.clean_user_referrals(spark, prefix).select("referrer_id", "referee_id", "referee_phone").collect()
    return {(r[0], r[1]) for r in refs if r[0] is not None and r[1] is not None and r[0] != r[1]}


def test_chain_depth_matches_bfs(spark, prefix):
    edges = _edges(spark, prefix)
    out = defaultdict(set)
    targets = set()
    for s, d in edges:
        out[s].add(d)
        targets.add(d)
    roots = {s for s, _ in edges} - targets
    depth, reach = {}, defaultdict(set)
    for root in roots:
        seen = {root: 0}
        queue = deque([root])
        while queue:
            n = queue.popleft()
            for m in out[n]:
                if m not in seen:
                    seen[m] = seen[n] + 1
                    queue.append(m)
        for n, d in seen.items():
            depth[n] = min(depth.get(n, d), d)
            reach[n].add(root)
    got = {r["node_id"]: (r["depth"], r["roots"]) for r in jobs.referral_chain_depth(spark, prefix).collect()}
    assert got == {n: (depth[n], len(reach[n])) for n in depth}


def test_pagerank_matches_power_iteration(spark, prefix):
    edges = {(d, s) for s, d in _edges(spark, prefix)}
    nodes = sorted({n for e in edges for n in e})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[index[s]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.zeros(n)
        for s, d in edges:
            nxt[index[d]] += rank[index[s]] / out[index[s]]
        nxt = 0.15 / n + 0.85 * (nxt + rank[out == 0].sum() / n)
        done = np.abs(nxt - rank).sum() < 1e-15
        rank = nxt
        if done:
            break
    got = {r["node_id"]: (r["rank"], r["referees"]) for r in jobs.referrer_influence_rank(spark, prefix).collect()}
    assert set(got) == set(nodes)
    in_deg = defaultdict(int)
    for _, d in edges:
        in_deg[d] += 1
    for node, (r, referees) in got.items():
        assert abs(r - rank[index[node]]) < 1e-9
        assert referees == in_deg[node]
    assert abs(sum(r for r, _ in got.values()) - 1.0) < 1e-9


def test_chain_depth_handles_cycles_and_shared_referees(spark):
    # Made-up ids for the test: a -> b -> c -> b (cycle), r -> c, x <-> y (cycle with no root).
    rows = [("a", "b"), ("b", "c"), ("c", "b"), ("r", "c"), ("x", "y"), ("y", "x"), ("a", "a"), (None, "z")]
    df = spark.createDataFrame(rows, "referrer_id string, referee_id string")
    got = {r["node_id"]: (r["depth"], r["roots"]) for r in graphs.referral_chain_depth(df).collect()}
    assert got == {"a": (0, 1), "r": (0, 1), "b": (1, 2), "c": (1, 2)}


@pytest.mark.parametrize("seed", range(3))
def test_root_counts_on_random_graphs(spark, seed):
    # Made-up graphs for the test: many roots, meeting branches, cycles and one hub with most edges.
    pick = np.random.default_rng(seed)
    edges = {(int(a), int(b)) for a, b in zip(pick.integers(0, 60, 50), pick.integers(30, 90, 50)) if a != b}
    edges |= {(0, n) for n in range(100, 160)} | {(n, 100) for n in range(200, 230)}
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    roots = {a for a, _ in edges} - {b for _, b in edges}
    expected = {}
    for root in roots:
        level, seen, depth = {root}, {root}, 0
        while level:
            for node in level:
                best, count = expected.get(node, (depth, 0))
                expected[node] = (min(best, depth), count + 1)
            level = {m for n in level for m in out[n]} - seen
            seen |= level
            depth += 1
    rows = spark.createDataFrame([(f"n{a}", f"n{b}") for a, b in edges], "referrer_id string, referee_id string")
    got = {r["node_id"]: (r["depth"], r["roots"]) for r in graphs.referral_chain_depth(rows).collect()}
    assert got == {f"n{node}": value for node, value in expected.items()}


def test_size_estimate_of_a_long_chain_stays_small(spark):
    """A chain takes many rounds of joins; the planner's estimate must not multiply from round to round."""
    links = spark.range(300).selectExpr("format_string('n%04d', id) AS u", "format_string('n%04d', id + 1) AS v")
    nodes = spark.range(301).selectExpr("format_string('n%04d', id) AS node").withColumn("label", F.col("node"))
    found = connected_components(links, nodes)
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 30
    assert {tuple(row) for row in found.collect()} == {(f"n{i:04d}", "n0000") for i in range(301)}
