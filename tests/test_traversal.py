"""Traversals and iterative algorithms against plain-Python answers on small graphs."""

from __future__ import annotations

import random
from collections import deque

import numpy as np
import pytest

from vertexflow.operators import traversal


def random_graph(seed: int, n: int = 40, m: int = 70):
    rnd = random.Random(seed)
    ids = [f"v{i:03d}" for i in range(n)]
    edges = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(m)]
    edges += [("v000", ids[i]) for i in range(1, 6)]  # a hub
    edges += [edges[0], edges[1]]  # repeats
    return ids, edges


@pytest.fixture(params=[1, 2, 3])
def graph(request, spark):
    ids, edges = random_graph(request.param)
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return ids, edges, v, e


def bfs(edges, start):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    dist, q = {start: 0}, deque([start])
    while q:
        u = q.popleft()
        for w in adj.get(u, ()):
            if w not in dist:
                dist[w] = dist[u] + 1
                q.append(w)
    return dist


def test_bfs_and_two_hops(spark, graph):
    ids, edges, v, e = graph
    want = bfs(edges, "v000")
    got = {r.id: r.hops for r in traversal.bfs_hops(spark, e, "v000", v).collect()}
    assert got == want
    two = {r.id for r in traversal.exactly_two_hops(e, "v000").collect()}
    assert two == {k for k, d in want.items() if d == 2}


def test_connected_components(spark, graph):
    ids, edges, v, e = graph
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    want = {i: min(g) for g in groups.values() for i in g}
    got = {r.id: r.component for r in traversal.connected_components(spark, v, e).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, graph):
    ids, edges, v, e = graph
    idx = {x: i for i, x in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        contrib = np.zeros(n)
        for a, b in edges:
            contrib[idx[b]] += rank[idx[a]] / out[idx[a]]
        new = 0.15 / n + 0.85 * (contrib + rank[out == 0].sum() / n)
        if np.abs(new - rank).max() < 1e-14:
            break
        rank = new
    got = {r.id: r.rank for r in traversal.pagerank(spark, v, e).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[x] - rank[idx[x]]) / rank[idx[x]] for x in ids) < 1e-3


def test_neighbours_by_label(spark):
    v = spark.createDataFrame([("s",), ("a",), ("b",)], "id string")
    e = spark.createDataFrame(
        [("s", "a", "friend"), ("s", "a", "friend"), ("b", "s", None), ("s", "s", "self"), ("s", "zz", "x")],
        "src string, dst string, label string",
    )
    got = {tuple(r) for r in traversal.neighbours_by_label(v, e, "s").collect()}
    assert got == {("out", "friend", "a"), ("in", None, "b"), ("out", "self", "s"), ("in", "self", "s")}
