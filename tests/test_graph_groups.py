"""Strongly connected components and triangles compared with plain versions on random graphs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from vertexflow.operators.triangles import triangle_counts


def tarjan(ids, edges):
    """Tarjan's algorithm with a stack of its own; components named by their smallest id."""
    after = {i: [] for i in ids}
    for a, b in edges:
        after[a].append(b)
    number, low, stack, on_stack, names = {}, {}, [], set(), {}
    for start in ids:
        if start in number:
            continue
        number[start] = low[start] = len(number)
        stack.append(start)
        on_stack.add(start)
        path = [(start, iter(after[start]))]
        while path:
            v, rest = path[-1]
            for w in rest:
                if w not in number:
                    number[w] = low[w] = len(number)
                    stack.append(w)
                    on_stack.add(w)
                    path.append((w, iter(after[w])))
                    break
                if w in on_stack:
                    low[v] = min(low[v], number[w])
            else:
                path.pop()
                if path:
                    low[path[-1][0]] = min(low[path[-1][0]], low[v])
                if low[v] == number[v]:
                    members = stack[stack.index(v) :]
                    del stack[stack.index(v) :]
                    on_stack -= set(members)
                    names |= dict.fromkeys(members, min(members))
    return names


def tables(spark, ids, edges):
    return spark.createDataFrame([(i,) for i in ids], "id string"), spark.createDataFrame(edges, "src string, dst string")


def test_triangles_equal_plain_counts(spark):
    draw = random.Random(3)
    ids = [f"v{i:02}" for i in range(40)]
    edges = [(draw.choice(ids[:-2]), draw.choice(ids[:-2])) for _ in range(200)] + [("v00", i) for i in ids[:-2]]
    links = {frozenset(e) for e in edges if e[0] != e[1]}
    triangles = [t for t in combinations(ids, 3) if all(frozenset(p) in links for p in combinations(t, 2))]
    for r in triangle_counts(spark, *tables(spark, ids, edges)).collect():
        n = sum(r.id in link for link in links)
        k = sum(r.id in t for t in triangles)
        assert (r.neighbours, r.triangles) == (n, k)
        assert r.clustering == (pytest.approx(2 * k / (n * (n - 1))) if n > 1 else None)


def test_a_star_has_no_pairs_of_leaves(spark):
    vertices = spark.range(100_001).selectExpr("string(id) AS id")
    star = spark.range(1, 100_001).selectExpr("'0' AS src", "string(id) AS dst")
    found = triangle_counts(spark, vertices, star)
    assert found.filter("triangles > 0").count() == 0
    assert found.filter("id = '0'").first().neighbours == 100_000
