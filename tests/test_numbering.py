"""Graph jobs on numbered vertices: the order of the ids is kept, and edges to anyone who is no vertex count nowhere."""

from __future__ import annotations

import pytest

from vertexflow.operators.core_numbers import core_numbers
from vertexflow.operators.numbering import numbered_vertices
from vertexflow.operators.traversal import bfs_hops, connected_components, pagerank


@pytest.fixture()
def graph(spark):
    # x is no vertex, so b is linked with nobody.
    edges = [("a", "x"), ("x", "b"), ("b", "x"), ("x", "a"), ("a", "c"), ("c", "a")]
    return spark.createDataFrame([("a",), ("b",), ("c",)], "id string"), spark.createDataFrame(edges, "src string, dst string")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_numbers_follow_the_ids(spark):
    ids = ["é", "Z", "a", "", "a b", *[f"p{i}" for i in range(500)]]
    assert rows(numbered_vertices(spark.createDataFrame([(i,) for i in ids + ids[:9]], "id string"))) == [(v, n) for n, v in enumerate(sorted(ids))]


def test_core_numbers_among_vertices(graph):
    assert rows(core_numbers(*graph)) == [("a", 1, 1), ("b", 0, 0), ("c", 1, 1)]


def test_components_among_vertices(spark, graph):
    assert rows(connected_components(spark, *graph)) == [("a", "a"), ("b", "b"), ("c", "a")]


def test_hops_among_vertices(spark, graph):
    assert rows(bfs_hops(spark, graph[1], "a", graph[0])) == [("a", 0), ("c", 1)]


def test_ranks_among_vertices(spark, graph):
    ranks = dict(rows(pagerank(spark, *graph)))
    assert ranks == pytest.approx({"a": 0.46512, "b": 0.06977, "c": 0.46512}, rel=1e-3)
