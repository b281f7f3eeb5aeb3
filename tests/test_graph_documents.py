"""Graph building and document shaping on the six-person sample graph."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vertexflow.operators import documents as docs
from vertexflow.operators.graph import Graph, build_graph, rename_columns, with_endpoint_key
from vertexflow.plans import graph_load as gl

PEOPLE = [("a", "Alice", "34"), ("c", "Charlie", "30"), ("d", "David", "29"),
          ("e", "Esther", "32"), ("f", "Fanny", "36"), ("g", "Gab", "60")]
RELATIONS = [("a", "b", "friend"), ("b", "c", "friend"), ("c", "b", "follow"), ("f", "c", "follow"),
             ("e", "f", "follow"), ("e", "d", "follow"), ("d", "a", "friend"), ("a", "e", "friend")]


@pytest.fixture()
def sample(spark):
    people = spark.createDataFrame(PEOPLE, "id string, name string, age string")
    relations = spark.createDataFrame(RELATIONS, "fromid string, toid string, relationtype string")
    return people, relations


def test_raw_vertices_and_unkeyed_edges(sample):
    people, relations = sample
    g = gl.person_relation_graph(people, relations)
    v = docs.vertex_documents_raw(g)
    assert v.columns == ["id", "name", "age", "entity"] and v.count() == 6
    e = docs.edge_documents(g, "relationtype")
    assert e.columns == ["label", "id", "_isEdge", "_vertexId", "_sink"]
    rows = {r.id: r for r in e.collect()}
    assert len(rows) == 8 and rows["a_friend_b"]._sink == "b" and rows["a_friend_b"]._isEdge is True


def test_keyed_edges_drop_missing_endpoints(sample):
    people, relations = sample
    v, e = gl.keyed_documents(people, relations, "name")
    assert v.columns == ["id", "label", "name"] and v.count() == 6
    assert e.columns == ["label", "name", "_sinkPartition", "id", "_isEdge", "_vertexId", "_sink"]
    got = {(r.id, r.name, r._sinkPartition) for r in e.collect()}
    assert got == {
        ("f_follow_c", "Fanny", "Charlie"),
        ("e_follow_f", "Esther", "Fanny"),
        ("e_follow_d", "Esther", "David"),
        ("d_friend_a", "David", "Alice"),
        ("a_friend_e", "Alice", "Esther"),
    }


def test_union_holds_both_shapes(sample):
    people, relations = sample
    g = gl.person_relation_graph(people, relations)
    union = docs.union_documents(docs.vertex_documents_raw(g), docs.edge_documents(g, "relationtype"))
    assert union.count() == 14
    assert union.filter(F.col("_isEdge").isNull()).count() == 6


def test_union_refuses_two_types_for_one_field(spark):
    a = spark.createDataFrame([("x", 1)], "id string, p int")
    b = spark.createDataFrame([("y", "1")], "id string, p string")
    with pytest.raises(TypeError):
        docs.union_documents(a, b)


def test_rename_exact_and_substring(spark):
    df = spark.createDataFrame([("1", "2", "3")], "fromid string, toid string, photoid string")
    assert rename_columns(df, {"fromid": "src", "toid": "dst"}).columns == ["src", "dst", "photoid"]
    assert rename_columns(df, {"fromid": "src", "toid": "dst"}, substring=True).columns == ["src", "dst", "phodst"]


def test_graph_checks_schema(spark):
    with pytest.raises(ValueError):
        Graph(spark.createDataFrame([("a",)], "key string"), spark.createDataFrame([("a", "b")], "src string, dst string"))


def test_property_bag_vertices_have_unique_ids(spark):
    people = spark.createDataFrame(PEOPLE + PEOPLE[:2], "id string, name string, age string")
    out = docs.vertex_documents(
        gl.tag(people, "entity", "person"), "entity", "name", encode=("id", "name", "age"), properties="bag"
    )
    rows = out.collect()
    ids = [r.age[0]["id"] for r in rows]
    assert len(rows) == 8 and len(set(ids)) == 8


def test_edge_documents_run_without_python_or_shuffle(sample):
    people, relations = sample
    g = gl.person_relation_graph(people, relations)
    plan = docs.edge_documents(g, "relationtype")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_key_of_one_end_ignores_the_other(spark):
    people = spark.createDataFrame([("a", "Ann")], "id string, name string")
    edges = spark.createDataFrame([("a", "gone"), ("gone", "a")], "src string, dst string")
    graph = build_graph(people, edges)
    assert [tuple(r) for r in with_endpoint_key(graph, "src", "name", "name").collect()] == [("a", "gone", "Ann")]
    assert [tuple(r) for r in with_endpoint_key(graph, "dst", "name", "key").collect()] == [("gone", "a", "Ann")]
