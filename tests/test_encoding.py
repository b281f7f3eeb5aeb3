"""Percent encoding of ids, edge ids and property bags."""

from __future__ import annotations

from urllib.parse import quote

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vertexflow.functions.encoding import edge_id, percent_decode, percent_encode, property_bag, restore_edge_ids, shorten_edge_ids

CASES = [
    ("a b", "a%20b"),
    ("a+b", "a%2Bb"),
    ("*~", "%2A~"),
    ("%7E", "%257E"),
    ("x/y?z#", "x%2Fy%3Fz%23"),
    ("Zoë", "Zo%C3%AB"),
    ("a_b.c-d", "a_b.c-d"),
    ("", ""),
]


def test_known_encodings(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, v string")
    got = {r.i: r.e for r in df.select("i", percent_encode("v").alias("e")).collect()}
    assert [got[i] for i in range(len(CASES))] == [e for _, e in CASES]


def test_null_and_numbers(spark):
    df = spark.createDataFrame([(None, 34)], "s string, n int")
    row = df.select(percent_encode("s").alias("s"), percent_encode("n").alias("n")).first()
    assert row.s is None and row.n == "34"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=30), min_size=1, max_size=40))
def test_matches_python_quote_and_round_trips(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", percent_encode("v").alias("e")).select(
        "i", "e", percent_decode("e").alias("d")
    ).collect()
    for r in rows:
        assert r.e == quote(values[r.i], safe="")
        assert r.d == values[r.i]


def test_decode_keeps_plus(spark):
    row = spark.range(1).select(percent_decode(F.lit("a+b%2Bc")).alias("d")).first()
    assert row.d == "a+b+c"


def test_edge_ids_collide_through_underscore_and_skip_nulls(spark):
    df = spark.createDataFrame(
        [("a_b", "c", "d"), ("a", "b_c", "d"), ("a", None, "b"), (None, None, None)], "s string, l string, t string"
    )
    got = [r.id for r in df.select(edge_id("s", "l", "t").alias("id")).collect()]
    assert got == ["a_b_c_d", "a_b_c_d", "a_b", ""]


def test_property_bag_null_stays_null(spark):
    df = spark.createDataFrame([("x",), (None,)], "v string")
    rows = df.select(property_bag("v", F.lit("pid")).alias("b")).collect()
    assert rows[0].b[0]["id"] == "pid" and rows[0].b[0]["_value"] == "x"
    assert rows[1].b is None


def test_edge_ids_that_follow_from_the_ends_are_left_out_and_put_back(spark):
    ends = [("a b", "x/ü", "c_d"), ("a", None, "b"), ("", "", "")]
    edges = spark.createDataFrame(ends, "src string, label string, dst string").select(
        edge_id("src", "label", "dst").alias("id"), "label", percent_encode("src").alias("_vertexId"), percent_encode("dst").alias("_sink")
    )
    others = [("own", "x", "a", "b"), (None, "x", "a", "b"), ("v", "person", None, None), ("person", "person", None, None)]
    docs = edges.union(spark.createDataFrame(others, edges.schema))
    short = shorten_edge_ids(docs)
    assert [r.id for r in short.collect()] == [None] * 3 + ["own", None, "v", "person"]
    assert restore_edge_ids(short).collect() == docs.collect()
