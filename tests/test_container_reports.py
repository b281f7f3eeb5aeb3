"""Reports on a small made-up container with encoded ids, two labels and a null key."""

from __future__ import annotations

import pytest

from vertexflow.operators import container_reports as reports

SCHEMA = (
    "id string, label string, name string, _sinkPartition string, _isEdge boolean, _vertexId string, _sink string"
)
DOCUMENTS = [
    ("a%20x", "person", "K", None, None, None, None),
    ("b", "person", "L", None, None, None, None),
    ("c", "person", None, None, None, None, None),
    ("e1", "friend", "K", "L", True, "a%20x", "b"),
    ("e2", "follow", "K", "K", True, "a%20x", "a%20x"),
    ("e3", "friend", None, "K", True, "c", "a%20x"),
    ("e4", "friend", "K", "L", True, "b", "gone"),
]


@pytest.fixture()
def documents(spark):
    return spark.createDataFrame(DOCUMENTS, SCHEMA)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_neighbours(documents):
    loop = {("out", "follow", "a x"), ("in", "follow", "a x")}
    assert _rows(reports.neighbours(documents, "a x")) == loop | {("out", "friend", "b"), ("in", "friend", "c")}
    assert _rows(reports.neighbours(documents, "a x", "follow")) == loop


def test_neighbours_filter_reaches_the_scan(spark, documents, scratch_dir):
    documents.write.parquet(f"{scratch_dir}/documents")
    found = reports.neighbours(spark.read.parquet(f"{scratch_dir}/documents"), "a x")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(_vertexId,a%20x)" in plan and "EqualTo(_sink,a%20x)" in plan


def test_partition_key_reports(documents):
    assert _rows(reports.partition_key_sizes(documents)) == {("K", 4, 1, 3), ("L", 1, 1, 0), (None, 2, 1, 1)}
    assert _rows(reports.cross_partition_edges(documents)) == {(4, 1, 2, 1)}
    assert _rows(reports.partition_label_edges(documents)) == {
        ("K", "friend", 2, 2), ("K", "follow", 1, 0), (None, "friend", 1, 0)
    }
    assert _rows(reports.partition_key_mismatch(documents)) == {("e4", "b", "K", "L")}


def test_broken_edges(documents):
    assert _rows(reports.broken_edges(documents)) == {("e4", "b", "gone", "friend", False, True)}
