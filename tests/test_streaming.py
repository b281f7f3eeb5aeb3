"""Streaming jobs: late, out-of-order arrivals with a restart end in the batch answer."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from vertexflow.operators import policy, upsert
from vertexflow.plans import graph_load
from vertexflow.sources.container import open_container, read_documents
from vertexflow.streaming import audit_stream, raw_ingest, upsert_stream

T1, T2, T3 = dt.datetime(2026, 10, 1), dt.datetime(2026, 11, 1), dt.datetime(2026, 12, 1)
DELTA = "id string, name string, age string, city string, exported_at timestamp"


def _arrive(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _run(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def test_upsert_stream_equals_batch(spark, scratch_dir):
    people = spark.createDataFrame(
        [("p1", "Ann", "30", "X"), ("p2", None, "20", "Q"), ("p3", "Cy", "1", "Z")], "id string, name string, age string, city string"
    )
    # Made-up export rows: the newest row for p1 arrives first, an older one later.
    groups = [
        [("p1", "Ann", "33", "Y", T3), ("p2", None, "40", "Z", T2)],
        [("p1", "Ann", "31", "W", T1), ("p2", None, "41", "Z", T2), ("p4", "New", "5", None, None)],
        [("p5", "Eve", "50", "V", T1), ("p5", "Eve", "50", "V", T1)],
    ]
    paths = upsert_stream.UpsertStreamPaths(os.path.join(scratch_dir, "container"))
    upsert_stream.write_base(spark, people, paths)
    landing = os.path.join(scratch_dir, "landing")
    schema = spark.createDataFrame([], DELTA).schema
    for g in groups:
        _arrive(spark, g, DELTA, landing)
        _run(upsert_stream.start(spark, landing, schema, paths))  # a fresh start per group
    got = sorted(tuple(r) for r in upsert_stream.current_container(spark, paths).collect())
    all_rows = spark.createDataFrame([r for g in groups for r in g], DELTA)
    run = upsert.rerun_with_delta(spark, people, all_rows, os.path.join(scratch_dir, "batch"))
    assert got == sorted(tuple(r) for r in read_documents(spark, run.container).collect())
    assert {r.id for r in upsert_stream.contested(spark, paths).collect()} == {"p2"}
    upsert_stream.write_quarantine(spark, paths, spark.read.schema(schema).parquet(landing), os.path.join(scratch_dir, "refused"))
    refused = sorted(map(repr, spark.read.parquet(os.path.join(scratch_dir, "refused")).collect()))
    assert refused == sorted(map(repr, upsert.refused_rows(all_rows).collect()))
    assert len(refused) == 3
    compacted = os.path.join(scratch_dir, "compacted")
    upsert_stream.compact(spark, paths, compacted)
    assert sorted(tuple(r) for r in read_documents(spark, open_container(spark, compacted)).collect()) == got


def test_audit_stream_equals_batch(spark, scratch_dir):
    acc = "Microsoft.DocumentDB/databaseAccounts"
    schema = "snapshot_id bigint, resource_id string, type string, location string, captured_at timestamp, body string"
    open_body = json.dumps({"publicNetworkAccess": "Enabled"})
    closed_body = json.dumps({"publicNetworkAccess": "Disabled"})
    groups = [
        [(2, "/subscriptions/s/x/a", acc, None, T2, closed_body), (3, "/subscriptions/s/x/b", acc, None, T1, open_body)],
        [(1, "/subscriptions/s/x/A", acc, None, T1, open_body), (4, "/subscriptions/s/x/c", acc, None, T1, "{cut")],
    ]
    paths = audit_stream.AuditStreamPaths(os.path.join(scratch_dir, "findings"))
    landing = os.path.join(scratch_dir, "landing")
    st = spark.createDataFrame([], schema).schema
    for g in groups:
        _arrive(spark, g, schema, landing)
        _run(audit_stream.start(spark, landing, st, paths))
    got = sorted(tuple(r) for r in audit_stream.current_findings(spark, paths).collect())
    batch = spark.createDataFrame([r for g in groups for r in g], schema)
    assert got == sorted(tuple(r) for r in policy.audit(batch).collect())
    assert [r[1] for r in got] == [3]
    assert spark.read.parquet(paths.quarantine).count() == 1


def test_raw_ingest_converts_each_file_once(spark, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    paths = raw_ingest.IngestPaths(os.path.join(scratch_dir, "out"))
    files = {"a/dboPerson.txt": ["id,name", '"1","x"'], "a/_late.txt": ["k,v", "1,2", "3"]}
    for i, (rel, lines) in enumerate(files.items()):
        os.makedirs(os.path.join(raw, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(raw, rel), "w") as fh:
            fh.write("".join(line + "\n" for line in lines))
        raw_ingest.start(spark, raw, paths).awaitTermination()
    raw_ingest.start(spark, raw, paths).awaitTermination()  # nothing new: nothing converted again
    got = sorted(tuple(r) for r in raw_ingest.ingested_fields(spark, paths).collect())
    assert got == [
        ("a/_late.txt", 2, 1, "k", "1"),
        ("a/_late.txt", 2, 2, "v", "2"),
        ("a/dboPerson.txt", 2, 1, "id", "1"),
        ("a/dboPerson.txt", 2, 2, "name", "x"),
    ]


def test_whole_load_stops_before_the_graph_step(spark, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    os.makedirs(raw)
    with open(os.path.join(raw, "dboPerson.txt"), "w") as fh:
        fh.write('id,name,age\n"a","Ann",1\n')
    container = os.path.join(scratch_dir, "container")
    with pytest.raises(FileNotFoundError):
        graph_load.load_from_raw(spark, raw, os.path.join(scratch_dir, "defined"), container)
    assert not os.path.exists(container)
