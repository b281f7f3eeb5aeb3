"""Resolving later exports, quarantining refused rows, and the double load."""

from __future__ import annotations

import datetime as dt
import os

from vertexflow.operators.upsert import split_contested
from vertexflow.operators import upsert
from vertexflow.sources.container import read_documents

T1, T2 = dt.datetime(2026, 10, 1), dt.datetime(2026, 11, 1)
SCHEMA = "id string, name string, age string, city string, exported_at timestamp"


def test_newest_row_wins_and_ties_conflict(spark):
    delta = spark.createDataFrame(
        [
            ("p1", "Ann", "30", "X", T1),
            ("p1", "Ann", "31", "Y", T2),
            ("p1", "Ann", "31", "Y", T2),  # exact repeat counts once
            ("p2", None, "40", "Z", T2),
            ("p2", None, "41", "Z", T2),  # differing row at the latest time
            ("p2", None, "39", "Z", T1),
            ("p3", "Bo", "50", None, None),
        ],
        SCHEMA,
    )
    res = {(r.id, r.name): r for r in upsert.resolve_latest(delta).collect()}
    assert (res[("p1", "Ann")].age, res[("p1", "Ann")].conflict) == ("31", False)
    assert res[("p2", None)].conflict is True
    assert ("p3", "Bo") not in res
    refused = {(r.id, r.age, r.reason) for r in upsert.refused_rows(delta).collect()}
    assert refused == {("p2", "40", "conflict"), ("p2", "41", "conflict"), ("p3", "50", "no_time")}


def test_rerun_keeps_contested_identity_and_is_idempotent(spark, scratch_dir):
    people = spark.createDataFrame(
        [("p1", "Ann", "30", "X"), ("p2", None, "20", "Q"), ("p2", None, "20", "Q")], "id string, name string, age string, city string"
    )
    delta = spark.createDataFrame(
        [("p1", "Ann", "31", "Y", T2), ("p2", None, "40", "Z", T2), ("p2", None, "41", "Z", T2), ("p9", "New", "1", None, T1)],
        SCHEMA,
    )
    run = upsert.rerun_with_delta(spark, people, delta, os.path.join(scratch_dir, "r1"))
    after = {(r.id, r.name): (r.age, r.city) for r in read_documents(spark, run.container).collect()}
    assert after == {("p1", "Ann"): ("31", "Y"), ("p2", None): ("20", "Q"), ("p9", "New"): ("1", None)}
    again = upsert.upsert_documents(
        read_documents(spark, run.container),
        upsert.resolve_latest(delta).filter("NOT conflict").selectExpr("id", "name", "age", "city", "'person' AS entity"),
    )
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, read_documents(spark, run.container).collect()))
    diff = {(r.id, r.change) for r in upsert.diff_documents(read_documents(spark, run.before), read_documents(spark, run.container)).collect()}
    assert diff == {("p1", "changed"), ("p9", "added")}


def test_load_twice_quarantines_differing_documents(spark, scratch_dir):
    docs = spark.createDataFrame(
        [("a_x_b", None, "2020"), ("a_x_b", None, "2021"), ("c_y_d", None, "2020"), ("c_y_d", None, "2020"), ("v1", "N", None)],
        "id string, name string, since string",
    )
    res = upsert.load_twice(spark, docs, os.path.join(scratch_dir, "u"))
    got = sorted(tuple(r) for r in read_documents(spark, res.container).collect())
    assert got == [("c_y_d", None, "2020"), ("v1", "N", None)]
    assert spark.read.parquet(res.quarantine_path).count() == 2


def test_contested_documents_are_kept_apart(spark, scratch_dir):
    docs = spark.createDataFrame([("a", None, "1"), ("a", None, "1"), ("b", "n", "1"), ("b", "n", None), ("b", "n", None)], "id string, name string, age string")
    accepted, contested = split_contested(docs, scratch_dir + "/resolved")
    assert [tuple(r) for r in accepted.collect()] == [("a", None, "1")]
    assert sorted(map(str, contested.collect())) == ["Row(id='b', name='n', age='1')", "Row(id='b', name='n', age=None)"]


def test_contested_documents_without_an_id_are_found_and_others_stay(spark, scratch_dir, monkeypatch):
    rows = [(None, "n", "1"), (None, "n", "2")] + [(f"d{i}", None, "1") for i in range(1000)]
    looked_up = []

    def join(left, right, keys, how):
        looked_up.append(left.count())
        return upsert_join(left, right, keys, how)

    upsert_join = upsert.identity_join
    monkeypatch.setattr(upsert, "identity_join", join)
    accepted, contested = split_contested(spark.createDataFrame(rows, "id string, name string, age string"), scratch_dir + "/resolved")
    assert accepted.count() == 1000 and sorted(r.age for r in contested.collect()) == ["1", "2"]
    assert looked_up[0] < 100
