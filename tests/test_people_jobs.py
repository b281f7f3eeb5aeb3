"""Person histories, mended relations and contact suggestions on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from vertexflow.operators.person_history import history_job, persons_as_of
from vertexflow.operators.relation_repair import repair_job, repaired_relations
from vertexflow.operators.suggestions import _best_candidates, contact_suggestions

PEOPLE = "id string, name string, age string, city string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_history_of_one_person_over_many_tasks(spark, scratch_dir):
    day = [dt.datetime(2026, 10, 1) + dt.timedelta(days=d) for d in range(60)]
    people = spark.createDataFrame([("p", "Ann", None, "x")] * 2 + [("q", None, None, None)], PEOPLE)
    # Every name holds for three days, then the next of two comes back.
    export = [("p", ("Ann", "Bea")[d // 3 % 2], None, "x", day[d]) for d in range(60)]
    export += [("q", None, None, None, day[5]), ("q", "Q", "1", None, None), ("r", "R", None, None, day[1]), ("r", "S", None, None, day[1]), ("s", "S", "1", "y", day[2])]
    run = history_job(spark, people, spark.createDataFrame(export + export[:7], PEOPLE + ", exported_at timestamp"), scratch_dir + "/run")
    history = spark.read.parquet(run.history_path)
    got = [(r.version, r.name, r.valid_from, r.valid_to) for r in history.filter("id = 'p'").orderBy("version").collect()]
    starts = [None, *day[3::3], None]
    assert got == [(i + 1, ("Ann", "Bea")[i % 2], starts[i], starts[i + 1]) for i in range(20)]
    assert rows(history.filter("id <> 'p'")) == [("q", 1, None, None, None, None, None), ("s", 1, "S", "1", "y", day[2], None)]
    refused = spark.read.parquet(run.quarantine_path)
    assert rows(refused.select("id", "name", "reason")) == [("q", "Q", "no_time"), ("r", "R", "conflict"), ("r", "S", "conflict")]
    assert rows(persons_as_of(history, day[3])) == [("p", "Bea", None, "x"), ("q", None, None, None), ("s", "S", "1", "y")]
    assert rows(persons_as_of(history, day[1])) == [("p", "Ann", None, "x"), ("q", None, None, None)]


def test_relations_are_mended_only_if_one_person_fits(spark, scratch_dir):
    people = spark.createDataFrame([(i, None, None, None) for i in ("P1", "P1", "P2", "p2", " P3", "Ü4")], PEOPLE)
    ends = [("P1", "P2"), ("p1 ", "P2"), ("P1", " P2"), ("P1", None), ("P1", "P9"), ("p3", "ü4"), ("P1", "P2")]
    relations = spark.createDataFrame([(a, b, "friend", None) for a, b in ends], "fromid string, toid string, relationtype string, since string")
    run = repair_job(spark, people, relations, scratch_dir + "/run")
    report = spark.read.parquet(run.report_path).select("fromid", "toid", "new_fromid", "new_toid", "outcome")
    assert rows(report) == sorted([
        ("P1", "P2", "P1", "P2", "kept"), ("P1", "P2", "P1", "P2", "kept"), ("p1 ", "P2", "P1", "P2", "mended"), ("p3", "ü4", " P3", "Ü4", "mended"),
        ("P1", " P2", "P1", None, "quarantined"), ("P1", None, "P1", None, "quarantined"), ("P1", "P9", "P1", None, "quarantined"),
    ], key=str)
    sound = spark.read.parquet(run.relations_path)
    assert sound.columns == relations.columns and sound.count() == 4
    assert {r.outcome for r in repaired_relations(people, sound).collect()} == {"kept"}
    assert spark.read.parquet(run.quarantine_path).count() == 3


def test_suggestions_rank_by_shared_friends(spark):
    edges = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("b", "e"), ("c", "a"), ("b", "c"), ("a", "a"), ("d", "d"), ("c", "f")]
    found = contact_suggestions(spark.createDataFrame(edges, "src string, dst string"), top=2)
    assert rows(found.filter("id = 'a'")) == [("a", 1, "d", 2), ("a", 2, "e", 1)]
    assert rows(found.filter("id <> 'a'")) == [("b", 1, "a", 1), ("b", 2, "f", 1), ("c", 1, "b", 1)]
    assert contact_suggestions(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_ways_over_a_common_friend_are_counted_where_they_start(spark):
    # 300 persons know h, who knows 300 others: 90,000 ways, of which only each person's best two leave a task.
    edges = [(f"a{i:03}", "h") for i in range(300)] + [("h", f"c{i:03}") for i in range(300)] + [("a000", "c000"), ("a001", "g"), ("g", "c299")]
    found = contact_suggestions(spark.createDataFrame(edges, "src string, dst string"), top=2)
    want = {("a000", 1, "c001", 1), ("a000", 2, "c002", 1), ("a001", 1, "c299", 2), ("a001", 2, "c000", 1)}
    want |= {(f"a{i:03}", k + 1, f"c{k:03}", 1) for i in range(2, 300) for k in range(2)}
    assert set(rows(found)) == want
    friendships = pa.table({"src": pa.array([1] * 2 + [2], "int32"), "dst": pa.array([5, 9, 5], "int32")})
    known = pa.table({"friend": pa.array([5], "int32"), "friends": pa.array([list(range(100))], pa.list_(pa.int32()))})
    assert _best_candidates(2)(friendships, known).to_pydict() == {"person": [1, 1, 2, 2], "candidate": [2, 0, 1, 0], "via": [1] * 4}
