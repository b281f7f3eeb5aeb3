"""A small export moves only the documents concerned, and changes nothing the second time."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from vertexflow.plans import refresh
from vertexflow.plans.graph_load import load_keyed
from vertexflow.plans.refresh import refresh_persons
from vertexflow.sources.container import open_container, read_documents, read_partition, rewrite_buckets

PEOPLE = [(f"p{i}", f"Name {i}", "1", None) for i in range(40)]
RELATIONS = [(f"p{i}", f"p{(i * 7 + 1) % 45}", "friend", None) for i in range(40)] * 2 + [("p1", "p1", "self", None), ("p2", None, "x", None)]


def documents(spark, container):
    return Counter(map(repr, read_documents(spark, container).collect()))


def test_refresh_of_a_few_persons(spark, scratch_dir):
    people = spark.createDataFrame(PEOPLE, "id string, name string, age string, city string")
    relations = spark.createDataFrame(RELATIONS, "fromid string, toid string, relationtype string, since string")
    day = dt.datetime(2026, 10, 1)
    export = spark.createDataFrame(
        [
            ("p1", "Old", "1", None, day), ("p1", "Né w", "2", None, day + dt.timedelta(1)),  # renamed, the latest row counts
            ("p3", "Name 3", "99", None, day),  # another age, same name
            ("p41", None, "1", None, day), ("p41", None, "1", None, day),  # new, without a name
            ("p5", "X", "1", None, day), ("p5", "Y", "1", None, day), ("p6", "Z", "1", None, None),  # refused
        ],
        "id string, name string, age string, city string, exported_at timestamp",
    )
    before = load_keyed(spark, people, relations, f"{scratch_dir}/before").container
    done = refresh_persons(spark, before, relations, export, f"{scratch_dir}/1")
    assert 0 < len(done.buckets) < 20
    assert done.container.elsewhere and open_container(spark, done.container.path) == done.container

    now = {p[0]: (*p[:1], {"p1": "Né w"}.get(p[0], p[1]), *p[2:]) for p in PEOPLE} | {"p41": ("p41", None, "1", None)}
    fresh = load_keyed(spark, spark.createDataFrame([*now.values()], people.schema), relations, f"{scratch_dir}/fresh").container
    fields = read_documents(spark, fresh).columns
    assert documents(spark, done.container) == Counter(map(repr, read_documents(spark, fresh).select(fields).collect()))
    assert read_partition(spark, done.container, "Name%201").count() == 0
    assert read_partition(spark, done.container, "Name%203").count() == 1
    assert spark.read.parquet(done.quarantine_path).count() == 3

    again = refresh_persons(spark, done.container, relations, export, f"{scratch_dir}/2")
    assert again.container == done.container and not again.buckets


def test_documents_of_other_persons_are_not_shuffled(spark, scratch_dir, monkeypatch):
    people = spark.createDataFrame(PEOPLE, "id string, name string, age string, city string")
    relations = spark.createDataFrame(RELATIONS, "fromid string, toid string, relationtype string, since string")
    export = spark.createDataFrame([("p7", "New", "1", None, dt.datetime(2026, 10, 1))], "id string, name string, age string, city string, exported_at timestamp")
    before = load_keyed(spark, people, relations, f"{scratch_dir}/before").container
    kept = []

    def rewrite(spark, current, path, docs, buckets, staying):
        kept.append(staying)
        return rewrite_buckets(spark, current, path, docs, buckets, staying)

    monkeypatch.setattr(refresh, "rewrite_buckets", rewrite)
    refresh.refresh_persons(spark, before, relations, export, f"{scratch_dir}/1")
    assert kept[0].count() > 0.8 * read_documents(spark, before).count()
    assert "hashpartitioning" not in kept[0]._jdf.queryExecution().executedPlan().toString()
