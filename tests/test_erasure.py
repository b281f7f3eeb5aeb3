"""Erased persons leave no document behind, and everyone else's stay."""

from __future__ import annotations

from collections import Counter

from vertexflow.plans.erasure import erase_persons
from vertexflow.plans import erasure
from vertexflow.plans.graph_load import load_keyed
from vertexflow.sources.container import open_container, read_documents, rewrite_buckets

# Made-up persons; some share a name, and one is listed twice.
PEOPLE = [(f"p {i}", f"Name {i // 2}", "1", None) for i in range(40)] + [("p 3", "Name 1", "1", None)]
RELATIONS = [(f"p {i}", f"p {(i * 7 + 1) % 45}", "friend", None) for i in range(40)] + [("p 2", "p 2", "self", None), ("p 2", "p 4", "x", None)]


def documents(spark, container):
    return Counter(map(repr, read_documents(spark, container).collect()))


def test_erasure_equals_a_load_without_the_persons(spark, scratch_dir):
    people = spark.createDataFrame(PEOPLE, "id string, name string, age string, city string")
    relations = spark.createDataFrame(RELATIONS, "fromid string, toid string, relationtype string, since string")
    requests = spark.createDataFrame([("p 2", 1), ("p 2", 2), ("p 4", 1), ("P 5", 1), ("p%206", 1), (None, 1)], "id string, vertices int")
    before = load_keyed(spark, people, relations, f"{scratch_dir}/before").container
    done = erase_persons(spark, before, requests, f"{scratch_dir}/1")
    assert 0 < len(done.buckets) < 20 and open_container(spark, done.container.path) == done.container

    rest = load_keyed(spark, people.filter("id NOT IN ('p 2', 'p 4')"), relations, f"{scratch_dir}/rest").container
    assert documents(spark, done.container) == documents(spark, rest)
    edges = {i: sum(i in (a, b) for a, b, *_ in RELATIONS if {a, b} <= {p[0] for p in PEOPLE}) for i in ("p 2", "p 4")}
    receipts = {tuple(r) for r in spark.read.parquet(done.receipts_path).collect()}
    assert receipts == {("p 2", 1, edges["p 2"]), ("p 4", 1, edges["p 4"]), ("P 5", 0, 0), ("p%206", 0, 0)}

    again = erase_persons(spark, done.container, requests, f"{scratch_dir}/2")
    assert again.container == done.container and not again.buckets
    assert {r.edges + r.vertices for r in spark.read.parquet(again.receipts_path).collect()} == {0}


def test_documents_of_other_persons_are_not_shuffled(spark, scratch_dir, monkeypatch):
    people = spark.createDataFrame(PEOPLE, "id string, name string, age string, city string")
    relations = spark.createDataFrame(RELATIONS, "fromid string, toid string, relationtype string, since string")
    requests = spark.createDataFrame([("p 7",)], "id string")
    before = load_keyed(spark, people, relations, f"{scratch_dir}/before").container
    kept = []

    def rewrite(spark, current, path, docs, buckets, staying):
        kept.append(staying)
        return rewrite_buckets(spark, current, path, docs, buckets, staying)

    monkeypatch.setattr(erasure, "rewrite_buckets", rewrite)
    erasure.erase_persons(spark, before, requests, f"{scratch_dir}/1")
    assert kept[0].count() > 0.8 * read_documents(spark, before).count()
    assert "hashpartitioning" not in kept[0]._jdf.queryExecution().executedPlan().toString()
