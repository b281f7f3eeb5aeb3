"""Partition keys split into parts, and documents found through the directory of parts."""

from __future__ import annotations

from collections import Counter

import pytest

from vertexflow.plans import key_parts
from vertexflow.plans.key_parts import find_document, numbered_parts, split_hot_keys
from vertexflow.sources.container import append_documents, create_container, read_documents

SCHEMA = "id string, name string, since string"
ROWS = (
    [(f"d{i:03}", "hot", None) for i in range(57)]
    + [("d007", "hot", "x")] * 25  # copies that fill whole parts
    + [(f"n{i}", None, "y") for i in range(11)]
    + [(None, "hot", "z"), ("a", "cold", None), ("b", "", None)]
)


def expected(size):
    out = Counter()
    for name in {r[1] for r in ROWS}:
        own = sorted((r for r in ROWS if r[1] == name), key=lambda r: [(v is not None, v or "") for v in r])
        out.update((*r, i // size) for i, r in enumerate(own))
    return out


@pytest.mark.parametrize("size", [1, 10, 1000])
def test_parts_follow_the_order_of_documents(spark, size):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert Counter(map(tuple, numbered_parts(spark, df, "name", size).collect())) == expected(size)


def test_documents_are_found_by_key_and_id(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    source = append_documents(spark, create_container(spark, f"{scratch_dir}/c", df.schema, partition_key="name"), df)
    split = split_hot_keys(spark, source, f"{scratch_dir}/split", size=10)
    assert Counter(tuple(r)[:4] for r in read_documents(spark, split.container).collect()) == expected(10)
    sizes = {(r.key, r.part): r.documents for r in split.directory(spark).collect()}
    assert max(sizes.values()) == 10 and sum(sizes.values()) == len(ROWS)
    for key, doc in [("hot", "d007"), ("hot", "d050"), (None, "n3"), ("", "b"), ("cold", "d007"), ("none", "a")]:
        found = find_document(spark, split, key, doc)
        assert Counter(tuple(r)[:3] for r in found.collect()) == Counter(r for r in ROWS if r[:2] == (doc, key))
    plan = find_document(spark, split, "hot", "d050")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "_pk_bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_a_part_holds_something(spark):
    with pytest.raises(ValueError):
        numbered_parts(spark, spark.createDataFrame(ROWS, SCHEMA), "name", 0)


def test_only_keys_that_need_several_parts_are_put_in_order(spark, scratch_dir, monkeypatch):
    rows = [(f"d{i}", f"k{i % 500}", None) for i in range(2000)] + [(f"n{i}", None, None) for i in range(9)]
    df = spark.createDataFrame(rows, SCHEMA)
    source = append_documents(spark, create_container(spark, f"{scratch_dir}/c", df.schema, partition_key="name"), df)
    ordered = []

    def number(spark, documents, key, size):
        ordered.append(documents.count())
        return numbered_parts(spark, documents, key, size)

    monkeypatch.setattr(key_parts, "numbered_parts", number)
    split = split_hot_keys(spark, source, f"{scratch_dir}/split", size=5)
    assert 9 <= ordered[0] < 300
    assert Counter((r.name, r.part) for r in read_documents(spark, split.container).collect() if r.part or r.name is None) == {(None, 0): 5, (None, 1): 4}
