"""Core numbers compared with taking the least linked vertex away, one at a time."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest

from vertexflow.operators.core_numbers import core_numbers
from vertexflow.plans import jobs


def peel(ids, edges):
    near = {i: set() for i in ids}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    degrees, cores, k = {i: len(n) for i, n in near.items()}, {}, 0
    while near:
        v = min(near, key=lambda i: len(near[i]))
        k = max(k, len(near[v]))
        cores[v] = (degrees[v], k)
        for w in near.pop(v):
            near[w].discard(v)
    return cores


def _result(df):
    rows = df.collect()
    assert len(rows) == len({r.id for r in rows})
    return {r.id: (r.neighbours, r.core) for r in rows}


CLIQUE = list(combinations("abcde", 2))
CASES = {
    "no links": [("a", "a")],
    "hub that only leaves know": [("hub", f"leaf{i}") for i in range(300)],
    "clique, repeats, a chain and a hub": CLIQUE + [(b, a) for a, b in CLIQUE] + [("e", "n0"), ("a", "a")]
    + [(f"n{i}", f"n{i + 1}") for i in range(12)] + [("a", f"leaf{i}") for i in range(30)],
    "random": [(f"v{a}", f"v{b}") for r in [random.Random(5)] for a, b in ((int(60 * r.random() ** 2), r.randrange(60)) for _ in range(260))],
}


@pytest.mark.parametrize("name", CASES)
def test_equals_peeling(spark, name):
    edges = CASES[name]
    ids = sorted({v for e in edges for v in e} | {"alone"})
    got = core_numbers(spark.createDataFrame([(i,) for i in ids], "id string"), spark.createDataFrame(edges, "src string, dst string"))
    assert _result(got) == peel(ids, edges)


def test_people(spark, sf001):
    ids = {r.id for r in spark.read.parquet(os.path.join(sf001, "people.parquet")).collect()}
    rows = spark.read.parquet(os.path.join(sf001, "relationships.parquet")).collect()
    assert _result(jobs.core_numbers(spark, sf001)) == peel(ids, [(r.fromid, r.toid) for r in rows if r.fromid in ids and r.toid in ids])
