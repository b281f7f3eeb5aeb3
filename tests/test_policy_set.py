"""Policy documents judged on bodies made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vertexflow.functions.policy_documents import meets, read_policy
from vertexflow.operators.policy_set import POLICIES, audit_policies

BODIES = [
    {"a": {"b": True}}, {"a": {"b": None}}, {"a": "text"}, {},
    {"l": []}, {"l": [{"b": ""}]}, {"l": [{"b": None}, {"c": 1}, 5, None]}, {"l": [{"b": ""}, {"b": "X"}]}, {"l": {"b": "x"}}, {"l": None},
    {"m": [{"n": [{"b": "x"}]}, {"n": None}]}, {"a": {"b": ""}},
]


def judged(spark, rule):
    rows = spark.createDataFrame([(i, json.dumps(b)) for i, b in enumerate(BODIES)], "i int, body string")
    met = rows.select("i", meets(rule, F.lit("Some/Type"), F.parse_json("body")).alias("met")).collect()
    assert all(r.met is not None for r in met)
    return {r.i for r in met if r.met}


def test_conditions(spark):
    everything = set(range(len(BODIES)))
    assert judged(spark, {"field": "Some/Type/a.b", "equals": "TRUE"}) == {0}
    assert judged(spark, {"field": "a.b", "exists": "true"}) == {0, 11}
    assert judged(spark, {"field": "a.b", "exists": False}) == everything - {0, 11}
    assert judged(spark, {"field": "l[*].b", "exists": "true"}) == {7}
    assert judged(spark, {"field": "l[*].b", "exists": "false"}) == everything - {7}
    assert judged(spark, {"field": "l[*].b", "equals": "x"}) == {7}
    assert judged(spark, {"field": "m[*].n[*].b", "equals": "x"}) == {10}
    assert judged(spark, {"field": "type", "equals": "some/type"}) == everything
    assert judged(spark, {"anyOf": [{"field": "a.b", "equals": "true"}, {"allOf": [{"field": "l", "exists": "true"}, {"field": "l[*].b", "exists": "true"}]}]}) == {0, 7}
    assert judged(spark, {"anyOf": []}) == set()


@pytest.mark.parametrize("rule", [
    {"field": "a"}, {"equals": "a"}, {"field": "a", "like": "b"}, {"field": "a b", "equals": "c"}, {"field": "a", "exists": "maybe"},
    {"allOf": [], "field": "a"}, {"field": "a", "equals": "b", "exists": "true"},
])
def test_rules_that_are_not_understood_raise(spark, rule):
    with pytest.raises(ValueError):
        judged(spark, rule)


def test_effects():
    assert read_policy(POLICIES["firewall"])[1] == "Deny"
    assert read_policy('{"properties": {"policyRule": {"if": {"allOf": []}, "then": {"effect": "Audit"}}}}') == ({"allOf": []}, "Audit")
    with pytest.raises(ValueError):
        read_policy('{"if": {}, "then": {"effect": "Explode"}}')


def test_latest_snapshots_count_and_disabled_policies_find_nothing(spark, scratch_dir):
    day = [dt.datetime(2026, 6, d) for d in (1, 2)]
    rows = [
        (1, "/r/One", "T", day[0], '{"a": 1}'), (2, "/R/one", "t", day[1], '{"a": 2}'), (2, "/R/one", "t", day[1], '{"a": 2}'),
        (3, "/r/two", "T", day[0], '{"a": 2}'), (4, "/r/two", "T", day[0], '{"a": '), (5, "/r/three", None, day[0], '{"a": 2}'), (6, "/r/four", "T", day[0], None),
    ]
    inventory = spark.createDataFrame(rows, "snapshot_id long, resource_id string, type string, captured_at timestamp, body string")

    def policy(value, effect):
        return json.dumps({"if": {"field": "a", "equals": value}, "then": {"effect": effect}})

    policies = {"two": policy("2", "Audit"), "one": policy("1", "Deny"), "off": policy("2", "Disabled")}
    run = audit_policies(spark, inventory, policies, f"{scratch_dir}/some")
    assert sorted(map(tuple, spark.read.parquet(run.findings_path).collect())) == [("two", "/R/one", 2, "Audit"), ("two", "/r/three", 5, "Audit")]
    assert {r.snapshot_id for r in spark.read.parquet(run.quarantine_path).collect()} == {4, 6}
    none = audit_policies(spark, inventory.limit(0), {}, f"{scratch_dir}/none")
    assert spark.read.parquet(none.findings_path).count() == 0
