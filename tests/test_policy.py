"""The firewall rule's truth table, latest-snapshot choice and quarantine."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from vertexflow.operators import policy

ACCOUNT = "Microsoft.DocumentDB/databaseAccounts"
ONE = [{"ipAddressOrRange": "203.0.113.7"}]
ABSENT = object()

# (type, publicNetworkAccess, isVirtualNetworkFilterEnabled, ipRules, flagged)
CASES = [
    ("Microsoft.Web/sites", ABSENT, ABSENT, ABSENT, False),
    (ACCOUNT, ABSENT, ABSENT, ABSENT, True),
    (ACCOUNT, "Enabled", False, [], True),
    (ACCOUNT, "Enabled", True, [], False),
    (ACCOUNT, "Enabled", True, ONE, True),
    (ACCOUNT, "Disabled", False, ONE, False),
    (ACCOUNT, ABSENT, True, ABSENT, False),
    (ACCOUNT, ABSENT, True, ONE, True),
    (ACCOUNT.lower(), "enabled", None, None, True),
    (ACCOUNT + "/sqlDatabases", ABSENT, ABSENT, ABSENT, False),
    (ACCOUNT, "SecuredByPerimeter", False, ONE, False),
    (ACCOUNT, None, True, [{"ipAddressOrRange": ""}, {}, {"ipAddressOrRange": None}], False),
    (ACCOUNT, ABSENT, "maybe", ABSENT, False),
    (ACCOUNT, {"state": "Enabled"}, False, ABSENT, False),
]


def _body(pna, nf, rules):
    b = {"tags": {"note": "made up for the test"}}
    for k, v in (("publicNetworkAccess", pna), ("isVirtualNetworkFilterEnabled", nf), ("ipRules", rules)):
        if v is not ABSENT:
            b[k] = v
    return json.dumps(b)


@pytest.fixture()
def inventory(spark):
    t0 = dt.datetime(2026, 7, 1)
    rows = [
        (i + 1, f"/subscriptions/S{i % 2}/resourceGroups/rg/providers/x/r{i}", typ, None, t0, _body(p, n, r))
        for i, (typ, p, n, r, _) in enumerate(CASES)
    ]
    return spark.createDataFrame(
        rows, "snapshot_id bigint, resource_id string, type string, location string, captured_at timestamp, body string"
    )


def test_truth_table(inventory):
    got = {r.snapshot_id: r.flagged for r in policy.evaluate_snapshots(inventory).collect()}
    assert got == {i + 1: c[-1] for i, c in enumerate(CASES)}


def test_only_a_single_json_object_counts_as_parsed(spark):
    # Made-up bodies: the second value is whether the body is one JSON object.
    bodies = [
        (' {"a": 1} ', True),
        ('{"a": 1, "a": 2}', True),
        ("{}", True),
        ('{"a": 1} x', False),
        ('{"a": 1}{"b": 2}', False),
        ('{"a": 1}, {"b": 2}', False),
        ('{"a": 1', False),
        ("[1]", False),
        ("", False),
        (None, False),
    ]
    rows = [(i, "r", ACCOUNT, None, dt.datetime(2026, 7, 1), b) for i, (b, _) in enumerate(bodies)]
    inv = spark.createDataFrame(
        rows, "snapshot_id bigint, resource_id string, type string, location string, captured_at timestamp, body string"
    )
    got = {r.snapshot_id: r.parsed for r in policy.evaluate_snapshots(inv).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(bodies)}


def test_audit_job_refuses_unknown_effects(spark, inventory, scratch_dir):
    with pytest.raises(ValueError):
        policy.audit_job(spark, inventory, f"{scratch_dir}/audit", "Block")


def test_audit_effects(inventory):
    flagged = sum(1 for c in CASES if c[-1])
    assert policy.audit(inventory, "Deny").count() == flagged
    assert {r.effect for r in policy.audit(inventory, "Audit").collect()} == {"Audit"}
    assert policy.audit(inventory, "Disabled").count() == 0
    with pytest.raises(ValueError):
        policy.audit(inventory, "Block")


def test_latest_snapshot_wins_and_bad_bodies_are_quarantined(spark):
    t = dt.datetime(2026, 8, 1)
    rid = "/subscriptions/S1/resourceGroups/rg/providers/x/acc"
    rows = [
        (1, rid, ACCOUNT, None, t, _body(ABSENT, ABSENT, ABSENT)),
        (2, rid.upper(), ACCOUNT, None, t, _body("Disabled", ABSENT, ABSENT)),  # same time, greater id wins
        (3, rid, ACCOUNT, None, t - dt.timedelta(days=1), _body(ABSENT, ABSENT, ABSENT)),
        (4, "/subscriptions/S1/x/cut", ACCOUNT, None, t, '{"publicNetworkAccess": "Ena'),
        (5, "/subscriptions/S1/x/list", ACCOUNT, None, t, "[1, 2]"),
    ]
    inv = spark.createDataFrame(
        rows, "snapshot_id bigint, resource_id string, type string, location string, captured_at timestamp, body string"
    )
    assert policy.audit(inv).count() == 0
    assert {r.snapshot_id for r in policy.unparsed_snapshots(inv).collect()} == {4, 5}
    summary = policy.compliance_summary(inv).first()
    assert (summary.subscription, summary.accounts, summary.flagged, summary.unparsed, summary.compliant) == (
        "s1", 3, 0, 2, 1
    )
    changes = policy.state_changes(inv).collect()
    assert [(c.snapshot_id, c.flagged_before, c.flagged_after) for c in changes] == [(2, True, False)]


def test_flagged_and_unparsed_runs(spark):
    # Made-up captures of one account, a day apart, given out of order and with one exact repeat.
    t = [dt.datetime(2026, 9, d) for d in range(1, 9)]
    rid = "/subscriptions/S2/resourceGroups/rg/providers/x/acc"
    bad = '{"publicNetworkAccess": "Ena'
    flagged, clean = _body(ABSENT, ABSENT, ABSENT), _body("Disabled", ABSENT, ABSENT)
    rows = [
        (16, rid, ACCOUNT, None, t[6], bad),
        (10, rid, ACCOUNT, None, t[0], flagged),
        (11, rid.upper(), ACCOUNT, None, t[1], flagged),
        (12, rid, ACCOUNT, None, t[2], bad),
        (13, rid, ACCOUNT, None, t[3], bad),
        (14, rid, ACCOUNT, None, t[4], clean),
        (15, rid, ACCOUNT, None, t[5], flagged),
        (15, rid, ACCOUNT, None, t[5], flagged),
        (17, rid, ACCOUNT, None, t[7], bad),
    ]
    inv = spark.createDataFrame(
        rows, "snapshot_id bigint, resource_id string, type string, location string, captured_at timestamp, body string"
    )
    key = rid.lower()
    # Unparsed snapshots are skipped: the run 10-11 ends at the clean capture 14, and 15 stays flagged.
    got = sorted(tuple(r) for r in policy.flagged_intervals(inv).collect())
    assert got == [(key, t[0], t[4], 10, 11, 2), (key, t[5], None, 15, 15, 1)]
    streaks = sorted(tuple(r) for r in policy.unparsed_streaks(inv).collect())
    assert streaks == [(key, t[2], t[4], 12, 13, 2), (key, t[6], None, 16, 17, 2)]
    total = policy.flagged_time(inv).first()
    assert (total.subscription, total.accounts_flagged, total.intervals, total.open_intervals) == ("s2", 1, 2, 1)
    assert total.closed_flagged_micros == 4 * 86_400 * 1_000_000
