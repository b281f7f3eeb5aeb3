"""Addresses let in by IP rules compared with sets of addresses."""

from __future__ import annotations

import datetime as dt
import ipaddress
import json

import pytest

from vertexflow.operators.ip_exposure import ip_rule_exposure

SMALL = ["10.0.0.0/24", "10.0.0.9", "10.1.0.250/28", "11.0.0.1", "172.15.255.255", "172.16.0.0/30", "192.167.255.250/26", "192.168.0.1", "11.0.0.1/32"]
UNREADABLE = [None, "", " 1.2.3.4", "1.2.3.4\n", "01.2.3.4", "1.2.3.256", "1.2.3", "1.2.3.4/33", "1.2.3.4-1.2.3.9", "::1"]


@pytest.mark.parametrize(
    "rules,addresses,public",
    [
        (SMALL + UNREADABLE, None, None),
        (UNREADABLE, 0, 0),
        (["0.0.0.0/0", "1.2.3.4"], 1 << 32, (1 << 32) - (1 << 24) - (1 << 20) - (1 << 16)),
        (["0.0.0.0"], 1, 1),
        (["0.0.0.0/1", "128.0.0.0/2"], 3 << 30, (3 << 30) - (1 << 24) - (1 << 20)),
    ],
)
def test_exposure(spark, rules, addresses, public):
    if addresses is None:
        let_in = {a for r in rules if r in SMALL for a in ipaddress.ip_network(r, strict=False)}
        private = [ipaddress.ip_network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")]
        addresses, public = len(let_in), sum(not any(a in n for n in private) for a in let_in)
    body = json.dumps({"ipRules": [{"ipAddressOrRange": r} for r in rules]})
    row = (1, "/subscriptions/s/x", "Microsoft.DocumentDB/databaseAccounts", dt.datetime(2026, 7, 1), body)
    inventory = spark.createDataFrame([row], "snapshot_id long, resource_id string, type string, captured_at timestamp, body string")
    (found,) = ip_rule_exposure(inventory).collect()
    assert tuple(found)[2:] == (len(rules), sum(r in UNREADABLE for r in rules), addresses, public)
