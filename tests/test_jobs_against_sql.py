"""Every job that has a DuckDB statement returns the same multiset of rows on the sf0.001 tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from vertexflow.operators import container_reports, graph_stats, ip_exposure, person_history, policy, policy_set, policy_trend
from vertexflow.operators import relation_repair, suggestions, traversal, triangles, upsert
from vertexflow.plans import erasure, graph_load, jobs, key_parts, refresh

PAIRS = {
    "dangling_edges": graph_stats.DANGLING_EDGES_SQL,
    "vertex_degrees": graph_stats.VERTEX_DEGREES_SQL,
    "top_degree_vertices": graph_stats.TOP_DEGREE_VERTICES_SQL,
    "label_counts": graph_stats.LABEL_COUNTS_SQL,
    "label_variants": graph_stats.LABEL_VARIANTS_SQL,
    "mutual_edges": graph_stats.MUTUAL_EDGES_SQL,
    "isolated_vertices": graph_stats.ISOLATED_VERTICES_SQL,
    "vertex_id_conflicts": graph_stats.VERTEX_ID_CONFLICTS_SQL,
    "edge_id_collisions": graph_stats.EDGE_ID_COLLISIONS_SQL,
    "endpoint_near_matches": graph_stats.ENDPOINT_NEAR_MATCHES_SQL,
    "graph_integrity_report": graph_stats.GRAPH_INTEGRITY_REPORT_SQL,
    "graph_load_live": graph_load.GRAPH_LOAD_LIVE_SQL,
    "graph_load_keyed": graph_load.GRAPH_LOAD_KEYED_SQL,
    "graph_load_upsert": graph_load.GRAPH_LOAD_UPSERT_SQL,
    "live_broken_edges": graph_load.LIVE_BROKEN_EDGES_SQL,
    "partition_key_mismatch": graph_load.PARTITION_KEY_MISMATCH_SQL,
    "partition_key_sizes": graph_load.PARTITION_KEY_SIZES_SQL,
    "cross_partition_edges": graph_load.CROSS_PARTITION_EDGES_SQL,
    "partition_label_edges": graph_load.PARTITION_LABEL_EDGES_SQL,
    "container_partition_read": graph_load.CONTAINER_PARTITION_READ_SQL,
    "graph_neighbours": graph_load.GRAPH_NEIGHBOURS_SQL,
    "two_hop_neighbours": traversal.TWO_HOP_NEIGHBOURS_SQL,
    "policy_audit_snapshots": policy.POLICY_AUDIT_SNAPSHOTS_SQL,
    "firewall_policy_audit": policy.FIREWALL_POLICY_AUDIT_SQL,
    "policy_compliance_summary": policy.POLICY_COMPLIANCE_SUMMARY_SQL,
    "policy_state_changes": policy.POLICY_STATE_CHANGES_SQL,
    "policy_flagged_intervals": policy.POLICY_FLAGGED_INTERVALS_SQL,
    "policy_flagged_time": policy.POLICY_FLAGGED_TIME_SQL,
    "policy_unparsed_streaks": policy.POLICY_UNPARSED_STREAKS_SQL,
    "account_ip_rules": policy.ACCOUNT_IP_RULES_SQL,
    "inventory_quarantine": policy.INVENTORY_QUARANTINE_SQL,
    "document_upsert_rerun": upsert.DOCUMENT_UPSERT_RERUN_SQL,
    "upsert_quarantine": upsert.UPSERT_QUARANTINE_SQL,
    "container_diff": upsert.CONTAINER_DIFF_SQL,
    "graph_refresh_renamed": refresh.GRAPH_REFRESH_RENAMED_SQL,
    "triangle_counts": triangles.TRIANGLE_COUNTS_SQL,
    "label_neighbours": container_reports.LABEL_NEIGHBOURS_SQL,
    "policy_compliance_trend": policy_trend.POLICY_COMPLIANCE_TREND_SQL,
    "ip_rule_exposure": ip_exposure.IP_RULE_EXPOSURE_SQL,
    "graph_erase_persons": erasure.GRAPH_ERASE_PERSONS_SQL,
    "policy_set_audit": policy_set.POLICY_SET_AUDIT_SQL,
    "relation_repair": relation_repair.RELATION_REPAIR_SQL,
    "person_history": person_history.PERSON_HISTORY_SQL,
    "container_split_hot_keys": key_parts.CONTAINER_SPLIT_HOT_KEYS_SQL,
    "contact_suggestions": suggestions.CONTACT_SUGGESTIONS_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("people", "relationships", "people_delta", "resource_inventory"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, sf001, name):
    got = Counter(tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, sf001).collect())
    want = duck(PAIRS[name], sf001)
    assert got == want
