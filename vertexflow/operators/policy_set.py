"""Audit of resources of any type against a set of policy documents, in one pass over the inventory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.functions.policy_documents import meets, read_policy
from vertexflow.operators.policy import FIREWALL_POLICY_AUDIT_SQL, with_object
from vertexflow.sources.tables import write_table

#: Policies for databases that public networks reach, storage open to all networks, and network filters without a network.
POLICIES = {
    "firewall": """{
      "parameters": {"effect": {"defaultValue": "Deny"}},
      "policyRule": {
        "if": {"allOf": [
          {"field": "type", "equals": "Microsoft.DocumentDB/databaseAccounts"},
          {"anyOf": [
            {"field": "Microsoft.DocumentDB/databaseAccounts/publicNetworkAccess", "exists": "false"},
            {"field": "Microsoft.DocumentDB/databaseAccounts/publicNetworkAccess", "equals": "Enabled"}]},
          {"anyOf": [
            {"field": "Microsoft.DocumentDB/databaseAccounts/isVirtualNetworkFilterEnabled", "exists": "false"},
            {"field": "Microsoft.DocumentDB/databaseAccounts/isVirtualNetworkFilterEnabled", "equals": "false"},
            {"field": "Microsoft.DocumentDB/databaseAccounts/ipRules[*].ipAddressOrRange", "exists": "true"}]}]},
        "then": {"effect": "[parameters('effect')]"}}}""",
    "storage": """{
      "if": {"allOf": [
        {"field": "type", "equals": "Microsoft.Storage/storageAccounts"},
        {"field": "Microsoft.Storage/storageAccounts/networkAcls.defaultAction", "equals": "Allow"}]},
      "then": {"effect": "Audit"}}""",
    "filter": """{
      "if": {"allOf": [
        {"field": "type", "equals": "Microsoft.DocumentDB/databaseAccounts"},
        {"field": "Microsoft.DocumentDB/databaseAccounts/isVirtualNetworkFilterEnabled", "equals": "true"},
        {"field": "Microsoft.DocumentDB/databaseAccounts/virtualNetworkRules[*].id", "exists": "false"}]},
      "then": {"effect": "Audit"}}""",
}


@dataclass(frozen=True)
class PolicySetRun:
    findings_path: str
    quarantine_path: str


def judge_latest(inventory: DataFrame, policies: Mapping[str, str]) -> DataFrame:
    """Each resource's latest snapshot with ``met``, the policies whose rule it meets; null if its body does not parse.

    Every body is parsed once for all policies, and only the names of those it meets are shuffled.
    Policies with effect ``Disabled`` are left out.
    """
    read = {name: read_policy(document) for name, document in policies.items()}
    verdicts = [
        F.when(meets(rule, F.col("type"), F.col("__v")), F.struct(F.lit(name).alias("policy"), F.lit(effect).alias("effect")))
        for name, (rule, effect) in read.items() if effect != "Disabled"
    ]
    met = F.array_compact(F.array(*verdicts)) if verdicts else F.array().cast("array<struct<policy:string,effect:string>>")
    judged = with_object(inventory).select(
        F.lower("resource_id").alias("resource_key"),
        F.struct("captured_at", "snapshot_id", "resource_id", "type", F.when(F.col("__v").isNotNull(), met).alias("met")).alias("snapshot"),
    )
    return judged.groupBy("resource_key").agg(F.max("snapshot").alias("snapshot")).select("snapshot.*")


def audit_policies(spark: SparkSession, inventory: DataFrame, policies: Mapping[str, str], out_dir: str) -> PolicySetRun:
    """Write ``(policy, resource_id, snapshot_id, effect)`` findings, and apart the latest snapshots that do not parse."""
    latest_path = f"{out_dir}/latest"
    write_table(judge_latest(inventory, policies), latest_path)
    latest = spark.read.parquet(latest_path)
    run = PolicySetRun(f"{out_dir}/findings", f"{out_dir}/quarantine")
    found = latest.select("resource_id", "snapshot_id", F.explode("met").alias("found"))
    write_table(found.select("found.policy", "resource_id", "snapshot_id", "found.effect"), run.findings_path)
    write_table(latest.filter("met is null").drop("met"), run.quarantine_path)
    return run


# DuckDB statement for the findings of POLICIES over the view resource_inventory.
POLICY_SET_AUDIT_SQL = f"""
WITH latest AS (
  SELECT resource_id, snapshot_id, lower(type) AS type, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body
  FROM resource_inventory
  QUALIFY row_number() OVER (PARTITION BY lower(resource_id) ORDER BY captured_at DESC, snapshot_id DESC) = 1
)
SELECT 'firewall', resource_id, snapshot_id, effect FROM ({FIREWALL_POLICY_AUDIT_SQL})
UNION ALL
SELECT 'storage', resource_id, snapshot_id, 'Audit' FROM latest
WHERE type = 'microsoft.storage/storageaccounts' AND lower(body->>'$.networkAcls.defaultAction') = 'allow'
UNION ALL
SELECT 'filter', resource_id, snapshot_id, 'Audit' FROM latest
WHERE type = 'microsoft.documentdb/databaseaccounts' AND lower(body->>'$.isVirtualNetworkFilterEnabled') = 'true'
  AND coalesce(len(list_filter(CASE WHEN json_type(body, '$.virtualNetworkRules') = 'ARRAY'
       THEN json_extract_string(body, '$.virtualNetworkRules[*].id') END, lambda x: x IS NOT NULL AND x <> '')), 0) = 0
"""
