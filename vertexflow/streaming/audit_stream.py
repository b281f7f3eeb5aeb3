"""Keep firewall findings current while inventory snapshots stream in.

Every snapshot is judged where it arrives (parse and rule are per-row
expressions). The latest snapshot per resource (id, case ignored) is streaming
state: ``max(struct(captured_at, snapshot_id, ...))``, which an older snapshot
arriving late can never displace. No watermark is set, since snapshots may be
arbitrarily late; state holds one small row per resource.

Each micro-batch writes the resources it updated once to
``changes/batch_id=<n>``; a replayed batch keeps its committed output. The findings are read
merge-on-read: the newest change per resource, kept when flagged. Unparsable
snapshots go to a quarantine table through a stateless, exactly-once file sink.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vertexflow.functions import policy_rule as rule
from vertexflow.operators.policy import evaluate_rows
from vertexflow.sources.tables import write_once


@dataclass(frozen=True)
class AuditStreamPaths:
    root: str

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _write_changes(paths: AuditStreamPaths):
    def run(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.select("resource_key", "s.*"), f"{paths.changes}/batch_id={batch_id}")

    return run


def start(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    paths: AuditStreamPaths,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the per-resource state query and the quarantine query over ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    judged = evaluate_rows(reader.parquet(source_dir)).drop("addresses")
    state = judged.groupBy("resource_key").agg(
        F.max(F.struct("captured_at", "snapshot_id", "resource_id", "type", "parsed", "flagged")).alias("s")
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    q_state = (
        state.writeStream.outputMode("update")
        .foreachBatch(_write_changes(paths))
        .option("checkpointLocation", paths.checkpoint("state"))
        .trigger(**trigger)
        .start()
    )
    q_bad = (
        judged.filter(~F.col("parsed"))
        .select("snapshot_id", "resource_id", "type", "captured_at", F.length("body").alias("body_chars"))
        .writeStream.format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", paths.checkpoint("quarantine"))
        .trigger(**trigger)
        .start()
    )
    return [q_state, q_bad]


def current_findings(spark: SparkSession, paths: AuditStreamPaths, effect: str = rule.DEFAULT_EFFECT) -> DataFrame:
    """Flagged resources by their latest snapshot seen so far: ``resource_id, snapshot_id, captured_at, effect``."""
    rule.check_effect(effect)
    changes = spark.read.parquet(paths.changes)
    latest = changes.groupBy("resource_key").agg(
        F.max(F.struct("captured_at", "snapshot_id", "resource_id", "parsed", "flagged")).alias("s")
    ).select("s.*")
    findings = latest.filter(F.col("parsed") & F.col("flagged"))
    if effect == "Disabled":
        findings = findings.limit(0)
    return findings.select("resource_id", "snapshot_id", "captured_at", F.lit(effect).alias("effect"))
