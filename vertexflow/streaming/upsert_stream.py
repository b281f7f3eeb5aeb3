"""Upsert a stream of late, unordered person exports into a vertex document container.

The newest row per identity (name, id) is kept as Structured Streaming state:
a streaming aggregation of ``max(struct(t, values))`` and
``min(struct(-t, values))`` (see :mod:`vertexflow.operators.upsert`). Both are
order-insensitive, so an older row arriving later never wins, and a second
distinct row at the same latest time marks the identity as contested. No
watermark is set: a row may arrive arbitrarily late, so state is kept per
identity (use the RocksDB state store provider for large containers).

Each micro-batch's updated identities are written once to
``changes/batch_id=<n>``; a replayed batch finds its committed output and keeps it. The
container is read merge-on-read: the base snapshot with every identity's latest
change applied as an upsert. Rows without an export time go to a quarantine
table through a second, stateless query with an exactly-once file sink.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vertexflow.operators import upsert
from vertexflow.sources.container import create_container, open_container, read_documents, write_snapshot
from vertexflow.sources.tables import write_once, write_table


@dataclass(frozen=True)
class UpsertStreamPaths:
    root: str

    @property
    def base(self) -> str:
        return f"{self.root}/base"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def untimed(self) -> str:
        return f"{self.root}/quarantine_untimed"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def write_base(spark: SparkSession, people: DataFrame, paths: UpsertStreamPaths, partition_key: str = "name") -> None:
    """The container before the stream: one vertex document per distinct person row."""
    initial = upsert.vertex_documents_from_people(people)
    c = create_container(spark, paths.base, initial.schema, partition_key=partition_key)
    write_snapshot(spark, c, paths.base, initial)


def _write_changes(paths: UpsertStreamPaths):
    def run(batch: DataFrame, batch_id: int) -> None:
        changed = upsert.finish_latest_state(batch)
        write_once(changed, f"{paths.changes}/batch_id={batch_id}")

    return run


def start(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    paths: UpsertStreamPaths,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the state query and the quarantine query over the export files in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_dir)
    state = rows.filter(F.col(upsert.TIME).isNotNull()).groupBy(*upsert.IDENTITY).agg(
        *upsert.latest_state_columns()
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    q_state = (
        state.writeStream.outputMode("update")
        .foreachBatch(_write_changes(paths))
        .option("checkpointLocation", paths.checkpoint("state"))
        .trigger(**trigger)
        .start()
    )
    q_untimed = (
        rows.filter(F.col(upsert.TIME).isNull())
        .writeStream.format("parquet")
        .option("path", paths.untimed)
        .option("checkpointLocation", paths.checkpoint("untimed"))
        .trigger(**trigger)
        .start()
    )
    return [q_state, q_untimed]


def latest_changes(spark: SparkSession, paths: UpsertStreamPaths) -> DataFrame:
    """Each identity's newest resolution across micro-batches (the last batch that touched it)."""
    changes = spark.read.parquet(paths.changes)
    newest = changes.groupBy(*upsert.IDENTITY).agg(
        F.max(F.struct("batch_id", "latest_at", "age", "city", "conflict")).alias("s")
    )
    return newest.select(*upsert.IDENTITY, "s.latest_at", "s.age", "s.city", "s.conflict")


def current_container(spark: SparkSession, paths: UpsertStreamPaths) -> DataFrame:
    """The container as of the last finished micro-batch (merge-on-read)."""
    base = read_documents(spark, open_container(spark, paths.base))
    winners = latest_changes(spark, paths).filter(~F.col("conflict")).select(
        "id", "name", "age", "city", F.lit("person").alias("entity")
    )
    return upsert.upsert_documents(base, winners)


def contested(spark: SparkSession, paths: UpsertStreamPaths) -> DataFrame:
    """Identities whose latest export time holds differing rows (quarantined)."""
    return latest_changes(spark, paths).filter("conflict").select(*upsert.IDENTITY, "latest_at")


def refused_rows(spark: SparkSession, paths: UpsertStreamPaths, exports: DataFrame) -> DataFrame:
    """Rows of ``exports`` that the stream has refused so far, with ``reason``: ``no_time`` or ``conflict``.

    ``exports`` are the rows of the folder that the stream reads. Which identities are contested, and at
    what time, comes from the stream's own changes, so the exports are scanned but not resolved again.
    """
    untimed = spark.read.schema(exports.schema).parquet(paths.untimed).distinct().withColumn("reason", F.lit("no_time"))
    disputed = contested(spark, paths).withColumnRenamed("latest_at", upsert.TIME)
    conflicts = upsert.identity_join(exports, disputed, [*upsert.IDENTITY, upsert.TIME], "left_semi").distinct()
    return untimed.unionByName(conflicts.withColumn("reason", F.lit("conflict"))).select(*exports.columns, "reason")


def write_quarantine(spark: SparkSession, paths: UpsertStreamPaths, exports: DataFrame, target: str) -> None:
    """Write the rows refused so far as a new table at ``target``, for whoever has to correct the exports."""
    write_table(refused_rows(spark, paths, exports), target)


def compact(spark: SparkSession, paths: UpsertStreamPaths, target: str) -> None:
    """Write the merged container as a new snapshot at ``target`` (the base stays untouched)."""
    like = open_container(spark, paths.base)
    write_snapshot(spark, like, target, current_container(spark, paths))
