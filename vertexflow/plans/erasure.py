"""Erase persons from a keyed container on request, with every edge that touches them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.functions.encoding import percent_encode
from vertexflow.operators.id_filter import split_by_ids
from vertexflow.plans.graph_load import GRAPH_LOAD_KEYED_SQL
from vertexflow.sources.container import Container, bucket_column, read_documents, rewrite_buckets
from vertexflow.sources.tables import write_table


@dataclass(frozen=True)
class Erasure:
    container: Container
    receipts_path: str
    #: The buckets that were written again.
    buckets: set[int]


def erase_persons(spark: SparkSession, container: Container, requests: DataFrame, run_dir: str) -> Erasure:
    """Leave out the vertex documents of all persons whose ``id`` is in ``requests``, and the edges at either end of them.

    Ids are compared exactly, as they were before encoding; null ids and repeats do not matter. Other persons
    of the same name stay. Only buckets that lose a document are written again, to a new snapshot; if none does,
    the container is returned as it is. The snapshot refers to earlier folders for all other buckets. The erased
    documents stay readable in the snapshot before until its owner deletes that.

    The receipts hold ``(id, vertices, edges)`` for every requested id: the documents removed, zeros for an unknown
    id. An edge between two requested persons is on both receipts.
    """
    wanted = requests.select("id").filter("id is not null").distinct().select("id", percent_encode("id").alias("key")).checkpoint()
    is_edge = F.col("_isEdge").isNotNull()
    stored = read_documents(spark, container).withColumn("__first", F.when(is_edge, F.col("_vertexId")).otherwise(F.col("id")))
    suspects, others = split_by_ids(stored, ["__first", "_sink"], wanted.select("key"))
    documents = (
        suspects.join(wanted.select(F.col("key").alias("__first"), F.col("id").alias("__source")), "__first", "left")
        .join(wanted.select(F.col("key").alias("__second"), F.col("id").alias("__sink")), F.col("_sink") == F.col("__second"), "left")
    )
    touched = F.col("__source").isNotNull() | F.col("__sink").isNotNull()
    removed = documents.filter(touched).select(
        bucket_column(container).alias("bucket"), is_edge.alias("is_edge"),
        F.array_distinct(F.array_compact(F.array("__source", "__sink"))).alias("ids"),
    ).checkpoint()
    counts = removed.select(F.explode("ids").alias("id"), "is_edge").groupBy("id").agg(
        F.count_if(~F.col("is_edge")).alias("vertices"), F.count_if("is_edge").alias("edges")
    )
    receipts = f"{run_dir}/receipts"
    write_table(wanted.select("id").join(counts, "id", "left").na.fill(0), receipts)
    buckets = {r.bucket for r in removed.select("bucket").distinct().collect()}
    if buckets:
        container = rewrite_buckets(spark, container, f"{run_dir}/container", documents.filter(~touched), buckets, others)
    return Erasure(container, receipts, buckets)


# DuckDB statement over views named after the tables: a keyed load without the persons whom the later export names.
GRAPH_ERASE_PERSONS_SQL = f"""
WITH people AS (SELECT * FROM main.people WHERE id NOT IN (SELECT id FROM people_delta))
{GRAPH_LOAD_KEYED_SQL}
"""
