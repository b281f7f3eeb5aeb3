"""Carry a later person export through a keyed container.

The container is laid out by person name, and every edge document holds the names of both its
persons. When a person is renamed, the vertex document and all edges at either end
change, and may have to move to another bucket. Only the buckets that lose, gain or
change a document are written again; the new snapshot refers to all others where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.functions.encoding import percent_decode, percent_encode, restore_edge_ids, shorten_edge_ids
from vertexflow.operators import documents as docs
from vertexflow.operators.graph import Graph, rename_endpoints
from vertexflow.operators.id_filter import split_by_ids
from vertexflow.operators.upsert import TIME, refused_rows, resolve_latest
from vertexflow.plans.graph_load import ENTITY_VALUE, GRAPH_LOAD_KEYED_SQL, LABEL_COLUMN
from vertexflow.sources.container import Container, bucket_column, read_documents, rewrite_buckets
from vertexflow.sources.tables import write_table

_VALUES = ("name", "age", "city")


@dataclass(frozen=True)
class Refresh:
    container: Container
    quarantine_path: str
    #: The buckets that were written again.
    buckets: set[int]


def refresh_persons(spark: SparkSession, container: Container, relations: DataFrame, export: DataFrame, run_dir: str) -> Refresh:
    """Give every document its persons' names from ``export``, and add new persons with their relations.

    Per id the latest row counts. Rows without time, and ids whose latest rows differ, are
    quarantined, and those persons stay as they are. ``relations`` are all relation rows; those that
    lacked a person whom the export adds gain their document. If nothing changes, the container is returned as it is.
    """
    quarantine = f"{run_dir}/quarantine"
    write_table(refused_rows(export, ["id"], _VALUES), quarantine)

    stored = read_documents(spark, container)
    persons = stored.filter(F.col("_isEdge").isNull()).select("id", F.col("name").alias("former")).distinct()
    latest = resolve_latest(export.select("id", *_VALUES, TIME), ["id"], _VALUES).filter(~F.col("conflict"))
    latest = latest.select(percent_encode("id").alias("id"), F.col("name").alias("new_name"))
    known = F.col("known").isNotNull()
    changes = latest.join(persons.withColumn("known", F.lit(True)), "id", "left").filter(
        ~known | ~percent_encode("new_name").eqNullSafe(F.col("former"))
    ).select("id", "new_name", (~known).alias("added")).checkpoint()
    if changes.isEmpty():
        return Refresh(container, quarantine, set())

    def change_of(end: str) -> DataFrame:
        return changes.select(F.col("id").alias(f"at_{end}"), F.struct("new_name").alias(end))

    edge = F.col("_isEdge").isNotNull()
    source, sink = F.col("source"), F.col("sink")
    fields = container.schema.fieldNames()
    bucket = bucket_column(container)
    at_ends = stored.withColumn("at_source", F.when(edge, F.col("_vertexId")).otherwise(F.col("id")))
    concerned, others = split_by_ids(at_ends, ["at_source", "_sink"], changes.filter("NOT added").select("id"))
    joined = (
        shorten_edge_ids(concerned).withColumnRenamed("_sink", "at_sink")
        .join(change_of("source"), "at_source", "left").join(change_of("sink"), "at_sink", "left").withColumnRenamed("at_sink", "_sink")
    )
    name = F.when(source.isNull(), F.col("name")).when(edge, source["new_name"]).otherwise(percent_encode(source["new_name"]))
    sink_name = F.when(sink.isNull(), F.col("_sinkPartition")).otherwise(sink["new_name"])
    moved = F.when(source.isNotNull() | sink.isNotNull(), bucket)
    joined = restore_edge_ids(joined.withColumn("__from", moved).withColumns({"name": name, "_sinkPartition": sink_name}))
    write_table(joined.select(*fields, "__from"), f"{run_dir}/renamed")
    renamed = spark.read.parquet(f"{run_dir}/renamed")

    added = changes.filter("added").select(percent_decode("id").alias("id"), F.col("new_name").alias("name"))
    people = persons.select("id", "former").join(changes.select("id"), "id", "left_anti").select(
        percent_decode("id").alias("id"), percent_decode("former").alias("name")
    ).union(changes.select(percent_decode("id"), "new_name"))
    edges, _ = split_by_ids(rename_endpoints(relations), ["src", "dst"], added.select("id"))
    ends = [added.select(F.col("id").alias(end), F.lit(True).alias(f"new_{end}")) for end in ("src", "dst")]
    gained = edges.join(ends[0], "src", "left").join(ends[1], "dst", "left").filter("new_src OR new_dst").select(*edges.columns)
    vertices = docs.vertex_documents(added.withColumn("entity", F.lit(ENTITY_VALUE)), "entity", "name", encode=("id", "name"))
    new = docs.union_documents(vertices, docs.edge_documents(Graph(people, gained), LABEL_COLUMN, "name")).select(*fields).checkpoint()

    moves = renamed.filter("__from IS NOT NULL")
    places = moves.select(F.col("__from").alias("bucket")).union(moves.select(bucket)).union(new.select(bucket))
    touched = {r.bucket for r in places.distinct().collect()}
    snapshot = rewrite_buckets(spark, container, f"{run_dir}/container", renamed.select(*fields).union(new), touched, others)
    return Refresh(snapshot, quarantine, touched)


# DuckDB statement over views named after the tables: a fresh keyed load of the persons as they are after the export.
GRAPH_REFRESH_RENAMED_SQL = f"""
WITH timed AS (SELECT DISTINCT * FROM people_delta WHERE exported_at IS NOT NULL),
newest AS (SELECT * FROM timed QUALIFY rank() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
winners AS (SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY id) = 1),
people AS (SELECT id, name, age, city FROM winners
           UNION ALL SELECT DISTINCT id, name, age, city FROM main.people WHERE id NOT IN (SELECT id FROM winners))
{GRAPH_LOAD_KEYED_SQL}
"""
