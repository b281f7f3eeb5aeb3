"""Single steps of the graph load, each run alone over a folder of tables.

Every function takes a SparkSession and the folder holding ``people.parquet``
and ``relationships.parquet`` and returns the DataFrame that one step of the
load produces, so each step can be inspected, tested and timed on its own.
The whole loads chain the same operators (see :mod:`vertexflow.plans.graph_load`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.config import new_run_dir
from vertexflow.functions import encoding
from vertexflow.operators import documents as docs
from vertexflow.operators import graph as graph_ops
from vertexflow.plans import graph_load as gl
from vertexflow.sources.container import BUCKET_COLUMN
from vertexflow.sources.tables import read_table, write_table

PARTITION_KEY = "name"


def _people(spark, d):
    return read_table(spark, d, "people")


def _relations(spark, d):
    return read_table(spark, d, "relationships")


def _graph(spark, d) -> graph_ops.Graph:
    return gl.person_relation_graph(_people(spark, d), _relations(spark, d))


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person and relation tables as scanned from the defined zone; ``table`` names each row's."""
    people = _people(spark, tables_dir).withColumn("table", F.lit("people"))
    return people.unionByName(_relations(spark, tables_dir).withColumn("table", F.lit("relationships")), allowMissingColumns=True)


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person table written as Snappy Parquet to a fresh folder and read back."""
    path = f"{new_run_dir(spark, 'parquet-sink')}/people.parquet"
    write_table(_people(spark, tables_dir), path)
    return spark.read.parquet(path)


def tag_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person rows with the constant ``entity = 'person'``."""
    return graph_ops.tag(_people(spark, tables_dir), gl.ENTITY_COLUMN, gl.ENTITY_VALUE)


def rename_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relation rows with ``fromid``/``toid`` named ``src``/``dst``."""
    return graph_ops.rename_endpoints(_relations(spark, tables_dir))


def graph_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph's vertices and edges, told apart by ``kind``; building the graph changes no row."""
    graph = _graph(spark, tables_dir)
    vertices = graph.vertices.withColumn("kind", F.lit("vertex"))
    return vertices.unionByName(graph.edges.withColumn("kind", F.lit("edge")), allowMissingColumns=True)


def vertex_documents_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex documents as the deployed load writes them: the tagged person rows."""
    return docs.vertex_documents_raw(_graph(spark, tables_dir))


def vertex_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed vertex documents: encoded ``id``, ``label`` and encoded partition key."""
    v, _ = gl.keyed_documents(_people(spark, tables_dir), _relations(spark, tables_dir), PARTITION_KEY)
    return v


def edge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unkeyed edge documents: every relation, encoded ids, ``_isEdge = true``."""
    return docs.edge_documents(_graph(spark, tables_dir), gl.LABEL_COLUMN)


def edge_source_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose source is a person, with that person's partition key."""
    return graph_ops.with_endpoint_key(_graph(spark, tables_dir), "src", PARTITION_KEY, PARTITION_KEY)


def edge_sink_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose target is a person, with that person's key as ``_sinkPartition``."""
    return graph_ops.with_endpoint_key(_graph(spark, tables_dir), "dst", PARTITION_KEY, docs.SINK_KEY)


def edge_documents_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed edge documents: both endpoint keys, encoded ids; dangling edges dropped."""
    _, e = gl.keyed_documents(_people(spark, tables_dir), _relations(spark, tables_dir), PARTITION_KEY)
    return e


def document_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 edge documents by id, as shown before the write."""
    return docs.preview(edge_documents(spark, tables_dir), 20)


def document_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex and edge documents of the deployed load in one table; absent fields null."""
    g = _graph(spark, tables_dir)
    return docs.union_documents(docs.vertex_documents_raw(g), docs.edge_documents(g, gl.LABEL_COLUMN))


def edge_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relation rows with their edge id."""
    r = _relations(spark, tables_dir)
    return r.withColumn("id", encoding.edge_id("fromid", "relationtype", "toid"))


def percent_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids and names with their percent-encoded forms."""
    return _people(spark, tables_dir).select(
        "id",
        encoding.percent_encode("id").alias("encoded_id"),
        "name",
        encoding.percent_encode("name").alias("encoded_name"),
    )


def partition_key_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per storage bucket of the keyed container: documents and distinct partition keys held."""
    c = gl.load_keyed(spark, _people(spark, tables_dir), _relations(spark, tables_dir), new_run_dir(spark, "layout")).container
    stored = spark.read.parquet(c.path)
    return stored.groupBy(BUCKET_COLUMN).agg(
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct(PARTITION_KEY).alias("keys"),
        F.count_if(F.col(PARTITION_KEY).isNull()).alias("null_key_documents"),
    ).withColumnRenamed(BUCKET_COLUMN, "bucket")


# --- DuckDB statements for the steps above, over views named people and relationships ---

TAG_ENTITY_SQL = "SELECT *, 'person' AS entity FROM people"
RENAME_ENDPOINTS_SQL = "SELECT fromid AS src, toid AS dst, relationtype, since FROM relationships"
PARQUET_SCAN_SQL = """
SELECT *, 'people' AS "table", NULL AS fromid, NULL AS toid, NULL AS relationtype, NULL AS since FROM people
UNION ALL SELECT NULL, NULL, NULL, NULL, 'relationships', fromid, toid, relationtype, since FROM relationships
"""
GRAPH_BUILD_SQL = """
SELECT *, 'person' AS entity, 'vertex' AS kind, NULL AS src, NULL AS dst, NULL AS relationtype, NULL AS since FROM people
UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, 'edge', fromid, toid, relationtype, since FROM relationships
"""
PARQUET_SINK_SQL = "SELECT * FROM people"
VERTEX_DOCUMENTS_SQL = "SELECT url_encode(id) AS id, 'person' AS label, url_encode(name) AS name FROM people"
EDGE_DOCUMENTS_SQL = """
SELECT relationtype AS label, since, url_encode(concat_ws('_', fromid, relationtype, toid)) AS id,
       true AS _isEdge, url_encode(fromid) AS _vertexId, url_encode(toid) AS _sink
FROM relationships
"""
EDGE_SOURCE_PARTITION_SQL = """
SELECT r.fromid AS src, r.toid AS dst, r.relationtype, r.since, s.name
FROM relationships r JOIN people s ON s.id = r.fromid
"""
EDGE_SINK_PARTITION_SQL = """
SELECT r.fromid AS src, r.toid AS dst, r.relationtype, r.since, t.name AS _sinkPartition
FROM relationships r JOIN people t ON t.id = r.toid
"""
EDGE_DOCUMENTS_PARTITIONED_SQL = """
SELECT r.relationtype AS label, s.name AS name, t.name AS _sinkPartition, r.since,
       url_encode(concat_ws('_', r.fromid, r.relationtype, r.toid)) AS id, true AS _isEdge,
       url_encode(r.fromid) AS _vertexId, url_encode(r.toid) AS _sink
FROM relationships r JOIN people s ON s.id = r.fromid JOIN people t ON t.id = r.toid
"""
EDGE_ID_SQL = "SELECT *, url_encode(concat_ws('_', fromid, relationtype, toid)) AS id FROM relationships"
PERCENT_ENCODE_SQL = "SELECT id, url_encode(id) AS encoded_id, name, url_encode(name) AS encoded_name FROM people"
