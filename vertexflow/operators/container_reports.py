"""Reports on the documents stored in a graph container.

Each function takes a container's documents as read back from it. Vertex and
edge documents share the table; ``_isEdge`` is true on edges. Ids and edge ends
are stored percent-encoded.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vertexflow.functions.encoding import percent_decode, percent_encode
from vertexflow.operators import graph_stats as gs
from vertexflow.operators.traversal import neighbours_by_label

KEY, SINK_KEY = "name", "_sinkPartition"


def is_edge() -> Column:
    return F.coalesce(F.col("_isEdge"), F.lit(False))


def _both_keys() -> Column:
    return F.col(KEY).isNotNull() & F.col(SINK_KEY).isNotNull()


def neighbours(documents: DataFrame, start: str, label: str | None = None) -> DataFrame:
    """Distinct ``direction, label, neighbour_id`` around vertex ``start``, optionally of one label.

    The start id is encoded once and compared with the stored columns, so the
    filter reaches the scan; only the neighbours found are decoded.
    """
    edges = documents.filter(F.col("_isEdge"))
    if label is not None:
        edges = edges.filter(F.col("label") == F.lit(label))
    found = neighbours_by_label(
        documents.filter(~is_edge()).select("id"),
        edges.select(F.col("_vertexId").alias("src"), F.col("_sink").alias("dst"), "label"),
        quote(start, safe=""),
    )
    return found.withColumn("neighbour_id", percent_decode("neighbour_id"))


def neighbours_of(documents: DataFrame, starts: DataFrame, label: str | None = None) -> DataFrame:
    """Distinct ``start_id, direction, neighbour_id`` around every vertex of ``starts`` (column ``id``).

    All starts are looked up in one pass over the edges, of one ``label`` as stored or of all. Start ids are encoded
    once and compared with the stored ends. Ids without a vertex document give no row and are no neighbours.
    """
    edges = documents.filter(F.col("_isEdge"))
    if label is not None:
        edges = edges.filter(F.col("label") == F.lit(label))
    known = documents.filter(~is_edge()).select("id").distinct()
    wanted = starts.select(percent_encode("id").alias("start_id")).distinct()
    ends = F.array(
        F.struct(F.col("_vertexId").alias("start_id"), F.lit("out").alias("direction"), F.col("_sink").alias("neighbour_id")),
        F.struct(F.col("_sink").alias("start_id"), F.lit("in").alias("direction"), F.col("_vertexId").alias("neighbour_id")),
    )
    found = edges.select(F.inline(ends)).join(wanted, "start_id", "left_semi").distinct()
    for end in ("start_id", "neighbour_id"):
        found = found.join(known.withColumnRenamed("id", end), end, "left_semi")
    return found.select(percent_decode("start_id").alias("start_id"), "direction", percent_decode("neighbour_id").alias("neighbour_id"))


def partition_key_sizes(documents: DataFrame) -> DataFrame:
    """Documents, vertex documents and edge documents per partition key value."""
    return documents.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(~is_edge()).alias("vertex_documents"),
        F.count_if(is_edge()).alias("edge_documents"),
    )


def partition_label_edges(documents: DataFrame) -> DataFrame:
    """Edges per (partition key, label), and how many of them cross to another key.

    Sizes hot partitions by relation type. Every task sends one row per key and
    label, so a key holding a large share of the edges stays cheap.
    """
    return documents.filter(F.col("_isEdge")).groupBy(KEY, "label").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(_both_keys() & (F.col(KEY) != F.col(SINK_KEY))).alias("cross_key_edges"),
    )


def cross_partition_edges(documents: DataFrame) -> DataFrame:
    """How many edges stay within a partition key, link two keys, or lack a key."""
    return documents.filter(F.col("_isEdge")).agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(_both_keys() & (F.col(KEY) == F.col(SINK_KEY))).alias("same_key"),
        F.count_if(_both_keys() & (F.col(KEY) != F.col(SINK_KEY))).alias("cross_key"),
        F.count_if(~_both_keys()).alias("null_key"),
    )


def partition_key_mismatch(documents: DataFrame) -> DataFrame:
    """Edges whose partition key differs from their source vertex document's."""
    vertices = documents.filter(~is_edge()).select(F.col("id").alias("_vertexId"), F.col(KEY).alias("vertex_key"))
    edges = documents.filter(F.col("_isEdge")).select(
        F.col("id").alias("edge_id"), "_vertexId", F.col(KEY).alias("edge_key")
    )
    return (
        edges.join(vertices, "_vertexId")
        .filter(~F.col("edge_key").eqNullSafe(F.col("vertex_key")))
        .select("edge_id", "_vertexId", "edge_key", "vertex_key")
    )


def broken_edges(documents: DataFrame) -> DataFrame:
    """Edges whose stored ends match no vertex document's id as stored."""
    edges = documents.filter(F.col("_isEdge")).select(
        "id", F.col("_vertexId").alias(gs.SRC), F.col("_sink").alias(gs.DST), "label"
    )
    checked = gs.with_endpoint_flags(documents.filter(~is_edge()).select("id").distinct(), edges)
    return checked.filter(F.col("missing_src") | F.col("missing_dst")).select(
        "id",
        F.col(gs.SRC).alias("_vertexId"),
        F.col(gs.DST).alias("_sink"),
        "label",
        "missing_src",
        "missing_dst",
    )


# DuckDB statement for the neighbours by label 'friend' of everyone in people_delta, over views named after the tables.
LABEL_NEIGHBOURS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM people),
e AS (SELECT fromid, toid FROM relationships
      WHERE relationtype = 'friend' AND fromid IN (FROM ids) AND toid IN (FROM ids)),
n AS (SELECT fromid AS start_id, 'out' AS direction, toid AS neighbour_id FROM e
      UNION SELECT toid, 'in', fromid FROM e)
SELECT * FROM n WHERE start_id IN (SELECT id FROM people_delta)
"""
