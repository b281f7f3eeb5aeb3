"""Whole graph loads: person and relation tables in, one document container out.

``load_live`` is the deployed behaviour: raw vertex rows tagged
``entity = 'person'`` and unkeyed edge documents, appended (vertices first).
``load_keyed`` uses the keyed helpers: encoded vertex documents with a label
and partition key, and edge documents that carry both endpoints' keys.
``load_from_raw`` runs the whole load from the raw zone. Upsert writes of the
live documents are in :func:`vertexflow.operators.upsert.load_twice`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from vertexflow.operators import documents as docs
from vertexflow.operators.graph import Graph, build_graph, rename_columns, rename_endpoints, tag
from vertexflow.plans.raw_zone import CopyResult, copy_raw_zone, read_tables
from vertexflow.sources.container import (
    Container,
    append_documents,
    create_container,
)
from vertexflow.sources.rawzone import COMMA_DELIMITED, FileChoice, RawFormat
from vertexflow.sources.tables import next_folder

ENTITY_COLUMN = "entity"
ENTITY_VALUE = "person"
LABEL_COLUMN = "relationtype"


@dataclass(frozen=True)
class LoadResult:
    container: Container
    preview: list[Row]


def person_relation_graph(people: DataFrame, relations: DataFrame) -> Graph:
    """Tag persons with ``entity = 'person'``, name the endpoints, pair the tables."""
    return build_graph(tag(people, ENTITY_COLUMN, ENTITY_VALUE), rename_endpoints(relations))


def load_live(
    spark: SparkSession,
    people: DataFrame,
    relations: DataFrame,
    container_path: str,
    preview_rows: int = 20,
) -> LoadResult:
    """The deployed load: raw vertex rows, then unkeyed edge documents, appended."""
    graph = person_relation_graph(people, relations)
    vertex_docs = docs.vertex_documents_raw(graph)
    edge_docs = docs.edge_documents(graph, LABEL_COLUMN)
    shown = docs.preview(edge_docs, preview_rows).collect() if preview_rows else []
    schema = docs.union_documents(vertex_docs, edge_docs).schema
    c = create_container(spark, container_path, schema)
    c = append_documents(spark, c, vertex_docs)
    c = append_documents(spark, c, edge_docs)
    return LoadResult(c, shown)


def keyed_documents(
    people: DataFrame, relations: DataFrame, partition_key: str = "name"
) -> tuple[DataFrame, DataFrame]:
    """Vertex documents (``id``, ``label``, key; id and key encoded) and keyed edge documents."""
    graph = person_relation_graph(people, relations)
    vertex_docs = docs.vertex_documents(
        graph.vertices, ENTITY_COLUMN, partition_key, encode=("id", partition_key)
    )
    edge_docs = docs.edge_documents(graph, LABEL_COLUMN, partition_key)
    return vertex_docs, edge_docs


def load_keyed(
    spark: SparkSession,
    people: DataFrame,
    relations: DataFrame,
    container_path: str,
    partition_key: str = "name",
    buckets: int | None = None,
) -> LoadResult:
    """Keyed load into a container laid out by ``partition_key``."""
    vertex_docs, edge_docs = keyed_documents(people, relations, partition_key)
    schema = docs.union_documents(vertex_docs, edge_docs).schema
    kwargs = {"buckets": buckets} if buckets else {}
    c = create_container(spark, container_path, schema, partition_key=partition_key, **kwargs)
    c = append_documents(spark, c, vertex_docs)
    c = append_documents(spark, c, edge_docs)
    return LoadResult(c, [])


def live_document_schema() -> StructType:
    """Columns of the deployed container in a fixed order."""
    s = StringType()
    return StructType(
        [StructField(n, s) for n in ("id", "name", "age", "city", "entity", "label", "since")]
        + [StructField("_isEdge", BooleanType()), StructField("_vertexId", s), StructField("_sink", s)]
    )


def select_as(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: missing fields become typed nulls."""
    have = set(df.columns)
    return df.select(
        *[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


@dataclass(frozen=True)
class LoadSettings:
    """Which raw files a load reads, how they are delimited, and what container it writes.

    ``copied`` files become tables first; those among them that ``vertices`` and ``edges`` hold make the
    graph. ``edge_columns`` renames edge columns by whole name or, with ``rename_substrings``, replaces
    each text in turn wherever a column name contains it.
    """

    copied: tuple[FileChoice, ...] = (FileChoice(),)
    vertices: FileChoice = FileChoice("dboPerson.txt")
    edges: FileChoice = FileChoice("dboRelation.txt")
    raw_format: RawFormat = COMMA_DELIMITED
    edge_columns: dict[str, str] = field(default_factory=lambda: {"fromid": "src", "toid": "dst"})
    rename_substrings: bool = False
    container_format: str = "parquet"
    container_options: dict[str, str] | None = None


def load_from_raw(
    spark: SparkSession,
    raw_root: str,
    defined_root: str,
    container_path: str,
    work_dir: str | None = None,
    settings: LoadSettings = LoadSettings(),
) -> tuple[CopyResult, Container]:
    """The whole load: copy the raw zone, then (only if every copy succeeded) load the graph.

    By default person rows are the tables copied from every ``dboPerson.txt`` (in any
    folder), relation rows those from every ``dboRelation.txt``; both are read
    back from the defined zone. Vertex documents are the person rows plus
    ``entity = 'person'``; edge documents are unkeyed. Vertices are appended
    first, then edges. A failure raises and stops the run. A run can be repeated with the
    same arguments: each starts again from the raw files and writes its tables and its
    container into new folders (``load-000001`` and so on) below the given ones.
    """
    defined = next_folder(spark, defined_root, "load")
    copied = copy_raw_zone(spark, raw_root, defined, work_dir, fmt=settings.raw_format, choices=settings.copied)
    people = read_tables(spark, copied, [r for r in copied.tables if settings.vertices.holds(r)])
    relations = read_tables(spark, copied, [r for r in copied.tables if settings.edges.holds(r)])
    if people is None or relations is None:
        raise FileNotFoundError(f"raw zone {raw_root} lacks files of {settings.vertices} or {settings.edges}")
    edges = rename_columns(relations, settings.edge_columns, settings.rename_substrings)
    graph = build_graph(tag(people, ENTITY_COLUMN, ENTITY_VALUE), edges)
    vertex_docs = docs.vertex_documents_raw(graph)
    edge_docs = docs.edge_documents(graph, LABEL_COLUMN)
    c = create_container(
        spark,
        next_folder(spark, container_path, "load"),
        docs.union_documents(vertex_docs, edge_docs).schema,
        format=settings.container_format,
        options=settings.container_options,
    )
    c = append_documents(spark, c, vertex_docs)
    c = append_documents(spark, c, edge_docs)
    return copied, c


# --- DuckDB statements stating what the container jobs return ---------------------------
# Each runs over views named after the tables (people, relationships); url_encode
# there is the same strict percent encoding as ``percent_encode``.

GRAPH_LOAD_LIVE_SQL = """
SELECT id, name, age, city, 'person' AS entity, CAST(NULL AS VARCHAR) AS label,
       CAST(NULL AS VARCHAR) AS since, CAST(NULL AS BOOLEAN) AS _isEdge,
       CAST(NULL AS VARCHAR) AS _vertexId, CAST(NULL AS VARCHAR) AS _sink
FROM people
UNION ALL
SELECT url_encode(concat_ws('_', fromid, relationtype, toid)), NULL, NULL, NULL, NULL,
       relationtype, since, true, url_encode(fromid), url_encode(toid)
FROM relationships
"""

KEYED_EDGES_SQL = """
SELECT url_encode(concat_ws('_', r.fromid, r.relationtype, r.toid)) AS id, r.relationtype AS label,
       s.name AS name, t.name AS _sinkPartition, r.since, true AS _isEdge,
       url_encode(r.fromid) AS _vertexId, url_encode(r.toid) AS _sink
FROM relationships r JOIN people s ON s.id = r.fromid JOIN people t ON t.id = r.toid
"""

GRAPH_LOAD_KEYED_SQL = f"""
SELECT url_encode(id) AS id, 'person' AS label, url_encode(name) AS name,
       CAST(NULL AS VARCHAR) AS _sinkPartition, CAST(NULL AS VARCHAR) AS since,
       CAST(NULL AS BOOLEAN) AS _isEdge, CAST(NULL AS VARCHAR) AS _vertexId, CAST(NULL AS VARCHAR) AS _sink
FROM people
UNION ALL
{KEYED_EDGES_SQL}
"""

CONTAINER_PARTITION_READ_SQL = f"""
SELECT * FROM ({GRAPH_LOAD_KEYED_SQL}) WHERE name = 'Kalo Mirensa'
"""

LIVE_BROKEN_EDGES_SQL = """
WITH v AS (SELECT DISTINCT id FROM people),
e AS (SELECT url_encode(concat_ws('_', fromid, relationtype, toid)) AS id, url_encode(fromid) AS _vertexId,
             url_encode(toid) AS _sink, relationtype AS label FROM relationships)
SELECT e.id, e._vertexId, e._sink, e.label, (s.id IS NULL) AS missing_src, (d.id IS NULL) AS missing_dst
FROM e LEFT JOIN v s ON e._vertexId = s.id LEFT JOIN v d ON e._sink = d.id
WHERE s.id IS NULL OR d.id IS NULL
"""

PARTITION_KEY_MISMATCH_SQL = f"""
WITH v AS (SELECT url_encode(id) AS id, url_encode(name) AS name FROM people),
e AS ({KEYED_EDGES_SQL})
SELECT e.id AS edge_id, e._vertexId, e.name AS edge_key, v.name AS vertex_key
FROM e JOIN v ON v.id = e._vertexId
WHERE e.name IS DISTINCT FROM v.name
"""

PARTITION_KEY_SIZES_SQL = f"""
WITH docs AS (SELECT url_encode(name) AS name, 1 AS vd, 0 AS ed FROM people
              UNION ALL SELECT name, 0, 1 FROM ({KEYED_EDGES_SQL}))
SELECT name, count(*) AS documents, CAST(sum(vd) AS BIGINT) AS vertex_documents,
       CAST(sum(ed) AS BIGINT) AS edge_documents
FROM docs GROUP BY name
"""

CROSS_PARTITION_EDGES_SQL = f"""
WITH e AS ({KEYED_EDGES_SQL})
SELECT count(*) AS edges,
       count(*) FILTER (WHERE name IS NOT NULL AND _sinkPartition IS NOT NULL AND name = _sinkPartition) AS same_key,
       count(*) FILTER (WHERE name IS NOT NULL AND _sinkPartition IS NOT NULL AND name <> _sinkPartition) AS cross_key,
       count(*) FILTER (WHERE name IS NULL OR _sinkPartition IS NULL) AS null_key
FROM e
"""

PARTITION_LABEL_EDGES_SQL = f"""
WITH e AS ({KEYED_EDGES_SQL})
SELECT name, label, count(*) AS edges,
       count(*) FILTER (WHERE name IS NOT NULL AND _sinkPartition IS NOT NULL AND name <> _sinkPartition)
         AS cross_key_edges
FROM e GROUP BY name, label
"""

GRAPH_NEIGHBOURS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM people),
e AS (SELECT fromid AS src, toid AS dst, relationtype AS label FROM relationships
      WHERE fromid IN (SELECT id FROM ids) AND toid IN (SELECT id FROM ids))
SELECT DISTINCT 'out' AS direction, label, dst AS neighbour_id FROM e WHERE src = 'P000000007'
UNION
SELECT DISTINCT 'in' AS direction, label, src AS neighbour_id FROM e WHERE dst = 'P000000007'
"""

GRAPH_LOAD_UPSERT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({GRAPH_LOAD_LIVE_SQL})),
one AS (SELECT id, name FROM d GROUP BY id, name HAVING count(*) = 1)
SELECT d.* FROM d JOIN one ON d.id = one.id AND d.name IS NOT DISTINCT FROM one.name
"""
