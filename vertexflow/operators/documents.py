"""Shape graph rows into store documents.

Two document shapes share one container:

* vertex documents - in ``raw`` mode the vertex row unchanged (what the deployed
  load writes); in keyed mode ``id`` (encoded), ``label`` and the partition key,
  optionally with the remaining properties wrapped as property bags;
* edge documents - ``label``, optional partition keys, ``id`` (an encoded edge id),
  ``_isEdge = true``, ``_vertexId`` and ``_sink`` (encoded endpoints) and any
  other edge property.

All shaping is one projection per table: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vertexflow.functions.encoding import edge_id, percent_encode, property_bag
from vertexflow.operators.graph import Graph, with_endpoint_keys

EDGE_FLAG = "_isEdge"
SOURCE_ID = "_vertexId"
SINK_ID = "_sink"
SINK_KEY = "_sinkPartition"


def vertex_documents_raw(graph: Graph) -> DataFrame:
    """The vertex rows as they are: raw ids, no ``label``."""
    return graph.vertices


def vertex_documents(
    vertices: DataFrame,
    label: str,
    partition_key: str | None = None,
    encode: Sequence[str] = ("id",),
    properties: str = "drop",
    property_ids: str = "row",
) -> DataFrame:
    """Keyed vertex documents: ``id``, ``label`` (from column ``label``) and the key.

    ``encode`` names the columns to percent-encode (``id`` always should be).
    ``properties`` is ``drop`` (only id, label, key are kept), ``flat`` (other
    columns kept as they are) or ``bag`` (each wrapped as ``[{id, _value}]``).
    ``property_ids`` chooses bag ids: ``row`` derives them from the encoded id,
    the property name and the row's position, so they are unique and repeatable
    over the same input files; ``random`` uses ``uuid()``.
    """
    if label not in vertices.columns:
        raise ValueError(f"label column {label!r} is not a vertex column")
    encoded = vertices.withColumns({c: percent_encode(c) for c in encode if c in vertices.columns})
    fixed = ["id", label] + ([partition_key] if partition_key else [])
    rest = [c for c in vertices.columns if c not in fixed]
    cols = [F.col("id"), F.col(label).alias("label")]
    if partition_key:
        cols.append(F.col(partition_key))
    if properties == "flat":
        cols.extend(F.col(c) for c in rest)
    elif properties == "bag":
        if property_ids == "random":
            def pid(name: str):
                return F.uuid()
        else:
            encoded = encoded.withColumn("__row", F.monotonically_increasing_id())

            def pid(name: str):
                return F.md5(F.concat_ws("/", F.col("id"), F.lit(name), F.col("__row").cast("string")))
        cols.extend(property_bag(c, pid(c)).alias(c) for c in rest)
    elif properties != "drop":
        raise ValueError(f"properties must be drop, flat or bag, not {properties!r}")
    return encoded.select(*cols)


def edge_documents(graph: Graph, label: str, partition_key: str | None = None) -> DataFrame:
    """Edge documents; with ``partition_key`` each edge gets its endpoints' keys.

    Without a key no join runs and every edge is kept. With a key, edges whose
    endpoint names no vertex are dropped (see ``dangling_edges``). The label is
    not encoded; the endpoints and the edge id are.
    """
    edges = with_endpoint_keys(graph, partition_key, SINK_KEY) if partition_key else graph.edges
    if label not in edges.columns:
        raise ValueError(f"label column {label!r} is not an edge column")
    shaped = edges.withColumns(
        {
            "id": edge_id("src", label, "dst"),
            EDGE_FLAG: F.lit(True),
            SOURCE_ID: percent_encode("src"),
            SINK_ID: percent_encode("dst"),
        }
    ).withColumnRenamed(label, "label")
    front = ["label"] + ([partition_key, SINK_KEY] if partition_key else [])
    rest = [c for c in shaped.columns if c not in front and c not in ("src", "dst")]
    return shaped.select(*front, *rest)


def union_documents(vertex_docs: DataFrame, edge_docs: DataFrame) -> DataFrame:
    """Both document shapes in one table; a field a document lacks is null.

    A column present on both sides with different types (say a property bag on
    vertices and a flat value on edges) is refused rather than silently cast.
    """
    vt = dict(vertex_docs.dtypes)
    clashes = {c: (t, vt[c]) for c, t in edge_docs.dtypes if c in vt and vt[c] != t}
    if clashes:
        raise TypeError(f"document fields with two types: {clashes}")
    return vertex_docs.unionByName(edge_docs, allowMissingColumns=True)


def preview(docs: DataFrame, n: int = 20) -> DataFrame:
    """A repeatable look at the first ``n`` documents by id (a top-k, not a full sort)."""
    return docs.orderBy("id").limit(n)


def to_json_lines(docs: DataFrame) -> DataFrame:
    """One JSON object per document; ``to_json`` leaves null fields out."""
    return docs.select(F.to_json(F.struct(*docs.columns)).alias("json"))
