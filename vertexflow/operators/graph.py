"""A property graph held as two DataFrames, and the steps that build one.

Vertices carry an ``id`` column plus any properties; edges carry ``src`` and
``dst`` plus any properties. Building a graph changes no row and runs no job:
only the schemas are checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        if "id" not in self.vertices.columns:
            raise ValueError(f"vertex table needs an 'id' column, has {self.vertices.columns}")
        missing = {"src", "dst"} - set(self.edges.columns)
        if missing:
            raise ValueError(f"edge table lacks {sorted(missing)}, has {self.edges.columns}")


def tag(df: DataFrame, column: str, value: str) -> DataFrame:
    """Add a constant column, such as ``entity = 'person'``."""
    return df.withColumn(column, F.lit(value))


def rename_columns(df: DataFrame, mapping: dict[str, str], substring: bool = False) -> DataFrame:
    """Rename columns by exact name, or (``substring=True``) by replacing substrings.

    Substring mode reproduces a rename applied to every column name in turn, so
    ``photoid`` becomes ``phodst`` under ``{"toid": "dst"}``; exact mode leaves it.
    """
    if not substring:
        return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
    names = list(df.columns)
    for old, new in mapping.items():
        names = [n.replace(old, new) for n in names]
    return df.toDF(*names)


def rename_endpoints(edges: DataFrame, source: str = "fromid", target: str = "toid") -> DataFrame:
    """Name the endpoint columns ``src`` and ``dst``."""
    return rename_columns(edges, {source: "src", target: "dst"})


def build_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    return Graph(vertices, edges)


def vertex_ids(graph: Graph) -> DataFrame:
    """Distinct vertex ids (a shuffle on ``id``; partial aggregation keeps it cheap)."""
    return graph.vertices.select("id").distinct()


def with_endpoint_key(graph: Graph, end: str, key: str, name: str) -> DataFrame:
    """Give each edge the ``key`` of the vertex at one ``end`` (``src`` or ``dst``), as column ``name``.

    One inner join: only edges whose vertex at that end is missing are dropped; the
    other end is not looked at. A vertex id present twice yields the edge twice.
    """
    if key not in graph.vertices.columns:
        raise ValueError(f"partition key {key!r} is not a vertex column")
    keys = graph.vertices.select(F.col("id").alias("__v_id"), F.col(key).alias("__v_key"))
    edges = graph.edges.select(*[c for c in graph.edges.columns if c != name])
    return edges.join(keys, F.col(end) == F.col("__v_id")).drop("__v_id").withColumnRenamed("__v_key", name)


def with_endpoint_keys(graph: Graph, key: str, sink_key: str = "_sinkPartition") -> DataFrame:
    """Give each edge its source's ``key`` (under the key's name) and its target's as ``sink_key``.

    Two inner equi-joins on raw ids: an edge whose endpoint matches no vertex is
    dropped, and a vertex id present twice yields the edge twice. Only ``(id, key)``
    of the vertex table is joined, under private names so that an edge property
    called ``name``, ``label`` or ``id`` cannot clash. Spark picks broadcast or
    sort-merge join from the vertex table's measured size; AQE splits the
    partitions of hub vertices.
    """
    if key not in graph.vertices.columns:
        raise ValueError(f"partition key {key!r} is not a vertex column")
    edge_cols = [c for c in graph.edges.columns if c not in (key, sink_key)]
    src_keys = graph.vertices.select(F.col("id").alias("__sv_id"), F.col(key).alias("__sv_key"))
    dst_keys = graph.vertices.select(F.col("id").alias("__dv_id"), F.col(key).alias("__dv_key"))
    joined = (
        graph.edges.select(*edge_cols)
        .join(src_keys, F.col("src") == F.col("__sv_id"), "inner")
        .join(dst_keys, F.col("dst") == F.col("__dv_id"), "inner")
    )
    return joined.select(
        *edge_cols, F.col("__sv_key").alias(key), F.col("__dv_key").alias(sink_key)
    )


def endpoint_matches(edges: DataFrame, ids: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Add boolean ``missing_src`` / ``missing_dst``: endpoint null or equal to no id.

    ``ids`` must be distinct. Each check is a left join against the id column only,
    so the wide edge rows are shuffled by endpoint, never duplicated.
    """
    s = ids.select(F.col("id").alias("__s_id"), F.lit(True).alias("__s_hit"))
    d = ids.select(F.col("id").alias("__d_id"), F.lit(True).alias("__d_hit"))
    out = edges.join(s, F.col(src) == F.col("__s_id"), "left").join(
        d, F.col(dst) == F.col("__d_id"), "left"
    )
    return out.withColumns(
        {
            "missing_src": F.col("__s_hit").isNull(),
            "missing_dst": F.col("__d_hit").isNull(),
        }
    ).drop("__s_id", "__s_hit", "__d_id", "__d_hit")


def dangling_edges(graph: Graph) -> DataFrame:
    """Edges the keyed load drops: an endpoint is null or names no vertex.

    Keeps every edge column and adds ``missing_src`` and ``missing_dst``; rows are
    not deduplicated. With unique vertex ids, these rows plus the keyed edges
    account for every input edge exactly once.
    """
    checked = endpoint_matches(graph.edges, vertex_ids(graph))
    return checked.filter(F.col("missing_src") | F.col("missing_dst"))

