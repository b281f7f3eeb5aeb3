"""Number the vertices of a graph, so that long-running jobs shuffle and compare numbers and not texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from vertexflow.config import new_run_dir


def numbered_vertices(vertex_ids: DataFrame) -> DataFrame:
    """``(id, number)`` for every distinct id, from 0 without gaps and in the order of the ids.

    As the order is kept, the smallest number of a group belongs to its smallest id. Numbers are ints; more vertices than
    those can tell apart are an error.
    """
    ordered = vertex_ids.select("id").distinct().repartitionByRange("id").sortWithinPartitions("id")
    ordered = ordered.select("id", F.monotonically_increasing_id().alias("at")).checkpoint()
    # The upper bits hold the partition, the lower 33 the place within it. One row per partition says how many came before.
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered = ordered.withColumn("part", part).join(F.broadcast(starts), "part")
    return stored(numbered.select("id", (F.col("start") + place).cast("int").alias("number")))


def numbered_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(src, dst)`` edges with the numbers of their ends; edges with an end that is no vertex are left out."""
    for end in ("src", "dst"):
        edges = edges.join(vertices.select(F.col("id").alias(end), F.col("number").alias(f"{end}_number")), end)
    return edges.select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst"))


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a fresh folder and read them from there.

    Unlike after a checkpoint, Spark plans with the size of the files. The size it estimates for a join is the product of both
    sides, which over many rounds becomes a number too long to work with.
    """
    path = new_run_dir(rows.sparkSession, "graph")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Store ``rows`` and count them in the same job."""
    seen = Observation()
    return stored(rows.observe(seen, F.count("*").alias("n"))), seen.get.get("n") or 0


def neighbour_lists(edges: DataFrame) -> DataFrame:
    """``(id, to)``: for every source the ends of its edges, in one row; repeated edges are repeated."""
    return stored(edges.groupBy(F.col("src").alias("id")).agg(F.collect_list("dst").alias("to")))
