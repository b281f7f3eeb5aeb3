"""Triangles per vertex of an undirected graph, and how closely its neighbours know each other.

Every link points from its end with fewer neighbours to the one with more. A triangle then has
one vertex that both others are reached from, and is found there once. With m links no vertex points to more than
the square root of 2m others, so a hub never lists the pairs of its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def triangle_counts(spark: SparkSession, vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, neighbours, triangles, clustering)`` for every vertex.

    ``edges`` are ``(src, dst)`` rows between vertices. Direction, repeats and self-loops do not matter.
    ``clustering`` is the share of a vertex's pairs of neighbours that are linked; null with fewer than two neighbours.
    """
    links = edges.filter("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint()
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("neighbours")).checkpoint()

    def ranked(end: str) -> DataFrame:
        return degrees.select(F.col("id").alias(end), F.struct("neighbours", "id").alias(f"rank_{end}"))

    directed = links.join(ranked("a"), "a").join(ranked("b"), "b").select(
        F.least("rank_a", "rank_b").alias("low"), F.greatest("rank_a", "rank_b").alias("high")
    )
    directed = directed.select(F.col("low.id").alias("low"), "high").checkpoint()
    both = directed.alias("x").join(directed.alias("y"), F.expr("x.low = y.low AND x.high < y.high")).select(
        F.col("x.low").alias("first"), F.col("x.high.id").alias("low"), F.col("y.high.id").alias("third")
    )
    closing = directed.select("low", F.col("high.id").alias("third"))
    triangles = both.join(closing, ["low", "third"]).select(F.explode(F.array("first", "low", "third")).alias("id"))
    counts = triangles.groupBy("id").agg(F.count("*").alias("triangles"))
    n = F.col("neighbours")
    return (
        vertex_ids.select("id").join(degrees, "id", "left").join(counts, "id", "left").na.fill(0, ["neighbours", "triangles"])
        .withColumn("clustering", F.when(n > 1, 2 * F.col("triangles") / (n * (n - 1))))
    )


# DuckDB statement for the triangles among people, over views named after the tables.
TRIANGLE_COUNTS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM people),
l AS (SELECT DISTINCT least(fromid, toid) AS a, greatest(fromid, toid) AS b FROM relationships
      WHERE fromid <> toid AND fromid IN (FROM ids) AND toid IN (FROM ids)),
t AS (SELECT unnest([x.a, x.b, y.b]) AS id FROM l x JOIN l y ON x.b = y.a JOIN l z ON z.a = x.a AND z.b = y.b),
n AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM l UNION ALL SELECT b FROM l) GROUP BY id),
c AS (SELECT id, count(*) AS c FROM t GROUP BY id)
SELECT id, coalesce(n, 0), coalesce(c, 0), CASE WHEN n > 1 THEN 2 * coalesce(c, 0) / (n * (n - 1)) END
FROM ids LEFT JOIN n USING (id) LEFT JOIN c USING (id)
"""
