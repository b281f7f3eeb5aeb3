"""Core numbers of an undirected graph: how tightly knit a group each vertex belongs to.

A vertex's core number is the greatest k for which some group of vertices contains it and links each
member to at least k other members. Every vertex starts with the number of its neighbours. Then it
takes, again and again, the greatest k for which at least k neighbours hold k or more, until no
vertex changes; what is left are the core numbers. Only few vertices change after the first steps, so a step looks
only at those that lost a neighbour they counted on. Neighbours are counted by what they hold before a vertex looks at
them, so a hub works on a short list of counts and not on its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vertexflow.operators.numbering import counted, neighbour_lists, numbered_edges, numbered_vertices, stored


def _lowered(lists: DataFrame, held: DataFrame) -> DataFrame:
    """``(id, new)`` for the vertices of ``lists``, from what their neighbours hold. No value ever rises."""
    seen = lists.select("id", F.size("to").alias("most"), F.explode("to").alias("at")).join(held.toDF("at", "value"), "at")
    counts = seen.groupBy("id", F.least("value", "most").alias("value")).agg(F.count("*").alias("n"))
    from_highest = Window.partitionBy("id").orderBy(F.desc("value"))
    at_least = counts.withColumn("n", F.sum("n").over(from_highest))
    # With n neighbours at or above a value, min(n, value) is within reach.
    return at_least.groupBy("id").agg(F.max(F.least("n", "value")).cast("int").alias("new"))


def core_numbers(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, neighbours, core)`` for every vertex; zeros for one without links.

    ``edges`` are ``(src, dst)`` rows; those with an end that is no vertex are left out. Direction, repeats and self-loops do not
    matter. Steps are few where people know each other closely, and grow with the length of chains that hang off the rest.
    """
    vertices = numbered_vertices(vertex_ids)
    met = stored(numbered_edges(edges, vertices).filter("src <> dst"))
    lists = neighbour_lists(met.union(met.select("dst", "src")).distinct())
    held = lists.select("id", F.size("to").alias("core"))
    looking = lists
    while True:
        lower = _lowered(looking, held).join(held, "id").filter("new < core")
        changed, n = counted(lower.select("id", "core", "new"))
        if not n:
            break
        held = stored(held.join(changed.select("id", "new"), "id", "left").select("id", F.coalesce("new", "core").alias("core")))
        told = lists.join(changed, "id").select(F.explode("to").alias("id"), F.col("core").alias("former"), "new")
        # A neighbour counted on the vertex if it held as much as the neighbour does, and no longer can if it now holds less.
        let_down = stored(told.join(held, "id").filter("former >= core AND new < core").select("id").distinct())
        looking = lists.join(let_down, "id", "left_semi")
    found = lists.select(F.col("id").alias("number"), F.size("to").cast("long").alias("neighbours")).join(held.toDF("number", "core"), "number")
    return vertices.join(found, "number", "left").select("id", "neighbours", "core").na.fill(0, ["neighbours", "core"])
