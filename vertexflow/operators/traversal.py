"""Graph traversals and iterative graph algorithms as DataFrame jobs.

Edges are ``(src, dst)`` rows; vertices a column ``id``. Iterative algorithms
cut their lineage every round with ``DataFrame.checkpoint()``, which writes the
round's table to the shared ``spark.checkpoint.dir``: a lost executor costs one
round, never a replay of the whole loop, and plans stay small.

Hub vertices are handled by Spark itself: every join against a per-vertex table
is an equi-join that AQE splits when one key holds a large share of the edges,
and every per-vertex sum is a partial (map-side) aggregation.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vertexflow.operators.numbering import counted, neighbour_lists, numbered_edges, numbered_vertices, stored


def person_graph(people: DataFrame, relations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct person ids, and relations whose both ends are person ids, as ``(src, dst)``.

    Repeated relation rows stay (PageRank counts them); labels are dropped.
    Ids compare exactly.
    """
    ids = people.select("id").distinct()
    e = relations.select(F.col("fromid").alias("src"), F.col("toid").alias("dst"))
    e = e.join(ids.select(F.col("id").alias("src")), "src", "left_semi")
    e = e.join(ids.select(F.col("id").alias("dst")), "dst", "left_semi")
    return ids, e.select("src", "dst")


def neighbours_by_label(vertex_ids: DataFrame, edges: DataFrame, start: str) -> DataFrame:
    """Distinct ``(direction, label, neighbour_id)`` around ``start``; neighbours must be vertices.

    The start filters are literal predicates, so only edges touching ``start``
    leave the scan. A self-loop lists ``start`` in both directions.
    """
    out_n = edges.filter(F.col("src") == F.lit(start)).select(
        F.lit("out").alias("direction"), "label", F.col("dst").alias("neighbour_id")
    )
    in_n = edges.filter(F.col("dst") == F.lit(start)).select(
        F.lit("in").alias("direction"), "label", F.col("src").alias("neighbour_id")
    )
    known = vertex_ids.select(F.col("id").alias("neighbour_id")).distinct()
    return out_n.unionByName(in_n).join(known, "neighbour_id", "left_semi").select(
        "direction", "label", "neighbour_id"
    ).distinct()


def exactly_two_hops(edges: DataFrame, start: str) -> DataFrame:
    """Vertices whose shortest directed path from ``start`` has exactly two edges."""
    first = edges.filter(F.col("src") == F.lit(start)).select(F.col("dst").alias("id")).distinct()
    second = (
        edges.join(first.select(F.col("id").alias("src")), "src", "left_semi")
        .select(F.col("dst").alias("id"))
        .distinct()
    )
    return second.join(first, "id", "left_anti").filter(F.col("id") != F.lit(start))


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def reached_levels(lists: DataFrame, start: DataFrame, most: int | None = None) -> list[DataFrame] | None:
    """The vertices that ``start`` reaches, one table for each number of edges on the shortest way.

    ``lists`` are a graph's :func:`~vertexflow.operators.numbering.neighbour_lists`. Each round joins the last level
    to them and drops vertices already reached. With ``most``, the result is None if some vertex is farther away.
    """
    frontier, n = counted(start.select("id"))
    levels = []
    while n:
        if most is not None and len(levels) > most:
            return None
        levels.append(frontier)
        ahead = lists.join(frontier, "id").select(F.explode("to").alias("id")).distinct()
        frontier, n = counted(ahead.join(reduce(DataFrame.union, levels), "id", "left_anti"))
    return levels


def bfs_hops(spark: SparkSession, edges: DataFrame, start: str, vertex_ids: DataFrame) -> DataFrame:
    """Fewest directed edges from ``start`` to every reachable vertex (``id, hops``).

    Level-synchronous BFS over numbered vertices. Each level is checkpointed once and the answer is the union
    of the levels, so no round rewrites earlier results. Edges with an end that is no vertex are left out.
    """
    vertices = numbered_vertices(vertex_ids)
    lists = neighbour_lists(numbered_edges(edges, vertices))
    levels = reached_levels(lists, vertices.filter(F.col("id") == F.lit(start)).select(F.col("number").alias("id")))
    hops = [level.select(F.col("id").alias("number"), F.lit(depth).alias("hops")) for depth, level in enumerate(levels)]
    return vertices.join(reduce(DataFrame.union, hops), "number").select("id", "hops") if hops else vertices.select("id", F.lit(0).alias("hops")).limit(0)


def connected_components(spark: SparkSession, vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components; a component is named by its smallest id.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) converge in O(log^2 n) rounds,
    independent of the graph's diameter. Each round is one Spark job: the new
    edge set is checkpointed to the shared folder (cutting lineage) while
    ``observe`` gathers its size and an order-independent hash; the loop stops
    when a round leaves both unchanged. Vertices without edges are their own
    component. The rounds work on the vertices' numbers, which are in the order of the ids.
    Edges with an end that is no vertex are left out.
    """
    vertices = numbered_vertices(vertex_ids)
    e = numbered_edges(edges, vertices).filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    ).distinct()
    signature = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")]
    seen = Observation("components_round_0")
    e = _checkpoint(e.observe(seen, *signature))
    sig = (seen.get.get("n"), seen.get.get("h"))
    for round_no in count(1):
        seen = Observation(f"components_round_{round_no}")
        e = _checkpoint(_small_star(_large_star(e)).observe(seen, *signature))
        new_sig = (seen.get.get("n"), seen.get.get("h"))
        if new_sig == sig:
            break
        sig = new_sig
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    label = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component"))
    return (
        vertices.join(label.withColumnRenamed("u", "number"), "number", "left")
        .select("id", F.coalesce("component", "number").alias("number"))
        .join(vertices.select("number", F.col("id").alias("component")), "number")
        .select("id", "component")
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest id in u's closed neighbourhood."""
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    # Dealt once more by u, the minima are a shuffled side of their own, and Spark can split a hub's rows in the join.
    m = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")).repartition("u")
    out = both.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    # rows are (u, v) with u < v: v is the larger end, u one of v's smaller neighbours
    m = e.groupBy("v").agg(F.min("u").alias("m")).repartition("v")
    joined = e.join(m, "v")
    moved = joined.select(F.col("u").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("v").alias("a"), F.col("m").alias("b"))
    out = moved.unionByName(own).filter(F.col("a") != F.col("b"))
    return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()


def pagerank(
    spark: SparkSession,
    vertex_ids: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-5,
    rounds_per_job: int = 4,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all vertices.

    Solves rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/out(u) + D/N), where D
    is the rank held by vertices without out-edges; ranks sum to 1. Parallel
    edges count once each. A vertex's edges are one row with the numbers of their ends. Edges with an
    end that is no vertex are left out.

    Because dangling mass goes to every vertex alike, exactly as the teleport
    does, the solution is the leaky iteration x = (1-d)/N + d * sum(x(u)/out(u))
    (dangling mass simply dropped) scaled to sum 1. A round therefore needs no
    global sum, and ``rounds_per_job`` rounds are chained into one Spark job,
    each a single pre-aggregated shuffle of contributions. After each chain the
    ranks are stored in the shared folder (a lost executor replays at most
    one chain) while ``observe`` gathers the last round's largest relative change
    and the total; iteration stops when no rank moved by more than ``tolerance``
    relative to itself (the remaining error is then a few times that).

    The ranks are joined to these rows as Catalyst sees fit: broadcast where they measure
    small, otherwise both sides are shuffled.
    Each round shrinks the change by ``damping``, so the iteration ends by itself; damping
    must be below 1.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    vertices = numbered_vertices(vertex_ids)
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("rank"))
    ids = vertices.select(F.col("number").alias("id"))
    lists = neighbour_lists(numbered_edges(edges, vertices))
    teleport = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        contrib = (
            lists.join(x, "id")
            .select(F.explode("to").alias("id"), (F.col("x") / F.size("to")).alias("c"))
            .groupBy("id")
            .agg(F.sum("c").alias("c"))
        )
        return ids.join(contrib, "id", "left").select(
            "id", (F.lit(teleport) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x")
        )

    x = stored(ids.withColumn("x", F.lit(1.0 / n)))
    rounds, total = 0, 1.0
    while True:
        before = x
        for _ in range(rounds_per_job):
            before, x = x, step(x)
            rounds += 1
        seen = Observation(f"pagerank_round_{rounds}")
        moved = x.join(before.select("id", F.col("x").alias("old")), "id").observe(
            seen,
            F.max(F.abs(F.col("x") - F.col("old")) / F.col("x")).alias("change"),
            F.sum("x").alias("total"),
        )
        x = stored(moved.select("id", "x"))
        stats = seen.get
        total = stats.get("total") or total
        change = stats.get("change")
        if change is not None and change < tolerance:
            break
    return vertices.join(x.withColumnRenamed("id", "number"), "number").select("id", (F.col("x") / F.lit(total)).alias("rank"))


# DuckDB statement for the two-hop neighbourhood of P000000007 over views
# named after the tables (people, relationships).
TWO_HOP_NEIGHBOURS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM people),
e AS (SELECT fromid AS src, toid AS dst FROM relationships
      WHERE fromid IN (SELECT id FROM ids) AND toid IN (SELECT id FROM ids)),
h1 AS (SELECT DISTINCT dst AS id FROM e WHERE src = 'P000000007'),
h2 AS (SELECT DISTINCT e.dst AS id FROM e JOIN h1 ON e.src = h1.id)
SELECT id FROM h2 WHERE id NOT IN (SELECT id FROM h1) AND id <> 'P000000007'
"""
