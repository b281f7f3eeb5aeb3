"""Shards of equal row counts from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) on a ring of hash values, and a row belongs
to the next point clockwise from its own hash. A shard takes no more than its share of the
rows: rows for which there is no room go on clockwise to the next point whose shard is not
full. The shares add up to the number of rows, so in the end every shard is exactly full.

The only thing decided for the whole table at once is how many rows each arc of the ring
passes on. That needs one count per arc, a number fixed by the parameters.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_RING = 1 << 16


def ring_points(spark: SparkSession, shards: int, points_per_shard: int) -> list[tuple[int, int]]:
    """The ring's ``(position, shard)``, sorted; a shard's points stay when shards are added."""
    points = spark.range(shards * points_per_shard).select(
        F.pmod(F.xxhash64(F.expr(f"id div {points_per_shard}"), F.col("id") % points_per_shard), F.lit(_RING)).alias("at"),
        F.expr(f"int(id div {points_per_shard})").alias("shard"),
    )
    owners = points.groupBy("at").agg(F.min("shard").alias("shard"))
    return sorted((r["at"], r["shard"]) for r in owners.collect())


def fill_clockwise(counts: list[int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Which ranks of every arc go to which shard: ``(arc, first_rank, shard, first_slot)``.

    Each arc first gives its own shard what that has room for; what remains goes on
    clockwise. ``room`` must add up to ``counts``.
    """
    room, used = list(room), [0] * len(room)
    given, placed = [0] * len(counts), []

    def give(arc: int, shard: int) -> None:
        n = min(counts[arc] - given[arc], room[shard])
        if n:
            placed.append((arc, given[arc], shard, used[shard]))
            given[arc] += n
            used[shard] += n
            room[shard] -= n

    for arc, shard in enumerate(owners):
        give(arc, shard)
    for arc in range(len(counts)):
        step = arc
        while given[arc] < counts[arc]:
            step = (step + 1) % len(owners)
            give(arc, owners[step])
    return placed


def assign_shards(spark: SparkSession, rows: DataFrame, key: str, shards: int = 24, points_per_shard: int = 64) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` to ``rows``; shard sizes differ by one at most.

    ``slot`` numbers the rows of a shard from 0 without a gap. Rows are placed by the
    hash of ``key``, which should be nearly unique: rows that share a key are ranked in
    one task. Null keys and repeated rows are rows like any other; an empty table stays
    empty.
    """
    ring = ring_points(spark, shards, points_per_shard)
    next_point, point = [], 0
    for place in range(_RING):
        while point < len(ring) and ring[point][0] < place:
            point += 1
        next_point.append(point % len(ring))
    arc_of = F.from_json(F.lit(json.dumps(next_point)), "array<int>")
    placed = rows.withColumn("_hash", F.xxhash64(key, F.lit("row"))).withColumn(
        "_arc", F.get(arc_of, F.pmod("_hash", F.lit(_RING)).cast("int"))
    )
    counts = [0] * len(ring)
    for arc, n in placed.groupBy("_arc").count().collect():  # one row per point of the ring
        counts[arc] = n
    total = sum(counts)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    plan = fill_clockwise(counts, [s for _, s in ring], room)
    by_arc: list[list[tuple[int, int, int]]] = [[] for _ in ring]
    for arc, first, shard, slot in plan:
        by_arc[arc].append((first, shard, slot))
    steps = F.from_json(
        F.lit(json.dumps([[{"first": a, "shard": s, "slot": b} for a, s, b in x] for x in by_arc])),
        "array<array<struct<first: bigint, shard: int, slot: bigint>>>",
    )
    rank = F.row_number().over(Window.partitionBy("_arc").orderBy("_hash", key)) - 1
    step = F.element_at(F.filter(F.element_at(steps, F.col("_arc") + 1), lambda s: s["first"] <= F.col("_rank")), -1)
    return (
        placed.withColumn("_rank", rank)
        .withColumn("_step", step)
        .withColumn("shard", F.col("_step.shard"))
        .withColumn("slot", F.col("_step.slot") + F.col("_rank") - F.col("_step.first"))
        .drop("_hash", "_arc", "_rank", "_step")
    )
