"""Exact top-k search by inner product as a Voronoi join.

Pivots drawn from the data part the vectors into groups, each summed up by its size and
radius. A query is first solved within its own group, which gives a score that its k-th
best result reaches in any case. By the inequality of Cauchy and Schwarz no vector of a
group scores above query * pivot + |query| * radius, so the query is copied only to groups
where that bound reaches the known score. Groups and their queries are cut into blocks of
bounded size, so a group that holds much of the data is solved by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vertexflow.llm.tables import stored

_BLOCK = 20_000
_RESULT = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of integer lists as a matrix; shorter lists are filled up with zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _same_width(*parts: np.ndarray) -> list[np.ndarray]:
    width = max(p.shape[1] for p in parts)
    return [np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, in floating point where that is exact too."""
    a, b = _same_width(a, b)
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def _best_in_block(k: int):
    def solve(data: pa.Table, queries: pa.Table) -> pa.Table:
        order = np.argsort(data["vec_id"].to_numpy(), kind="stable")
        ids, vectors = data["vec_id"].to_numpy()[order], _matrix(data["vector"])[order]
        ids, first = np.unique(ids, return_index=True)
        asking = queries["query_id"].to_numpy()
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(ids) and len(asking):
            questions = _matrix(queries["vector"])
            for at in range(0, len(asking), 256):
                scores = _products(questions[at : at + 256], vectors)
                if len(ids) < len(vectors):
                    scores = np.maximum.reduceat(scores, first, axis=1)
                for query, row in zip(asking[at : at + 256], scores, strict=True):
                    # One more than asked for, since the query's own row may be among them.
                    least = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else row.min()
                    best = np.flatnonzero(row >= least)
                    best = best[np.argsort(-row[best], kind="stable")[: k + 1]]
                    best = best[ids[best] != query][:k]
                    found.append((np.full(len(best), query), ids[best], row[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return solve


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` with components floor(scale * x); rows with a missing or non-finite one are left out."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return vectors.filter(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def top_k_search(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 64) -> DataFrame:
    """The ``k`` vectors of greatest inner product for every query, ties to the smaller id.

    ``vectors`` and ``queries`` have ``vec_id`` and ``vector`` (an array of integers); a query
    never finds its own id. An id with several rows, on either side, counts once with its best
    score. Vectors of different lengths are compared as if filled up with
    zeros. Returns ``(query_id, rank, vec_id, score)`` with all results where there are fewer
    than ``k``; no vectors, no rows.
    """
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toArrow()
    if not drawn.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centres = np.unique(_matrix(drawn["vector"]), axis=0)
    shared = spark.sparkContext.broadcast(centres)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, middle = _same_width(_matrix(batch.column(1)), shared.value)
            rows, middle = rows.astype(float), middle.astype(float)
            distance = (rows**2).sum(axis=1)[:, None] - 2 * rows @ middle.T + (middle**2).sum(axis=1)
            group = distance.argmin(axis=1)
            radius = np.sqrt(((rows - middle[group]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(group.astype(np.int32)), pa.array(radius)], names=["vec_id", "vector", "part", "radius"]
            )

    schema = "vec_id long, vector array<long>, part int, radius double"
    data = stored(spark, vectors.select("vec_id", "vector").mapInArrow(nearest, schema), "search-vectors")
    asked = stored(spark, queries.select("vec_id", "vector").mapInArrow(nearest, schema), "search-queries")
    summary = data.groupBy("part").agg(F.count("*").alias("size"), F.max("radius").alias("radius")).toPandas()

    own = _solve(data, asked.select(F.col("vec_id").alias("query_id"), "vector", "part"), k)
    own = stored(spark, _best_of_each_id(own), "search-own-group")
    known = own.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    # Several blocks of a group may each return k results; the least of them still is a valid, weaker bound.
    waiting = asked.withColumnRenamed("vec_id", "query_id").join(known, "query_id", "left").select(
        "query_id", "vector", "part", F.when(F.col("n") >= k, F.col("least").cast("double")).otherwise(float("-inf")).alias("least")
    )
    parts, radii = summary["part"].to_numpy(), summary["radius"].to_numpy()

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, middle = _same_width(_matrix(batch.column(1)), shared.value[parts])
            length = np.sqrt((rows.astype(float) ** 2).sum(axis=1))
            bound = rows.astype(float) @ middle.T.astype(float) + length[:, None] * radii
            slack = 1e-9 * np.abs(bound) + 1e-6  # rounding must not lose a result
            query, group = np.nonzero(
                (bound + slack >= batch.column(3).to_numpy()[:, None]) & (parts != batch.column(2).to_numpy()[:, None])
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(query)), batch.column(1).take(pa.array(query)), pa.array(parts[group])],
                names=["query_id", "vector", "part"],
            )

    others = _solve(data, waiting.mapInArrow(reach, "query_id long, vector array<long>, part int"), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _best_of_each_id(own.unionByName(others)).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _best_of_each_id(found: DataFrame) -> DataFrame:
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def _solve(data: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of every query in each block of the groups it is sent to.

    Every block of a group's vectors meets every block of its queries once.
    """
    queries = stored(data.sparkSession, queries, "search-sent")
    sizes = data.groupBy("part").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("data_blocks")).join(
        queries.groupBy("part").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("query_blocks")), "part"
    )
    sizes = F.broadcast(sizes)  # one row per pivot

    def dealt(rows: DataFrame, row_id: str, own: str, other: str) -> DataFrame:
        return rows.join(sizes, "part").select(
            row_id, "vector", "part",
            F.pmod(F.xxhash64(row_id), F.col(own)).cast("int").alias(own.removesuffix("s")),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other.removesuffix("s")),
        )

    keys = ["part", "data_block", "query_block"]
    left = dealt(data, "vec_id", "data_blocks", "query_blocks").groupBy(*keys)
    right = dealt(queries, "query_id", "query_blocks", "data_blocks").groupBy(*keys)
    return left.cogroup(right).applyInArrow(_best_in_block(k), _RESULT)
