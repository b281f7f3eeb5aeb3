"""Running results carried over ranges equal plain windows, however the rows are dealt."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from vertexflow.operators.ranges import RANGE, in_ranges


def test_running_results_over_a_large_key(spark):
    rows = spark.range(600).select(
        F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, F.concat(F.lit("k"), F.col("id") % 7)).alias("key"),
        ((F.col("id") * 37) % 601).alias("at"), F.col("id").alias("value"),
    )
    ranged = in_ranges(spark, rows, ["key"], ["at"]).carry(
        rows=(F.count("*"), F.sum), seen=(F.max_by("value", "at"), F.last)
    )
    assert ranged.rows.filter("key = 'hot'").select(RANGE).distinct().count() > 3
    got = ranged.rows.select(
        "key", "at", (F.row_number().over(ranged.window) + F.coalesce("rows", F.lit(0))).alias("place"),
        F.coalesce(F.lag("value").over(ranged.window), "seen").alias("before"),
    )
    w = Window.partitionBy("key").orderBy("at")
    want = rows.select("key", "at", F.row_number().over(w).alias("place"), F.lag("value").over(w).alias("before"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert in_ranges(spark, rows.limit(0), ["key"], ["at"]).carry(n=(F.count("*"), F.sum)).rows.count() == 0
