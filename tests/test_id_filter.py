"""Rows that surely name none of many ids are told apart without being shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from vertexflow.operators.id_filter import split_by_ids


def test_no_row_with_a_wanted_id_is_missed(spark):
    rows = spark.range(20000).select(
        F.concat(F.lit("p"), "id").alias("a"), F.when(F.col("id") % 7 > 0, F.concat(F.lit("p"), (F.col("id") * 31) % 20000)).alias("b")
    )
    ids = spark.range(0, 20000, 100).select(F.concat(F.lit("p"), "id")).union(spark.sql("SELECT CAST(NULL AS STRING)"))
    may, rest = split_by_ids(rows, ["a", "b"], ids)
    wanted = {f"p{i}" for i in range(0, 20000, 100)}
    left = rest.collect()
    assert not [r for r in left if r.a in wanted or r.b in wanted]
    assert len(left) > 17000 and len(left) + may.count() == 20000
    assert "hashpartitioning" not in rest._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]


def test_without_ids_every_row_stays(spark):
    may, rest = split_by_ids(spark.range(5).selectExpr("string(id) AS a"), ["a"], spark.range(0).selectExpr("string(id)"))
    assert may.count() == 0 and rest.count() == 5
