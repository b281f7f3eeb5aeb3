"""Profile the columns of copied tables, which are all text, before a graph is built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.plans.raw_zone import CopyResult, copied_rows

WHOLE_NUMBER = r"^-?[0-9]+\z"


def profile_tables(spark: SparkSession, result: CopyResult) -> DataFrame:
    """One row per table and column, from one pass over all tables, those without rows included.

    ``distinct_values`` compares values as stored; lengths count characters; ``whole_numbers`` are
    values of digits, optionally after a minus sign. Values are counted before they meet, so a
    column that repeats one value sends few rows.
    """
    columns = spark.createDataFrame(
        [(f, i, name) for f, names in result.columns.items() if f in result.tables for i, name in enumerate(names, 1)],
        "file_path string, column_no int, column_name string",
    )
    fields = copied_rows(spark, result).select("file_path", F.posexplode("t").alias("at", "value"))
    values = fields.groupBy("file_path", "at", "value").agg(F.count("*").alias("n"))
    found = values.groupBy("file_path", (F.col("at") + 1).alias("column_no")).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(F.char_length("value")).alias("min_chars"),
        F.max(F.char_length("value")).alias("max_chars"),
        F.sum(F.when(F.col("value").rlike(WHOLE_NUMBER), F.col("n"))).alias("whole_numbers"),
    )
    counts = ["rows", "nulls", "distinct_values", "whole_numbers"]
    return columns.join(found, ["file_path", "column_no"], "left").na.fill(0, counts).select(*columns.columns, *found.columns[2:])
