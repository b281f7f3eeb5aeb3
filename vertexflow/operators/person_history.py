"""Every version of a person with the time it held, from a first table and later exports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.operators.ranges import in_ranges
from vertexflow.operators.upsert import TIME
from vertexflow.sources.tables import write_table

_VALUES = ("name", "age", "city")


def _value() -> Column:
    return F.struct(*_VALUES)


def _by_time(export: DataFrame) -> DataFrame:
    """Per person and export time the least and the greatest row; they are equal unless rows conflict."""
    timed = export.filter(F.col(TIME).isNotNull())
    return timed.groupBy("id", TIME).agg(F.min(_value()).alias("low"), F.max(_value()).alias("high"))


def unplaced_rows(export: DataFrame) -> DataFrame:
    """Export rows that no history can hold: without time, or at odds with another row of the same person and time."""
    rows = export.select("id", *_VALUES, TIME).distinct()
    contested = _by_time(export).filter(~F.col("low").eqNullSafe(F.col("high"))).select("id", TIME)
    return rows.filter(F.col(TIME).isNull()).withColumn("reason", F.lit("no_time")).unionByName(
        rows.join(contested, ["id", TIME], "left_semi").withColumn("reason", F.lit("conflict"))
    )


def person_versions(spark: SparkSession, people: DataFrame, export: DataFrame) -> DataFrame:
    """``(id, version, name, age, city, valid_from, valid_to)``, one row per version.

    ``people`` holds first versions, whose ``valid_from`` is null. A later row starts a version only if it differs
    from the one before it. A person with very many rows is spread over several tasks.
    """
    first = people.groupBy("id").agg(F.min(_value()).alias("value")).withColumn(TIME, F.lit(None).cast("timestamp"))
    later = _by_time(export).filter(F.col("low").eqNullSafe(F.col("high"))).select("id", F.col("low").alias("value"), TIME)
    ranged = in_ranges(spark, first.unionByName(later), ["id"], [TIME])
    ranged = ranged.carry(__carried=(F.max(F.struct(TIME, "value")), F.last))
    before = F.coalesce(F.lag(F.struct(TIME, "value")).over(ranged.window), "__carried")
    rows = ranged.rows.withColumn("__before", before).drop("__carried")
    starts = replace(ranged, rows=rows.filter(F.col("__before").isNull() | ~F.col("__before.value").eqNullSafe(F.col("value"))))
    starts = starts.carry(__earlier=(F.count("*"), F.sum)).carry(backwards=True, __later=(F.min(TIME), F.last))
    version = F.row_number().over(starts.window) + F.coalesce("__earlier", F.lit(0))
    until = F.coalesce(F.lead(TIME).over(starts.window), "__later")
    return starts.rows.select("id", version.cast("int").alias("version"), "value.*", F.col(TIME).alias("valid_from"), until.alias("valid_to"))


def persons_as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The person table as it was at ``time``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(time))
    return history.filter(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time)))).select("id", *_VALUES)


@dataclass(frozen=True)
class HistoryRun:
    history_path: str
    quarantine_path: str


def history_job(spark: SparkSession, people: DataFrame, export: DataFrame, out_dir: str) -> HistoryRun:
    """Write the history, and apart the export rows that have no place in it."""
    run = HistoryRun(f"{out_dir}/history", f"{out_dir}/quarantine")
    write_table(unplaced_rows(export), run.quarantine_path)
    write_table(person_versions(spark, people, export), run.history_path)
    return run


# DuckDB statement for the history over views named after the tables.
PERSON_HISTORY_SQL = """
WITH later AS (
  SELECT * FROM (SELECT DISTINCT id, name, age, city, exported_at FROM people_delta WHERE exported_at IS NOT NULL)
  QUALIFY count(*) OVER (PARTITION BY id, exported_at) = 1
),
listed AS (SELECT DISTINCT id, name, age, city, NULL AS exported_at FROM people UNION ALL FROM later),
compared AS (
  SELECT *, row_number() OVER w AS place, lag(name) OVER w AS n, lag(age) OVER w AS a, lag(city) OVER w AS c
  FROM listed WINDOW w AS (PARTITION BY id ORDER BY exported_at NULLS FIRST)
)
SELECT id, row_number() OVER w AS version, name, age, city, exported_at AS valid_from, lead(exported_at) OVER w AS valid_to
FROM compared WHERE place = 1 OR name IS DISTINCT FROM n OR age IS DISTINCT FROM a OR city IS DISTINCT FROM c
WINDOW w AS (PARTITION BY id ORDER BY exported_at NULLS FIRST)
"""
