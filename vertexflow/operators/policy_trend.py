"""Compliance of database accounts with the firewall rule, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vertexflow.operators import policy

_COUNTED = ("accounts", "flagged", "unparsed")


def compliance_trend(inventory: DataFrame) -> DataFrame:
    """``(day, accounts, flagged, unparsed, compliant)`` at the end of each day (UTC), without gaps.

    A resource stands for what its latest snapshot up to that day says. Its state changes only on days on
    which it was captured; there the new state counts +1 and the former one -1, and the trend is
    the running sum of these changes over the calendar from the earliest to the latest capture.
    """
    day = F.date_from_unix_date(F.expr("int(floor(unix_micros(captured_at) / 86400000000D))"))
    at_end = policy.evaluate_rows(inventory).groupBy("resource_key", day.alias("day")).agg(
        F.max(F.struct("captured_at", "snapshot_id", "is_account", "parsed", "flagged")).alias("s")
    )
    is_account, parsed = F.col("s.is_account"), F.col("s.parsed")
    states = at_end.select(
        "resource_key", "day",
        F.coalesce(is_account, F.lit(False)).cast("long").alias("accounts"),
        F.coalesce(is_account & parsed & F.col("s.flagged"), F.lit(False)).cast("long").alias("flagged"),
        F.coalesce(is_account & ~parsed, F.lit(False)).cast("long").alias("unparsed"),
    )
    captured = Window.partitionBy("resource_key").orderBy("day")
    changes = states.select("day", *[(F.col(c) - F.lag(c, 1, 0).over(captured)).alias(c) for c in _COUNTED])
    per_day = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in _COUNTED])
    calendar = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    so_far = Window.orderBy("day")  # one row a day, so a single task holds them all
    return calendar.join(per_day, "day", "left").select(
        "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in _COUNTED]
    ).withColumn("compliant", F.col("accounts") - F.col("flagged") - F.col("unparsed"))


# DuckDB statement over a view named resource_inventory: every day looks up each resource's latest snapshot.
POLICY_COMPLIANCE_TREND_SQL = f"""
WITH {policy._JUDGED_SNAPSHOTS_SQL},
days AS (SELECT CAST(unnest(generate_series(date_trunc('day', min(captured_at)), max(captured_at), INTERVAL 1 DAY)) AS DATE) AS day
         FROM resource_inventory),
latest AS (
  SELECT day, v.* FROM days JOIN verdict v ON CAST(captured_at AS DATE) <= day
  QUALIFY row_number() OVER (PARTITION BY day, resource_key ORDER BY captured_at DESC, snapshot_id DESC) = 1
)
SELECT day, count(*) FILTER (WHERE is_account), count(*) FILTER (WHERE is_account AND parsed AND flagged),
       count(*) FILTER (WHERE is_account AND NOT parsed),
       count(*) FILTER (WHERE is_account AND parsed AND NOT flagged)
FROM latest GROUP BY day
"""
