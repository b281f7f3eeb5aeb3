"""Firewall audit of document-database accounts over an inventory of resource snapshots.

The inventory holds one row per capture of a resource: ``snapshot_id``,
``resource_id``, ``type``, ``captured_at`` and the resource's ``properties`` as
JSON text in ``body``. A resource is identified by its id with case ignored;
its latest snapshot has the greatest ``captured_at``, ties to the greater
``snapshot_id``.

Every body is parsed and judged where it is read (a narrow, per-row step);
only the small verdict columns are shuffled. Picking the latest snapshot is a
``max(struct(captured_at, snapshot_id, ...))`` aggregation, which Spark
pre-aggregates per task, so a resource captured many times never piles up in
one partition.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vertexflow.functions import policy_rule as rule
from vertexflow.operators.ranges import RangedRows, in_ranges
from vertexflow.sources.tables import write_table


def with_object(inventory: DataFrame) -> DataFrame:
    """Adds ``__v``, the body's JSON object as a VARIANT; null when the body is anything else.

    An object that repeats a key is still an object (the last value counts), so
    the session is told to let the JSON parser accept it.
    """
    inventory.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")
    listed = inventory.withColumn("__list", rule.parse_body(body))
    return listed.withColumn("__v", rule.json_object(body, F.col("__list"))).drop("__list")


def evaluate_rows(inventory: DataFrame) -> DataFrame:
    """Per inventory row: ``resource_key``, ``is_account``, ``parsed``, ``flagged`` and the IP rule addresses."""
    return (
        with_object(inventory)
        .withColumns(
            {
                "resource_key": F.lower("resource_id"),
                "is_account": rule.is_account(F.col("type")),
                "parsed": F.col("__v").isNotNull(),
                "flagged": rule.flagged(F.col("type"), F.col("__v")),
                "addresses": F.transform(rule.ip_rule_entries(F.col("__v")), rule.ip_address),
            }
        )
        .drop("__v")
    )


def evaluate_snapshots(inventory: DataFrame) -> DataFrame:
    """One verdict row per distinct ``snapshot_id`` (rows sharing a snapshot id are copies)."""
    judged = evaluate_rows(inventory).select(
        "snapshot_id", "resource_id", "resource_key", "type", "captured_at", "is_account", "parsed", "flagged"
    )
    return judged.dropDuplicates(["snapshot_id"])


def latest_snapshots(inventory: DataFrame) -> DataFrame:
    """Each resource's latest snapshot with its verdict, one row per resource key."""
    judged = evaluate_rows(inventory)
    latest = judged.groupBy("resource_key").agg(
        F.max(
            F.struct(
                "captured_at",
                "snapshot_id",
                "resource_id",
                "type",
                "is_account",
                "parsed",
                "flagged",
                "addresses",
            )
        ).alias("s")
    )
    return latest.select("resource_key", "s.*")


def audit(inventory: DataFrame, effect: str = rule.DEFAULT_EFFECT) -> DataFrame:
    """Flagged resources: ``resource_id, snapshot_id, captured_at, effect`` of the latest snapshot.

    ``Disabled`` yields no rows; unparsed latest snapshots are never findings.
    """
    rule.check_effect(effect)
    latest = latest_snapshots(inventory)
    if effect == "Disabled":
        latest = latest.limit(0)
    return latest.filter(F.col("parsed") & F.col("flagged")).select(
        "resource_id", "snapshot_id", "captured_at", F.lit(effect).alias("effect")
    )


@dataclass(frozen=True)
class AuditRun:
    findings_path: str
    quarantine_path: str


def audit_job(
    spark: SparkSession, inventory: DataFrame, out_dir: str, effect: str = rule.DEFAULT_EFFECT
) -> AuditRun:
    """Write the findings table and the quarantine of unparsed latest snapshots.

    The latest-snapshot table is written once and both outputs are cut from it,
    so the inventory is scanned and parsed a single time.
    """
    rule.check_effect(effect)
    latest_path = f"{out_dir}/latest"
    write_table(latest_snapshots(inventory).drop("addresses"), latest_path)
    latest = spark.read.parquet(latest_path)
    findings = latest.filter(F.col("parsed") & F.col("flagged")).select(
        "resource_id", "snapshot_id", "captured_at", F.lit(effect).alias("effect")
    )
    if effect == "Disabled":
        findings = findings.limit(0)
    run = AuditRun(f"{out_dir}/findings", f"{out_dir}/quarantine")
    write_table(findings, run.findings_path)
    write_table(
        latest.filter(~F.col("parsed")).select("resource_id", "snapshot_id", "captured_at", "type"),
        run.quarantine_path,
    )
    return run


def subscription_of(resource_id) -> "F.Column":
    """The path segment after ``/subscriptions/``, lower-cased."""
    return F.lower(F.regexp_extract(resource_id, r"(?i)/subscriptions/([^/]+)", 1))


def compliance_summary(inventory: DataFrame) -> DataFrame:
    """Per subscription: accounts, flagged, unparsed and compliant, from latest snapshots."""
    accounts = latest_snapshots(inventory).filter(F.col("is_account"))
    return (
        accounts.withColumn("subscription", subscription_of(F.col("resource_id")))
        .groupBy("subscription")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_if(F.col("parsed") & F.col("flagged")).alias("flagged"),
            F.count_if(~F.col("parsed")).alias("unparsed"),
        )
        .withColumn("compliant", F.col("accounts") - F.col("flagged") - F.col("unparsed"))
    )


def _in_sequence(snaps: DataFrame, state: str) -> RangedRows:
    """Snapshots in order of capture, with ``__before``: the ``state`` of the resource's previous one.

    A resource with very many snapshots is spread over several ranges.
    """
    order = ["captured_at", "snapshot_id"]
    ranged = in_ranges(snaps.sparkSession, snaps, ["resource_key"], order)
    ranged = ranged.carry(__carried=(F.max_by(state, F.struct(*order)), F.last))
    before = F.coalesce(F.lag(state).over(ranged.window), "__carried")
    return replace(ranged, rows=ranged.rows.withColumn("__before", before).drop("__carried"))


def state_changes(inventory: DataFrame) -> DataFrame:
    """Consecutive parsed account snapshots of a resource whose verdicts differ."""
    snaps = evaluate_snapshots(inventory).filter(F.col("is_account") & F.col("parsed"))
    return (
        _in_sequence(snaps, "flagged").rows.filter(F.col("__before") != F.col("flagged"))
        .select(
            F.col("resource_key").alias("resource_id"),
            "snapshot_id",
            "captured_at",
            F.col("__before").alias("flagged_before"),
            F.col("flagged").alias("flagged_after"),
        )
    )


def _runs(snaps: DataFrame, state: str, start: str, until: str) -> DataFrame:
    """Maximal runs of consecutive snapshots of a resource whose boolean ``state`` is true.

    Per run: the capture time of its first snapshot (``start``), that of the
    first later snapshot where ``state`` is false (``until``, null while the
    run reaches the latest snapshot), its first and last snapshot ids and its
    length. A running count of state changes numbers the runs.
    """
    ranged = _in_sequence(snaps, state)
    changed = F.when(F.col("__before").eqNullSafe(F.col(state)), 0).otherwise(1)
    ranged = replace(ranged, rows=ranged.rows.withColumn("__changed", changed))
    ranged = ranged.carry(__changes=(F.sum("__changed"), F.sum)).carry(
        backwards=True, __later=(F.min("captured_at"), F.last)
    )
    w = ranged.window
    run = F.sum("__changed").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = ranged.rows.withColumns(
        {
            "__run": run + F.coalesce("__changes", F.lit(0)),
            "__next_at": F.coalesce(F.lead("captured_at").over(w), "__later"),
        }
    ).filter(F.col(state))
    return (
        runs.groupBy("resource_key", "__run")
        .agg(
            F.min(F.struct("captured_at", "snapshot_id")).alias("__first"),
            F.max(F.struct("captured_at", "snapshot_id", "__next_at")).alias("__last"),
            F.count(F.lit(1)).alias("snapshots"),
        )
        .select(
            F.col("resource_key").alias("resource_id"),
            F.col("__first.captured_at").alias(start),
            F.col("__last.__next_at").alias(until),
            F.col("__first.snapshot_id").alias("first_snapshot_id"),
            F.col("__last.snapshot_id").alias("last_snapshot_id"),
            "snapshots",
        )
    )


def flagged_intervals(inventory: DataFrame) -> DataFrame:
    """Per account, each maximal run of consecutive parsed snapshots that were flagged.

    ``flagged_from`` is the capture time of the run's first snapshot and
    ``flagged_until`` that of the first later snapshot judged not flagged (null
    while the run reaches the latest snapshot).
    """
    snaps = evaluate_snapshots(inventory).filter(F.col("is_account") & F.col("parsed"))
    return _runs(snaps, "flagged", "flagged_from", "flagged_until")


def unparsed_streaks(inventory: DataFrame) -> DataFrame:
    """Per account, each maximal run of consecutive snapshots whose body is not a JSON object.

    A long run points at a broken exporter, a run of one at a single bad
    capture. ``unparsed_until`` is the capture time of the first later snapshot
    that parses (null while the run reaches the latest snapshot).
    """
    snaps = evaluate_snapshots(inventory).filter(F.col("is_account")).withColumn("unparsed", ~F.col("parsed"))
    return _runs(snaps, "unparsed", "unparsed_from", "unparsed_until")


def flagged_time(inventory: DataFrame) -> DataFrame:
    """Per subscription: accounts ever flagged, flagged runs (open ones still flagged now) and closed flagged time.

    Built on :func:`flagged_intervals`; the time is summed in microseconds over
    runs that a later snapshot cleared. A partial aggregation per subscription.
    """
    runs = flagged_intervals(inventory)
    closed = F.col("flagged_until").isNotNull()
    span = F.unix_micros("flagged_until") - F.unix_micros("flagged_from")
    return (
        runs.withColumn("subscription", subscription_of(F.col("resource_id")))
        .groupBy("subscription")
        .agg(
            F.count_distinct("resource_id").alias("accounts_flagged"),
            F.count(F.lit(1)).alias("intervals"),
            F.count_if(~closed).alias("open_intervals"),
            F.coalesce(F.sum(F.when(closed, span)), F.lit(0)).cast("bigint").alias("closed_flagged_micros"),
        )
    )


def account_ip_rules(inventory: DataFrame) -> DataFrame:
    """One row per ``ipRules`` element of every account's latest parsed snapshot."""
    latest = latest_snapshots(inventory).filter(F.col("is_account") & F.col("parsed"))
    return latest.select(
        "resource_id", "snapshot_id", F.posexplode("addresses").alias("pos", "address")
    ).select("resource_id", "snapshot_id", (F.col("pos") + 1).cast("int").alias("position"), "address")


def unparsed_snapshots(inventory: DataFrame) -> DataFrame:
    """Distinct snapshots whose body is not a JSON object, with the body's length in characters."""
    bad = with_object(inventory).filter(F.col("__v").isNull())
    return bad.select(
        "snapshot_id", "resource_id", "type", "captured_at", F.length("body").cast("bigint").alias("body_chars")
    ).dropDuplicates(["snapshot_id"])


# --- DuckDB statements stating what the audits above return ---------------------------
# Each runs over a view named resource_inventory.

_JUDGED_SNAPSHOTS_SQL = """
judged AS (
  SELECT snapshot_id, resource_id, lower(resource_id) AS resource_key, type, captured_at, body,
         lower(type) = lower('Microsoft.DocumentDB/databaseAccounts') AS is_account,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parsed
  FROM (SELECT DISTINCT * FROM resource_inventory)
),
verdict AS (
  SELECT *,
    CASE WHEN NOT parsed THEN NULL
         ELSE is_account
              AND (body->>'$.publicNetworkAccess' IS NULL OR lower(body->>'$.publicNetworkAccess') = 'enabled')
              AND (body->>'$.isVirtualNetworkFilterEnabled' IS NULL
                   OR body->>'$.isVirtualNetworkFilterEnabled' = 'false'
                   OR coalesce(len(list_filter(
                        CASE WHEN json_type(body, '$.ipRules') = 'ARRAY'
                             THEN json_extract_string(body, '$.ipRules[*].ipAddressOrRange') END,
                        lambda x: x IS NOT NULL AND x <> '')), 0) > 0)
    END AS flagged
  FROM judged
)
"""

POLICY_AUDIT_SNAPSHOTS_SQL = f"""
WITH {_JUDGED_SNAPSHOTS_SQL}
SELECT snapshot_id, resource_id, captured_at, is_account, parsed, flagged FROM verdict
"""

_LATEST_SQL = f"""
WITH {_JUDGED_SNAPSHOTS_SQL},
latest AS (
  SELECT * FROM verdict
  QUALIFY row_number() OVER (PARTITION BY resource_key ORDER BY captured_at DESC, snapshot_id DESC) = 1
)
"""

FIREWALL_POLICY_AUDIT_SQL = f"""
{_LATEST_SQL}
SELECT resource_id, snapshot_id, captured_at, 'Deny' AS effect FROM latest WHERE parsed AND flagged
"""

POLICY_COMPLIANCE_SUMMARY_SQL = f"""
{_LATEST_SQL}
SELECT lower(regexp_extract(resource_id, '(?i)/subscriptions/([^/]+)', 1)) AS subscription,
       count(*) AS accounts,
       count(*) FILTER (WHERE parsed AND flagged) AS flagged,
       count(*) FILTER (WHERE NOT parsed) AS unparsed,
       count(*) - count(*) FILTER (WHERE parsed AND flagged) - count(*) FILTER (WHERE NOT parsed) AS compliant
FROM latest WHERE is_account GROUP BY 1
"""

POLICY_STATE_CHANGES_SQL = f"""
WITH {_JUDGED_SNAPSHOTS_SQL},
seq AS (
  SELECT resource_key, snapshot_id, captured_at, flagged,
         lag(flagged) OVER (PARTITION BY resource_key ORDER BY captured_at, snapshot_id) AS flagged_before
  FROM verdict WHERE is_account AND parsed
)
SELECT resource_key AS resource_id, snapshot_id, captured_at, flagged_before, flagged AS flagged_after
FROM seq WHERE flagged_before IS NOT NULL AND flagged_before <> flagged
"""

POLICY_FLAGGED_INTERVALS_SQL = f"""
WITH {_JUDGED_SNAPSHOTS_SQL},
seq AS (
  SELECT resource_key, snapshot_id, captured_at, flagged,
         lag(flagged) OVER (PARTITION BY resource_key ORDER BY captured_at, snapshot_id) AS flagged_before,
         lead(captured_at) OVER (PARTITION BY resource_key ORDER BY captured_at, snapshot_id) AS next_at
  FROM verdict WHERE is_account AND parsed
),
runs AS (
  SELECT *, sum(CASE WHEN flagged_before IS NULL OR flagged_before <> flagged THEN 1 ELSE 0 END)
              OVER (PARTITION BY resource_key ORDER BY captured_at, snapshot_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM seq
)
SELECT resource_key AS resource_id,
       arg_min(captured_at, (captured_at, snapshot_id)) AS flagged_from,
       arg_max_null(next_at, (captured_at, snapshot_id)) AS flagged_until,
       arg_min(snapshot_id, (captured_at, snapshot_id)) AS first_snapshot_id,
       arg_max(snapshot_id, (captured_at, snapshot_id)) AS last_snapshot_id,
       count(*) AS snapshots
FROM runs WHERE flagged GROUP BY resource_key, run
"""

POLICY_FLAGGED_TIME_SQL = f"""
WITH runs AS ({POLICY_FLAGGED_INTERVALS_SQL})
SELECT lower(regexp_extract(resource_id, '(?i)/subscriptions/([^/]+)', 1)) AS subscription,
       count(DISTINCT resource_id) AS accounts_flagged,
       count(*) AS intervals,
       count(*) FILTER (WHERE flagged_until IS NULL) AS open_intervals,
       CAST(coalesce(sum(epoch_us(flagged_until) - epoch_us(flagged_from))
                     FILTER (WHERE flagged_until IS NOT NULL), 0) AS BIGINT) AS closed_flagged_micros
FROM runs GROUP BY 1
"""

POLICY_UNPARSED_STREAKS_SQL = f"""
WITH {_JUDGED_SNAPSHOTS_SQL},
seq AS (
  SELECT resource_key, snapshot_id, captured_at, NOT parsed AS unparsed,
         lag(NOT parsed) OVER (PARTITION BY resource_key ORDER BY captured_at, snapshot_id) AS before,
         lead(captured_at) OVER (PARTITION BY resource_key ORDER BY captured_at, snapshot_id) AS next_at
  FROM verdict WHERE is_account
),
runs AS (
  SELECT *, sum(CASE WHEN before IS NULL OR before <> unparsed THEN 1 ELSE 0 END)
              OVER (PARTITION BY resource_key ORDER BY captured_at, snapshot_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM seq
)
SELECT resource_key AS resource_id,
       arg_min(captured_at, (captured_at, snapshot_id)) AS unparsed_from,
       arg_max_null(next_at, (captured_at, snapshot_id)) AS unparsed_until,
       arg_min(snapshot_id, (captured_at, snapshot_id)) AS first_snapshot_id,
       arg_max(snapshot_id, (captured_at, snapshot_id)) AS last_snapshot_id,
       count(*) AS snapshots
FROM runs WHERE unparsed GROUP BY resource_key, run
"""

ACCOUNT_IP_RULES_SQL = f"""
{_LATEST_SQL},
rules AS (
  SELECT resource_id, snapshot_id, json_extract(body, '$.ipRules[*]') AS r
  FROM latest WHERE is_account AND parsed AND json_type(body, '$.ipRules') = 'ARRAY'
),
pos AS (SELECT resource_id, snapshot_id, r, unnest(range(1, len(r) + 1)) AS position FROM rules)
SELECT resource_id, snapshot_id, CAST(position AS INTEGER) AS position,
       json_extract_string(r[position], '$.ipAddressOrRange') AS address
FROM pos
"""

INVENTORY_QUARANTINE_SQL = """
SELECT DISTINCT snapshot_id, resource_id, type, captured_at, CAST(length(body) AS BIGINT) AS body_chars
FROM resource_inventory
WHERE NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
"""
