"""Upserts of documents identified by (partition key, id), written as new snapshots.

Plain Parquet has no MERGE, so an upsert reads the current snapshot and writes
a complete new one beside it: never over the files being read. Identity keys
compare null-safe (``<=>``), which Spark still plans as an equi-join.

Resolving a later export is one aggregation per identity, with no window and
no collected lists: ``max(struct(t, values))`` picks the newest row and
``min(struct(-t, values))`` the newest row with the smallest values. They agree
exactly when one distinct row holds the identity's latest time; otherwise the
identity is in conflict. Both are partial aggregates, so the same code also
serves as streaming state (see ``vertexflow.streaming``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.operators.id_filter import split_by_ids
from vertexflow.sources.container import (
    Container,
    create_container,
    read_documents,
    write_snapshot,
)
from vertexflow.sources.tables import write_table

IDENTITY = ("id", "name")
VALUE_COLUMNS = ("age", "city")
TIME = "exported_at"


def identity_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` with null-safe equality; ``right``'s key columns are dropped."""
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def latest_state_columns(values: Sequence[str] = VALUE_COLUMNS, time: str = TIME) -> list[Column]:
    """Aggregates giving, per group, the newest values and whether they are contested."""
    t = F.col(time)
    neg = -F.unix_micros(t)
    return [
        F.max(F.struct(t.alias("t"), *[F.col(v) for v in values])).alias("newest"),
        F.min(F.struct(neg.alias("t"), *[F.col(v) for v in values])).alias("newest_low"),
    ]


def finish_latest_state(state: DataFrame, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """From :func:`latest_state_columns` aggregates to ``latest_at``, values and ``conflict``."""
    same = None
    for v in values:
        c = F.col(f"newest.{v}").eqNullSafe(F.col(f"newest_low.{v}"))
        same = c if same is None else same & c
    return state.select(
        *[c for c in state.columns if c not in ("newest", "newest_low")],
        F.col("newest.t").alias("latest_at"),
        *[F.col(f"newest.{v}").alias(v) for v in values],
        (~same).alias("conflict"),
    )


def resolve_latest(delta: DataFrame, keys: Sequence[str] = IDENTITY, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Per identity among timed rows: ``latest_at``, the newest values and ``conflict``."""
    timed = delta.filter(F.col(TIME).isNotNull())
    state = timed.groupBy(*keys).agg(*latest_state_columns(values))
    return finish_latest_state(state, values)


def refused_rows(delta: DataFrame, keys: Sequence[str] = IDENTITY, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Delta rows an upsert refuses: ``no_time`` (null time) and ``conflict`` (contested latest time).

    Exact repeats are listed once. Rows older than their identity's latest time
    are superseded, not refused.
    """
    cols = delta.columns
    distinct_rows = delta.distinct()
    untimed = distinct_rows.filter(F.col(TIME).isNull()).withColumn("reason", F.lit("no_time"))
    contested = resolve_latest(delta, keys, values).filter(F.col("conflict")).select(*keys, F.col("latest_at").alias(TIME))
    conflicts = identity_join(distinct_rows, contested, [*keys, TIME], "left_semi").withColumn(
        "reason", F.lit("conflict")
    )
    return untimed.unionByName(conflicts).select(*cols, "reason")


def upsert_documents(current: DataFrame, incoming: DataFrame, keys: Sequence[str] = IDENTITY) -> DataFrame:
    """``current`` with every identity in ``incoming`` replaced by (or added as) its incoming row."""
    if current.isEmpty():
        return incoming.select(*current.columns)
    kept = identity_join(current, incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*current.columns), allowMissingColumns=False)


@dataclass(frozen=True)
class UpsertRun:
    before: Container
    container: Container
    quarantine_path: str


def vertex_documents_from_people(people: DataFrame) -> DataFrame:
    """One raw vertex document per distinct person row, tagged ``entity = 'person'``."""
    return people.select("id", "name", "age", "city").distinct().withColumn("entity", F.lit("person"))


def rerun_with_delta(
    spark: SparkSession, people: DataFrame, delta: DataFrame, run_dir: str, partition_key: str = "name"
) -> UpsertRun:
    """Write the initial container, then upsert the later export into a new snapshot.

    Untimed rows and contested identities go to a quarantine table; a contested
    identity keeps the document it had before. Applying the same delta again
    changes nothing, since each winner replaces its own identical document.
    """
    initial = vertex_documents_from_people(people)
    c0 = create_container(spark, f"{run_dir}/snapshot-0", initial.schema, partition_key=partition_key)
    c0 = write_snapshot(spark, c0, c0.path, initial)
    resolved = resolve_latest(delta)
    winners = resolved.filter(~F.col("conflict")).select(
        "id", "name", "age", "city", F.lit("person").alias("entity")
    )
    after = upsert_documents(read_documents(spark, c0), winners)
    c1 = write_snapshot(spark, c0, f"{run_dir}/snapshot-1", after)
    quarantine = f"{run_dir}/quarantine"
    write_table(refused_rows(delta), quarantine)
    return UpsertRun(c0, c1, quarantine)


def split_contested(docs: DataFrame, path: str, keys: Sequence[str] = IDENTITY) -> tuple[DataFrame, DataFrame]:
    """Split documents into (accepted, contested): an identity with two differing documents is contested.

    Identical documents count once. One aggregation: the smallest and largest
    whole document per identity are equal exactly when it holds one distinct
    document. What it finds is written to ``path``, contested identities apart, so that all documents are
    grouped once and only those that may be of contested identities are looked up again.
    """
    value_cols = [c for c in docs.columns if c not in keys]
    whole = F.struct(*[F.col(c) for c in value_cols])
    per_id = docs.groupBy(*keys).agg(F.min(whole).alias("lo"), F.max(whole).alias("hi"))
    found = per_id.select(*keys, "lo.*", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("__contested"))
    found.write.partitionBy("__contested").option("compression", "snappy").parquet(path)
    resolved = docs.sparkSession.read.schema(found.schema).parquet(path)
    contested = resolved.filter("__contested").select(*keys)
    first = F.coalesce(F.concat(F.lit("="), F.col(keys[0])), F.lit(""))  # null keys match each other
    suspects = split_by_ids(docs.withColumn("__first", first), ["__first"], contested.select(first))[0].drop("__first")
    return resolved.filter("NOT __contested").select(*docs.columns), identity_join(suspects, contested, keys, "left_semi").distinct()


@dataclass(frozen=True)
class DoubleLoad:
    container: Container
    quarantine_path: str


def load_twice(spark: SparkSession, documents: DataFrame, run_dir: str, partition_key: str = "name") -> DoubleLoad:
    """Upsert the same documents twice into an initially empty container.

    Contested identities are quarantined and never written. The second write
    finds every identity already holding the same document, so the second
    snapshot equals the first.
    """
    accepted, contested = split_contested(documents, f"{run_dir}/resolved")
    empty = create_container(spark, f"{run_dir}/snapshot-0", documents.schema, partition_key=partition_key)
    c1 = write_snapshot(spark, empty, f"{run_dir}/snapshot-1", upsert_documents(read_documents(spark, empty), accepted))
    c2 = write_snapshot(spark, c1, f"{run_dir}/snapshot-2", upsert_documents(read_documents(spark, c1), accepted))
    quarantine = f"{run_dir}/quarantine"
    write_table(contested, quarantine)
    return DoubleLoad(c2, quarantine)


def diff_documents(before: DataFrame, after: DataFrame, keys: Sequence[str] = IDENTITY) -> DataFrame:
    """Identities added or changed (age or city differ, nulls equal) between two snapshots."""
    old = before.select(*keys, F.col("age").alias("old_age"), F.col("city").alias("old_city"), F.lit(True).alias("__had"))
    new = after.select(*keys, F.col("age").alias("new_age"), F.col("city").alias("new_city"))
    joined = identity_join(new, old, keys, "left")
    change = F.when(F.col("__had").isNull(), F.lit("added")).when(
        ~(F.col("old_age").eqNullSafe(F.col("new_age")) & F.col("old_city").eqNullSafe(F.col("new_city"))),
        F.lit("changed"),
    )
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "id", "name", "change", "old_age", "old_city", "new_age", "new_city"
    )


# --- DuckDB statements stating what the person upsert returns -------------------------
# Each runs over views named people and people_delta.

_RESOLVED_DELTA_SQL = """
d AS (SELECT DISTINCT * FROM people_delta),
lt AS (SELECT id, name, max(exported_at) AS t FROM d WHERE exported_at IS NOT NULL GROUP BY id, name),
top AS (SELECT d.* FROM d JOIN lt ON d.id = lt.id AND d.name IS NOT DISTINCT FROM lt.name AND d.exported_at = lt.t),
res AS (SELECT id, name, count(*) AS n, any_value(age) AS age, any_value(city) AS city FROM top GROUP BY id, name),
win AS (SELECT id, name, age, city FROM res WHERE n = 1),
base AS (SELECT DISTINCT id, name, age, city FROM people),
after AS (
  SELECT id, name, age, city FROM base b
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.id = b.id AND w.name IS NOT DISTINCT FROM b.name)
  UNION ALL SELECT id, name, age, city FROM win
)
"""

DOCUMENT_UPSERT_RERUN_SQL = f"""
WITH {_RESOLVED_DELTA_SQL}
SELECT id, name, age, city, 'person' AS entity FROM after
"""

UPSERT_QUARANTINE_SQL = f"""
WITH {_RESOLVED_DELTA_SQL},
conf AS (SELECT id, name FROM res WHERE n > 1)
SELECT id, name, age, city, exported_at, 'no_time' AS reason FROM d WHERE exported_at IS NULL
UNION ALL
SELECT t.id, t.name, t.age, t.city, t.exported_at, 'conflict' AS reason
FROM top t JOIN conf c ON t.id = c.id AND t.name IS NOT DISTINCT FROM c.name
"""

CONTAINER_DIFF_SQL = f"""
WITH {_RESOLVED_DELTA_SQL}
SELECT a.id, a.name, CASE WHEN b.id IS NULL THEN 'added' ELSE 'changed' END AS change,
       b.age AS old_age, b.city AS old_city, a.age AS new_age, a.city AS new_city
FROM after a LEFT JOIN base b ON a.id = b.id AND a.name IS NOT DISTINCT FROM b.name
WHERE b.id IS NULL OR a.age IS DISTINCT FROM b.age OR a.city IS DISTINCT FROM b.city
"""
