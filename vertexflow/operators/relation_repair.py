"""Mend relation ends that miss a person id only by case or surrounding white space."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.operators.graph_stats import distinct_ids, trim_lower
from vertexflow.sources.tables import write_table


def repaired_relations(people: DataFrame, relations: DataFrame) -> DataFrame:
    """``relations`` with ``new_fromid``, ``new_toid`` and ``outcome``, one row each.

    An end that is a person id stays. Any other takes the one person id that equals it once both are
    trimmed and lower-cased; without such an id, or with several, it is hopeless and becomes null.
    ``outcome`` is ``quarantined`` if an end is hopeless, ``mended`` if one was changed, else ``kept``.

    Ends are looked up once per distinct value, so a hub's many relations cost one look-up.
    """
    ids = distinct_ids(people)
    forms = ids.groupBy(trim_lower(F.col("id")).alias("form")).agg(F.min("id").alias("only"), F.count("*").alias("ids"))
    values = relations.select(F.explode(F.array("fromid", "toid")).alias("value")).filter("value is not null").distinct()
    known = (
        values.join(ids, F.col("value") == F.col("id"), "left")
        .withColumn("form", trim_lower(F.col("value")))
        .join(forms.filter("ids = 1"), "form", "left")
        .select("value", F.coalesce("id", "only").alias("new"))
        .filter("new is not null")
        .checkpoint()
    )
    repaired = relations
    for end in ("fromid", "toid"):
        repaired = repaired.join(known.select(F.col("value").alias(end), F.col("new").alias(f"new_{end}")), end, "left")
    hopeless = F.col("new_fromid").isNull() | F.col("new_toid").isNull()
    mended = (F.col("new_fromid") != F.col("fromid")) | (F.col("new_toid") != F.col("toid"))
    outcome = F.when(hopeless, "quarantined").when(mended, "mended").otherwise("kept")
    return repaired.select(*relations.columns, "new_fromid", "new_toid", outcome.alias("outcome"))


@dataclass(frozen=True)
class RepairRun:
    #: Every relation with its outcome.
    report_path: str
    #: Kept and mended relations, with the columns of the relation table.
    relations_path: str
    quarantine_path: str


def repair_job(spark: SparkSession, people: DataFrame, relations: DataFrame, out_dir: str) -> RepairRun:
    """Write the relations a keyed load can use, those it cannot, and a report on all."""
    run = RepairRun(f"{out_dir}/report", f"{out_dir}/relations", f"{out_dir}/quarantine")
    write_table(repaired_relations(people, relations), run.report_path)
    report = spark.read.parquet(run.report_path)
    sound = report.filter("outcome <> 'quarantined'").withColumns({"fromid": F.col("new_fromid"), "toid": F.col("new_toid")})
    write_table(sound.select(*relations.columns), run.relations_path)
    write_table(report.filter("outcome = 'quarantined'").select(*relations.columns), run.quarantine_path)
    return run


# DuckDB statement for the report over views named after the tables.
RELATION_REPAIR_SQL = r"""
WITH ids AS (SELECT DISTINCT id FROM people),
forms AS (SELECT lower(regexp_replace(id, '^\s+|\s+$', '', 'g')) AS form, min(id) AS only FROM ids GROUP BY 1 HAVING count(*) = 1),
ends AS (
  SELECT r.*, coalesce(s.id, sf.only) AS new_fromid, coalesce(t.id, tf.only) AS new_toid
  FROM relationships r LEFT JOIN ids s ON r.fromid = s.id LEFT JOIN ids t ON r.toid = t.id
  LEFT JOIN forms sf ON lower(regexp_replace(r.fromid, '^\s+|\s+$', '', 'g')) = sf.form
  LEFT JOIN forms tf ON lower(regexp_replace(r.toid, '^\s+|\s+$', '', 'g')) = tf.form
)
SELECT fromid, toid, relationtype, since, new_fromid, new_toid,
       CASE WHEN new_fromid IS NULL OR new_toid IS NULL THEN 'quarantined'
            WHEN new_fromid <> fromid OR new_toid <> toid THEN 'mended' ELSE 'kept' END
FROM ends
"""
