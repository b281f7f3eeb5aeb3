"""Graph health and shape reports over raw vertex and edge tables.

All functions take the person table (``id`` plus properties) and/or the
relation table (``fromid``, ``toid``, ``relationtype``, ...) and return a
DataFrame. Ids compare exactly (case-sensitive, no trimming). Every report is
aggregation-first: the relation table is reduced with partial (map-side)
aggregation before anything is shuffled or joined, so a hub id holding a large
share of the rows costs one pre-aggregated row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vertexflow.functions.encoding import edge_id
from vertexflow.operators.graph import endpoint_matches

SRC, DST, LABEL = "fromid", "toid", "relationtype"


def trim_lower(c: Column) -> Column:
    """Surrounding white space of any script removed, letters lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def distinct_ids(people: DataFrame) -> DataFrame:
    return people.select("id").distinct()


def endpoint_counts(relations: DataFrame) -> DataFrame:
    """Per endpoint value: rows where it is the source (``out_degree``) and the target (``in_degree``).

    One aggregation over both columns, so the relation table is shuffled once.
    Null endpoints are dropped.
    """
    both = relations.select(
        F.explode(
            F.array(
                F.struct(F.col(SRC).alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col(DST).alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        both.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree"))
    )


def vertex_degrees(people: DataFrame, relations: DataFrame) -> DataFrame:
    """``id, out_degree, in_degree, degree`` for every distinct person id (zeros included)."""
    counts = endpoint_counts(relations)
    return (
        distinct_ids(people)
        .join(counts, "id", "left")
        .select(
            "id",
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        )
        .withColumn("degree", F.col("out_degree") + F.col("in_degree"))
    )


def top_degree_vertices(people: DataFrame, relations: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` persons with the largest total degree, ties by id; ``rank, id, degree``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k plus a k-row merge,
    so no task ever sorts the whole degree table.
    """
    top = vertex_degrees(people, relations).orderBy(F.col("degree").desc(), F.col("id").asc()).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "id", "degree"
    )


def _rank_window():
    from pyspark.sql import Window

    # Only ever applied to an already limited (k-row) input.
    return Window.orderBy(F.col("degree").desc(), F.col("id").asc())


def label_counts(relations: DataFrame) -> DataFrame:
    """Per stored label (null and empty are labels of their own): rows, distinct sources, targets."""
    return relations.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("edges"),
        F.countDistinct(SRC).alias("distinct_sources"),
        F.countDistinct(DST).alias("distinct_targets"),
    )


def label_variants(relations: DataFrame) -> DataFrame:
    """Forms (trimmed, lower-cased label) written in two or more stored ways."""
    per_label = (
        relations.filter(F.col(LABEL).isNotNull())
        .groupBy(LABEL)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("form", trim_lower(F.col(LABEL)))
    )
    return (
        per_label.groupBy("form")
        .agg(
            F.sort_array(F.collect_list(LABEL)).alias("variants"),
            F.sum("n").cast("bigint").alias("edges"),
            F.count(F.lit(1)).alias("k"),
        )
        .filter(F.col("k") >= 2)
        .select("form", "variants", "edges")
    )


def mutual_edges(relations: DataFrame) -> DataFrame:
    """Unordered id pairs with rows in both directions, and the row count each way."""
    r = relations.filter(F.col(SRC).isNotNull() & F.col(DST).isNotNull() & (F.col(SRC) != F.col(DST)))
    forward = F.col(SRC) < F.col(DST)
    pairs = r.select(
        F.least(SRC, DST).alias("id_a"),
        F.greatest(SRC, DST).alias("id_b"),
        forward.cast("int").alias("ab"),
        (~forward).cast("int").alias("ba"),
    )
    return (
        pairs.groupBy("id_a", "id_b")
        .agg(F.sum("ab").cast("bigint").alias("ab_edges"), F.sum("ba").cast("bigint").alias("ba_edges"))
        .filter((F.col("ab_edges") > 0) & (F.col("ba_edges") > 0))
    )


def endpoint_ids(relations: DataFrame) -> DataFrame:
    """Distinct non-null values appearing as ``fromid`` or ``toid``."""
    return (
        relations.select(F.explode(F.array(F.col(SRC), F.col(DST))).alias("id"))
        .filter(F.col("id").isNotNull())
        .distinct()
    )


def isolated_vertices(people: DataFrame, relations: DataFrame) -> DataFrame:
    """Distinct person ids that are neither the source nor the target of any relation."""
    return distinct_ids(people).join(endpoint_ids(relations), "id", "left_anti")


def with_endpoint_flags(people: DataFrame, relations: DataFrame) -> DataFrame:
    """Relations with ``missing_src`` / ``missing_dst``: endpoint null or matching no person id."""
    return endpoint_matches(relations, distinct_ids(people), src=SRC, dst=DST)


def dangling_relations(people: DataFrame, relations: DataFrame) -> DataFrame:
    """Relations whose source or target is null or names no person, repeats included."""
    flagged = with_endpoint_flags(people, relations)
    return flagged.filter(F.col("missing_src") | F.col("missing_dst"))


def vertex_id_conflicts(people: DataFrame) -> DataFrame:
    """Ids in two or more person rows: ``rows`` and ``distinct_rows`` (nulls equal)."""
    per_row = people.groupBy(*people.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("id")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") >= 2)
    )


def edge_id_collisions(relations: DataFrame) -> DataFrame:
    """Edge ids shared by two or more distinct relation rows.

    Two groupings, no join: distinct rows with their multiplicity, then per
    (id, triple), then per id.
    """
    rows = relations.groupBy(*relations.columns).agg(F.count(F.lit(1)).alias("n"))
    rows = rows.withColumn("id", edge_id(SRC, LABEL, DST))
    per_triple = rows.groupBy("id", SRC, LABEL, DST).agg(
        F.count(F.lit(1)).alias("dr"), F.sum("n").alias("tr")
    )
    return (
        per_triple.groupBy("id")
        .agg(
            F.sum("dr").cast("bigint").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_triples"),
            F.sum("tr").cast("bigint").alias("total_rows"),
        )
        .filter(F.col("distinct_rows") >= 2)
    )


def endpoint_near_matches(people: DataFrame, relations: DataFrame) -> DataFrame:
    """Missing endpoint values that equal a person id once trimmed and lower-cased.

    ``candidates`` lists the person ids of that form; ``rows`` counts relation
    rows holding the value at either end (a row counts once).
    """
    ids = distinct_ids(people)
    per_value = (
        relations.select(F.explode(F.array_distinct(F.array(F.col(SRC), F.col(DST)))).alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    missing = per_value.join(ids, per_value["value"] == ids["id"], "left_anti")
    forms = (
        ids.withColumn("form", trim_lower(F.col("id")))
        .groupBy("form")
        .agg(F.sort_array(F.collect_list("id")).alias("candidates"))
    )
    return (
        missing.withColumn("form", trim_lower(F.col("value")))
        .join(forms, "form", "inner")
        .select("value", "candidates", F.col("rows").cast("bigint").alias("rows"))
    )


def integrity_report(people: DataFrame, relations: DataFrame) -> DataFrame:
    """One row of counts describing the graph's health.

    Each source is aggregated once into a struct and read as a scalar
    subquery, so the relation table is joined to the distinct ids a single time.
    """
    spark = people.sparkSession
    flagged = with_endpoint_flags(people, relations)
    edge_stats = flagged.select(
        F.struct(
            F.count(F.lit(1)).alias("edge_rows"),
            F.count_if(F.col(SRC).isNull() | F.col(DST).isNull()).alias("null_endpoints"),
            F.count_if(F.col("missing_src") | F.col("missing_dst")).alias("dangling"),
            F.count_if(F.col(SRC).isNotNull() & (F.col(SRC) == F.col(DST))).alias("self_loops"),
        )
    ).scalar()
    vertex_stats = people.select(
        F.struct(F.count(F.lit(1)).alias("vertex_rows"), F.countDistinct("id").alias("vertices"))
    ).scalar()
    distinct_edges = relations.distinct().groupBy().count().scalar()
    distinct_triples = relations.select(SRC, LABEL, DST).distinct().groupBy().count().scalar()
    isolated = isolated_vertices(people, relations).groupBy().count().scalar()
    return spark.range(1).select(
        vertex_stats.getField("vertex_rows").alias("vertex_rows"),
        vertex_stats.getField("vertices").alias("vertices"),
        edge_stats.getField("edge_rows").alias("edge_rows"),
        distinct_edges.alias("distinct_edges"),
        edge_stats.getField("null_endpoints").alias("null_endpoints"),
        edge_stats.getField("dangling").alias("dangling"),
        edge_stats.getField("self_loops").alias("self_loops"),
        (edge_stats.getField("edge_rows") - distinct_triples).alias("parallel"),
        isolated.alias("isolated"),
    )


def out_degree_quantiles(
    people: DataFrame, relations: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate out-degree quantiles over distinct person ids (zeros included).

    ``percentile_approx`` keeps a mergeable sketch per task; rank error is at
    most ``1/accuracy`` of the id count.
    """
    deg = vertex_degrees(people, relations)
    qs = list(quantiles)
    est = deg.agg(F.percentile_approx("out_degree", qs, accuracy).alias("v"))
    return est.select(
        F.posexplode("v").alias("i", "out_degree")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("out_degree").cast("bigint").alias("out_degree"),
    )


def distinct_keys_estimate(
    people: DataFrame, key: str = "name", slices: int = 16, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null key values, and the exact row count.

    Keys are split by hash into ``slices`` disjoint sets; each set gets its own
    ``approx_count_distinct`` sketch and the estimates are summed. The sets are
    disjoint, so the sum is unbiased and its relative error shrinks to about
    ``rsd / sqrt(slices)`` (0.25% by default) while each sketch stays small.
    HLL++ sketches merge by register maximum, so the estimate does not depend on
    row order or partitioning.
    """
    slice_of = F.pmod(F.xxhash64(F.col(key)), F.lit(slices))
    per_slice = (
        people.filter(F.col(key).isNotNull())
        .groupBy(slice_of.alias("slice"))
        .agg(F.approx_count_distinct(key, rsd).alias("d"))
    )
    estimate = per_slice.agg(F.coalesce(F.sum("d"), F.lit(0)).cast("double")).scalar()
    rows = people.agg(F.count(F.lit(1))).scalar()
    return people.sparkSession.range(1).select(estimate.alias("distinct_names"), rows.alias("rows"))


# --- DuckDB statements stating what the reports above return --------------------------
# Each runs over views named after the tables (people, relationships).

DANGLING_EDGES_SQL = """
WITH ids AS (SELECT DISTINCT id FROM people)
SELECT r.fromid, r.toid, r.relationtype, r.since,
       (s.id IS NULL) AS missing_src, (d.id IS NULL) AS missing_dst
FROM relationships r
LEFT JOIN ids s ON r.fromid = s.id
LEFT JOIN ids d ON r.toid = d.id
WHERE s.id IS NULL OR d.id IS NULL
"""

VERTEX_DEGREES_SQL = """
WITH ids AS (SELECT DISTINCT id FROM people),
o AS (SELECT fromid AS id, count(*) AS n FROM relationships WHERE fromid IS NOT NULL GROUP BY 1),
i AS (SELECT toid AS id, count(*) AS n FROM relationships WHERE toid IS NOT NULL GROUP BY 1)
SELECT ids.id, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree,
       coalesce(o.n, 0) + coalesce(i.n, 0) AS degree
FROM ids LEFT JOIN o ON ids.id = o.id LEFT JOIN i ON ids.id = i.id
"""

TOP_DEGREE_VERTICES_SQL = f"""
WITH deg AS ({VERTEX_DEGREES_SQL})
SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS rank, id, degree
FROM deg ORDER BY degree DESC, id LIMIT 100
"""

LABEL_COUNTS_SQL = """
SELECT relationtype, count(*) AS edges, count(DISTINCT fromid) AS distinct_sources,
       count(DISTINCT toid) AS distinct_targets
FROM relationships GROUP BY relationtype
"""

LABEL_VARIANTS_SQL = r"""
WITH l AS (SELECT relationtype, count(*) AS n FROM relationships WHERE relationtype IS NOT NULL GROUP BY 1)
SELECT lower(regexp_replace(relationtype, '^\s+|\s+$', '', 'g')) AS form,
       list_sort(list(relationtype)) AS variants, CAST(sum(n) AS BIGINT) AS edges
FROM l GROUP BY 1 HAVING count(*) >= 2
"""

MUTUAL_EDGES_SQL = """
SELECT least(fromid, toid) AS id_a, greatest(fromid, toid) AS id_b,
       count(*) FILTER (WHERE fromid < toid) AS ab_edges,
       count(*) FILTER (WHERE fromid > toid) AS ba_edges
FROM relationships
WHERE fromid IS NOT NULL AND toid IS NOT NULL AND fromid <> toid
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE fromid < toid) > 0 AND count(*) FILTER (WHERE fromid > toid) > 0
"""

ISOLATED_VERTICES_SQL = """
SELECT id FROM (SELECT DISTINCT id FROM people)
WHERE id NOT IN (SELECT fromid FROM relationships WHERE fromid IS NOT NULL
                 UNION SELECT toid FROM relationships WHERE toid IS NOT NULL)
"""

VERTEX_ID_CONFLICTS_SQL = """
WITH g AS (SELECT id, name, age, city, count(*) AS n FROM people GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM g GROUP BY id HAVING sum(n) >= 2
"""

EDGE_ID_COLLISIONS_SQL = """
WITH g AS (SELECT fromid, toid, relationtype, since, count(*) AS n FROM relationships GROUP BY ALL),
e AS (SELECT url_encode(concat_ws('_', fromid, relationtype, toid)) AS id, fromid, relationtype, toid, n FROM g),
t AS (SELECT id, fromid, relationtype, toid, count(*) AS dr, sum(n) AS tr FROM e GROUP BY ALL)
SELECT id, CAST(sum(dr) AS BIGINT) AS distinct_rows, count(*) AS distinct_triples,
       CAST(sum(tr) AS BIGINT) AS total_rows
FROM t GROUP BY id HAVING sum(dr) >= 2
"""

ENDPOINT_NEAR_MATCHES_SQL = r"""
WITH ids AS (SELECT DISTINCT id FROM people),
vals AS (SELECT value, count(*) AS rows
         FROM (SELECT unnest(list_distinct([fromid, toid])) AS value FROM relationships)
         WHERE value IS NOT NULL GROUP BY value),
missing AS (SELECT * FROM vals WHERE value NOT IN (SELECT id FROM ids)),
forms AS (SELECT lower(regexp_replace(id, '^\s+|\s+$', '', 'g')) AS form, list_sort(list(id)) AS candidates
          FROM ids GROUP BY 1)
SELECT m.value, f.candidates, m.rows
FROM missing m JOIN forms f ON lower(regexp_replace(m.value, '^\s+|\s+$', '', 'g')) = f.form
"""

GRAPH_INTEGRITY_REPORT_SQL = """
WITH ids AS (SELECT DISTINCT id FROM people),
fl AS (SELECT s.id AS sid, d.id AS did FROM relationships r
       LEFT JOIN ids s ON r.fromid = s.id LEFT JOIN ids d ON r.toid = d.id)
SELECT
  (SELECT count(*) FROM people) AS vertex_rows,
  (SELECT count(*) FROM ids) AS vertices,
  (SELECT count(*) FROM relationships) AS edge_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM relationships)) AS distinct_edges,
  (SELECT count(*) FROM relationships WHERE fromid IS NULL OR toid IS NULL) AS null_endpoints,
  (SELECT count(*) FROM fl WHERE sid IS NULL OR did IS NULL) AS dangling,
  (SELECT count(*) FROM relationships WHERE fromid IS NOT NULL AND fromid = toid) AS self_loops,
  (SELECT count(*) FROM relationships)
    - (SELECT count(*) FROM (SELECT DISTINCT fromid, relationtype, toid FROM relationships)) AS parallel,
  (SELECT count(*) FROM ids WHERE id NOT IN (SELECT fromid FROM relationships WHERE fromid IS NOT NULL
                                             UNION SELECT toid FROM relationships WHERE toid IS NOT NULL)) AS isolated
"""
