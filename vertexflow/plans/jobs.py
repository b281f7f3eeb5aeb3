"""Ready-to-run jobs over a folder of defined-zone tables.

Each function takes a SparkSession and the folder holding ``people.parquet``,
``relationships.parquet``, ``people_delta.parquet`` and
``resource_inventory.parquet``, and returns a DataFrame. Jobs that write a
container put it in a fresh folder under ``spark.checkpoint.dir`` and return
what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.config import new_run_dir
from vertexflow.functions.encoding import percent_decode
from vertexflow.operators import container_reports as reports
from vertexflow.operators import core_numbers as cores
from vertexflow.operators import documents as docs
from vertexflow.operators import graph_stats as gs
from vertexflow.operators import ip_exposure, person_history as history, policy, policy_set, policy_trend, relation_repair as repair
from vertexflow.operators import strong_components, suggestions, traversal, triangles, upsert
from vertexflow.plans import graph_load as gl
from vertexflow.plans import erasure, key_parts, refresh
from vertexflow.sources.container import open_container, read_documents, read_partition
from vertexflow.sources.tables import read_table

PEOPLE, RELATIONS, DELTA, INVENTORY = "people", "relationships", "people_delta", "resource_inventory"
START_VERTEX = "P000000007"
HOT_KEY = "Kalo Mirensa"

KEYED_COLUMNS = ["id", "label", "name", "_sinkPartition", "since", "_isEdge", "_vertexId", "_sink"]


def _people(spark, d):
    return read_table(spark, d, PEOPLE)


def _relations(spark, d):
    return read_table(spark, d, RELATIONS)


# --- graph loads -------------------------------------------------------------------


def graph_load_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployed load: raw vertex rows and unkeyed edge documents, appended to a container."""
    res = gl.load_live(spark, _people(spark, tables_dir), _relations(spark, tables_dir), new_run_dir(spark, "live"))
    return gl.select_as(read_documents(spark, res.container), gl.live_document_schema())


def _keyed_container(spark, tables_dir):
    return gl.load_keyed(
        spark, _people(spark, tables_dir), _relations(spark, tables_dir), new_run_dir(spark, "keyed")
    ).container


def graph_load_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed load: encoded vertex documents labelled person, edges with both partition keys."""
    c = _keyed_container(spark, tables_dir)
    return read_documents(spark, c).select(*KEYED_COLUMNS)


def graph_refresh_renamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed container after the later export: renamed persons and their edges lie under their new names."""
    run, relations = new_run_dir(spark, "refresh"), _relations(spark, tables_dir)
    before = gl.load_keyed(spark, _people(spark, tables_dir).distinct(), relations, f"{run}/before").container
    after = refresh.refresh_persons(spark, before, relations, read_table(spark, tables_dir, DELTA), f"{run}/after").container
    return read_documents(spark, after).select(*KEYED_COLUMNS)


def graph_erase_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed container once everyone whom the later export names has been erased."""
    requests = read_table(spark, tables_dir, DELTA)
    done = erasure.erase_persons(spark, _keyed_container(spark, tables_dir), requests, new_run_dir(spark, "erasure"))
    return read_documents(spark, done.container).select(*KEYED_COLUMNS)


def _live_frames(spark, tables_dir):
    g = gl.person_relation_graph(_people(spark, tables_dir), _relations(spark, tables_dir))
    return docs.vertex_documents_raw(g), docs.edge_documents(g, gl.LABEL_COLUMN)


def vertex_property_bag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed vertex documents whose age (encoded) and city are one-element property bags."""
    people = gl.tag(_people(spark, tables_dir), gl.ENTITY_COLUMN, gl.ENTITY_VALUE)
    return docs.vertex_documents(
        people.select("id", "name", "age", "city", gl.ENTITY_COLUMN),
        gl.ENTITY_COLUMN,
        "name",
        encode=("id", "name", "age"),
        properties="bag",
    ).select("id", "label", "name", "age", "city")


def container_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployed container exported as JSON Lines; null fields are left out."""
    return docs.to_json_lines(graph_load_live(spark, tables_dir))


def container_partition_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents stored under one partition key value, reading only that key's bucket."""
    c = _keyed_container(spark, tables_dir)
    return read_partition(spark, open_container(spark, c.path), HOT_KEY).select(*KEYED_COLUMNS)


def _decoded_container(spark, tables_dir) -> DataFrame:
    c = _keyed_container(spark, tables_dir)
    d = read_documents(spark, open_container(spark, c.path))
    is_edge = F.coalesce(F.col("_isEdge"), F.lit(False))
    return d.select(
        F.when(is_edge, "edge").otherwise("vertex").alias("kind"),
        percent_decode("id").alias("id"),
        F.when(is_edge, F.col("name")).otherwise(percent_decode("name")).alias("name"),
        F.col("label"),
        F.when(is_edge, percent_decode("_vertexId")).alias("src"),
        F.when(is_edge, percent_decode("_sink")).alias("dst"),
    )


def container_read_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the keyed container back into vertex and edge rows with decoded ids."""
    return _decoded_container(spark, tables_dir)


def _keyed_documents(spark, tables_dir) -> DataFrame:
    return read_documents(spark, open_container(spark, _keyed_container(spark, tables_dir).path))


def graph_neighbours(
    spark: SparkSession, tables_dir: str, start: str = START_VERTEX, label: str | None = None
) -> DataFrame:
    """Distinct out- and in-neighbours of one vertex by label, read back from the keyed container."""
    return reports.neighbours(_keyed_documents(spark, tables_dir), start, label)


def label_neighbours(spark: SparkSession, tables_dir: str, label: str | None = "friend") -> DataFrame:
    """Out- and in-neighbours by one edge label of every person in the later export, read from the keyed container."""
    starts = read_table(spark, tables_dir, DELTA).select("id")
    return reports.neighbours_of(_keyed_documents(spark, tables_dir), starts, label)


def container_split_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed container's documents with the part of their key that holds them, at most 1000 to a part."""
    split = key_parts.split_hot_keys(spark, _keyed_container(spark, tables_dir), new_run_dir(spark, "key-parts"))
    return read_documents(spark, split.container).select(*KEYED_COLUMNS, key_parts.PART)


def partition_key_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per partition key value in the keyed container, to find hot partitions."""
    return reports.partition_key_sizes(_keyed_documents(spark, tables_dir))


def partition_label_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the keyed container per partition key and label, and how many cross to another key."""
    return reports.partition_label_edges(_keyed_documents(spark, tables_dir))


def cross_partition_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many edges of the keyed container link two different partition keys."""
    return reports.cross_partition_edges(_keyed_documents(spark, tables_dir))


def partition_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the keyed container whose partition key differs from their source vertex's."""
    return reports.partition_key_mismatch(_keyed_documents(spark, tables_dir))


def live_broken_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the deployed container whose encoded ends match no vertex id, which it stores as typed."""
    res = gl.load_live(spark, _people(spark, tables_dir), _relations(spark, tables_dir), new_run_dir(spark, "live"))
    return reports.broken_edges(read_documents(spark, res.container))


# --- graph statistics -------------------------------------------------------------


def dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relations whose source or target is null or names no person."""
    return gs.dangling_relations(_people(spark, tables_dir), _relations(spark, tables_dir)).select(
        "fromid", "toid", "relationtype", "since", "missing_src", "missing_dst"
    )


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gs.vertex_degrees(_people(spark, tables_dir), _relations(spark, tables_dir))


def top_degree_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gs.top_degree_vertices(_people(spark, tables_dir), _relations(spark, tables_dir), k=100)


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gs.label_counts(_relations(spark, tables_dir))


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gs.label_variants(_relations(spark, tables_dir))


def mutual_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gs.mutual_edges(_relations(spark, tables_dir))


def isolated_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gs.isolated_vertices(_people(spark, tables_dir), _relations(spark, tables_dir))


def vertex_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gs.vertex_id_conflicts(_people(spark, tables_dir))


def edge_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gs.edge_id_collisions(_relations(spark, tables_dir))


def endpoint_near_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gs.endpoint_near_matches(_people(spark, tables_dir), _relations(spark, tables_dir))


def graph_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gs.integrity_report(_people(spark, tables_dir), _relations(spark, tables_dir))


def degree_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gs.out_degree_quantiles(_people(spark, tables_dir), _relations(spark, tables_dir))


def distinct_partition_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gs.distinct_keys_estimate(_people(spark, tables_dir), "name")


# --- traversals ---------------------------------------------------------------------


def _exact_graph(spark, tables_dir):
    return traversal.person_graph(_people(spark, tables_dir), _relations(spark, tables_dir))


def _numbered_graph(spark, tables_dir):
    """Person ids and all relations as edges, for operators that leave out edges to anyone else by themselves."""
    edges = _relations(spark, tables_dir).select(F.col("fromid").alias("src"), F.col("toid").alias("dst"))
    return _people(spark, tables_dir).select("id"), edges


def two_hop_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids, edges = _exact_graph(spark, tables_dir)
    return traversal.exactly_two_hops(edges, START_VERTEX)


def shortest_hops_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids, edges = _numbered_graph(spark, tables_dir)
    return traversal.bfs_hops(spark, edges, START_VERTEX, ids)


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids, edges = _numbered_graph(spark, tables_dir)
    return traversal.connected_components(spark, ids, edges)


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of people who can all reach each other along directed relations."""
    return strong_components.strongly_connected_components(spark, *_exact_graph(spark, tables_dir))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles per person, and how closely a person's acquaintances know each other."""
    return triangles.triangle_counts(spark, *_exact_graph(spark, tables_dir))


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: people linked to them, and how tightly knit a group they belong to."""
    return cores.core_numbers(*_numbered_graph(spark, tables_dir))


def contact_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten people whom each person may know through friends."""
    friendships = _relations(spark, tables_dir).filter("relationtype = 'friend'")
    return suggestions.contact_suggestions(traversal.person_graph(_people(spark, tables_dir), friendships)[1])


def relation_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every relation with its mended ends; sound relations and hopeless ones are written apart."""
    run = repair.repair_job(spark, _people(spark, tables_dir), _relations(spark, tables_dir), new_run_dir(spark, "repair"))
    return spark.read.parquet(run.report_path)


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids, edges = _numbered_graph(spark, tables_dir)
    return traversal.pagerank(spark, ids, edges)


# --- firewall policy ------------------------------------------------------------------


def _inventory(spark, d):
    return read_table(spark, d, INVENTORY)


def firewall_policy_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged database accounts, from each account's latest snapshot; findings are written."""
    run = new_run_dir(spark, "audit")
    result = policy.audit_job(spark, _inventory(spark, tables_dir), run)
    return spark.read.parquet(result.findings_path)


def policy_audit_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.evaluate_snapshots(_inventory(spark, tables_dir)).select(
        "snapshot_id", "resource_id", "captured_at", "is_account", "parsed", "flagged"
    )


def policy_compliance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.compliance_summary(_inventory(spark, tables_dir))


def policy_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.state_changes(_inventory(spark, tables_dir))


def policy_flagged_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the spans of time during which its snapshots were flagged."""
    return policy.flagged_intervals(_inventory(spark, tables_dir))


def policy_flagged_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscription, how many accounts were flagged, in how many runs, and for how long."""
    return policy.flagged_time(_inventory(spark, tables_dir))


def policy_unparsed_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, runs of consecutive snapshots whose body does not parse."""
    return policy.unparsed_streaks(_inventory(spark, tables_dir))


def policy_compliance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts audited and flagged at the end of each day."""
    return policy_trend.compliance_trend(_inventory(spark, tables_dir))


def ip_rule_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, and public ones, that each account's IP rules let in."""
    return ip_exposure.ip_rule_exposure(_inventory(spark, tables_dir))


def policy_set_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources of all types that meet the rule of a policy, one row per policy and resource."""
    run = policy_set.audit_policies(spark, _inventory(spark, tables_dir), policy_set.POLICIES, new_run_dir(spark, "policies"))
    return spark.read.parquet(run.findings_path)


def account_ip_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.account_ip_rules(_inventory(spark, tables_dir))


def inventory_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.unparsed_snapshots(_inventory(spark, tables_dir))


# --- upserts ------------------------------------------------------------------------


def document_upsert_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial container from people, then the later export upserted as a new snapshot."""
    run = new_run_dir(spark, "upsert")
    result = upsert.rerun_with_delta(
        spark, _people(spark, tables_dir), read_table(spark, tables_dir, DELTA), run
    )
    return read_documents(spark, result.container).select("id", "name", "age", "city", "entity")


def person_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of a person with the time it held, over the person table and the later export."""
    run = history.history_job(spark, _people(spark, tables_dir), read_table(spark, tables_dir, DELTA), new_run_dir(spark, "history"))
    return spark.read.parquet(run.history_path)


def upsert_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert.refused_rows(read_table(spark, tables_dir, DELTA))


def container_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the rerun upsert added or changed, compared with the container before it."""
    run = new_run_dir(spark, "upsert")
    result = upsert.rerun_with_delta(
        spark, _people(spark, tables_dir), read_table(spark, tables_dir, DELTA), run
    )
    before = read_documents(spark, result.before)
    after = read_documents(spark, result.container)
    return upsert.diff_documents(before, after)


def graph_load_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployed load written twice as upserts keyed by (name, id) into a container."""
    run = new_run_dir(spark, "live-upsert")
    v, e = _live_frames(spark, tables_dir)
    documents = gl.select_as(docs.union_documents(v, e), gl.live_document_schema())
    result = upsert.load_twice(spark, documents, run)
    return gl.select_as(read_documents(spark, result.container), gl.live_document_schema())
