"""A prefix trie of conversations, with totals over every subtree by parallel tree contraction.

Conversations that begin with the same turns share those nodes, so the trie shows what a
training run can compute once. Subtree totals come from tree contraction (Miller and Reif,
"Parallel Tree Contraction and its Application", FOCS 1985), each step a join of all nodes:

* rake: leaves have their totals; they add them to their parents and go.
* compress: in chains of nodes with a single child, nodes that no neighbour outranks are taken out. Their
  own values go to the parent, and the child moves up.

The steps alternate until no node is left, which takes a number of rounds that grows with the
logarithm of the tree, however deep it is. Then the nodes that compress took out come back in
reverse order: the total of each is its own value and the total of the child that it had.

A node knows its remaining children by their number and the exclusive or of their ids. The latter
is the child's id as soon as one is left, so no step has to look for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.llm.tables import stored
from vertexflow.operators.ranges import in_ranges

_WORD = r"[^\x20\x09-\x0D]+"
_PREFIX = ["depth", "key1", "key2"]
#: Ids of conversations that end at one node are put in order in groups of 2 to this power consecutive ids.
_ID_GROUP = 13


def number_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: turns numbered from 1, by turn (null first), then role and text.

    Null roles and texts become empty; rows without ``conv_id`` belong to no conversation and are left out.
    """
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ranged = in_ranges(spark, rows, ["conv_id"], ["turn", "role", "text"]).carry(earlier=(F.count("*"), F.sum))
    place = F.row_number().over(ranged.window) + F.coalesce("earlier", F.lit(0))
    return ranged.rows.select("conv_id", place.alias("place"), "role", "text")


def _members(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Each turn with the key of the turns up to it and of those before it.

    A key is the exclusive or of two independent hashes of all turns with their places, 128 bits together.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn",
        F.xxhash64(role, text).alias("hash1"), F.xxhash64(F.lit(1), text, role).alias("hash2"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"),
    )
    ranged = in_ranges(spark, rows, ["conv_id"], ["turn", "hash1", "hash2"]).carry(earlier=(F.count("*"), F.sum))
    depth = F.row_number().over(ranged.window) + F.coalesce("earlier", F.lit(0))
    placed = ranged.rows.withColumn("depth", depth).withColumns({h: F.xxhash64("depth", h) for h in ("hash1", "hash2")})
    ranged = type(ranged)(placed, ranged.key, ranged.order).carry(
        before1=(F.bit_xor("hash1"), F.bit_xor), before2=(F.bit_xor("hash2"), F.bit_xor)
    )

    def key(i: int) -> Column:
        return F.bit_xor(f"hash{i}").over(ranged.window).bitwiseXOR(F.coalesce(f"before{i}", F.lit(0)))

    keyed = ranged.rows.select("conv_id", "depth", "words", "hash1", "hash2", key(1).alias("key1"), key(2).alias("key2"))
    return keyed.select(
        "conv_id", *_PREFIX, "words",
        *[F.col(f"key{i}").bitwiseXOR(F.col(f"hash{i}")).alias(f"parent_key{i}") for i in (1, 2)],
    )


def _digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 digest of the ids of the conversations that end there, ascending and joined by commas.

    Ids are sorted in small groups; a node's groups then pass one by one through its digest.
    """
    groups = ends.groupBy(*_PREFIX, F.shiftright("conv_id", _ID_GROUP).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield table(done)
        if node:
            yield table([(*node, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    schema = pa.schema([("depth", pa.int64()), ("key1", pa.int64()), ("key2", pa.int64()), ("ends_sha256", pa.string())])
    ordered = groups.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "part").select(*_PREFIX, "ids")
    return ordered.mapInArrow(run, "depth long, key1 long, key2 long, ends_sha256 string")


def _rake(nodes: DataFrame) -> DataFrame:
    """The nodes left after all leaves have added their totals to their parents."""
    sent = nodes.filter("children = 0").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("gone"), F.bit_xor("node").alias("ids"), F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
    )
    return nodes.filter("children > 0").join(sent, "node", "left").select(
        "node", "parent",
        (F.col("children") - F.coalesce("gone", F.lit(0))).alias("children"),
        F.col("child").bitwiseXOR(F.coalesce("ids", F.lit(0))).alias("child"),
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
    )


def _taken_out(step: int) -> Column:
    """Whether compress takes out a node: it has one child, and neither that nor its parent outranks it."""
    rank = [F.xxhash64(c, F.lit(step)) for c in ("node", "child", "parent")]
    return F.col("parent").isNotNull() & (F.col("children") == 1) & (rank[0] < rank[1]) & (rank[0] < rank[2])


def _compress(nodes: DataFrame, step: int) -> DataFrame:
    """The nodes left after those taken out have handed their values to the parent and the child to it."""
    out = nodes.filter(_taken_out(step))
    to_parent = out.select(
        F.col("parent").alias("node"), F.col("node").bitwiseXOR(F.col("child")).alias("ids"),
        F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"), F.lit(None).cast("long").alias("new_parent"),
    )
    to_child = out.select(F.col("child").alias("node"), F.lit(0), F.lit(0), F.lit(0), "parent")
    sent = to_parent.union(to_child).groupBy("node").agg(
        F.bit_xor("ids").alias("ids"), F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"),
        F.max("new_parent").alias("new_parent"),
    )
    return nodes.filter(~F.coalesce(_taken_out(step), F.lit(False))).join(sent, "node", "left").select(
        "node", F.coalesce("new_parent", "parent").alias("parent"), "children",
        F.col("child").bitwiseXOR(F.coalesce("ids", F.lit(0))).alias("child"),
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
    )


def subtree_totals(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """``(node, leaves, saved)`` summed over every node's subtree.

    ``nodes`` holds ``(node, parent, leaves, saved)`` of a forest; a root's parent is null.
    """
    families = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.bit_xor("node").alias("child")
    )
    left = nodes.join(families, "node", "left").select(
        "node", "parent", F.coalesce("children", F.lit(0)).alias("children"), F.coalesce("child", F.lit(0)).alias("child"), "leaves", "saved"
    )
    left = stored(spark, left, "trie-nodes")
    states = []
    for step in count():
        if left.isEmpty():
            break
        states.append(left)
        left = stored(spark, _compress(left, step) if step % 2 else _rake(left), "trie-contracted")

    known = spark.createDataFrame([], "node long, leaves long, saved long")
    for step, state in reversed([*enumerate(states)]):
        if step % 2 == 0:
            known = known.union(state.filter("children = 0").select("node", "leaves", "saved"))
            continue
        below = known.select(F.col("node").alias("child"), F.col("leaves").alias("leaves_below"), F.col("saved").alias("saved_below"))
        solved = state.filter(_taken_out(step)).join(below, "child").select(
            "node", F.col("leaves") + F.col("leaves_below"), F.col("saved") + F.col("saved_below")
        )
        known = stored(spark, known.union(solved), "trie-totals")
    return known


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The distinct beginnings of all conversations as nodes of a trie, each named by its smallest ``conv_id``.

    ``turns`` holds ``(conv_id, turn, role, text)``; ``conversations`` may name further ids, which have no turns.
    Returns ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)``:
    how many conversations begin so, a node's children, the childless nodes of its subtree, the
    words that its subtree need not repeat, and a digest of the ids of the conversations that end there.
    The root has depth 0 and no parent.

    Null roles and texts count as empty, null turns come first, and turns of one number come in an
    order that depends only on role and text. Repeated rows are repeated turns. Rows without ``conv_id`` are left
    out; without any conversation there is no root either. Other columns are not read.
    """
    members = stored(spark, _members(spark, turns), "trie-members")
    last = members.select("conv_id", F.struct(*_PREFIX).alias("last"))
    if conversations is not None:
        start = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("key1"), F.lit(0).cast("long").alias("key2"))
        last = last.union(conversations.filter("conv_id is not null").select("conv_id", start))
    ends = stored(spark, last.groupBy("conv_id").agg(F.max("last").alias("last")).select("conv_id", "last.*"), "trie-ends")

    about = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    nodes = members.groupBy(*_PREFIX).agg(
        *about, F.max("words").alias("words"), F.max("parent_key1").alias("parent_key1"), F.max("parent_key2").alias("parent_key2")
    )
    root = ends.agg(*about).filter("n_convs > 0").select(*[F.lit(0).cast("long").alias(c) for c in _PREFIX], "conv_id", "n_convs", F.lit(0), F.lit(0), F.lit(0))
    nodes = stored(spark, nodes.union(root).withColumn("node", F.monotonically_increasing_id()), "trie-named")
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent_key1"), F.col("key2").alias("parent_key2"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    nodes = stored(spark, nodes.join(parents, ["depth", "parent_key1", "parent_key2"], "left"), "trie-linked")

    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = nodes.select(
        "node", "parent", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    totals = subtree_totals(spark, own)
    return nodes.join(totals, "node").join(_digests(ends), _PREFIX, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
