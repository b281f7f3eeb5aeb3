"""Suggest friends of friends whom a person has not befriended yet.

There are far more ways from a person over a friend to somebody else than friendships, so those ways are never
stored or shuffled. Persons are dealt to groups; a group gets the list of friends of everyone whom its persons have
befriended, each list once, and counts within its task. Only the best candidates leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vertexflow.operators.numbering import numbered_edges, numbered_vertices

_GROUPS = 64
#: Friendships whose lists one task may have to hold; with more, candidates are counted in several ranges.
_LISTED = 32_000_000
_LOW = 0xFFFFFFFF


def _best_candidates(top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For one group: from its persons' friendships and their friends' lists to each person's ``top`` candidates."""

    def of_each_person(src: np.ndarray, dst: np.ndarray, listed: np.ndarray, ends: np.ndarray, lists: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.lexsort((dst, src))
        src, dst = src[order], dst[order]
        at = np.minimum(np.searchsorted(listed, dst), len(listed) - 1)
        has_list = listed[at] == dst
        starts = np.flatnonzero(np.diff(src, prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], len(src))):
            reached = [lists[ends[k] : ends[k + 1]] for k in at[a:b][has_list[a:b]]]
            if not reached:
                continue
            candidates, via = np.unique(np.concatenate(reached), return_counts=True)
            known = np.append(dst[a:b], src[a])
            place = np.minimum(np.searchsorted(candidates, known), len(candidates) - 1)
            via[place[candidates[place] == known]] = 0
            # One number orders by via, then by the smaller candidate.
            scores = ((via << 32) | (_LOW - candidates.astype("int64")))[via > 0]
            yield src[a], np.sort(scores if len(scores) <= top else np.partition(scores, -top)[-top:])

    def count(friendships: pa.Table, known: pa.Table) -> pa.Table:
        found = []
        if len(friendships) and len(known):
            known = known.sort_by("friend").combine_chunks()
            lists = known["friends"].combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            found = list(of_each_person(
                friendships["src"].to_numpy(), friendships["dst"].to_numpy(), known["friend"].to_numpy(),
                np.concatenate([[0], np.cumsum(sizes)]), lists.flatten().to_numpy(zero_copy_only=False),
            ))
        scores = np.concatenate([s for _, s in found]) if found else np.empty(0, "int64")
        persons = np.repeat([p for p, _ in found], [len(s) for _, s in found]) if found else np.empty(0)
        return pa.table({"person": persons.astype("int32"), "candidate": (_LOW - (scores & _LOW)).astype("int32"), "via": scores >> 32})

    return count


def contact_suggestions(edges: DataFrame, top: int = 10) -> DataFrame:
    """``(id, rank, suggested_id, via)``: for every person the ``top`` candidates whom most of their friends know.

    ``edges`` are directed ``(src, dst)`` friendships; repeats and self-loops do not matter. ``via`` counts the friends in
    between, ties go to the smaller id.
    """
    edges = edges.filter("src <> dst").select("src", "dst").distinct().checkpoint()
    people = numbered_vertices(edges.select(F.explode(F.array("src", "dst")).alias("id")))
    friends = numbered_edges(edges, people).checkpoint()
    ranges = friends.count() // _LISTED + 1

    group = F.pmod(F.xxhash64("src"), F.lit(_GROUPS)).cast("int").alias("group")
    lists = friends.groupBy(F.col("src").alias("friend"), F.pmod("dst", F.lit(ranges)).alias("range")).agg(F.collect_list("dst").alias("friends"))
    asked = friends.select(group, F.col("dst").alias("friend")).distinct()
    sent = asked.join(lists, "friend").groupBy("group", "range")
    persons = friends.select(group, F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("range"), "src", "dst").groupBy("group", "range")
    best = persons.cogroup(sent).applyInArrow(_best_candidates(top), "person int, candidate int, via long")

    in_order = Window.partitionBy("person").orderBy(F.desc("via"), "candidate")
    ranked = best.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= top)
    named = ranked.join(people.select(F.col("number").alias("person"), "id"), "person")
    return named.join(people.select(F.col("number").alias("candidate"), F.col("id").alias("suggested_id")), "candidate").select(
        "id", "rank", "suggested_id", "via"
    )


# DuckDB statement for the suggestions by relations of type friend, over views named after the tables.
CONTACT_SUGGESTIONS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM people),
f AS (SELECT DISTINCT fromid AS a, toid AS b FROM relationships
      WHERE relationtype = 'friend' AND fromid IN (FROM ids) AND toid IN (FROM ids)),
reached AS (SELECT x.a, y.b AS c, count(*) AS via FROM f x JOIN f y ON x.b = y.a WHERE x.a <> y.b GROUP BY ALL)
SELECT a AS id, row_number() OVER (PARTITION BY a ORDER BY via DESC, c) AS rank, c AS suggested_id, via
FROM reached ANTI JOIN f ON reached.a = f.a AND reached.c = f.b
QUALIFY rank <= 10
"""
