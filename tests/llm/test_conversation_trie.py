"""The conversation trie compared with a plain one."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from vertexflow.llm.conversation_trie import conversation_trie, number_turns, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    totals = {}
    for p in sorted(members, key=len, reverse=True):
        words = len(p[-1][1].split()) if p else 0
        totals[p] = (
            sum(totals[c][0] for c in children[p]) or 1,
            (len(members[p]) - 1) * words + sum(totals[c][1] for c in children[p]),
        )
    return {
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), *totals[p],
         hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p, m in members.items()
    }


def test_equals_plain_trie(spark):
    # Made-up conversations of few different turns, so that many begin alike; one is long, some have no turns.
    draw = random.Random(7)
    turns = [("user", "hi there"), ("user", ""), ("assistant", "a b c"), ("", "x")]
    conversations = {c: [draw.choice(turns) for _ in range(draw.choice([0, 1, 2, 3, 5]))] for c in range(-5, 60)}
    conversations[100] = conversations[3] + [draw.choice(turns) for _ in range(60)]
    conversations[20_000] = conversations[100]
    rows = [(c, None if i == 0 else i, r or None, t or None, 9) for c, v in conversations.items() for i, (r, t) in enumerate(v)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie(spark, spark.createDataFrame([*rows, (None, 1, "user", "lost", 9)], SCHEMA), ids).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain(conversations)


def test_totals_of_a_path_and_a_star(spark):
    path = [(i, i - 1 if i else None, 0, 1) for i in range(100)]
    star = [(1000, None, 0, 1), *((1000 + i, 1000, 1, 2) for i in range(1, 200))]
    nodes = spark.createDataFrame(path + star, "node long, parent long, leaves long, saved long")
    got = {r.node: (r.leaves, r.saved) for r in subtree_totals(spark, nodes).collect()}
    assert got == {i: (0, 100 - i) for i in range(100)} | {1000: (199, 399)} | {1000 + i: (1, 2) for i in range(1, 200)}


def test_repeated_turns_stay_and_no_conversations_give_no_root(spark):
    rows = [(1, 1, "user", "b", 0), (1, 1, "user", "b", 0), (1, 1, "user", "a", 0), (1, None, None, None, 0)]
    turns = number_turns(spark, spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [tuple(r) for r in turns] == [(1, 1, "", ""), (1, 2, "user", "a"), (1, 3, "user", "b"), (1, 4, "user", "b")]
    assert conversation_trie(spark, spark.createDataFrame([], SCHEMA)).count() == 0
