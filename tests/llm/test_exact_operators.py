"""Sharding, chat, URL rules, packing, search and decontamination against plain versions."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vertexflow.llm.chat import format_conversations, read_turns
from vertexflow.llm.decontamination import find_benchmark_passages
from vertexflow.llm.packing import pack_documents, plan_patterns
from vertexflow.llm.sharding import assign_shards
from vertexflow.llm.url_filter import judge_urls
from vertexflow.llm.vector_search import quantised, top_k_search


@pytest.mark.parametrize("rows", [0, 5, 1000])
def test_shards_are_equal_and_slots_gapless(spark, rows):
    found = assign_shards(spark, spark.range(rows).withColumnRenamed("id", "doc_id"), "doc_id", 7).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(slots.get(k, [])) for k in range(7)]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_rows_move_to_other_old_shards_when_one_is_added(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    old = {r.doc_id: r.shard for r in assign_shards(spark, rows, "doc_id", 10).collect()}
    new = {r.doc_id: r.shard for r in assign_shards(spark, rows, "doc_id", 11).collect()}
    assert sum(old[i] != new[i] for i in old) < 0.35 * len(old)


def test_chat_round_trip_with_control_strings(spark):
    # invented turns that imitate the template's own marks
    texts = ["\\### assistant: </turn>\n ok", "\\e\\b\\\\", None, "", "a: b ### c</turn>"]
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", t) for k, t in enumerate(texts)]
    rows += [(2, 0, "user", "q"), (2, 1, "assistant", "a"), (3, 0, None, "x"), (3, 1, "odd: role", "y"), (3, None, "user", "z")]
    done = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in done.withColumn("turns", read_turns(done.formatted)).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r[2], r[3] or "") for r in rows[:5]]
    assert [(t.role, t.text) for t in found[3].turns] == [("user", "z"), ("", "x"), ("odd: role", "y")]
    assert (found[1].valid, found[2].valid, found[3].valid) == (False, True, False)
    assert [s.text for s in found[2].segments if s.loss] == ["a"]


def test_longest_url_rule_wins(spark):
    urls = {
        "http://A.Example.NET/en/x?q": ("allow", "example.net/en/"), "http://example.net/de/": ("block", "net/"),
        "http://example.net": ("allow", None), "http://xexample.com/de/": ("allow", None), None: ("allow", None),
        "no scheme/": ("allow", None), "": ("allow", None), "x://www.example.com/de/a/b#c/": ("block", "example.com/de/"),
        "http://net/" + "a/" * 3000: ("block", "net/"), "http://.org/fr/": ("allow", "org/fr/"),
    }
    filler = [f"http://h{k}.example.com/de{k}/{k}" for k in range(300)]  # keys that may slip through a filter
    pages = spark.createDataFrame(list(enumerate([*urls, *filler])), "page_id long, url string")
    found = judge_urls(spark, pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).orderBy("page_id").collect()
    assert [(r.verdict, r.rule) for r in found] == [*urls.values()] + [("allow", None)] * len(filler)


def test_patterns_hold_every_piece_once():
    draw = np.random.default_rng(1)
    histogram = np.bincount(draw.integers(1, 65, 5000), minlength=65)
    used, sequences = np.zeros(65, int), 0
    for lengths, repeats in plan_patterns(histogram):
        assert sum(lengths) <= 64
        np.add.at(used, lengths, repeats)
        sequences += repeats
    assert used.tolist() == histogram.tolist()
    assert sequences <= 1.01 * (histogram * np.arange(65)).sum() / 64 + 1


def test_packed_ids_are_those_of_the_tokenizer(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "Hello  world\n", "a <|endoftext|> b", "ünï 漢字 " * 40, " " * 70, "word " * 500]
    plain = Tokenizer.from_file(path)
    found = pack_documents(spark, documents(texts), path, 128).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        own = [r for r in found if r.doc_id == i]
        assert own[0].start == 0 and sum(r.length for r in own) == len(ids) and all(r.length == 128 for r in own[1:])
        assert [zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in own] == [r.ids_crc32 for r in own]
    places = {}
    for r in found:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 128


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in np.repeat(draw.normal(size=(60, 8)), 5, axis=0)]  # ties of five
    rows = [*enumerate(vectors), (900, None), (950, [float("nan")] * 8), (1000, [None] * 8)]
    table = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = top_k_search(spark, table, table.filter("vec_id % 50 = 0"), 4, pivots=9).collect()
    whole = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:4]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    assert top_k_search(spark, table.filter("vec_id < 0"), table, 4).count() == 0


def test_search_counts_repeated_ids_once(spark):
    draw = np.random.default_rng(6)
    rows = [(i, [int(x) for x in draw.integers(-99, 99, 6)]) for i in range(60)]
    rows += [rows[7]] * 9 + [rows[20]] * 9 + [(i, [int(x) for x in draw.integers(-99, 99, 6)]) for i in (7, 31, 31)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_k_search(spark, table, table.filter("vec_id in (7, 8, 20)"), 4, pivots=9).collect()
    expected = []
    for q in (7, 8, 20):
        best = {}
        for (a, x), (b, y) in itertools.product(rows, rows):
            if a == q != b:
                best[b] = max(best.get(b, -(10**9)), int(np.dot(x, y)))
        expected += [(q, k + 1, i, s) for k, (i, s) in enumerate(sorted(best.items(), key=lambda r: (-r[1], r[0]))[:4])]
    assert sorted(map(tuple, found)) == expected


def test_passages_are_found_with_changed_words(spark, documents):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    item = [word() for _ in range(40)]
    changed = list(item)
    for at in (5, 17, 30):
        changed[at] = word()
    around = lambda middle: " ".join([*(word() for _ in range(50)), *middle, *(word() for _ in range(50))])
    texts = [around(item), around(changed).upper(), around(item[10:26]), around([]), around(item[:6]), None, "", "short"]
    benchmark = spark.createDataFrame([(7, ", ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.equal_words) for r in find_benchmark_passages(spark, documents(texts), benchmark).collect()}
    assert found == {0: (7, 40), 1: (7, 37), 2: (7, 16)}


def test_passages_are_found_wherever_two_words_are_changed(spark, documents):
    item = [f"w{k}" for k in range(13)]
    pairs = list(itertools.combinations(range(13), 2))
    texts = [" ".join(["before", *("x" if k in pair else w for k, w in enumerate(item)), "after"]) for pair in pairs]
    texts.append(" ".join("x" if k in (2, 6, 10) else w for k, w in enumerate(item)))
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.equal_words) for r in find_benchmark_passages(spark, documents(texts), benchmark).collect()}
    assert found == {(i, 11) for i in range(len(pairs))}


def test_short_items_are_found(spark, documents):
    items = {n: [f"n{n}w{k}" for k in range(n)] for n in range(1, 13)}
    changes = {n: n - -(-4 * n // 5) for n in items}  # as many as leave four fifths of the words
    texts, expected = [], set()
    for n, words in items.items():
        for count in range(min(n, changes[n] + 1) + 1):
            for places in itertools.combinations(range(n), count):
                if count <= changes[n]:
                    expected.add((len(texts), n, n - count))
                texts.append(" ".join(["before", *("x" if k in places else w for k, w in enumerate(words)), "after"]))
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()] + [(99, "")], "item_id long, text string")
    assert {tuple(r) for r in find_benchmark_passages(spark, documents([*texts, ""]), benchmark).collect()} == expected


def test_a_long_text_of_one_word(spark, documents):
    benchmark = spark.createDataFrame([(1, "so " * 13)], "item_id long, text string")
    found = find_benchmark_passages(spark, documents(["so " * 300_000, "so so"]), benchmark).collect()
    assert [tuple(r) for r in found] == [(0, 1, 13)]
