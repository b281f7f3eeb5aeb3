"""Collocations compared with counts of every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from vertexflow.llm import collocations, words
from vertexflow.llm.collocations import mine_collocations


def plain(rows, least, top):
    """Every phrase of up to four words counted, cut and ranked one by one."""
    n, f = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(found)
            f.update((lang or "und", *found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    frequent = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    absorbed = {
        (q[0], *q[i : i + k]) for q, a in frequent.items() for k in range(2, len(q) - 1) for i in range(1, len(q) - k + 1)
        if 100 * a >= 80 * f[(q[0], *q[i : i + k])]
    }
    scored = []
    for (lang, *p), a in frequent.items():
        if (lang, *p) not in absorbed:
            cuts = [(f[(lang, *p[:k])], f[(lang, *p[k:])]) for k in range(1, len(p))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((lang, -score, -a, " ".join(p).encode(), l, r))
    result, rank = set(), Counter()
    for lang, score, a, p, l, r in sorted(scored):
        rank[lang] += 1
        if rank[lang] <= top:
            result.add((lang, rank[lang], p.decode(), -a, l, r, n[lang], -score))
    return result


# Made-up sentences: repeated and overlapping phrases, ties, punctuation inside phrases, odd white space and characters.
TEXTS = [
    ("en", "The red fox ran. the RED fox\tsat, the red\x0bfox; a a a a a a"),
    ("en", "red fox the red fox the red fox Über über x Über über x"),
    ("de", "the red fox ran the red fox ran . . the red!fox"),
    (None, "x y z x y z x y z"), ("und", "x y z"), ("en", None), ("en", ""), ("de", " \t\n "), (None, "?!"),
    ("en", "the red fox ran. the RED fox\tsat, the red\x0bfox; a a a a a a"),
]


def test_equals_plain_counts(spark):
    docs = spark.createDataFrame([(*r, 1.5) for r in TEXTS], "lang string, text string, score double")
    for least, top in ((2, 100), (3, 2)):
        got = {tuple(r) for r in mine_collocations(spark, docs, least_count=least, top=top).collect()}
        assert got == plain(TEXTS, least, top)


def test_phrases_that_no_task_meets_twice(spark):
    rows = [("en", f"start{i % 3} one two three four end{i}") for i in range(12)] + [("en", "two three two three two three")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartitionByRange(13, "text")
    got = {tuple(r) for r in mine_collocations(spark, docs, least_count=3).collect()}
    assert got == plain(rows, 3, 2000)


def test_pieces_go_on_where_a_long_text_is_read_in_parts(monkeypatch):
    text = "one two three. four " * 40 + "," * 50 + " five" * 30
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": [text, "one two"]})

    def pieces():
        ids = np.concatenate([p.occurrences for p in collocations._read_words(iter([batch]))]).tolist()
        return [p.split() for p in f" {' '.join(map(str, ids))} ".replace(" 0", " .").split(".") if p.strip()]

    whole = pieces()
    assert [*map(len, whole)] == [3] + 39 * [4] + [1, 30, 2]
    monkeypatch.setattr(words, "CHUNK_BYTES", 33)
    assert pieces() == whole


def test_no_documents(spark):
    assert mine_collocations(spark, spark.createDataFrame([], "lang string, text string")).count() == 0
