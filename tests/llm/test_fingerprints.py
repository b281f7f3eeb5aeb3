"""Winnowing compared with a plain version, and its guarantee for shared passages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from vertexflow.llm import fingerprints, words
from vertexflow.llm.fingerprints import as_string, fingerprint_texts, likeness


def plain(text, gram, window):
    """The chosen places: of each window the least hash, the rightmost if several are equal."""
    codes = np.array([ord(c) + 1 for c in text or ""], np.uint64)
    if not len(codes):
        return []
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.r_[np.uint64(1), np.full(gram, fingerprints._BASE)], dtype=np.uint64)
        grams = [codes[i : i + gram] for i in range(max(len(codes) - gram + 1, 1))]
        hashes = [int(words.mix(np.array([(g * powers[: len(g)]).sum(dtype=np.uint64)]))[0]) for g in grams]
    chosen = {}
    for i in range(max(len(hashes) - window + 1, 1)):
        k = min(range(i, min(i + window, len(hashes))), key=lambda j: (hashes[j] >> 24, -j))
        chosen[k] = hashes[k]
    return sorted(chosen.items())


@pytest.mark.parametrize("gram,window", [(4, 5), (16, 32), (3, 1)])
def test_equals_plain_winnowing(gram, window):
    draw = random.Random(3)
    texts = ["", None, "a", "ab" * 60, *("".join(draw.choice("abé日 😀") for _ in range(n)) for n in (3, 15, 16, 40, 300))]
    got = fingerprints._fingerprints(pa.array(texts), gram, window).to_pylist()
    assert [list(zip(f["places"], (h % 2**64 for h in f["hashes"]))) for f in got] == [plain(t, gram, window) for t in texts]


def test_long_texts_in_parts(monkeypatch):
    draw = random.Random(4)
    texts = pa.array(["short", "".join(draw.choice("abcdé ") for _ in range(3000)), "a" * 900, "last"])
    whole = fingerprints._fingerprints(texts, 4, 5)
    monkeypatch.setattr(words, "CHUNK_BYTES", 200)
    assert fingerprints._fingerprints(texts, 4, 5) == whole


def test_shared_passage_shares_a_hash(spark):
    draw = random.Random(5)
    passage, *others = ("".join(draw.choice("abcdefgh ") for _ in range(n)) for n in (47, 200, 90, 10, 333))
    rows = [(i, others[i] + passage + others[-1 - i], others[i]) for i in range(2)] + [(2, None, ""), (3, "same", "same")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    found = fingerprint_texts(docs, "text", "other")
    assert found.columns == ["doc_id", "text", "other"]
    one, two, *_ = found.orderBy("doc_id").collect()
    common = set(one.text.hashes) & set(two.text.hashes)
    assert common
    for r, (_, text, _) in ((one, rows[0]), (two, rows[1])):
        begin = text.index(passage)
        assert any(h in common and begin <= p <= begin + 47 - fingerprints.GRAM for p, h in zip(r.text.places, r.text.hashes))
    same = found.filter("doc_id >= 2").select(likeness("text", "other").alias("x"), as_string("text").alias("s")).collect()
    assert [r.x for r in same] == [1.0, 1.0] and {len(r.s) for r in same} <= {0, *range(10, 17)}


def test_no_documents(spark):
    assert fingerprint_texts(spark.createDataFrame([], "doc_id long, text string"), "text").count() == 0
