"""The n-gram join against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from vertexflow.llm import words
from vertexflow.llm.ngram_join import ngram_jaccard_components


def _shingles(text):
    found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < 5:
        return {tuple(found)} - {()}
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)}


def _components(texts):
    sets, name = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((name[i], name[j]))
                name = [low if x == high else x for x in name]
    return [(i, len(s), name[i]) for i, s in enumerate(sets)]


def test_components_equal_comparison_of_all_pairs(spark, documents):
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    texts = [None, "", " \n ", "One", "one", "ONE two", "É a b c d e", "é a b c d e"]
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([7, 40, 120]))
        for changes in (0, 0, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
        texts.append(" ".join(base) + " " + passage)
    found = sorted(map(tuple, ngram_jaccard_components(spark, documents(texts)).collect()))
    assert found == _components(texts)


def test_empty_table(spark, documents):
    assert ngram_jaccard_components(spark, documents(["x"]).filter("doc_id < 0")).count() == 0


def test_long_texts_are_cut_only_between_words(monkeypatch):
    texts = pa.array(["a bc " * 50, None, "x" * 300, "", "end of it"])
    whole = list(words.batches_of_words(texts))
    monkeypatch.setattr(words, "CHUNK_BYTES", 16)
    cut = list(words.batches_of_words(texts))
    assert np.concatenate([w for _, w, _ in cut]).tolist() == np.concatenate([w for _, w, _ in whole]).tolist()
    assert sum(len(e) for _, _, e in cut) == len(texts)
