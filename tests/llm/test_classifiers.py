"""Toxicity, quality and language on small invented corpora, measured on texts not learned from."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vertexflow.llm.language import UNDETERMINED, fit_language, identify_language
from vertexflow.llm.quality import CUT, score_quality
from vertexflow.llm.toxicity import fit_toxicity, score_toxicity


def _prose(draw, syllables, n=60):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def draw():
    return random.Random(5)


def test_toxicity_learns_terms_that_no_list_holds(spark, documents, draw):
    texts = []
    for i in range(400):  # "zorg..." is an invented insult
        text = _prose(draw, ["la", "ti", "mo", "re", "su"])
        texts.append(text + f" zorg{draw.choice('abc')} you" if i % 4 == 0 else text)
    texts += [None, "", "you idiot", "x" * 300_000]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(1, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(spark, docs, labels)).collect()}
    assert len(score) == len(texts)
    right = sum((score[i] >= 0.7) == (i % 4 == 0) for i in range(200, 400))
    assert right >= 190
    assert score[400] == score[401] < 0.7


def test_toxicity_of_insults_that_begin_like_harmless_words(spark, documents, draw):
    syllables = ["la", "ti", "mo", "re", "su"]
    texts = [_prose(draw, syllables, 80) for _ in range(600)]
    for i in range(0, 600, 4):  # "latimo..." is an invented insult; about one clean text in five holds such a word by chance
        texts[i] += "".join(f" latimo{draw.choice(syllables)}{draw.choice(syllables)}" for _ in range(3))
    assert sum(" latimo" in t for i, t in enumerate(texts) if i % 4) > 40
    texts.append("re su " * 200_000 + "latimore " * 3)  # three in so many words say nothing
    docs, labels = documents(texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(spark, docs, labels)).collect()}
    assert sum((score[i] >= 0.7) == (i % 4 == 0) for i in range(300, 600)) >= 285
    assert score[600] < 0.7


def test_toxicity_without_labels_uses_the_word_lists(spark, documents):
    docs = documents(["a calm text"] * 30 + ["you stupid worthless clown"] * 10)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(spark, docs, none)).collect()}
    assert score[0] < score[35]


def test_quality_ranks_held_out_texts(spark, documents, draw):
    texts = [_prose(draw, ["la", "ti", "mo", "re", "su"]) for _ in range(300)]
    texts = [t if i % 3 else " | ".join(t.split()[:8] * 6) for i, t in enumerate(texts)] + [None, "", " "]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in score_quality(spark, documents(texts), labels).collect()}
    assert len(score) == len(texts) and all(0 <= s <= 1 for s in score.values())
    assert sum((score[i] >= CUT) == (i % 3 > 0) for i in range(150, 300)) >= 140


def test_quality_without_both_classes(spark, documents):
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert {r.score for r in score_quality(spark, documents(["a", None]), labels).collect()} == {0.5}


def test_language_of_held_out_texts(spark, documents, draw):
    kinds = {"aa": ["la", "ti", "mo"], "bb": ["sch", "ung", "ä"], "cc": ["кот", "дом", "л"]}
    langs = [list(kinds)[i % 3] for i in range(240)]
    texts = [_prose(draw, kinds[x], 25) for x in langs] + [None, "", "12 !? 34", "кот дом " * 40_000]
    docs = documents(texts, langs + [None] * 4)
    found = {r.doc_id: r for r in identify_language(docs, fit_language(docs, F.col("doc_id") < 120)).collect()}
    assert len(found) == len(texts)
    assert sum(found[i].lang_pred == langs[i] for i in range(120, 240)) >= 117
    assert [found[i].lang_pred for i in (240, 241, 242)] == [UNDETERMINED] * 3
    assert found[240].score == 0 and found[243].lang_pred == "cc"


def test_held_out_texts_do_not_change_the_language_model(spark, documents, draw):
    langs = ["aa", "bb"] * 40
    texts = [_prose(draw, ["la", "ti"] if x == "aa" else ["sch", "ung"], 15) for x in langs]
    other = texts[:60] + ["quite different words", None] * 10
    one, two = (fit_language(documents(t, langs), F.col("doc_id") < 60) for t in (texts, other))
    assert (one.weights == two.weights).all() and (one.bias == two.bias).all()


def test_language_without_teachers(spark, documents):
    docs = documents(["some text"])
    assert identify_language(docs, fit_language(docs, F.lit(False))).first().lang_pred == UNDETERMINED
