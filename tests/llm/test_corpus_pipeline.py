"""The stages of the corpus pipeline on a small invented corpus."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from vertexflow.llm.language import LanguageModel


def test_stages_keep_clean_documents_and_columns(spark, scratch_dir):
    draw = random.Random(9)
    text = lambda n: " ".join("".join(draw.choices(["la", "ti", "mo", "re", "su"], k=3)) for _ in range(n))
    item = text(40)
    clean = [text(80) for _ in range(60)]
    texts = [*clean, clean[0], clean[1] + " moresula", f"{text(30)} {item} {text(30)}", "12 34", None, ""]
    texts += [text(40) + " you stupid pathetic idiot" for _ in range(30)]
    rows = [(i, t, "aa", "s", 0.0, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, votes string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i >= 66)) for i in range(0, 96, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir).cache()
        assert docs.dtypes[0] == ("doc_id", "bigint") and len(docs.columns) == 6
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = set(range(66))
    assert kept == [everything, everything - {63, 64, 65}, everything - {60, 61, 63, 64, 65}, set(range(60))]
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == set(range(60))


def test_stages_take_an_empty_table(spark, scratch_dir):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, schema in {"labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, scratch_dir).count() == 0


def test_texts_without_a_likely_language_go():
    weights = np.zeros((1 << 16, 3), np.float32)
    texts = pa.array(["some text", "12 34", None])
    equal = LanguageModel(["aa", "bb", "cc"], weights, np.zeros(3))
    sure = LanguageModel(["aa", "bb", "cc"], weights, np.array([2.0, 0, 0]))
    assert corpus_pipeline.in_known_language(equal, texts).tolist() == [False, False, False]
    assert corpus_pipeline.in_known_language(sure, texts).tolist() == [True, False, False]


def test_language_stage_keeps_texts_if_no_language_is_given(spark, documents):
    docs = documents(["some text", "другой текст", "12 34", "", None])
    assert {r.doc_id for r in corpus_pipeline.drop_undetermined_language(spark, docs, "").collect()} == {0, 1}
