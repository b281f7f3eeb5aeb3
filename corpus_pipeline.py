"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack ``documents``.

Every stage works on what the one before it kept, written as Parquet and read again.
All stages but the last return the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.llm.decontamination import find_benchmark_passages
from vertexflow.llm.jobs import TOXIC, tokenizer_file
from vertexflow.llm.language import LanguageModel, fit_language, with_letters
from vertexflow.llm.ngram_join import ngram_jaccard_components
from vertexflow.llm.packing import pack_documents
from vertexflow.llm.tables import rows_where, stored
from vertexflow.llm.toxicity import fit_toxicity

#: A text belongs to a language that is at least as likely as all others together. Of 5000 clean and
#: poor documents kept out of training none fell below (least 0.54); unknown scripts reach about 0.35.
LEAST_CHANCE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not count as toxic; null and empty texts stay."""
    model = fit_toxicity(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return rows_where(docs, model, lambda known, texts: known.scores(texts) < TOXIC)


def in_known_language(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Which texts have a language that is likely enough."""
    if not len(model.bias):  # it has learned no language, so it cannot tell any text apart
        return with_letters(texts)
    return model.predict(texts)[1] >= LEAST_CHANCE


def drop_undetermined_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names; a text without a letter, or null, has none and goes.

    If ``lang`` is null in every row, all texts with a letter stay.
    """
    return rows_where(docs, fit_language(docs, F.lit(True)), in_known_language)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates the document with the smallest id; texts without words all stay."""
    extra = stored(spark, ngram_jaccard_components(spark, docs).filter("doc_id <> component_id").select("doc_id"), "duplicates")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = find_benchmark_passages(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(stored(spark, found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenised documents, each with its sequence of 2048 tokens and its place there."""
    return pack_documents(spark, docs, tokenizer_file(), 2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
