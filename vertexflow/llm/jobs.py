"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each job takes ``(spark, folder)`` and applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.llm.collocations import mine_collocations
from vertexflow.llm.decontamination import find_benchmark_passages
from vertexflow.llm.language import fit_language, identify_language
from vertexflow.llm.ngram_join import ngram_jaccard_components
from vertexflow.llm.packing import pack_documents
from vertexflow.llm.quality import CUT, score_quality
from vertexflow.llm.samples import fold
from vertexflow.llm.sharding import assign_shards
from vertexflow.llm.toxicity import fit_toxicity, score_toxicity
from vertexflow.llm.url_filter import judge_urls
from vertexflow.llm.vector_search import quantised, top_k_search

#: Score from which a document counts as toxic.
TOXIC = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE of 50,257 tokens in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure it."""
    docs, held_out = _table(spark, folder, "documents"), fold("doc_id", 3) == 1
    model = fit_toxicity(spark, docs, _table(spark, folder, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the number of equal words."""
    return find_benchmark_passages(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out to measure it."""
    docs, held_out = _table(spark, folder, "documents"), fold("doc_id", 4) == 2
    return score_quality(spark, docs, _table(spark, folder, "labels").filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a similarity of 0.75 over five-word shingles, with the smallest id of their group."""
    return ngram_jaccard_components(spark, _table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(spark, rows, "doc_id", 24).withColumn("grown_shard", F.lit(None).cast("int"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out to measure it."""
    docs, held_out = _table(spark, folder, "documents"), fold("doc_id", 5) == 0
    return identify_language(docs, fit_language(docs, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by a small list of blocked and allowed sites."""
    return judge_urls(
        spark, _table(spark, folder, "pages"), block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"]
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 2048."""
    return pack_documents(spark, _table(spark, folder, "documents"), tokenizer_file(), 2048)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = quantised(_table(spark, folder, "embeddings"))
    return top_k_search(spark, vectors, vectors.filter("vec_id % 50 = 0"), 5)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language in ``documents`` whose words most often come together."""
    return mine_collocations(spark, _table(spark, folder, "documents"))
