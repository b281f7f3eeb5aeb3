"""Language identification by sparse softmax regression on TF-IDF character n-grams.

N-grams of one to three characters are hashed into a fixed number of features. Their
document frequencies come from the whole corpus; the weights from a bounded labelled
sample, trained with follow-the-regularised-leader under an elastic net. A temperature
fitted on examples kept out of training makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vertexflow.llm.linear import softmax, train_ftrl
from vertexflow.llm.samples import bounded_sample
from vertexflow.llm.tables import use_small_batches
from vertexflow.llm.words import batches_of_bytes

UNDETERMINED = "und"
_BITS = 16
_SCALE = 300.0  # brings the TF-IDF values of a text near one, where the learning rate fits


def _characters(data: np.ndarray) -> np.ndarray:
    """Code points of UTF-8 bytes, capitals of ASCII and Latin-1 in lower case."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    capital = ((points >= 65) & (points <= 90)) | ((points >= 192) & (points <= 222) & (points != 215))
    return points + np.uint32(32) * capital


def _text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row, features)``: the feature of every n-gram of a text, in pieces if it is long."""
    shift = np.uint32(32 - _BITS)
    for row, data, ends, _ in batches_of_bytes(texts):
        points = _characters(data)
        ends = np.append(0, np.cumsum((data & 0xC0) != 0x80))[ends]
        one = (points + np.uint32(1)) * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ (one[2:] >> np.uint32(5))) * np.uint32(0xC2B2AE35)
        one, two, three = one >> shift, two >> shift, three >> shift
        begin = 0
        for k, end in enumerate(ends.tolist(), row):
            if end > begin:
                yield k, np.concatenate([one[begin:end], two[begin : end - 1], three[begin : max(end - 2, begin)]])
            begin = end


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """How many of the texts contain each feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BITS, np.int64)
        for batch in batches:
            for _, features in _text_features(batch.column(0)):
                seen = np.zeros(1 << _BITS, bool)
                seen[features] = True
                counts += seen
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["feature", "n"])

    total = texts.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _BITS)
    counts[total["feature"].to_numpy()] = total["n"].to_numpy()
    return counts


def _sample_rows(sample: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Languages of the sampled texts; where the features of each end; all features, with their shares of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index: list[np.ndarray] = []
            share: list[np.ndarray] = []
            lang = []
            for row, features in _text_features(batch.column(0)):
                found, n = np.unique(features, return_counts=True)
                index.append(found.astype(np.int32))
                share.append((n / len(features)).astype(np.float32))
                lang.append(batch.column(1)[row].as_py())
            if lang:
                ends = pa.array(np.cumsum([0, *map(len, index)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(lang),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(index))),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(share))),
                    ],
                    names=["lang", "features", "shares"],
                )

    found = sample.select("text", "lang").mapInArrow(run, "lang string, features array<int>, shares array<float>").toArrow()
    features, shares = (pc.list_flatten(found[c]).to_numpy() for c in ("features", "shares"))
    return found["lang"].to_pylist(), np.cumsum(pc.list_value_length(found["features"]).to_numpy()), features, shares


def _temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of the logits under which unseen examples are likeliest."""
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def with_letters(texts: pa.Array) -> np.ndarray:
    """Which texts hold a letter; null texts do not."""
    return pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)


class LanguageModel:
    """Weights of every n-gram feature for each language, with the temperature worked in."""

    def __init__(self, names: list[str], weights: np.ndarray, bias: np.ndarray):
        self.names = np.array([*names, UNDETERMINED], object)
        self.weights = weights
        self.bias = bias

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and its probability per text; ``und`` with 0 for a null text or one without a letter."""
        logits, size = np.zeros((len(texts), len(self.bias))), np.zeros(len(texts))
        for row, features in _text_features(texts):
            logits[row] += self.weights.take(features, axis=0).sum(axis=0, dtype=np.float64)
            size[row] += len(features)
        known = with_letters(texts)
        if not len(self.bias):
            return self.names[np.zeros(len(texts), int)], np.zeros(len(texts))
        chance = softmax(logits / np.maximum(size, 1)[:, None] + self.bias)
        return self.names[np.where(known, chance.argmax(axis=1), -1)], np.where(known, chance.max(axis=1), 0.0)


def fit_language(docs: DataFrame, learn_from: Column, rows_per_language: int = 800) -> LanguageModel:
    """Learn the languages named in ``docs`` (``doc_id``, ``text``, ``lang``).

    ``learn_from`` says which rows may teach; about ``rows_per_language`` of each value of
    ``lang`` among them are used. N-gram frequencies are counted over the texts of all rows that may teach. If no row
    teaches, the model calls every text ``und``.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select("doc_id", "text", "lang").filter(F.col("text").isNotNull() & learn_from)
    known = bounded_sample(texts.filter("lang is not null"), "doc_id", "lang", rows_per_language)
    langs, ends, features, shares = _sample_rows(known)
    if not langs:
        return LanguageModel([], np.zeros((1 << _BITS, 0), np.float32), np.zeros(0))
    names = sorted(set(langs))
    truth = np.array([names.index(x) for x in langs])
    seen = _document_frequencies(texts)
    weight_of = (np.log((1 + seen.max()) / (1 + seen)) + 1) * _SCALE / 3
    values = shares * weight_of.astype(np.float32)[features]
    examples = list(zip(np.split(features, ends[:-1]), np.split(values, ends[:-1]), strict=True))
    kept_out = np.arange(len(langs)) % 5 == 0
    weights = train_ftrl(
        [x for x, out in zip(examples, kept_out, strict=True) if not out],
        np.eye(len(names))[truth[~kept_out]], 1 << _BITS, epochs=3, l1=0.05,
    )
    logits = np.array([v @ weights[i] + weights[-1] for i, v in examples])
    heat = _temperature(logits[kept_out], truth[kept_out])
    return LanguageModel(names, (weights[:-1] * weight_of[:, None] / heat).astype(np.float32), weights[-1] / heat)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)``, one row per row of ``docs`` (``doc_id``, ``text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, chance = shared.value.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(chance)], names=["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
