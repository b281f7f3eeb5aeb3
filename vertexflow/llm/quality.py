"""Document quality by Bradley-Terry ranking of preference pairs.

Labelled documents form pairs in which the good one is preferred. The probability of a
preference is the logistic function of the difference of two scores, and a score is a
weighted sum of shape features of the text: word lengths, repetition, symbols, case.
The cut between good and poor is a quantile of the scores of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.llm import words
from vertexflow.llm.samples import bounded_sample
from vertexflow.llm.tables import stored, use_small_batches

FEATURES = [
    "words", "bytes_per_word", "upper_case", "digits", "full_stops_and_commas", "other_symbols",
    "non_ascii", "line_breaks", "distinct_words", "repeated_in_place", "distinct_three_word_runs",
]
CUT = 0.7
_BINS = 12


def _byte_classes() -> np.ndarray:
    kinds = np.zeros((256, 6))
    for b in range(256):
        c = chr(b)
        kinds[b] = [
            b < 128 and c.isupper(), b < 128 and c.isdigit(), c in ".,",
            33 <= b < 127 and not c.isalnum() and c not in ".,", b >= 128, c == "\n",
        ]
    return kinds


_CLASSES = _byte_classes()


def _shape_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero for null, empty and blank texts."""
    out = np.zeros((len(texts), len(FEATURES)))
    data, offsets = words.text_bytes(texts)
    for row, found, ends in words.batches_of_words(texts):
        begin = 0
        for k, end in enumerate(ends.tolist(), row):
            if end > begin:
                own = found[begin:end]
                share = np.bincount(data[offsets[k] : offsets[k + 1]], minlength=256) @ _CLASSES
                size = offsets[k + 1] - offsets[k]
                runs = own[2:] + own[1:-1] * np.uint64(3) + own[:-2] * np.uint64(5) if len(own) > 2 else own
                out[k] = [
                    np.log1p(len(own)), size / len(own), *share / size,
                    # relative to how the number of distinct words usually grows with the length
                    len(np.unique(own)) / len(own) ** 0.85, (own[1:] == own[:-1]).mean() if len(own) > 1 else 0,
                    len(np.unique(runs)) / len(runs),
                ]
            begin = end
    return out


class PreferenceModel:
    """Bradley-Terry scores that are additive in binned features, learned from preference pairs."""

    def __init__(self, features: np.ndarray, good: np.ndarray, pairs: int = 20_000, steps: int = 400, ridge: float = 1e-3):
        levels = np.linspace(0, 1, _BINS + 1)[1:-1]
        poor_levels = np.quantile(features[~good], levels, axis=0)
        self.edges = np.sort(np.concatenate([np.quantile(features, levels, axis=0), poor_levels]), axis=0)
        draw = np.random.default_rng(0)
        shape = self._binned(features)
        won = draw.choice(np.flatnonzero(good), pairs)
        lost = draw.choice(np.flatnonzero(~good), pairs)
        difference = shape[won] - shape[lost]
        self.weights = np.zeros(shape.shape[1])
        speed = np.zeros_like(self.weights)
        for _ in range(steps):
            surprise = 1 / (1 + np.exp(np.clip(difference @ self.weights, -50, 50)))
            speed = 0.9 * speed + difference.T @ surprise / pairs - ridge * self.weights
            self.weights += 0.3 * speed

    def _binned(self, features: np.ndarray) -> np.ndarray:
        """For every feature, one indicator per bin edge that it reaches."""
        return (features[:, None, :] >= self.edges[None]).reshape(len(features), -1).astype(float)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Unbounded scores; the difference of two gives the odds that the first is preferred."""
        return self._binned(features) @ self.weights


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, rows_per_class: int = 5000) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text``) between 0 and 1 (good).

    ``labels`` has ``doc_id`` and ``quality`` (0, 1 or null) and holds only rows that may be
    learned from; about ``rows_per_class`` of either class are used. Returns
    ``(doc_id, score)``, one row per row of ``docs``; ``score >= CUT`` marks the documents
    above the chosen quantile. Null, empty and blank texts get the score of a text whose
    features are all zero. Without labels of both classes nothing can be preferred, and
    every score is 0.5.
    """
    use_small_batches(spark)
    chosen = bounded_sample(labels.select("doc_id", "quality").distinct(), "doc_id", "quality", rows_per_class)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    n = len(FEATURES)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = _shape_features(batch.column(0)).ravel()
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.ListArray.from_arrays(ends, pa.array(flat))], names=["quality", "features"]
            )

    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int"))
    known = sample.mapInArrow(measured, "quality int, features array<double>").toPandas()
    good = known["quality"].to_numpy(int) == 1
    if not len(known) or good.all() or not good.any():
        return texts.select("doc_id", F.lit(0.5).alias("score"))
    features = np.stack(known["features"])
    model = PreferenceModel(features, good)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.score(_shape_features(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["doc_id", "value"])

    values = stored(spark, texts.mapInArrow(scored, "doc_id long, value double"), "quality-scores")
    cut = _best_quantile(values, model.score(features), good)
    logit = F.col("value") - F.lit(cut) + F.lit(float(np.log(CUT / (1 - CUT))))
    # At the cut itself rounding must not put the score below CUT.
    score = F.when(F.col("value") >= cut, F.greatest(F.lit(CUT), 1 / (1 + F.exp(-logit)))).otherwise(1 / (1 + F.exp(-logit)))
    return values.select("doc_id", score.alias("score"))


def _best_quantile(values: DataFrame, known: np.ndarray, good: np.ndarray) -> float:
    """The quantile of all scores that best parts the labelled examples, both classes weighing alike."""
    levels = [k / 400 for k in range(1, 400)]
    cuts = values.agg(F.percentile_approx("value", levels, 10_000)).first()[0]
    right = [((known >= c) & good).sum() / good.sum() + ((known < c) & ~good).sum() / (~good).sum() for c in cuts]
    best = np.flatnonzero(np.isclose(right, max(right)))
    return float(cuts[best[len(best) // 2]])
