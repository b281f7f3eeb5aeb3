"""Pack tokenised documents into sequences of one length by repeated length patterns.

Only the histogram of piece lengths is needed to plan: it has at most as many entries
as a sequence has tokens. Patterns of two to four lengths that fill a sequence exactly
are enumerated, non-negative least squares fits how often to repeat each so that their
sum comes closest to the histogram, and the counts are rounded down. What is left over
is packed by best fit, again one pattern at a time. Each piece then finds its place
from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vertexflow.llm.tables import stored, use_small_batches

_SALTS = 256
#: How a byte-level BPE of this kind cuts text before merging: contractions, words, numbers, signs, gaps.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that a byte-level vocabulary writes as themselves; the others follow in order from code point 256.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


class TextEncoder:
    """Token ids of whole texts under a byte-level BPE of the tokenizers library.

    tiktoken encodes the same vocabulary several times faster. It gives up on gaps of
    millions of blanks, which are left to the tokenizers library.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        hidden = [b for b in range(256) if b not in _VISIBLE]
        byte_of = {chr(b): b for b in _VISIBLE} | {chr(256 + k): b for k, b in enumerate(hidden)}
        special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        ranks = {
            bytes(byte_of[c] for c in token): i for token, i in self._tokenizer.get_vocab().items() if token not in special
        }
        self._fast = tiktoken.Encoding("corpus", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids)


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut what is longer than a sequence.

    ``tokenizer_file`` is a byte-level BPE of the tokenizers library whose ids follow the order
    of its merges; the driver reads it and sends it to the executors. Returns ``(doc_id, piece, start, length, ids_crc32)``. All pieces
    of a document but the first have the full length. A null or empty text is one piece of one id.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition.value)
        end, width = np.array([end_id], "<u4").tobytes(), 4 * sequence_length
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = memoryview(encoder.encode(text.as_py() or "").astype("<u4").tobytes() + end)
                start = 0
                cuts = range(len(ids) % width or width, len(ids) + 1, width)
                for piece, stop in enumerate(cuts):
                    rows.append((doc_id, piece, start // 4, (stop - start) // 4, zlib.crc32(ids[start:stop])))
                    start = stop
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def _exact_patterns(size: int) -> np.ndarray:
    """Two to four lengths that add up to ``size``, one pattern a row, filled up with zeros."""
    found = set()
    for a in range(1, size // 2 + 1):
        found.add((a, size - a, 0, 0))
        for b in {a, a * 5 // 4, a * 3 // 2, 2 * a, 3 * a, 5 * a, (size - a) // 2}:
            if 0 < b < size - a:
                found.add((*sorted((a, b, size - a - b)), 0))
            if 0 < 2 * b < size - a:
                found.add(tuple(sorted((a, b, b, size - a - 2 * b))))
    return np.array(sorted(found))


def _repeat_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients: how often to use each pattern."""

    def used(x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(histogram))
        for column in patterns.T:
            out += np.bincount(column, x, len(histogram))
        out[0] = 0
        return out

    probe = np.ones(len(patterns))
    for _ in range(20):  # power iteration for the step width
        probe = used(probe)[patterns].sum(axis=1)
        norm = np.linalg.norm(probe)
        probe /= norm
    x = ahead = np.zeros(len(patterns))
    for k in range(rounds):
        gap = used(ahead) - histogram
        gap[0] = 0
        new = np.maximum(ahead - gap[patterns].sum(axis=1) / (1.1 * norm), 0)
        ahead = new + k / (k + 3) * (new - x)
        x = new
    return x


def plan_patterns(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """``(lengths, repeats)`` of the sequences that hold all pieces counted in ``histogram``.

    ``histogram[n]`` is the number of pieces of ``n`` tokens; its last entry is a full sequence.
    """
    size = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    plan = [([size], int(left[size]))] if left[size] else []
    left[size] = 0
    if size > 1 and left.any():
        patterns = _exact_patterns(size)
        repeats = np.floor(_repeat_counts(patterns, left.astype(float))).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] <= 0:
                break
            lengths, times = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            n = int(min(repeats[k], (left[lengths] // times).min()))
            if n:
                plan.append((np.repeat(lengths, times).tolist(), n))
                left[lengths] -= n * times
    while left.any():
        lengths: list[int] = []
        spare, free = size, left.copy()
        while spare:
            fits = np.flatnonzero(free[1 : spare + 1])
            if not len(fits):
                break
            lengths.append(int(fits[-1]) + 1)
            free[lengths[-1]] -= 1
            spare -= lengths[-1]
        own, times = np.unique(lengths, return_counts=True)
        n = int((left[own] // times).min())
        plan.append((lengths, n))
        left[own] -= n * times
    return plan


def pack_pieces(spark: SparkSession, pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``, any others).

    Every piece is placed once; within a sequence the offsets run on without a gap.
    Repeated rows are separate pieces. Pieces longer than a sequence are not allowed.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_SALTS)))
    groups = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    histogram = np.zeros(sequence_length + 1, np.int64)
    for length, n in groups.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        histogram[length] = n
    # A piece's rank among those of its length: how many earlier groups hold, plus its place in its own.
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    ranked = salted.join(
        groups.select("length", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), ["length", "salt"]
    ).withColumn(
        "rank", F.col("before") + F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    )

    next_rank, sequences, places = np.zeros(sequence_length + 1, np.int64), 0, []
    for lengths, repeats in plan_patterns(histogram):
        offset = 0
        for length in lengths:
            places.append((length, next_rank[length], sequences, offset))
            next_rank[length] += repeats
            offset += length
        sequences += repeats
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast(table)  # a few rows per length
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = shared.value.T
        key = (length << 44) + first
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(key, (batch.column("length").to_numpy() << 44) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])],
                names=[*columns, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{n}` {t}" for n, t in [*pieces.dtypes, ("sequence_id", "long"), ("offset", "long")])
    return ranked.select(*columns, "rank").mapInArrow(run, schema)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, sequence_length: int = 2048) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them; see ``token_pieces`` and ``pack_pieces``."""
    use_small_batches(spark)
    pieces = stored(spark, token_pieces(docs, tokenizer_file, sequence_length), "token-pieces")
    return pack_pieces(spark, pieces, sequence_length)
