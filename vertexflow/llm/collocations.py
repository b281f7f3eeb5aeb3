"""Phrase collocation mining: frequent word sequences whose words keep together, per language.

Set-oriented mining (SETM; Houtsma and Swami, "Set-Oriented Mining for Association
Rules in Relational Databases", ICDE 1995), with adjacent places of a piece of text in
the role of a transaction:

1. The occurrence relation of length 1 lists every word, ordered by text, piece and place.
2. Occurrences of infrequent phrases are taken out (a semi-join with the frequent groups).
3. The relation is merge-joined with itself on the same piece and the next place. A match
   is an occurrence of the next length, since two phrases that overlap in all but one word
   make up one longer phrase.
4. Occurrences are counted by phrase, and steps 2 to 4 repeat for the next length.

A relation is stored in the order of the text: lists of phrase ids, in which 0 ends a piece
and stands for what was taken out. Its merge join is thus a comparison of neighbours, and no
occurrence is ever shuffled; only counts are. Each length reads the relation before it twice: once
to count, and once to store the occurrences of what proved frequent. The last length is only counted.

What two parts a phrase is made of comes with its counts, but only where a task counted it more than
once: most phrases are rare, and their parts would double what is shuffled. Frequent phrases that no task
met twice are looked up in the relation once more.

The semi-join goes through a bit table of at most 16 MB. Ids that it lets through by mistake have no count
among the frequent ones and drop out in the end, so its size changes the work and never the result.
Phrases have 64-bit ids, drawn from the ids of their words; a word's id also depends on its language.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vertexflow.llm.tables import bit_table, may_hold, stored, use_small_batches
from vertexflow.llm.words import batches_of_bytes, byte_codes, hash_words, mix, odd_constants

#: Characters that end a piece of text, and those that only part words.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
GAPS = " \t"
NO_LANGUAGE = "und"

_COUNTED_AT_ONCE = 2_000_000
_PLACES_PER_ROW = 1024

_CODES = byte_codes()
_CODES[[ord(c) for c in PIECE_ENDS + GAPS]] = 0
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[ord(c) for c in PIECE_ENDS]] = True
_JOIN = odd_constants(2, 31)
_ONE, _NONE = np.uint64(1), np.uint64(0)


def _language_code(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _rows(schema: pa.Schema, **columns: pa.Array) -> pa.RecordBatch:
    """Rows of ``schema`` with the given columns; all others are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)


def _relation(ids: np.ndarray) -> pa.Array:
    """A list column of occurrences. Every list ends with a 0, so no piece is cut."""
    breaks = np.flatnonzero(ids == 0)
    cuts = np.unique(breaks[np.searchsorted(breaks, np.arange(_PLACES_PER_ROW, len(ids) - 1, _PLACES_PER_ROW))] + 1)
    ends = np.unique(np.r_[0, cuts, len(ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), _long(ids))


class _Counter:
    """Counts ids, and gives the counts out as rows whenever many have gathered.

    ``parts`` names further columns that depend on the id. They are given out for ids counted more than once.
    """

    def __init__(self, *parts: str) -> None:
        self.parts = parts
        self.schema = pa.schema([(name, pa.int64()) for name in ("id", "n", *parts)])
        self._clear()

    def _clear(self) -> None:
        self.size = 0
        self.gathered = [[np.empty(0, np.int64)], *([np.empty(0, np.uint64)] for _ in ("id", *self.parts))]

    def add(self, ids: np.ndarray, *parts: np.ndarray) -> Iterator[pa.RecordBatch]:
        found, at, n = np.unique(ids, return_index=True, return_counts=True)
        for column, values in zip(self.gathered, [n, found, *(part[at] for part in parts)]):
            column.append(values)
        self.size += len(found)
        if self.size > _COUNTED_AT_ONCE:
            yield self.rows()

    def rows(self) -> pa.RecordBatch:
        counts, ids, *parts = map(np.concatenate, self.gathered)
        found, first, at = np.unique(ids, return_index=True, return_inverse=True)
        n = np.bincount(at, counts, len(found)).astype(np.int64)
        told = {name: pa.array(part[first].view(np.int64), mask=n < 2) for name, part in zip(self.parts, parts)}
        self._clear()
        return _rows(self.schema, id=_long(found), n=pa.array(n), **told)


@dataclass(frozen=True)
class _Part:
    """The words of several texts, or of a part of a long one, which goes on if ``more`` is set."""

    occurrences: np.ndarray
    words: np.ndarray
    #: Language and spelling of the part's k-th word.
    name: Callable[[int], tuple[str, str]]
    #: Number of words by language.
    sizes: Counter[str]
    more: bool


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[_Part]:
    """The words of ``(lang, text)`` rows, about a megabyte of text at a time."""
    for batch in batches:
        langs = [NO_LANGUAGE if lang is None else lang for lang in batch.column(0).to_pylist()]
        codes = np.array([_language_code(lang) for lang in langs], np.uint64)
        goes_on = False
        for row, data, ends, more in batches_of_bytes(batch.column(1), _CODES):
            with np.errstate(over="ignore"):
                words, starts = hash_words(data, np.r_[0, ends[:-1]], _CODES)
                text = np.searchsorted(ends, starts, "right")
                words = np.maximum(mix(words + codes[row + text]), _ONE)
            piece_ends = np.flatnonzero(_ENDS_PIECE[data])
            piece = np.searchsorted(piece_ends, starts)
            new_piece = np.diff(piece, prepend=0) + np.diff(text, prepend=0 if goes_on else -1) > 0
            occurrences = np.zeros(len(words) + int(new_piece.sum()) + 1, np.uint64)
            occurrences[np.arange(len(words)) + np.cumsum(new_piece)] = words
            if more and (piece[-1] if len(piece) else 0) == len(piece_ends):
                occurrences = occurrences[:-1]  # the piece goes on
            gaps = np.append(np.flatnonzero(_CODES[data] == 0), len(data))

            def name(k: int) -> tuple[str, str]:
                end = min(gaps[np.searchsorted(gaps, starts[k])], ends[text[k]])
                return langs[row + text[k]], data[starts[k] : end].tobytes().lower().decode(errors="replace")

            sizes: Counter[str] = Counter()
            for i, n in enumerate(np.bincount(text).tolist()):
                sizes[langs[row + i]] += n
            yield _Part(occurrences, words, name, sizes, more)
            goes_on = more


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = _Counter()
    for part in _read_words(batches):
        yield from counter.add(part.words)
    yield counter.rows()


def _only_frequent(ids: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``ids`` with 0 in place of those that the table of frequent ids does not hold."""
    return np.where(may_hold(table, ids) & (ids != 0), ids, _NONE)


def _without_long_gaps(ids: np.ndarray) -> np.ndarray:
    """Of several 0 in a row, one is enough."""
    return ids[(ids != 0) | np.r_[True, ids[:-1] != 0]]


_WORDS = pa.schema([
    ("occurrences", pa.list_(pa.int64())), ("id", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64()),
])
_PHRASES = pa.schema([("occurrences", pa.list_(pa.int64()))])
_PARTS = pa.schema([("id", pa.int64()), ("first", pa.int64()), ("rest", pa.int64())])


def _word_relation(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The occurrences of frequent words, besides rows that name these words and rows that count all words of a language."""
    known: dict[int, tuple[str, str]] = {}
    sizes: Counter[str] = Counter()
    unfinished: list[np.ndarray] = []

    def named() -> pa.RecordBatch:
        rows = _rows(
            _WORDS, id=_long(np.array([*known], np.uint64)),
            lang=pa.array([w[0] for w in known.values()], pa.string()), word=pa.array([w[1] for w in known.values()], pa.string()),
        )
        known.clear()
        return rows

    for part in _read_words(batches):
        sizes += part.sizes
        unfinished.append(_only_frequent(part.occurrences, table))
        if not part.more:
            yield _rows(_WORDS, occurrences=_relation(_without_long_gaps(np.concatenate(unfinished))))
            unfinished = []
        found, first = np.unique(part.words, return_index=True)
        frequent = _only_frequent(found, table) != 0
        known |= {i: part.name(k) for i, k in zip(found[frequent].tolist(), first[frequent].tolist()) if i not in known}
        if len(known) > _COUNTED_AT_ONCE // 10:
            yield named()
    yield named()
    yield _rows(_WORDS, lang=pa.array([*sizes], pa.string()), n=pa.array([*sizes.values()], pa.int64()))


def _pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The merge join of a relation with itself: where a phrase meets the next, the longer phrase's id, and both."""
    first, rest = ids, np.append(ids[1:], _NONE)
    meets = (first != 0) & (rest != 0)
    first, rest = first[meets], rest[meets]
    with np.errstate(over="ignore"):
        return meets, np.maximum(mix(first * _JOIN[0] + mix(rest * _JOIN[1])), _ONE), first, rest


def _count_longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that are one word longer than those of a relation."""
    counter = _Counter("first", "rest")
    for batch in batches:
        yield from counter.add(*_pairs(batch.column(0).flatten().to_numpy().view(np.uint64))[1:])
    yield counter.rows()


def _longer_relation(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The occurrences of frequent phrases one word longer than those of a relation."""
    for batch in batches:
        ids = batch.column(0).flatten().to_numpy().view(np.uint64)
        meets, longer, _, _ = _pairs(ids)
        occurrences = np.zeros(len(ids), np.uint64)
        occurrences[meets] = _only_frequent(longer, table)
        yield _rows(_PHRASES, occurrences=_relation(_without_long_gaps(occurrences)))


def _look_up_parts(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The two parts of the phrases in a table, wherever they occur in a relation of phrases one word shorter."""
    for batch in batches:
        _, longer, first, rest = _pairs(batch.column(0).flatten().to_numpy().view(np.uint64))
        found, at = np.unique(_only_frequent(longer, table), return_index=True)
        at = at[found != 0]
        yield _rows(_PARTS, id=_long(longer[at]), first=_long(first[at]), rest=_long(rest[at]))


def _with_frequent(
    spark: SparkSession, rows: DataFrame, frequent: DataFrame, schema: str, name: str,
    make: Callable[[np.ndarray, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Store what ``make`` yields for ``rows``, given the bit table of the frequent ids."""
    table = spark.sparkContext.broadcast(bit_table(frequent))
    return stored(spark, rows.mapInArrow(lambda batches: make(table.value, batches), schema), name)


def _exact(count: Column) -> Column:
    return count.cast("decimal(28,0)")


def _longer_phrases(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases with their words and, for every cut, the counts of the two parts.

    Each phrase takes over the cuts of the phrases without its last and without its first word.
    """
    first = shorter.select(F.col("id").alias("first"), F.col("n").alias("l"), "lefts", "words", "lang")
    rest = shorter.select(F.col("id").alias("rest"), F.col("n").alias("r"), "rights", F.element_at("words", -1).alias("word"))
    return counts.join(first, "first").join(rest, "rest").select(
        "id", "first", "rest", "lang", "n",
        F.array_append("words", F.col("word")).alias("words"),
        F.array_append("lefts", F.col("l")).alias("lefts"),
        F.array_prepend("rights", F.col("r")).alias("rights"),
    )


def mine_collocations(
    spark: SparkSession, docs: DataFrame, longest: int = 4, least_count: int = 30, absorbed: int = 80, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language whose words most often come together.

    Words are lower-cased (A-Z) and never join over punctuation or a line end. A phrase of 2 to
    ``longest`` words that occurs ``a >= least_count`` times is cut where its parts, which occur
    ``l`` and ``r`` times, hold it together least; its score is ``floor(2000000 * a / (l + r))`` there.
    A phrase inside a longer one that makes up at least ``absorbed`` per cent of its occurrences is left out.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``, where ``n`` counts the language's words.
    Ties go to the greater ``a``, then to the phrase that sorts first. Rows without
    language count as ``und``; null and empty texts have no words. Repeated rows count as often
    as they come, and other columns of ``docs`` are not read.
    """
    use_small_batches(spark)
    texts = docs.select("lang", "text")

    def frequent(counts: DataFrame, length: int, *parts: str) -> DataFrame:
        totals = counts.groupBy("id").agg(F.sum("n").alias("n"), *(F.max(part).alias(part) for part in parts))
        return stored(spark, totals.filter(F.col("n") >= least_count), f"phrase-counts-{length}")

    counts = frequent(texts.mapInArrow(_count_words, "id long, n long"), 1)
    relation = _with_frequent(
        spark, texts, counts, "occurrences array<long>, id long, lang string, word string, n long", "phrase-occurrences-1", _word_relation
    )
    sizes = relation.filter("n is not null").groupBy("lang").agg(F.sum("n").alias("size"))
    words = relation.filter("id is not null").groupBy("id").agg(F.min("lang").alias("lang"), F.min("word").alias("word"))
    none = F.array().cast("array<bigint>")
    phrases = stored(
        spark,
        words.join(counts, "id").select("id", "lang", "n", F.array("word").alias("words"), none.alias("lefts"), none.alias("rights")),
        "phrases-1",
    )
    found = []
    for length in range(2, longest + 1):
        occurrences = relation.filter("occurrences is not null").select("occurrences")
        counts = frequent(occurrences.mapInArrow(_count_longer, "id long, n long, first long, rest long"), length, "first", "rest")
        told, untold = counts.filter("first is not null"), counts.filter("first is null").select("id", "n")
        if not untold.isEmpty():
            parts = _with_frequent(spark, occurrences, untold, "id long, first long, rest long", f"phrase-parts-{length}", _look_up_parts)
            told = told.unionByName(untold.join(parts.distinct(), "id"))
        phrases = stored(spark, _longer_phrases(told, phrases), f"phrases-{length}")
        if length < longest:
            relation = _with_frequent(
                spark, occurrences, counts, "occurrences array<long>", f"phrase-occurrences-{length}", _longer_relation
            )
        if found:
            inside = phrases.select(F.explode(F.array("first", "rest")).alias("id"), F.col("n").alias("longer"))
            found[-1] = found[-1].join(inside.groupBy("id").agg(F.max("longer").alias("longer")), "id", "left").filter(
                F.col("longer").isNull() | (_exact(F.col("longer")) * 100 < _exact(F.col("n")) * absorbed)
            ).drop("longer")
        found.append(phrases.drop("first", "rest"))

    cuts = F.expr(
        "array_min(transform(arrays_zip(lefts, rights), (cut, k) -> named_struct("
        "'score', (cast(n as decimal(28,0)) * 2000000) div (cast(cut.lefts as decimal(28,0)) + cut.rights),"
        " 'k', k, 'l', cut.lefts, 'r', cut.rights)))"
    )
    scored = reduce(DataFrame.union, found).select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), cuts.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("size").alias("n"), "score")
