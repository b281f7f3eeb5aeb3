"""N-gram Jaccard join: link documents whose sets of word n-grams overlap, exactly.

The overlap counts of all document pairs are the product M * M^T of the sparse
document-by-n-gram incidence matrix M. It is computed in blocks, and a pair is
dropped as soon as the set sizes show that it cannot reach the threshold:

1. Documents with equal sets form one class; only its smallest id goes on.
2. Classes that agree in a pair of minimum hashes are compared with the smallest
   id among them. These few products join most copies of a large group, so the
   next step need not list pairs within it.
3. The same is done with one document per crowded n-gram, see ``_crowd_product``.
4. Columns are put in one global order, frequent n-grams last. Two sets of size
   p <= q that reach a Jaccard similarity t share at least t(p + q)/(1 + t)
   n-grams, hence one within their first (1 - t) share of columns. That block is
   multiplied for classes not yet joined: a join on the n-gram, then a sum per pair.
   The count so far and the columns left bound the final overlap.
5. Pairs within the bound get their full overlap count.

Links found in steps 2, 3 and 5 give the components. The order of columns changes
only the amount of work, never the result, so n-gram frequencies may be estimates.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.llm.tables import bit_table, may_hold, stored, use_small_batches
from vertexflow.llm.words import batches_of_ngram_sets, mix, odd_constants
from vertexflow.operators.traversal import connected_components

_SKETCHES = 4
_FREQUENCY_BITS = 22
#: N-grams at least 2 to this power times seen repeated count as crowded.
_CROWDED = 5
_COUNTED_AT_ONCE = 4_000_000
_NAMING_STEPS = 2


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _list_column(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.empty(0, np.int64)])))


def _repeated(sets: list[np.ndarray]) -> np.ndarray:
    """N-grams that more than two of some documents share, as ``bucket * 2^32 + count``."""
    grams = np.concatenate([*sets, np.empty(0, np.uint64)])
    grams.sort()
    grams, more = np.unique(grams[2:][grams[2:] == grams[:-2]], return_counts=True)
    return _signed(((grams >> np.uint64(64 - _FREQUENCY_BITS)) << np.uint64(32)) + more.astype(np.uint64) + np.uint64(2))


def _profiles(docs: DataFrame, n: int) -> DataFrame:
    """Per document its set size, fingerprint and sketches; besides, rows that list ``repeated`` n-grams.

    Repeats are counted among some thousand documents at a time. Widely shared n-grams
    are therefore seen often, whatever the size of the corpus.
    """
    scale = odd_constants(2 * _SKETCHES, 23)

    def described(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        with np.errstate(over="ignore"):
            least = np.array([[(s * c).min() if len(s) else 0 for c in scale] for s in sets], np.uint64)
            sketches = mix(least[:, ::2] + mix(least[:, 1::2]))
            sums = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64)
        columns = [
            ids.cast(pa.int64()), pa.array([*map(len, sets)], pa.int64()), pa.array(_signed(sums[:, 0].copy())),
            pa.array(_signed(sums[:, 1].copy())), _list_column([*_signed(sketches)]), _list_column([_signed(scale[:0])] * len(sets)),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        nothing = [pa.nulls(1, pa.int64())] * 4
        return pa.RecordBatch.from_arrays([*nothing, _list_column([_signed(scale[:0])]), _list_column([_repeated(sets)])], names=names)

    names = ["doc_id", "n_shingles", "sum1", "sum2", "sketches", "repeated"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for row, sets in batches_of_ngram_sets(batch.column(1), n):
                yield described(batch.column(0).slice(row, len(sets)), sets)
                waiting += sets
                size += sum(map(len, sets))
                if size > _COUNTED_AT_ONCE:
                    yield counted(waiting)
                    waiting, size = [], 0
        yield counted(waiting)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, sum1 long, sum2 long, sketches array<long>, repeated array<long>"
    )


def _frequency_classes(spark: SparkSession, profiles: DataFrame) -> np.ndarray:
    """A table of 2^22 bytes: the order of magnitude of how often n-grams of a bucket repeat.

    What an average bucket repeats counts once. In a large corpus every bucket holds some repeated
    n-grams, and only one that stands out holds a crowded one.
    """
    repeats = stored(
        spark,
        profiles.select(F.explode("repeated").alias("r"))
        .groupBy(F.shiftright("r", 32).cast("int").alias("bucket"))
        .agg(F.sum(F.col("r").bitwiseAND(F.lit(0xFFFFFFFF))).alias("n")),
        "ngram-repeats",
    )
    average = (repeats.agg(F.sum("n")).first()[0] or 0) / (1 << _FREQUENCY_BITS)
    seen = (
        repeats.select("bucket", F.floor(F.log2(F.greatest(F.col("n") / (1 + average), F.lit(1.0)))).cast("byte").alias("magnitude"))
        .filter("magnitude > 0").toArrow()
    )
    table = np.zeros(1 << _FREQUENCY_BITS, np.uint8)
    table[seen["bucket"].to_numpy()] = seen["magnitude"].to_numpy()
    return table


def _first_columns(docs: DataFrame, n: int, classes: np.ndarray, t: Fraction) -> DataFrame:
    """Per document the first columns of its set in the global order, just enough to meet any partner."""
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        magnitude, shift = shared.value, np.uint64(64 - _FREQUENCY_BITS)
        for batch in batches:
            ids, texts = batch.columns
            for row, sets in batches_of_ngram_sets(texts, n):
                kept, crowded = [], []
                for s in sets:
                    first = len(s) - -(-len(s) * t.numerator // t.denominator) + 1
                    seen = magnitude[s >> shift]
                    order = np.argsort(seen, kind="stable")[:first]
                    crowded.append(int((seen[order] >= _CROWDED).sum()))
                    kept.append(_signed(s[order]))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, len(sets)).cast(pa.int64()), pa.array([*map(len, sets)], pa.int64()),
                        _list_column(kept), pa.array(crowded, pa.int32()),
                    ],
                    names=["doc_id", "n_shingles", "grams", "crowded"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, grams array<long>, crowded int")


def _linked(docs: DataFrame, pairs: DataFrame, n: int, t: Fraction) -> DataFrame:
    """The ``(a, b)`` pairs whose full sets reach the threshold.

    Sets are made anew from the texts, only for documents that the id filter lets
    through; what it lets through by mistake finds no partner in the join.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(
        bit_table(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(0)))
            ids = batch.column(0).cast(pa.int64()).to_numpy(zero_copy_only=False).view(np.uint64)
            batch = batch.filter(pa.array(may_hold(wanted.value, ids)))
            for row, sets in batches_of_ngram_sets(batch.column(1), n):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)).cast(pa.int64()), _list_column([_signed(s) for s in sets])],
                    names=["doc_id", "grams"],
                )

    sets = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, grams array<long>")
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b")), "b"
    )
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - overlap
    return both.filter(overlap * t.denominator >= union * t.numerator).select("a", "b")


def ngram_jaccard_components(
    spark: SparkSession, docs: DataFrame, n: int = 5, threshold: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``threshold`` over word ``n``-grams.

    Returns ``(doc_id, n_shingles, component_id)``, one row per document.
    ``component_id`` is the smallest id reachable over links. Documents with null,
    empty or blank text have no n-grams and stay alone; one of fewer than ``n``
    words has its whole word sequence as its only n-gram. Repeated rows of one id
    are returned as often as they come. A row without id belongs to the group of its exact copies, or to none. Other columns of ``docs`` are not read.
    """
    use_small_batches(spark)
    docs = docs.select("doc_id", "text")
    profiles = stored(spark, _profiles(docs, n), "ngram-profiles")
    own = profiles.filter("n_shingles is not null").select("doc_id", "n_shingles", "sum1", "sum2", "sketches")
    equal = ["n_shingles", "sum1", "sum2"]
    classes = stored(
        spark,
        own.filter("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("class_id"), F.first("sketches").alias("sketches"))
        .filter("class_id is not null"),
        "ngram-classes",
    )

    sketched = classes.select("class_id", F.posexplode("sketches").alias("k", "sketch"))
    hubs = sketched.groupBy("k", "sketch").agg(F.min("class_id").alias("a"), F.count("*").alias("members"))
    stars = (
        sketched.join(hubs.filter("members > 1"), ["k", "sketch"])
        .filter("class_id <> a")
        .select("a", F.col("class_id").alias("b"))
        .distinct()
    )
    star_links = stored(spark, _linked(docs, stored(spark, stars, "ngram-stars"), n, threshold), "ngram-star-links")
    first = stored(
        spark,
        _first_columns(docs, n, _frequency_classes(spark, profiles), threshold)
        .join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"),
        "ngram-first-columns",
    )
    met = stored(spark, _crowd_product(first, threshold), "ngram-crowds")
    star_links = star_links.unionByName(stored(spark, _linked(docs, met, n, threshold), "ngram-crowd-links"))
    groups = _known_groups(stored(spark, star_links, "ngram-known-links"))
    joined = first.join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    candidates = stored(spark, _block_product(stored(spark, joined, "ngram-joined"), threshold), "ngram-candidates")
    links = stored(spark, _linked(docs, candidates, n, threshold), "ngram-links")
    merged = _components(spark, classes.select("class_id", "n_shingles"), star_links.unionByName(links))

    named = classes.drop("sketches").join(merged.select("class_id", "component_id"), "class_id")
    return own.join(named, equal, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _known_groups(links: DataFrame) -> DataFrame:
    """``(doc_id, component_id)`` for linked documents: the smallest id within a few links.

    Documents of one group are joined, so their pairs need not be looked for. Links lead from
    hubs to many documents each, so a few steps name nearly all of a group alike; where they do not,
    some pairs are compared needlessly.
    """
    names = links.groupBy(F.col("b").alias("doc_id")).agg(F.min("a").alias("component_id"))
    for _ in range(_NAMING_STEPS):
        named = links.join(names.withColumnRenamed("doc_id", "b"), "b")
        hubs = named.groupBy("a").agg(F.min(F.least("a", "component_id")).alias("name")).repartition("a")
        both = links.join(hubs, "a").select(F.inline(F.array(F.struct(F.col("b").alias("doc_id"), "name"), F.struct(F.col("a").alias("doc_id"), "name"))))
        names = both.groupBy("doc_id").agg(F.min("name").alias("component_id"))
    return names


def _components(spark: SparkSession, classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with the smallest class id reachable over ``links``; only linked classes enter the iteration."""
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    found = connected_components(spark, ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return classes.join(found.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "class_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")
    )


def _block_product(first: DataFrame, t: Fraction) -> DataFrame:
    """Pairs of different components that may still reach the threshold after the first block of columns.

    A common n-gram bounds the overlap by the columns up to it and those after it. Once
    the block is summed up, every common n-gram that it does not hold comes after the first
    columns of one of the two, so the overlap is at most the count plus what is left there.

    Crowded n-grams would give a row for each n-gram and pair of a crowd. Their few cells
    carry the whole block instead: the count is known at once, and a pair comes up only at
    the last n-gram that it shares, and only if it is still possible.
    """
    about = ["doc_id", "component_id", "n_shingles", "crowded"]
    sparse = first.select(*about, F.posexplode(F.slice("grams", F.lit(1), F.size("grams") - F.col("crowded"))).alias("place", "gram"))
    dense = first.filter("crowded > 0").select(
        *about, "grams", F.explode(F.slice("grams", -F.col("crowded"), F.col("crowded"))).alias("gram")
    )
    scale = t.numerator + t.denominator
    meets = (
        "x.gram = y.gram AND x.component_id <> y.component_id"
        " AND (x.n_shingles < y.n_shingles OR x.n_shingles = y.n_shingles AND x.doc_id < y.doc_id)"
        f" AND {t.denominator} * x.n_shingles >= {t.numerator} * y.n_shingles"
    )
    after = "least(x.n_shingles - x.place, y.n_shingles - y.place) - 1"
    within = f"{scale} * (least(x.place, y.place) + 1 + {after}) >= {t.numerator} * (x.n_shingles + y.n_shingles)"
    found = (
        sparse.alias("x").join(sparse.alias("y"), F.expr(f"{meets} AND {within}"))
        .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .agg(
            _possible(
                F.count("*") + F.max(F.least("x.crowded", "y.crowded")), F.max("x.n_shingles"), F.max("y.n_shingles"), t
            ).alias("possible")
        )
        .filter("possible").select("a", "b")
    )
    common = F.array_intersect("x.grams", "y.grams")
    in_crowds = dense.alias("x").join(
        dense.alias("y"),
        F.expr(meets) & _possible(F.size(common), F.col("x.n_shingles"), F.col("y.n_shingles"), t)
        & (F.element_at(common, -1) == F.col("x.gram")),
    )
    return found.unionByName(in_crowds.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))).distinct()


def _possible(common: Column, small: Column, large: Column, t: Fraction) -> Column:
    """Whether sets of two sizes may reach the threshold if their first blocks share ``common`` columns."""
    left = F.ceil(large * t.numerator / t.denominator) - 1  # the larger set has the more columns left
    return (common + left) * (t.numerator + t.denominator) >= (small + large) * t.numerator


def _crowd_product(first: DataFrame, t: Fraction) -> DataFrame:
    """Possible pairs of each document with one other per crowded n-gram in its first block.

    Where many different documents share an n-gram, most are copies of one text.
    Comparing them all with a few, drawn by hash, joins them without listing their pairs.
    """
    cells = first.filter("crowded > 0").select(
        "doc_id", F.explode(F.slice("grams", -F.col("crowded"), F.col("crowded"))).alias("gram")
    )
    drawn = cells.groupBy("gram").agg(F.min(F.struct(F.xxhash64("doc_id", "gram"), "doc_id")).alias("hub"))
    pairs = (
        cells.join(drawn, "gram").filter("doc_id <> hub.doc_id")
        .select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    )
    sets = first.select("doc_id", "n_shingles", "grams")
    both = pairs.join(sets.toDF("a", "size_a", "grams_a"), "a").join(sets.toDF("b", "size_b", "grams_b"), "b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return both.filter(_possible(common, F.least("size_a", "size_b"), F.greatest("size_a", "size_b"), t)).select("a", "b")
