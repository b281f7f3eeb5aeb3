"""Find benchmark passages in documents by spaced seeds, with single words changed or not.

A spaced seed (Ma, Tromp and Li, "PatternHunter", Bioinformatics 2002) hashes only the words that a fixed
mask keeps, so a changed word in one of its gaps does no harm. Masks are chosen so that, wherever the
changed words of a passage stand, the mask fits between them somewhere. Seeds of the benchmark and of
the documents are joined on their hashes. Around each hit the words of both texts are compared place by
place, and the passage counts if nearly all of them are equal.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.llm.tables import stored

#: Up to this many words, the best mask is found by trying all.
_LONGEST_TRIED = 14


@lru_cache
def covering_mask(width: int, changed: int) -> tuple[tuple[int, ...], int]:
    """The places that a mask keeps, and the least number of its hits among ``width`` words with ``changed`` changed.

    Of all masks that always hit, it is one that keeps most words; of these, one that hits most often.
    Over ``_LONGEST_TRIED`` words it is a run: changed words leave a run of that length somewhere.
    """
    run = width // (changed + 1)
    best = tuple(range(run)), width + 1 - run * (changed + 1)
    if width > _LONGEST_TRIED or changed == 0:
        return best
    placements = [sum(1 << p for p in places) for places in combinations(range(width), changed)]
    for kept in range(width - changed, run - 1, -1):
        for rest in combinations(range(1, width), kept - 1):
            shifted = [sum(1 << p for p in (0, *rest)) << by for by in range(width - max(rest, default=0))]
            hits = len(shifted)
            for placement in placements:
                hits = min(hits, sum(not m & placement for m in shifted))
                if not hits or (len(best[0]) == kept and hits <= best[1]):
                    break
            else:
                best = (0, *rest), hits
        if len(best[0]) == kept:
            break
    return best


def text_words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _seeds(rows: DataFrame, masks: list[tuple[int, ...]], *columns: str) -> DataFrame:
    """``columns``, ``at``, ``mask`` (its number) and ``seed`` for every mask laid on ``words`` from every place on.

    Seeds that reach over the end of the text are among them.
    """

    def hashed(number: int, mask: tuple[int, ...]) -> Column:
        return F.transform("words", lambda _, at: F.xxhash64(F.lit(number), *[F.get("words", at + k) for k in mask]))

    # The size is taken before the seeds become rows, so that no row carries the words of its text. An outer
    # explode adds no filter on the seeds, which would split the text again for every word.
    seeds = F.concat(*[hashed(i, m) for i, m in enumerate(masks)])
    sized = rows.select(*columns, F.size("words").alias("n"), seeds.alias("seeds"))
    return sized.select(*columns, "n", F.posexplode_outer("seeds").alias("place", "seed")).select(
        *columns, (F.col("place") % F.col("n")).alias("at"), F.floor(F.col("place") / F.col("n")).cast("int").alias("mask"), "seed"
    )


def find_benchmark_passages(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, least_words: int = 13, equal_share: float = 0.8
) -> DataFrame:
    """Passages that ``docs`` (``doc_id``, ``text``) share with ``benchmark`` (``item_id``, ``text``).

    A passage counts if among ``least_words`` consecutive words of the item (all of them, if it
    has fewer) at least ``equal_share`` stand in the document in the same places. Returns one row per
    document and item: ``doc_id``, ``item_id``, ``equal_words`` (equal words over the
    whole item at its best position). Case and punctuation do not matter. Short items
    count too: at the default share, one of up to four words matches every document that holds
    it unchanged. Null texts and texts without words match nothing; repeated rows change nothing.
    """
    width = F.least(F.size("words"), F.lit(least_words))
    items = stored(
        spark,
        benchmark.filter("text is not null").select("item_id", text_words(F.col("text")).alias("words")).distinct()
        .filter(F.get("words", F.lit(0)) != "")
        .withColumns({"width": width, "changed": (width - F.ceil(F.lit(equal_share) * width)).cast("int")}),
        "benchmark-words",
    )
    kinds = sorted((r.width, r.changed) for r in items.select("width", "changed").distinct().collect())
    chosen = [covering_mask(*k) for k in kinds] or [((0,), 1)]
    masks = sorted({mask for mask, _ in chosen})
    of_kind = spark.createDataFrame(
        [(*k, masks.index(mask), max(mask), hits) for k, (mask, hits) in zip(kinds, chosen)],
        "width int, changed int, own_mask int, reach int, least_hits int",
    )
    wanted = stored(
        spark,
        _seeds(items.join(F.broadcast(of_kind), ["width", "changed"]).withColumn("last", F.size("words") - 1 - F.col("reach")), masks, "item_id", "own_mask", "last", "least_hits")
        .filter("mask = own_mask and at <= last")
        .groupBy("item_id", F.col("at").alias("item_at"), "seed").agg(F.min("least_hits").alias("least_hits")),
        "benchmark-seeds",
    )
    texts = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    hits = (
        _seeds(texts, masks, "doc_id").join(wanted, "seed")
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.count("*").alias("hits"), F.min("least_hits").alias("least_hits")).filter("hits >= least_hits")
        .select("doc_id", "item_id", "shift")
    )
    hits = stored(spark, hits, "benchmark-hits")

    item_words = items.select("item_id", "width", F.posexplode("words").alias("k", "word"))
    hit_texts = texts.join(hits.select("doc_id").distinct(), "doc_id", "left_semi")
    text_places = hit_texts.select("doc_id", F.posexplode("words").alias("place", "word"))
    equal = (
        hits.join(item_words, "item_id").withColumn("place", F.col("shift") + F.col("k"))
        .join(text_places, ["doc_id", "place", "word"])
        .groupBy("doc_id", "item_id", "shift", "width").agg(F.collect_set("k").alias("equal"))
    )
    in_passage = F.transform(
        "equal", lambda start: F.size(F.filter("equal", lambda k: (k >= start) & (k < start + F.col("width"))))
    )
    return (
        equal.filter(F.array_max(in_passage) >= F.lit(equal_share) * F.col("width"))
        .groupBy("doc_id", "item_id").agg(F.max(F.size("equal")).alias("equal_words"))
    )
