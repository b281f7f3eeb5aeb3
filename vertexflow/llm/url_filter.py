"""URL allow and block lists as cascades of Bloom filters, exact for every URL of a corpus.

A Bloom filter never misses a listed key but lets some others through. Those others are
known, because the corpus holds every key that will ever be looked up. They go into a second
filter, the listed keys that it lets through into a third, and so on until a level makes
no mistake. The levels travel with the query plan as constants, so judging a URL needs no join.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.llm.tables import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (with A-Z in lower case) and path of a URL; both empty if null or without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def candidate_keys(host: Column, path: Column, most_labels: int, most_slashes: int) -> Column:
    """All rules that could fit a URL: each suffix of its host with each start of its path that ends in ``/``."""
    labels, steps = F.split(host, r"\."), F.split(path, "/")

    def numbers(most: Column) -> Column:
        return F.when(most > 0, F.sequence(F.lit(1), most)).otherwise(F.array().cast("array<int>"))

    def with_paths(n: Column) -> Column:
        suffix = F.array_join(F.slice(labels, -n, n), ".")
        starts = numbers(F.least(F.size(steps) - 1, F.lit(most_slashes)))
        return F.transform(starts, lambda m: F.concat(suffix, F.array_join(F.slice(steps, 1, m), "/"), F.lit("/")))

    return F.flatten(F.transform(numbers(F.least(F.size(labels), F.lit(most_labels))), with_paths))


def _bit_places(key: Column, level: int, hashes: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


def _bloom_filter(keys: DataFrame, n: int, level: int, false_share: float) -> Callable[[Column], Column]:
    """A test for membership in ``keys`` that is wrong for about ``false_share`` of other keys."""
    hashes = max(1, round(-math.log2(false_share)))
    bits = max(64, math.ceil(n * hashes / math.log(2)))
    places = keys.select(F.explode(F.array(*_bit_places(F.col("key"), level, hashes, bits))).alias("place"))
    words = places.groupBy(F.expr("int(place div 64)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")
    )
    table = [0] * (bits // 64 + 1)
    for word, value in words.collect():  # a few bits per key of the list
        table[word] = value
    constant = F.from_json(F.lit(json.dumps(table)), "array<bigint>")

    def test(key: Column) -> Column:
        found = F.lit(True)
        for place in _bit_places(key, level, hashes, bits):
            word = F.get(constant, F.floor(place / 64).cast("int"))
            found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
        return found

    return test


def exact_membership(spark: SparkSession, listed: DataFrame, universe: DataFrame) -> Callable[[Column], Column]:
    """A join-free test whether a ``key`` of ``universe`` is in ``listed``; undefined for other keys.

    Both tables have one column ``key``; ``universe`` may repeat keys. The first level is
    sized so that about as many keys slip through as are listed, the others let half through.
    """
    inside = stored(spark, listed.distinct(), "url-level")
    outside = stored(spark, universe.distinct().join(inside, "key", "left_anti"), "url-universe")
    n, others = inside.count(), outside.count()
    false_share = min(0.5, n / max(others, 1) / math.sqrt(2)) or 0.5
    tests: list[Callable[[Column], Column]] = []
    while n:
        test = _bloom_filter(inside, n, len(tests), false_share)
        tests.append(test)
        slipped = stored(spark, outside.filter(test(F.col("key"))), "url-level")
        inside, outside, n, false_share = slipped, inside, slipped.count(), 0.5

    def member(key: Column) -> Column:
        # Passing every level means being among the keys of the last; failing one means the opposite of its keys.
        answer: Column = F.lit(len(tests) % 2 == 1)
        for level in range(len(tests), 0, -1):
            answer = F.when(tests[level - 1](key), answer).otherwise(F.lit(level % 2 == 0))
        return answer

    return member


def judge_urls(
    spark: SparkSession, pages: DataFrame, block: Sequence[str], allow: Sequence[str], default: str = "allow"
) -> DataFrame:
    """Judge every ``url`` of ``pages`` (``page_id``, ``url``) by the longest rule that fits.

    A rule such as ``example.com/de/`` is a host and a path that ends in ``/``; it fits the
    host and its subdomains where the URL's path begins with the rule's. Among rules of equal
    length the later in alphabetical order wins; a rule in both lists blocks. Returns
    ``(page_id, host, path, rule, verdict)``; without a fitting rule ``rule`` is null and
    ``verdict`` is ``default``. Null and malformed URLs have an empty host and path and fit none.
    """
    rules = [*block, *allow]
    if bad := [r for r in rules if not r.endswith("/") or r.startswith("/")]:
        raise ValueError(f"not a host followed by a path that ends in a slash: {bad}")
    most_labels = max((r.split("/")[0].count(".") + 1 for r in rules), default=0)
    most_slashes = max((r.count("/") for r in rules), default=0)
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = parts.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), most_labels, most_slashes))
    universe = stored(spark, keyed.select(F.explode("keys").alias("key")).distinct(), "url-keys")

    def listed(rules: Sequence[str]) -> DataFrame:
        return spark.range(1).select(F.explode(F.array(*map(F.lit, rules)).cast("array<string>")).alias("key"))

    blocked = exact_membership(spark, listed(block), universe)
    allowed = exact_membership(spark, listed(allow), universe)
    fitting = F.filter("keys", lambda k: blocked(k) | allowed(k))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))))
    return keyed.withColumn("rule", longest["key"]).select(
        "page_id", "host", "path", "rule",
        F.when(F.col("rule").isNull(), F.lit(default)).when(blocked(F.col("rule")), F.lit("block")).otherwise(F.lit("allow")).alias("verdict"),
    )
