"""Split partition keys that hold too many documents into numbered parts.

A store limits how much one partition key may hold. Here the documents of a key are put in order and cut
into parts of a fixed size, and (key, part) takes the place of the key. A directory holds the
first and last id of every part, so a document is still found by key and id. Keys of any size are numbered in
several tasks. Only keys that need several parts are put in order; the
documents of all others stay in their bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vertexflow.config import new_run_dir
from vertexflow.operators.id_filter import split_by_ids
from vertexflow.plans.graph_load import GRAPH_LOAD_KEYED_SQL
from vertexflow.sources.container import Container, append_documents, create_container, read_documents
from vertexflow.sources.tables import write_table

PART, SLOT = "part", "_key_part"


@dataclass(frozen=True)
class SplitContainer:
    """A container laid out by key and part, and the table of its parts: ``key, part, first_id, last_id, documents``."""

    container: Container
    key: str
    directory_path: str

    def directory(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.directory_path)


def _slot(key: Column, part: Column) -> Column:
    """The text that a document is laid out by: its key for part 0, so that it keeps its bucket, else part and key."""
    return F.when(part == 0, key).otherwise(F.concat(part.cast("string"), _text(key)))


def _text(key: Column) -> Column:
    """A text for every key; a null key has one of its own."""
    return F.coalesce(F.concat(F.lit("="), key), F.lit(""))


def numbered_parts(spark: SparkSession, documents: DataFrame, key: str, size: int) -> DataFrame:
    """Add ``part``: 0 for the first ``size`` documents of each ``key`` value, 1 for the next, and so on.

    Documents are ordered by ``id``, then by their other columns from left to right, nulls first. A null key is a value of its own.
    """
    if size < 1:
        raise ValueError(f"a part holds at least one document, not {size}")
    order = ["id", *[c for c in documents.columns if c not in ("id", key)]]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "key-ranges")
    # Copies of a document may come in any order; a number of their own spreads them over several ranges.
    dealt = documents.withColumn("__copy", F.monotonically_increasing_id()).repartitionByRange(ranges, key, *order, "__copy")
    # Within a range these numbers are consecutive, in the order of the rows; the next range starts at the next 2^33.
    placed = dealt.drop("__copy").sortWithinPartitions(key, *order).withColumn("__at", F.monotonically_increasing_id())
    write_table(placed, f"{path}/rows")
    rows = spark.read.schema(placed.schema).parquet(f"{path}/rows").withColumn("__range", F.shiftright("__at", 33))

    spans = rows.groupBy(F.col(key).alias("__key"), F.col("__range").alias("__in")).agg(F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    whole = Window.partitionBy("__key")
    before = whole.orderBy("__in").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("__earlier", F.coalesce(F.sum("__rows").over(before), F.lit(0))).withColumn("__total", F.sum("__rows").over(whole))
    # Keys with one part need no number. The others are few, and stored so that Spark knows it when it plans the join.
    write_table(spans.filter(F.col("__total") > size).drop("__rows", "__total"), f"{path}/spans")
    spans = spark.read.parquet(f"{path}/spans")
    numbered = rows.join(spans, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__range") == F.col("__in")), "left")
    part = F.floor((F.col("__at") - F.col("__first") + F.col("__earlier")) / size)
    return numbered.select(*documents.columns, F.coalesce(part, F.lit(0)).cast("int").alias(PART))


def split_hot_keys(spark: SparkSession, source: Container, path: str, size: int = 1000) -> SplitContainer:
    """Write ``source``'s documents to a new container below ``path`` in which no part holds more than ``size``."""
    key = source.partition_key
    if not key:
        raise ValueError("container has no partition key")
    stored = read_documents(spark, source).withColumn("__key", _text(F.col(key)))
    large = stored.groupBy("__key").count().filter(F.col("count") > size).select("__key")
    # All documents of a key fall to the same side, so that each key is numbered as a whole.
    hot, cold = [d.drop("__key") for d in split_by_ids(stored, ["__key"], large)]
    hot, cold = [
        d.withColumn(SLOT, _slot(F.col(key), F.col(PART)))
        for d in (numbered_parts(spark, hot, key, size), cold.withColumn(PART, F.lit(0)))
    ]
    c = create_container(spark, f"{path}/documents", hot.schema, partition_key=SLOT, buckets=source.buckets)
    c = append_documents(spark, c, hot, staying=cold)
    parts = read_documents(spark, c).groupBy(F.col(key).alias("key"), PART).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("documents")
    )
    write_table(parts.repartitionByRange("key", PART).sortWithinPartitions("key", PART), f"{path}/directory")
    return SplitContainer(c, key, f"{path}/directory")


def find_document(spark: SparkSession, split: SplitContainer, key: str | None, document_id: str) -> DataFrame:
    """The documents of one key and id, read from no other buckets than those of the parts that can hold it.

    An id whose copies cross the end of a part lies in several parts, each of them full of it but for the first and last.
    """
    c = split.container
    own = split.directory(spark).filter(F.col("key").eqNullSafe(F.lit(key))).filter(F.lit(document_id).between(F.col("first_id"), F.col("last_id")))
    buckets = own.select(F.pmod(F.xxhash64(_slot(F.col("key"), F.col(PART))), F.lit(c.buckets)).alias("b")).distinct()
    held = read_documents(spark, c, {r.b for r in buckets.collect()})
    return held.filter(F.col(split.key).eqNullSafe(F.lit(key)) & (F.col("id") == document_id)).drop(SLOT)


# DuckDB statement for the keyed container's documents with their parts. DuckDB orders text by its UTF-8 bytes, as Spark does.
CONTAINER_SPLIT_HOT_KEYS_SQL = f"""
SELECT *, CAST((row_number() OVER (PARTITION BY name ORDER BY id NULLS FIRST, label NULLS FIRST, _sinkPartition NULLS FIRST,
       since NULLS FIRST, _isEdge NULLS FIRST, _vertexId NULLS FIRST, _sink NULLS FIRST) - 1) // 1000 AS INTEGER) AS part
FROM ({GRAPH_LOAD_KEYED_SQL})
"""
