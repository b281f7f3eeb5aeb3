"""A graph document container stored as files, Parquet unless another format is chosen.

A container is one folder holding vertex and edge documents side by side. Its
``_layout`` sub-folder records the document schema and, for a keyed container,
the partition key and bucket count. Documents of a keyed container are laid
out as ``_pk_bucket=<b>/`` folders with ``b = pmod(xxhash64(key), buckets)``:
a read of one key value adds the bucket predicate, so Spark's partition pruning
lists and scans only that bucket's files.

The bucket count is fixed when the container is created and kept with the
data; a key value never spreads over buckets, however hot it is. Writes
rebalance rows by bucket, and AQE splits a hot bucket over several tasks.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from vertexflow.functions.encoding import restore_edge_ids, shorten_edge_ids
from vertexflow.sources.tables import list_dirs, path_exists, read_small_file, write_small_file

BUCKET_COLUMN = "_pk_bucket"
LAYOUT_DIR = "_layout"
DEFAULT_BUCKETS = 64
PARQUET_OPTIONS = {"compression": "snappy"}


@dataclass(frozen=True)
class Container:
    path: str
    schema: StructType
    partition_key: str | None = None
    buckets: int = DEFAULT_BUCKETS
    #: Buckets that still lie in the folder of an earlier snapshot; all others lie in ``path``.
    elsewhere: dict[int, str] = field(default_factory=dict)
    #: A file format that Spark reads and writes, and the options for both.
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=lambda: dict(PARQUET_OPTIONS))

    def bucket_of(self, key_value) -> "F.Column":
        return F.pmod(F.xxhash64(F.lit(key_value).cast("string")), F.lit(self.buckets))


def _layout_versions(spark: SparkSession, path: str) -> list[str]:
    return [d for d in list_dirs(spark, f"{path}/{LAYOUT_DIR}") if d.startswith("v=")]


def _write_layout(spark: SparkSession, c: Container) -> None:
    """Add a layout record; records are versioned and never rewritten."""
    layout = {
        "schema": json.loads(c.schema.json()),
        **{name: getattr(c, name) for name in ("partition_key", "buckets", "elsewhere", "format", "options")},
    }
    version = len(_layout_versions(spark, c.path))
    write_small_file(spark, f"{c.path}/{LAYOUT_DIR}/v={version:06d}/layout.json", json.dumps(layout))


def open_container(spark: SparkSession, path: str) -> Container:
    """Open an existing container by reading its newest layout record."""
    versions = _layout_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"{path} holds no container layout")
    layout = json.loads(read_small_file(spark, f"{path}/{LAYOUT_DIR}/{max(versions)}/layout.json"))
    return Container(
        path=path,
        schema=StructType.fromJson(layout["schema"]),
        partition_key=layout["partition_key"],
        buckets=int(layout["buckets"]),
        elsewhere={int(b): p for b, p in layout.get("elsewhere", {}).items()},
        format=layout.get("format", "parquet"),
        options=layout.get("options", dict(PARQUET_OPTIONS)),
    )


def create_container(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_key: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> Container:
    """Create an empty container for documents of ``schema`` at a new path.

    ``options`` are those of Spark's reader and writer for ``format``; Parquet is compressed with Snappy by default.
    """
    if partition_key is not None and partition_key not in schema.fieldNames():
        raise ValueError(f"partition key {partition_key!r} is not a document field")
    if path_exists(spark, path):
        raise FileExistsError(f"{path} already exists; a container is created at a new path")
    if options is None:
        options = dict(PARQUET_OPTIONS) if format == "parquet" else {}
    c = Container(path, schema, partition_key, buckets, format=format, options=options)
    _write_layout(spark, c)
    return c


def _merged_schema(a: StructType, b: StructType) -> StructType:
    have = {f.name: f for f in a.fields}
    out = StructType(list(a.fields))
    for f in b.fields:
        if f.name in have:
            if have[f.name].dataType != f.dataType:
                raise TypeError(f"field {f.name!r} is {have[f.name].dataType} in the container, {f.dataType} here")
        else:
            out = out.add(f.name, f.dataType, True)
    return out


def bucket_column(c: Container) -> "F.Column":
    """The bucket of a document, from its partition key."""
    return F.pmod(F.xxhash64(F.col(c.partition_key).cast("string")), F.lit(c.buckets))


def _to_layout(c: Container, docs: DataFrame) -> DataFrame:
    """Add the bucket column and group rows by bucket for the write.

    ``rebalance`` lets AQE split the partition of a hot bucket over several
    tasks (and files) and merge small ones, so one popular key never funnels
    through a single writer and a cold bucket does not become many tiny files.
    """
    if not c.partition_key:
        return docs
    short = shorten_edge_ids(docs.withColumn(BUCKET_COLUMN, bucket_column(c)))
    return restore_edge_ids(short.hint("rebalance", BUCKET_COLUMN))


def _write(c: Container, docs: DataFrame, mode: str = "append", staying: DataFrame | None = None) -> None:
    """Write ``docs`` grouped by bucket, and ``staying`` as they come: documents read from a layout with the same buckets."""
    laid_out = _to_layout(c, docs)
    if staying is not None:
        laid_out = laid_out.unionByName(staying.withColumn(BUCKET_COLUMN, bucket_column(c)))
    writer = laid_out.write.mode(mode).format(c.format).options(**c.options)
    if c.partition_key:
        writer = writer.partitionBy(BUCKET_COLUMN)
    writer.save(c.path)


def append_documents(spark: SparkSession, c: Container, docs: DataFrame, staying: DataFrame | None = None) -> Container:
    """Append documents; new fields widen the container's schema.

    Returns the container with its (possibly widened) schema. An existing id is
    not looked up: appending the same document twice stores it twice. ``staying`` are more documents with the same
    fields, read from a container that has them in the same buckets; they are not grouped by bucket again.
    """
    merged = _merged_schema(c.schema, docs.schema)
    _write(c, docs, staying=staying)
    if merged != c.schema:
        c = replace(c, schema=merged)
        _write_layout(spark, c)
    return c


def write_snapshot(spark: SparkSession, like: Container, path: str, docs: DataFrame) -> Container:
    """Write ``docs`` as a complete new container at ``path`` with ``like``'s layout.

    ``path`` must be new (or an empty container just created there); the
    snapshot being read is never written over.
    """
    if path_exists(spark, path) and path != like.path:
        raise FileExistsError(f"{path} already exists; snapshots go to new paths")
    c = replace(like, path=path, schema=_merged_schema(like.schema, docs.schema), elsewhere={})
    _write(c, docs)
    if c.path != like.path or c.schema != like.schema:
        _write_layout(spark, c)
    return c


def rewrite_buckets(
    spark: SparkSession, current: Container, path: str, docs: DataFrame, buckets: set[int], staying: DataFrame | None = None
) -> Container:
    """A new snapshot at ``path`` in which the given buckets hold their part of ``docs`` and ``staying``.

    All other buckets stay where they are, and the snapshot's layout record says where that is. Documents
    in other buckets are not written. ``staying`` are documents of ``current`` that keep their key; they are
    written from where they are read, without being grouped by bucket again.
    """
    if not current.partition_key:
        raise ValueError("container has no partition key")
    if path_exists(spark, path):
        raise FileExistsError(f"{path} already exists; snapshots go to new paths")
    kept = {b: current.elsewhere.get(b, current.path) for b in range(current.buckets) if b not in buckets}
    c = replace(current, path=path, elsewhere=kept)
    moving, unmoved = [d and d.filter(bucket_column(c).isin(*buckets)).select(*c.schema.fieldNames()) for d in (docs, staying)]
    _write(c, moving, "errorifexists", unmoved)
    _write_layout(spark, c)
    return c


def _scan(spark: SparkSession, c: Container) -> DataFrame:
    """All documents with their bucket; one scan for each folder that holds some of the buckets."""
    if not c.elsewhere:
        return _scan_folder(spark, c)
    homes = {p: [b for b, home in c.elsewhere.items() if home == p] for p in c.elsewhere.values()}
    parts = [_scan_folder(spark, replace(c, path=p)).filter(F.col(BUCKET_COLUMN).isin(*b)) for p, b in homes.items()]
    return reduce(DataFrame.union, parts, _scan_folder(spark, c))


def _scan_folder(spark: SparkSession, c: Container) -> DataFrame:
    schema = c.schema
    if c.partition_key:
        schema = StructType(list(schema.fields)).add(BUCKET_COLUMN, IntegerType(), True)
    try:
        return spark.read.schema(schema).format(c.format).options(**c.options).load(c.path)
    except Exception as err:  # no document written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_documents(spark: SparkSession, c: Container, buckets: set[int] | None = None) -> DataFrame:
    """Every document, or those of the given buckets, in the container's schema order."""
    df = _scan(spark, c)
    return (df if buckets is None else df.filter(F.col(BUCKET_COLUMN).isin(*buckets))).select(*c.schema.fieldNames())


def read_partition(spark: SparkSession, c: Container, key_value: str | None) -> DataFrame:
    """Documents whose partition key equals ``key_value`` exactly; null matches nothing.

    The bucket predicate is on the partition column, so only that bucket's
    folder is listed and read; the key predicate is pushed into the Parquet scan.
    """
    if not c.partition_key:
        raise ValueError("container has no partition key")
    df = _scan(spark, c)
    if key_value is None:
        return df.limit(0).select(*c.schema.fieldNames())
    bucket = c.bucket_of(key_value)
    return df.filter((F.col(BUCKET_COLUMN) == bucket) & (F.col(c.partition_key) == F.lit(key_value))).select(
        *c.schema.fieldNames()
    )
