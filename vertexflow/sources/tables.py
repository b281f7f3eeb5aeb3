"""Parquet tables of the defined zone: read one, write one.

Writers never replace or remove data: a plain write fails when the target
exists, and :func:`write_once` (for outputs a replayed job writes again) keeps
a finished table and moves a new one into place only once it is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    The scan is lazy: later filters and projections are pushed into it.
    """
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Snappy-compressed Parquet (by default only to a new path)."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def numbered_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders ``<root>/<name>-000001``, ``-000002`` and so on, in order."""
    return [f"{root.rstrip('/')}/{d}" for d in list_dirs(spark, root) if d.startswith(f"{name}-") and d[len(name) + 1 :].isdigit()]


def next_folder(spark: SparkSession, root: str, name: str) -> str:
    """The first unused of these folders, for a job that starts afresh beside what earlier runs left."""
    used = numbered_folders(spark, root, name)
    return f"{root.rstrip('/')}/{name}-{int(used[-1].rsplit('-', 1)[1]) + 1 if used else 1:06d}"


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file (metadata, never table data); fails if it exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file written by :func:`write_small_file`."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def move_into_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename a finished table's folder to ``target``, which must not exist yet."""
    fs, dst = _fs(spark, target)
    if fs.exists(dst):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(dst.getParent())
    if not fs.rename(_fs(spark, source)[1], dst):
        raise OSError(f"could not move {source} to {target}")


def copy_table(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small finished table's folder to ``target``, which must not exist yet."""
    fs, dst = _fs(spark, target)
    if fs.exists(dst):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(dst.getParent())
    src_fs, src = _fs(spark, source)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    hadoop.FileUtil.copy(src_fs, src, fs, dst, False, spark.sparkContext._jsc.hadoopConfiguration())


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless a finished write is already there; True when written.

    Used for outputs tied to one unit of work, such as a micro-batch. Each
    attempt writes to a folder of its own in ``_attempts`` beside the target
    (readers skip it) and is renamed once complete, so a replay finds either the
    whole output or none. A folder at ``path`` that no finished write made is an error.
    """
    spark = df.sparkSession
    if is_committed(spark, path):
        return False
    attempt = f"{path.rstrip('/').rsplit('/', 1)[0]}/_attempts/{uuid.uuid4().hex}"
    write_table(df, attempt)
    move_into_place(spark, attempt, path)
    return True
