"""Intermediate tables in the folder all executors share, and small fixed-size summaries of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.config import new_run_dir


_ROWS_PER_BATCH = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Send at most 1000 texts at a time to Python in this session, if it is set to send more.

    Texts can be long, and a batch is held several times: in the JVM, by Arrow and by numpy.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting, "10000")) <= _ROWS_PER_BATCH:
        spark.conf.set(setting, str(_ROWS_PER_BATCH))


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    The returned table has no lineage, so a lost executor never replays what made it.
    """
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Least and greatest size of a bit table, as powers of 2: 8 kB and 16 MB.
_TABLE_BITS = (16, 27)


def bit_table(ids: DataFrame) -> np.ndarray:
    """A table in which two bits of every value in the long column ``id`` are set.

    It has 16 bits for each id, and 16 MB at most. Then it lets through more ids that it was not given.
    """
    size = min(max((16 * ids.count() + 1).bit_length(), _TABLE_BITS[0]), _TABLE_BITS[1])
    halves = ids.select(F.explode(F.array("id", F.shiftrightunsigned("id", 32))).alias("half"))
    words = (
        halves.select(F.col("half").bitwiseAND(F.lit((1 << size) - 1)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).cast("int").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (size - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint32)


def may_hold(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``ids`` may be in a bit table; those that are in it always may."""
    found = np.ones(len(ids), bool)
    for half in (ids, ids >> np.uint64(32)):
        bit = half & np.uint64(32 * len(table) - 1)
        found &= (table[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & 1 == 1
    return found


def rows_where(docs: DataFrame, model: object, keep: Callable[[object, pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is kept, with all their columns and without a shuffle.

    ``keep(model, texts)`` says for a column of texts which to keep; ``model`` is sent to
    every executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(shared.value, batch.column(at)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
