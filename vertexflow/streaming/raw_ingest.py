"""Convert raw delimited files as they arrive, each exactly once, resuming after a stop.

Spark's built-in file stream source skips names starting with ``_`` and reads
lines without their file positions, so arrivals are discovered by a small
streaming data source:

* ``latestOffset`` lists the raw root and appends files it has not seen to an
  append-only discovery log in the query's folder (one log file per
  discovery); the offset is the number of logged files. Spark's own offset log
  then pins every micro-batch to a fixed range of logged files, so a restarted
  query replays a batch over exactly the same files.
* ``read`` returns the lines of one byte range of a file, so a large file is
  read by several tasks.

Each micro-batch is handled by ``foreachBatch``: its lines are numbered and
parsed exactly as the batch copy does, each new file's good records are
written to its own table, bad records to the quarantine, and the field rows to
``fields/batch_id=<n>``; a replayed batch keeps whatever it already committed.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from vertexflow.plans import raw_zone
from vertexflow.sources import rawzone as rz
from vertexflow.sources.tables import write_once

# Reader objects are pickled to executors; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_NAME = "vertexflow_raw_files"
LINE_SCHEMA = "file_path string, block_start bigint, idx bigint, line string"


def _fs_and_path(uri: str):
    return rz.arrow_filesystem(uri)


class _Chunk(InputPartition):
    def __init__(self, rel: str, uri: str, start: int, length: int):
        self.rel, self.uri, self.start, self.length = rel, uri, start, length


class _RawFilesReader(DataSourceStreamReader):
    def __init__(self, root: str, log_dir: str, chunk_bytes: int):
        self.root = root.rstrip("/")
        self.log_dir = log_dir.rstrip("/")
        self.chunk_bytes = chunk_bytes

    def _log(self) -> list[dict]:
        from pyarrow import fs as pafs

        fs, base = _fs_and_path(self.log_dir)
        fs.create_dir(base, recursive=True)
        entries = []
        infos = [i for i in fs.get_file_info(pafs.FileSelector(base)) if i.type == pafs.FileType.File]
        for info in sorted(infos, key=lambda i: i.base_name):
            if not info.base_name.endswith(".json"):
                continue
            with fs.open_input_stream(info.path) as fh:
                entries.extend(json.loads(fh.read().decode("utf-8")))
        return entries

    def _listing(self) -> dict[str, tuple[str, int]]:
        from pyarrow import fs as pafs

        fs, base = _fs_and_path(self.root)
        scheme_prefix = self.root[: len(self.root) - len(base)] if self.root.endswith(base) else ""
        out = {}
        for info in fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True)):
            if info.type != pafs.FileType.File:
                continue
            rel = info.path[len(base):].lstrip("/")
            out[rel] = (scheme_prefix + info.path, int(info.size))
        return out

    def initialOffset(self) -> dict:
        return {"files": 0}

    def latestOffset(self) -> dict:
        known = self._log()
        seen = {e["rel"] for e in known}
        new = [(rel, uri, size) for rel, (uri, size) in sorted(self._listing().items()) if rel not in seen]
        if new:
            fs, base = _fs_and_path(self.log_dir)
            name = f"{base}/{len(known) + len(new):012d}.json"
            payload = json.dumps([{"rel": r, "uri": u, "size": s} for r, u, s in new]).encode("utf-8")
            with fs.open_output_stream(name) as fh:
                fh.write(payload)
        return {"files": len(known) + len(new)}

    def partitions(self, start: dict, end: dict):
        entries = self._log()[start["files"] : end["files"]]
        parts = []
        for e in entries:
            size = int(e["size"])
            for s in range(0, max(size, 1), self.chunk_bytes):
                if size > 0:
                    parts.append(_Chunk(e["rel"], e["uri"], s, min(self.chunk_bytes, size - s)))
        return parts

    def read(self, partition: _Chunk):
        """The lines starting in one byte range, as Arrow record batches."""
        import pandas as pd
        import pyarrow as pa

        block = pd.DataFrame(
            {
                "file_path": [partition.rel],
                "uri": [partition.uri],
                "block_start": [partition.start],
                "length": [partition.length],
            }
        )
        schema = pa.schema(
            [("file_path", pa.string()), ("block_start", pa.int64()), ("idx", pa.int64()), ("line", pa.string())]
        )
        for out in rz._read_chunk_lines([block]):
            yield pa.RecordBatch.from_pandas(out, schema=schema, preserve_index=False)

    def commit(self, end: dict) -> None:
        pass


class RawFilesSource(DataSource):
    """``spark.readStream.format("vertexflow_raw_files").option("path", root).option("log", dir)``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return LINE_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _RawFilesReader(
            self.options["path"], self.options["log"], int(self.options.get("chunkBytes", rz.READ_CHUNK_BYTES))
        )


@dataclass(frozen=True)
class IngestPaths:
    root: str

    @property
    def defined(self) -> str:
        return f"{self.root}/defined"

    @property
    def fields(self) -> str:
        return f"{self.root}/fields"

    def batch_work(self, batch_id: int) -> str:
        return f"{self.root}/work/batch_id={batch_id}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/ingest"

    @property
    def discovery_log(self) -> str:
        return f"{self.root}/_checkpoints/discovered"


def _process_batch(raw_root: str, paths: IngestPaths):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        work = paths.batch_work(batch_id)
        write_once(batch, f"{work}/lines")
        blocks = spark.read.parquet(f"{work}/lines")
        rels = [r["file_path"] for r in blocks.select("file_path").distinct().collect()]
        if not rels:
            return
        files = [rz.RawFile(rel, "", 0) for rel in sorted(rels)]
        result = raw_zone.copy_lines(
            spark, blocks, files, raw_root, paths.defined, work, quarantine_name=f"batch_id={batch_id}", replay=True
        )
        write_once(rz.field_rows(result.staged(spark)), f"{paths.fields}/batch_id={batch_id}")

    return run


def start(
    spark: SparkSession, raw_root: str, paths: IngestPaths, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Start converting files that arrive under ``raw_root``."""
    spark.dataSource.register(RawFilesSource)
    stream = (
        spark.readStream.format(SOURCE_NAME).option("path", raw_root).option("log", paths.discovery_log).load()
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (
        stream.writeStream.foreachBatch(_process_batch(raw_root, paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**trigger)
        .start()
    )


def ingested_fields(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Field rows of every file converted so far."""
    return spark.read.parquet(paths.fields).drop("batch_id")
