"""Streaming sources over table folders and an idempotent versioned sink.

Streams read new Parquet files of a table as they land. Each micro-batch's
result is written as a new version of a target table, named after the batch
id and built from the last version committed before it. If a batch is
replayed after a failure, it rebuilds the same version from the same
predecessor, so nothing is counted twice; the stream's checkpoint records
which files each batch read, so nothing is lost.
"""

from __future__ import annotations

import json
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkmine.session import file_versions, is_file, list_children, path_exists, read_marker, write_marker
from sparkmine.sources.tables import ROW_POS, row_position, table_path


def read_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``data_dir``, with their positions.

    Adds ``_row_pos``, the row's place in the table as batch jobs see it.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    else:
        stream = reader.parquet(path)
    return stream.withColumn(ROW_POS, row_position())


def current_state(spark: SparkSession, root: str, table: str) -> str:
    """The folder under ``root`` whose state still fits the files at ``table``.

    Each state remembers the size and time of the files it was built from. New
    files continue it; once a file has been rewritten or removed, its old rows
    can't be taken out again, so a new state is started beside it.
    """
    files = file_versions(spark, table)
    for number in count():
        folder = f"{root}/state-{number}"
        known = json.loads(read_marker(spark, f"{folder}/files.json") or "{}")
        if all(files.get(file) == version for file, version in known.items()):
            break
    write_marker(spark, f"{folder}/files.json", json.dumps(files))
    return folder


class VersionedTable:
    """A table kept as versions ``v=<batch id>``, each committed by a marker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        if not path_exists(self.spark, self.root):
            return []
        return sorted(int(n[2:]) for n in list_children(self.spark, self.root)
                      if n.startswith("v=") and path_exists(self.spark, f"{self.root}/{n}/_COMMITTED"))

    def before(self, batch_id: int) -> DataFrame | None:
        """The last version committed by an earlier batch, if any."""
        earlier = [v for v in self._versions() if v < batch_id]
        return self._read(earlier[-1]) if earlier else None

    def latest(self) -> DataFrame | None:
        versions = self._versions()
        return self._read(versions[-1]) if versions else None

    def commit(self, batch_id: int, df: DataFrame) -> None:
        target = f"{self.root}/v={batch_id}"
        df.write.mode("overwrite").parquet(f"{target}/data")
        write_marker(self.spark, f"{target}/_COMMITTED", str(batch_id))

    def _read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/v={version}/data")


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every file available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
