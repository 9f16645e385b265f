"""Token ids as Parquet files in id order, readable by column, row group and page.

Each row is one document with its ids as a list column. Ids are stored
dictionary-encoded while a column chunk's distinct ids fit the dictionary page,
and delta-encoded beyond that; row groups and pages have set sizes, and the
page index lets a reader fetch a few documents' ids, or only their lengths,
without reading the rest.

Null and empty texts are stored as the end id alone. Documents with equal ids
keep one row each. The files hold rows in ascending id order, null ids first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.tokens import ids_crc32, tokenizer_path, worker_encoder
from sparkmine.llm.words import id_and_text, text_slices
from sparkmine.session import new_run_dir
from sparkmine.sources.tables import table_path

ROW_GROUP_BYTES = 32 * 1024 * 1024
PAGE_ROWS = 2000


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        encoder = worker_encoder(path, end_id)
        for doc_ids, texts in text_slices(batches):
            ids = encoder.encode([t.decode("utf-8", "replace") for t in texts])
            lengths = np.array([len(i) for i in ids], np.int64)
            ends = np.cumsum(lengths)
            flat = pa.array(np.concatenate(ids).view(np.int32), pa.int32())
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), flat)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array([part] * len(ids), pa.int32()),
                 pa.array(before + ends - lengths, pa.int64()), pa.array(lengths, pa.int64()), lists],
                ["doc_id", "part", "part_start", "n_tokens", "ids"])
            before += int(ends[-1])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write ``doc_id, part, part_start, n_tokens, ids`` to ``path``.

    Part ``p`` holds the ``p``-th range of ids; ``part_start`` counts the ids
    before the document within its part.
    """
    ordered = (id_and_text(docs, id_col, text_col)
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    encoded = ordered.mapInArrow(
        _encode(tokenizer, end_id),
        "doc_id long, part int, part_start long, n_tokens long, ids array<int>")
    (encoded.write.option("compression", "zstd").option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", str(ROW_GROUP_BYTES))
     .option("parquet.page.row.count.limit", str(PAGE_ROWS)).parquet(path))


def read_token_lengths(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, part, start, n_tokens`` of all documents; the ids are not read.

    ``start`` is the number of ids of all documents before this one.
    """
    rows = spark.read.parquet(path).select("doc_id", "part", "part_start", "n_tokens")
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per written part, so this window and the broadcast stay small.
    offsets = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))
    return (rows.join(F.broadcast(offsets), "part")
            .select("doc_id", "part", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        sums = [ids_crc32(values[a:b].view(np.uint32)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), batch.column("part_start"),
             batch.column("n_tokens"), pa.array(sums, pa.int64())],
            ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, from the files."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    offsets = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))
    summed = rows.mapInArrow(
        _checksums, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return (summed.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                         output_dir: str | None = None) -> DataFrame:
    """Write all documents' byte-level token ids as Parquet and check them from the files."""
    path = output_dir or new_run_dir(spark, "document_tokens")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    write_token_files(docs, path, tokenizer or tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return read_token_checksums(spark, path)
