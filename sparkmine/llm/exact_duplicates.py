"""Exact duplicates by an extendible-hash index of the texts, kept on shared files.

1. Every text, its white space evened out, gets a 64-bit key.
2. The index's directory starts as one bucket. A bucket with too many keys is
   split by their next leading bit, which doubles the directory there and
   leaves small buckets alone. A bucket is a range of keys; its owner task
   sorts its entries and writes them to one file.
3. The entries of a key form a chain, one for each different text: texts are
   compared byte by byte, so two that share a key stay apart.

Copies of a text are counted where they lie before anything is shuffled, so a
text that fills a third of the corpus is one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import new_run_dir
from sparkmine.sources.tables import table_path

#: Most keys of one bucket.
BUCKET_KEYS = 250_000


def even_spaces(text: Column) -> Column:
    """The text with each run of white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def split_buckets(keys: list[int], capacity: int) -> list[int]:
    """Bucket of each directory slot, given the keys in each.

    The number of slots is a power of two. A range of slots stays one bucket if
    its entries fit, and is halved otherwise.
    """
    buckets, number = [0] * len(keys), 0
    ranges = [(0, len(keys))]
    while ranges:
        low, high = ranges.pop()
        if high - low > 1 and sum(keys[low:high]) > capacity:
            middle = (low + high) // 2
            ranges += [(middle, high), (low, middle)]
        else:
            buckets[low:high] = [number] * (high - low)
            number += 1
    return buckets


def bucket_directory(keys: DataFrame, capacity: int) -> tuple[Column, DataFrame, int]:
    """How a key gives its slot, the bucket of each slot, and the number of buckets.

    ``keys`` holds the distinct values of ``key``.
    """
    # Three bits more than even buckets need leave room for uneven ones.
    bits = max(keys.count() // capacity, 1).bit_length() + 3
    slot = F.shiftrightunsigned("key", 64 - bits).cast("int")
    held = {r["slot"]: r["n"] for r in keys.groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).collect()}
    buckets = split_buckets([held.get(i, 0) for i in range(1 << bits)], capacity)
    return slot, keys.sparkSession.createDataFrame(list(enumerate(buckets)), "slot int, bucket int"), buckets[-1] + 1


def exact_duplicates(docs: DataFrame, folder: str, capacity: int = BUCKET_KEYS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal if they are so after ``even_spaces``. ``keep_id`` is the
    lowest id among the rows of a text and ``kept`` marks the row with that id;
    rows repeated under it are kept together. A row without an id is kept only
    if no row of its text has one. ``folder`` is a new folder that all workers
    see; the rows' keys and the index, one entry per different text, stay there.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), even_spaces(F.col(text_col)).alias("text"))
    keyed = plain.withColumn("key", F.xxhash64("text"))
    sha256 = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    keyed.select("doc_id", "key", sha256).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    slot, directory, buckets = bucket_directory(rows.select("key").distinct(), capacity)
    entries = (keyed.groupBy("key", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("key", sha256, "keep_id", "group_size", slot.alias("slot")))
    # The directory has a few slots per bucket, far fewer than there are texts.
    (entries.join(F.broadcast(directory), "slot").drop("slot").repartitionById(buckets, F.col("bucket"))
     .sortWithinPartitions("key").write.parquet(f"{folder}/index"))
    index = spark.read.parquet(f"{folder}/index")
    return (rows.join(index, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by equal text."""
    return exact_duplicates(spark.read.parquet(table_path(data_dir, "documents")), new_run_dir(spark, "text_index"))


# Result SQL (DuckDB).

DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM t WINDOW same AS (PARTITION BY text_sha256)
"""
