"""Near-duplicate documents by circulant MinHash, banding and exact verification.

1. One pass over the texts gives each document's shingle-set digest and band
   keys. Documents with equal sets are merged first, so a text copied a million
   times goes on as one row.
2. Documents that share a band key are compared with the lowest id of that
   bucket, on their full sets. Links join documents into components.
3. A bucket whose members are still in several components gets compared in
   full, in blocks of bounded size whose overlaps come from a matrix product;
   only links that merge components leave a task. No link between different
   texts is lost in a bucket, and no list of all its pairs is ever built.

At 85 % similarity, 16 bands of 4 coordinates miss a pair with a chance of
about 1 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import minhash
from sparkmine.llm.words import id_and_text, text_slices
from sparkmine.operators.graph import component_labels
from sparkmine.session import checkpointed
from sparkmine.sources.tables import table_path

#: Most shingles that one block of an unsettled bucket holds on average.
BLOCK_SHINGLES = 400_000
BLOCK_MEMBERS = 256


def _fingerprints(words_per_shingle: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            sets = [minhash.shingles(t, words_per_shingle) for t in texts]
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            digests: list = [None] * len(sets)
            if full:
                found = minhash.band_keys(minhash.signatures([sets[i] for i in full], bands * rows), bands)
                for i, row in zip(full, found.view(np.int64), strict=True):
                    keys[i], digests[i] = row, minhash.set_digest(sets[i])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "keys"])

    return run


def _shingle_sets(words_per_shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            sets = [minhash.shingles(t, words_per_shingle).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())],
                                             ["id", "hashes"])

    return run


def _verify(min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a_sets, b_sets = batch.column("a_set"), batch.column("b_set")
            keep = [minhash.linked(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64),
                                   min_percent) for a, b in zip(a_sets, b_sets, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _compare_block(min_percent: int):
    def run(table: pa.Table) -> pa.Table:
        links = minhash.spanning_links(
            table["id"].to_pylist(), [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()],
            table["component"].to_pylist(), min_percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    a = sets.select(F.col("id").alias("a"), F.col("hashes").alias("a_set"))
    b = sets.select(F.col("id").alias("b"), F.col("hashes").alias("b_set"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "a_set", "b_set")


def near_duplicate_components(docs: DataFrame, words_per_shingle: int = 5, min_percent: int = 80,
                              bands: int = 20, rows: int = 4, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their shingle sets' Jaccard similarity is at
    least ``min_percent``; ``component_id`` is the lowest id reachable over
    links and ``kept`` marks the document with that id. Null and empty texts
    have no shingles and stay alone. Rows without an id link nothing and are
    kept; rows repeated under one id are one document, kept or dropped together.
    """
    plain = id_and_text(docs, id_col, text_col)
    prints = checkpointed(plain.mapInArrow(
        _fingerprints(words_per_shingle, bands, rows),
        "doc_id long, n_shingles long, digest binary, keys array<long>"))
    named = prints.filter(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    texts = (named.groupBy("digest")
             .agg(F.min(F.struct("doc_id", "n_shingles", "keys")).alias("r"))
             .select("digest", F.col("r.doc_id").alias("id"), F.col("r.n_shingles").alias("n"), "r.keys"))
    members = texts.select("id", "n", F.explode("keys").alias("key"))
    buckets = members.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    shared = checkpointed(members.join(buckets.filter("size > 1"), "key"))
    pairs = shared.filter("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    wanted = shared.select(F.col("id").alias("doc_id")).distinct()
    sets = checkpointed(plain.join(wanted, "doc_id", "left_semi").mapInArrow(
        _shingle_sets(words_per_shingle), "id long, hashes binary").dropDuplicates(["id"]))
    links = checkpointed(_with_sets(pairs, sets).mapInArrow(_verify(min_percent), "a long, b long"))

    labels = component_labels(links, "a", "b").withColumnRenamed("node", "id")
    placed = (shared.filter("size > 2").join(labels, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    open_buckets = (placed.groupBy("key")
                    .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                         F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES),
                                    F.ceil(F.count("*") / BLOCK_MEMBERS)).alias("blocks"))
                    .filter("low < high").select("key", "blocks"))
    # A member of block b meets every block once: task (i, j) holds blocks i and j.
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    tasks = (placed.join(open_buckets, "key")
             .select("id", "component", "key", own.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
             .select("id", "component", "key", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j")))
    more = (tasks.join(sets, "id").groupBy("key", "i", "j")
            .applyInArrow(_compare_block(min_percent), "a long, b long"))
    final = component_labels(links.unionByName(more), "a", "b").withColumnRenamed("node", "id")
    classes = (texts.select("digest", "id").join(final, "id", "left")
               .select("digest", F.coalesce("component", "id").alias("component_id")))
    return (prints.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share 85 % of their three-word shingles."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicate_components(docs, words_per_shingle=3, min_percent=85, bands=16, rows=4)
