"""Words and hashed word n-grams of UTF-8 texts, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``bytes.split`` cuts exactly there, and
``bytes.lower`` changes A-Z only. Hashes are the same in every process.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

#: The same words for Spark's regular-expression functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one, so that near values end far apart."""
    out = values ^ (values >> np.uint64(30))
    out *= _MIX_A
    out ^= out >> np.uint64(27)
    out *= _MIX_B
    out ^= out >> np.uint64(31)
    return out


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` consecutive word hashes; empty if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for j in range(1, n):
        total *= _STEP
        total += hashes[j:j + count]
    return mix(total)


def text_slices(batches, max_bytes: int = 4_000_000):
    """Cut Arrow batches of (id, text as binary) into ``(ids, texts)`` lists.

    A slice ends once it holds ``max_bytes`` of text, so memory does not follow
    the number of rows in a batch; a null text counts as empty.
    """
    for batch in batches:
        ids, texts, held = [], [], 0
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py() or b""
            ids.append(i)
            texts.append(text)
            held += len(text)
            if held >= max_bytes:
                yield ids, texts
                ids, texts, held = [], [], 0
        if ids:
            yield ids, texts


def shard_count(texts, shard_bytes: int, least: int | None = None) -> int:
    """Into how many groups to deal the rows of ``id_and_text``, so that one task can hold a group.

    At least ``least``, or one for each shuffle partition, and more once these would pass ``shard_bytes`` of text.
    """
    from pyspark.sql import functions as F

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(least or int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // shard_bytes + 1)


def id_and_text(docs, id_col: str = "doc_id", text_col: str = "text"):
    """The two columns text jobs read: the id as a long and the text's UTF-8 bytes."""
    from pyspark.sql import functions as F

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text"))
