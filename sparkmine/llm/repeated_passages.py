"""Removing passages that occur earlier in the corpus, by relative Lempel-Ziv parsing.

The corpus is cut into reference blocks, the chunks of text that a task reads.
Each block is indexed by the hashes of its 20-word windows, every window once.
The indexes are brought together by hash range, which finds for every window of
every block where its words start earliest in the whole corpus. Each document
is then parsed greedily against these places: a factor runs on while the next
window continues at the next place of the same reference document. Windows
across the boundary of two factors have been looked up like all others, so a
passage that only becomes long enough there is found as well.

A window that is common to many documents is one entry per block, whichever
documents it stands in, so no range grows with the number of copies. Windows are
told apart by 64-bit hashes.

A document is known by its id and its text's hash, so rows that share an id, or
have none, are parsed each on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.shared_arrays import shard_of
from sparkmine.llm.words import hash_words, id_and_text, ngram_hashes, shard_count, text_slices
from sparkmine.sources.tables import table_path

WINDOW = 20
BLOCK_WORDS = 1_500_000
#: Most bytes of text whose repeated windows one task removes at a time.
SHARD_BYTES = 24_000_000
_NO_ID = np.iinfo(np.int64).max
_ENTRY = "shard int, found boolean, docs binary, counts binary, starts binary, hashes binary, sources binary, shifts binary"
_FIELDS = [f.split()[0] for f in _ENTRY.split(", ")]


def _planes(values: np.ndarray) -> bytes:
    """The values byte by byte, all first bytes first: near values then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unplanes(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def _keys(ids: list, texts: list[bytes]) -> np.ndarray:
    """Per row its id, the highest if null, and its text's hash as Spark's ``xxhash64`` gives it."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(t, seed=42) for t in texts), np.uint64, len(texts))
    return np.column_stack([np.array([_NO_ID if i is None else i for i in ids], np.int64), hashes.view(np.int64)])


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the place of each given key among them."""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(1)
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def _pack_keys(keys: np.ndarray) -> bytes:
    return _planes(keys.T.ravel())


def _unpack_keys(data: bytes) -> np.ndarray:
    return _unplanes(data, np.int64).reshape(2, -1).T


def _row(shard: int, keys: np.ndarray, doc: np.ndarray, start: np.ndarray, hashes=None, source=None,
         source_start=None) -> dict:
    """Packed windows, ordered by document (a place in ``keys``); with their reference if ``source`` is given."""
    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    found = source is not None
    return {"shard": int(shard), "found": found, "docs": _pack_keys(keys[doc[first]]),
            "counts": _planes(np.diff(np.r_[first, len(doc)]).astype(np.uint32)),
            "starts": _planes(start.astype(np.uint32)),
            "hashes": None if found else hashes.tobytes(),
            "sources": _pack_keys(keys[source]) if found else None,
            "shifts": _planes((source_start - start).astype(np.int64)) if found else None}


def _batch(rows: list[dict]) -> dict[str, pa.Array]:
    kinds = [pa.int32(), pa.bool_()] + [pa.binary()] * 6
    return {name: pa.array([r[name] for r in rows], kind) for name, kind in zip(_FIELDS, kinds, strict=True)}


def _windows(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents' distinct keys; each window's place among them and its start."""
    keys, place = _ranked(np.concatenate([_unpack_keys(r["docs"]) for r in rows]))
    counts, starts = (np.concatenate([_unplanes(r[c], np.uint32) for r in rows]) for c in ("counts", "starts"))
    return keys, np.repeat(place, counts), starts.astype(np.int64)


def _repeats(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of first occurrences; of later ones; and the first one of each later one."""
    order = np.lexsort((start, doc, hashes))
    same = np.zeros(len(order), bool)
    same[1:] = hashes[order[1:]] == hashes[order[:-1]]
    head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    # The same place read twice (a repeated row) is no earlier occurrence.
    later = same & ((doc[order] != doc[head]) | (start[order] != start[head]))
    return order[~same], order[later], head[later]


def _by_document(keys, doc, start, source, source_start, parts: int) -> list[dict]:
    """Repeated windows, packed by the part their document belongs to."""
    part = np.mod(keys[:, 0] ^ keys[:, 1], parts)[doc]
    order = np.lexsort((start, doc, part))
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return [_row(i, keys, *(x[order[a:b]] for x in (doc, start)), source=source[order[a:b]],
                 source_start=source_start[order[a:b]])
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]


def _index_blocks(shards: int):
    def indexed(found_keys: list[np.ndarray], texts: list[np.ndarray]) -> pa.RecordBatch:
        windows = [ngram_hashes(t, WINDOW) for t in texts]
        sizes = np.array([len(x) for x in windows])
        hashes = np.concatenate(windows)
        keys, place = _ranked(np.concatenate(found_keys))
        doc = np.repeat(place, sizes)
        start = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first, later, heads = _repeats(hashes, doc, start)
        first = first[np.lexsort((start[first], doc[first], shard_of(hashes[first], shards)))]
        cuts = np.searchsorted(shard_of(hashes[first], shards), np.arange(shards + 1, dtype=np.uint64))
        rows = [_row(i, keys, doc[first[a:b]], start[first[a:b]], hashes[first[a:b]])
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        rows += _by_document(keys, doc[later], start[later], doc[heads], start[heads], shards)
        return pa.RecordBatch.from_pydict(_batch(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, held = [], [], 0
        for doc_ids, found in text_slices(batches):
            keys.append(_keys(doc_ids, found))
            for text in found:
                texts.append(hash_words(text.split()))
                held += len(texts[-1])
            if held >= BLOCK_WORDS:
                yield indexed(keys, texts)
                keys, texts, held = [], [], 0
        if keys:
            yield indexed(keys, texts)

    return run


def _join_indexes(shards: int):
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        done = [r for r in rows if r["found"]]
        entries = [r for r in rows if not r["found"]]
        if entries:
            keys, doc, start = _windows(entries)
            hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in entries])
            _, later, heads = _repeats(hashes, doc, start)
            done += _by_document(keys, doc[later], start[later], doc[heads], start[heads], shards)
        return pa.table(_batch(done))

    return run


def factors(start: np.ndarray, source: np.ndarray, source_start: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Greedy factors ``(start, length, source, source_start)`` of one document's repeated windows."""
    if not len(start):
        return []
    breaks = np.flatnonzero(np.r_[True, (np.diff(start) != 1) | (np.diff(source) != 0)
                                  | (np.diff(source_start) != 1)])
    ends = np.r_[breaks[1:], len(start)]
    return [(int(start[a]), int(b - a) + WINDOW - 1, int(source[a]), int(source_start[a]))
            for a, b in zip(breaks, ends, strict=True)]


_CLEANED = "doc_id long, n_words long, n_removed long, n_factors long, kept_text binary"


def _remove(docs: pa.Table, spans: pa.Table) -> pa.Table:
    keys, windows = np.empty((0, 2), np.int64), np.empty((0, 4), np.int64)
    if spans.num_rows:
        rows = spans.to_pylist()
        keys, doc, start = _windows(rows)
        _, source = _ranked(np.concatenate([_unpack_keys(r["sources"]) for r in rows]))
        shift = np.concatenate([_unplanes(r["shifts"], np.int64) for r in rows])
        windows = np.column_stack([doc, start, source, start + shift])
    # A window that two blocks know from different places keeps the earliest.
    windows = windows[np.lexsort((windows[:, 3], windows[:, 2], windows[:, 1], windows[:, 0]))]
    if len(windows):
        windows = windows[np.r_[True, (np.diff(windows[:, :2], axis=0) != 0).any(1)]]
    places = {tuple(key): place for place, key in enumerate(keys.tolist())}
    out, ids = [], docs["doc_id"].to_pylist()
    own_keys = [tuple(_keys([i], [text.as_py() or b""])[0].tolist()) for i, text in zip(ids, docs["text"], strict=True)]
    seen = {key for i, key in zip(ids, own_keys, strict=True) if i is not None}
    for doc_id, key, text in zip(ids, own_keys, docs["text"], strict=True):
        words = (text.as_py() or b"").split()
        own = places.get(key, -1)
        a, b = np.searchsorted(windows[:, 0], own, "left"), np.searchsorted(windows[:, 0], own, "right")
        repeated = windows[a:b, 1:]
        if doc_id is None and key in seen:
            # Equal texts without an id are different documents: all of this one stands in the first.
            start = np.arange(max(len(words) - WINDOW + 1, 0))
            whole = np.column_stack([start, np.full(len(start), -1), start])
            whole[repeated[:, 0]] = repeated
            repeated = whole
        seen.add(key)
        parsed = factors(*repeated.T)
        keep = np.ones(len(words), bool)
        for start, length, _, _ in parsed:
            keep[start:start + length] = False
        kept = b" ".join([w for w, k in zip(words, keep.tolist(), strict=True) if k]) if parsed else b" ".join(words)
        out.append((doc_id, len(words), int((~keep).sum()), len(parsed), kept))
    columns = list(zip(*out, strict=True)) if out else [[]] * 5
    kinds = [pa.int64()] * 4 + [pa.binary()]
    return pa.table({c.split()[0]: pa.array(list(v), k)
                     for c, v, k in zip(_CLEANED.split(", "), columns, kinds, strict=True)})


def remove_repeated_passages(docs: DataFrame, digest_only: bool = False, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, n_factors, kept_text`` for every row of ``docs``.

    A word goes if a window of 20 consecutive words covers it whose words also
    start earlier: in a document with a lower id, or further up in the same one.
    Kept words are joined by one space. With ``digest_only`` the SHA-256 of the
    kept text is returned in its place, as ``kept_sha256``. Texts under 20 words
    stay as they are, null counts as empty, rows without an id come last. Rows of
    one id and text are one document read twice; different texts of one id, and all
    rows without an id, are documents of their own, ordered by their text's hash.
    """
    plain = id_and_text(docs, id_col, text_col)
    shards = shard_count(plain, SHARD_BYTES)
    spans = (plain.mapInArrow(_index_blocks(shards), _ENTRY)
             .groupBy("shard").applyInArrow(_join_indexes(shards), _ENTRY))
    key = F.coalesce("doc_id", F.lit(int(_NO_ID))).bitwiseXOR(F.xxhash64("text"))
    part = F.pmod(key, F.lit(shards)).cast("int")
    grouped = plain.withColumn("part", part).groupBy("part").cogroup(spans.groupBy("shard"))
    if not digest_only:
        return (grouped.applyInArrow(_remove, _CLEANED)
                .withColumn("kept_text", F.col("kept_text").cast("string")))

    def digested(left: pa.Table, right: pa.Table) -> pa.Table:
        table = _remove(left, right)
        sums = [hashlib.sha256(t.as_py()).hexdigest() for t in table["kept_text"]]
        return table.drop_columns("kept_text").append_column("kept_sha256", pa.array(sums, pa.string()))

    return grouped.applyInArrow(digested, _CLEANED.replace("kept_text binary", "kept_sha256 string"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of all documents without the passages that occur earlier."""
    return remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")), digest_only=True)
