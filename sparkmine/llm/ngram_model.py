"""An interpolated modified Kneser-Ney model of word triples in sorted hash arrays.

The first pass over the training texts counts words; a word's number is its
place in the sorted array of word hashes. The second writes each text as a list
of word numbers, from which triples are counted. Words and triples are counted per
chunk of text first and then summed per shard, a range of evenly spread hashes, so
a very common word or triple is one entry per chunk and no shard is larger than
the others. The number of shards follows the size of the texts.

The shorter orders come from the longer one. Triples say about each pair of
words after how many different words it was seen, how often it begins a triple,
and how many continuations it has had once, twice and more often. Pairs then say
the same about single words.

Triples are counted in parts, by their middle word, with one pass over the word
numbers for each. A part knows all there is to say about the pairs that begin or
end its triples, so its shuffle files can go before the next one starts, and the
disks hold those of one part at a time.
Scoring maps the arrays into each worker's memory and reads the pages it needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.shared_arrays import map_file, shard_of, write_arrays
from sparkmine.llm.words import hash_words, id_and_text, mix, shard_count, text_slices
from sparkmine.session import new_run_dir, release_unused
from sparkmine.sources.tables import table_path

#: The end of a text as a word; no real word holds a line feed.
END = hash_words([b"\n"])
COUNTED_WORDS = 1_000_000
SCORED_WORDS = 500_000
#: Triples are counted in 2 to the power of this many parts.
PART_BITS = 2
#: Most bytes of text per shard; one task sums the triples of one part of them at a time.
SHARD_BYTES = 48_000_000
#: Of a pair or a word: how many entries it begins, and how many distinct ones seen once, twice, more often.
_BEGUN = 4
#: Of a word: after how many different words it was seen, then what it begins.
_FACTS = 1 + _BEGUN
#: Hashes that share a slot of a saved table, on average.
_SLOT_SIZE = 8
_LOW = np.uint64(0xFFFFFFFF)
#: Entries of some ``kind`` on their way to a shard, or the file that a shard was saved to.
_STEP = pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("numbers", pa.binary()), ("kind", pa.string()),
                   ("place", pa.int32()), ("path", pa.string()), ("size", pa.int64()), ("total", pa.int64()),
                   ("seen", pa.list_(pa.int64()))])
_STEP_DDL = ("shard int, keys binary, numbers binary, kind string, place int, path string, size long, total long, "
             "seen array<long>")
#: A text as the numbers of its words.
_NUMBERS_DDL = "words array<int>"
#: The shard in which rows about saved files travel on.
_FILES = -1


def _chunks(found: Iterable[tuple[int | None, np.ndarray]], size: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and words of successive texts, about ``size`` words at a time."""
    ids, texts, held = [], [], 0
    for doc_id, words in found:
        ids.append(doc_id)
        texts.append(words)
        held += len(words)
        if held >= size:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def _word_chunks(batches, size: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and word hashes (with the end) of successive texts, about ``size`` words at a time."""
    return _chunks(((doc_id, np.concatenate([hash_words(text.lower().split()), END]))
                    for ids, texts in text_slices(batches) for doc_id, text in zip(ids, texts, strict=True)), size)


def _pack(values: np.ndarray) -> bytes:
    """The values compressed byte by byte, all first bytes first."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _unpack(packed: list[bytes], kind, width: int) -> np.ndarray:
    parts = [np.frombuffer(zstandard.decompress(p), np.uint8).reshape(width * np.dtype(kind).itemsize, -1).T
             for p in packed]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind)


def _entries(kind: str, keys: np.ndarray, numbers: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    """One packed row per shard that gets any; ``keys`` keep their order inside it."""
    order = np.argsort(shard, kind="stable")
    found, starts = np.unique(shard[order], return_index=True)
    rows = [{"kind": kind, "shard": int(i), "keys": _pack(keys[own]), "numbers": _pack(numbers[own].astype(np.uint32))}
            for i, own in zip(found, np.split(order, starts[1:]), strict=True)] if len(order) else []
    return pa.RecordBatch.from_pylist(rows, _STEP)


def _file(kind: str, place: int, path: str, size: int, total: int, seen: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"shard": _FILES, "kind": kind, "place": place, "path": path, "size": size,
                                        "total": int(total), "seen": seen.tolist()}], _STEP)


def _per_shard(save):
    """A function for one group of rows: ``save`` gets a shard's entries of one kind, rows about files pass."""
    def run(table: pa.Table) -> pa.Table:
        kind, shard = table["kind"][0].as_py(), table["shard"][0].as_py()
        if shard == _FILES:
            return table
        return pa.Table.from_batches(save(kind, shard, table["keys"].to_pylist(), table["numbers"].to_pylist()), _STEP)

    return run


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each distinct key starts in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(keys)])


def _summed(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the sums of their rows of numbers, and where each key stands first."""
    order, starts = _grouped(keys)
    sums = np.empty((len(starts), numbers.shape[1]), np.int64)
    for i in range(numbers.shape[1]):
        sums[:, i] = np.add.reduceat(numbers[order, i], starts, dtype=np.int64)
    return keys[order[starts]], sums, order[starts]


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """How many keys were seen once, twice, three and four times."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more (Chen and Goodman), kept inside (0, count)."""
    n1, n2, n3, n4 = np.maximum(seen, 1).astype(np.float64)
    y = n1 / (n1 + 2 * n2)
    found = np.array([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.r_[0.0, np.clip(found, [0.1, 0.2, 0.3], [0.9, 1.8, 2.7])]


def _coded(rows: np.ndarray) -> list[np.ndarray]:
    """Rows of numbers as one byte each, for the 255 most frequent ones; the others are also written out.

    The arrays hold how many are written out, the frequent rows, the others, their places, and the bytes.
    """
    width = rows.shape[1]
    short = np.flatnonzero((rows < 1 << 12).all(axis=1))
    keys = rows[short].astype(np.int64) @ (1 << 12 * np.arange(width))
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    top = np.argsort(-counts, kind="stable")[:255]
    code = np.full(len(first), 255, np.uint8)
    code[top] = np.arange(len(top))
    codes = np.full(len(rows), 255, np.uint8)
    codes[short] = code[inverse]
    frequent = np.zeros((255, width), np.int64)
    frequent[:len(top)] = rows[short[first[top]]]
    others = np.flatnonzero(codes == 255)
    return [np.array([len(others)]), frequent, rows[others].astype(np.int64), others.astype(np.uint32), codes]


class CodedRows:
    """The rows that ``_coded`` packed, read by their places."""

    def __init__(self, data: np.ndarray, width: int):
        others = int(data[:8].view(np.int64)[0]) if len(data) else 0
        _, frequent, full, places, self.codes = np.split(
            data, np.cumsum([8, 8 * 255 * width, 8 * others * width, 4 * others]))
        self.frequent, self.full = (part.view(np.int64).reshape(-1, width) for part in (frequent, full))
        self.places = places.view(np.uint32)

    def take(self, at: np.ndarray) -> np.ndarray:
        codes = self.codes[at]
        out = self.frequent[np.minimum(codes, 254)]
        others = np.flatnonzero(codes == 255)
        out[others] = self.full[np.searchsorted(self.places, at[others].astype(np.uint32))]
        return out


class Words:
    """The sorted word hashes of all shards with their counts and, once known, their facts."""

    def __init__(self, files: list[tuple[str, int]], facts: list[str] | None = None):
        maps = [(map_file(path), size) for path, size in files]
        self.hashes = [m[:8 * n].view(np.uint64) for m, n in maps]
        self.counts = [CodedRows(m[8 * n:], 1) if n else None for m, n in maps]
        self.facts = [CodedRows(map_file(path), _FACTS) if n else None
                      for path, (_, n) in zip(facts or [], files, strict=False)]
        self.starts = np.r_[0, np.cumsum([n for _, n in files])].astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Number of each of the sorted hashes ``wanted``; -1 for an unknown word."""
        out = np.full(len(wanted), -1, np.int64)
        shards = len(self.hashes)
        cuts = np.searchsorted(shard_of(wanted, shards), np.arange(shards + 1, dtype=np.uint64))
        for i, keys in enumerate(self.hashes):
            part = wanted[cuts[i]:cuts[i + 1]]
            if len(part) and len(keys):
                at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
                out[cuts[i]:cuts[i + 1]] = np.where(keys[at] == part, self.starts[i] + at, -1)
        return out

    def gather(self, parts: list[CodedRows | None], width: int, numbers: np.ndarray) -> np.ndarray:
        """Rows of the sharded arrays at the ``numbers``; zeros for -1."""
        out = np.zeros((len(numbers), width), np.int64)
        order = np.argsort(numbers, kind="stable")
        cuts = np.searchsorted(numbers[order], self.starts)
        for i, part in enumerate(parts):
            own = order[cuts[i]:cuts[i + 1]]
            if len(own):
                out[own] = part.take(numbers[own] - self.starts[i])
        return out


def _slots(hashes: np.ndarray, shards: int, size: int) -> np.ndarray:
    """In which slot of its shard, which holds ``size`` hashes, each one lies."""
    inside = ((hashes >> np.uint64(32)) * np.uint64(shards)) & _LOW
    return (inside * np.uint64(size // _SLOT_SIZE + 1)) >> np.uint64(32)


def _hash_table(hashes: np.ndarray, numbers: np.ndarray, shards: int) -> list[np.ndarray]:
    """Where each slot starts, the hashes' lower halves in order inside their slots, and their numbers.

    Shard and slot stand for the upper half: that leaves one chance in 500 million
    to take an unknown hash for a known one.
    """
    slots = _slots(hashes, shards, len(hashes))
    order = np.argsort((slots << np.uint64(32)) | (hashes & _LOW))
    starts = np.searchsorted(slots, np.arange(len(hashes) // _SLOT_SIZE + 2, dtype=np.uint64))
    return [starts.astype(np.uint32), (hashes[order] & _LOW).astype(np.uint32), *_coded(numbers[order])]


class HashTable:
    """Hashes in shards with ``width`` numbers each; a shard is mapped once it is asked for."""

    def __init__(self, files: list[tuple[str, int]], width: int):
        self.files, self.width, self.maps = files, width, {}

    def _shard(self, i: int) -> tuple[np.ndarray, np.ndarray, CodedRows]:
        if i not in self.maps:
            path, size = self.files[i]
            starts, known, rows = np.split(map_file(path), np.cumsum([4 * (size // _SLOT_SIZE + 2), 4 * size]))
            self.maps[i] = starts.view(np.uint32), known.view(np.uint32), CodedRows(rows, self.width)
        return self.maps[i]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """A row of numbers for each hash; zeros for an unknown one."""
        wanted, inverse = np.unique(hashes, return_inverse=True)
        out = np.zeros((len(wanted), self.width), np.int64)
        found, starts = np.unique(shard_of(wanted, len(self.files)), return_index=True)
        for i, a, b in zip(found.tolist(), starts, np.r_[starts, len(wanted)][1:], strict=True):
            size = self.files[i][1]
            if not size:
                continue
            slot_starts, known, rows = self._shard(i)
            slots = _slots(wanted[a:b], len(self.files), size).astype(np.int64)
            low = (wanted[a:b] & _LOW).astype(np.uint32)
            at, end = slot_starts[slots].astype(np.int64), slot_starts[slots + 1].astype(np.int64)
            # A binary search in all slots at once, for the first hash that is not smaller.
            stop = end
            while (at < stop).any():
                middle = (at + stop) >> 1
                smaller = (at < stop) & (known[np.minimum(middle, size - 1)] < low)
                at, stop = np.where(smaller, middle + 1, at), np.where(smaller, stop, middle)
            own = np.flatnonzero((at < end) & (known[np.minimum(at, size - 1)] == low))
            out[a + own] = rows.take(at[own])
        return out[inverse]


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before.astype(np.uint64) << np.uint64(32)) | word.astype(np.uint64)


def _halves(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _part_of(middle: np.ndarray) -> np.ndarray:
    """The part in which triples with these middle words are counted."""
    return mix(middle.astype(np.uint64)) >> np.uint64(64 - PART_BITS)


def _in_part(hashes: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """The hashes moved into the range of their part, so that a shard belongs to one part."""
    return (hashes >> np.uint64(PART_BITS)) | (_part_of(middle) << np.uint64(64 - PART_BITS))


def _triple_hashes(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return _in_part(mix(mix(context) + word.astype(np.uint64)), _halves(context)[1])


def _begun_hashes(pairs: np.ndarray) -> np.ndarray:
    """Hashes of pairs as the beginnings of triples."""
    return _in_part(mix(pairs), _halves(pairs)[1])


def _ended_hashes(pairs: np.ndarray) -> np.ndarray:
    """Hashes of pairs as the ends of triples."""
    return _in_part(mix(pairs), _halves(pairs)[0])


def _previous(numbers: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
    """The word before each one; ``start`` before a text's first."""
    before = np.r_[start, numbers[:-1]]
    before[first] = start
    return before


def _first_places(texts: list[np.ndarray]) -> np.ndarray:
    lengths = np.array([len(t) for t in texts])
    return np.cumsum(lengths) - lengths


@dataclass
class NgramModel:
    """Where the model's files lie, and the totals that scoring needs."""

    word_files: list[tuple[str, int]]
    fact_files: list[str]
    begun_files: list[tuple[str, int]]
    ended_files: list[tuple[str, int]]
    triple_files: list[tuple[str, int]]
    tokens: int
    triple_seen: np.ndarray
    pair_seen: np.ndarray
    word_seen: np.ndarray
    distinct_pairs: int
    start_facts: np.ndarray

    @property
    def vocabulary(self) -> int:
        return sum(n for _, n in self.word_files)


def _count_words(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _word_chunks(batches, COUNTED_WORDS):
            keys, counts = np.unique(np.concatenate(texts), return_counts=True)
            yield _entries("words", keys, counts[:, None], shard_of(keys, shards))

    return run


def _save_words(folder: str):
    def save(kind: str, shard: int, keys: list[bytes], numbers: list[bytes]) -> list[pa.RecordBatch]:
        words, counts, _ = _summed(_unpack(keys, np.uint64, 1)[:, 0], _unpack(numbers, np.uint32, 1))
        path = write_arrays(folder, f"words-{shard}", [words, *_coded(counts)])
        return [_file(kind, shard, path, len(words), counts.sum(), _count_of_counts(counts[:, 0]))]

    return _per_shard(save)


def _number_words(files: list[tuple[str, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(files)
        for _, texts in _word_chunks(batches, COUNTED_WORDS):
            keys, inverse = np.unique(np.concatenate(texts), return_inverse=True)
            # Spark has no unsigned type; the upper half of the numbers becomes negative on the way.
            numbers = words.find(keys).astype(np.uint32).view(np.int32)[inverse]
            starts = np.r_[_first_places(texts), len(numbers)].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(starts, numbers)], ["words"])

    return run


def _count_triples(start: int, part: int, shards: int):
    """Count the triples of one part in texts of word numbers; ``start`` stands before each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = ((None, text.values.to_numpy().view(np.uint32)) for batch in batches for text in batch.column(0))
        for _, texts in _chunks(numbered, COUNTED_WORDS):
            first = _first_places(texts)
            word = np.concatenate(texts).astype(np.int64)
            before = _previous(word, first, start)
            own = np.flatnonzero(_part_of(before) == part)
            contexts, place = np.unique(_pairs(_previous(before, first, start)[own], before[own]), return_inverse=True)
            triples, counts = np.unique(_pairs(place, word[own]), return_counts=True)
            place, word = _halves(triples)
            context = contexts[place]
            yield _entries("triples", context, np.column_stack([word, counts]),
                           shard_of(_triple_hashes(context, word), shards))

    return run


def _begun(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What entries with these counts say about the pairs or words that they begin with."""
    order, starts = _grouped(keys)
    counts = counts[order]
    facts = np.zeros((len(starts), _BEGUN), np.uint32)
    facts[:, 0] = np.add.reduceat(counts, starts)
    for kind in (1, 2, 3):
        facts[:, kind] = np.add.reduceat(np.minimum(counts, 3) == kind, starts, dtype=np.int64)
    return keys[order[starts]], facts


def _ended(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """After how many different words the pairs or words were seen that distinct entries end with."""
    keys, counts = np.unique(keys, return_counts=True)
    return keys, counts[:, None]


def _save_triples(folder: str, shards: int):
    def save(kind: str, shard: int, keys: list[bytes], numbers: list[bytes]) -> Iterator[pa.RecordBatch]:
        context, found = _unpack(keys, np.uint64, 1)[:, 0], _unpack(numbers, np.uint32, 2)
        hashes, counts, at = _summed(_triple_hashes(context, found[:, 0]), found[:, 1:])
        context, word = context[at], found[at, 0]
        path = write_arrays(folder, f"triples-{shard}", _hash_table(hashes, counts, shards))
        counts = counts[:, 0]
        yield _file(kind, shard, path, len(hashes), counts.sum(), _count_of_counts(counts))
        pairs, facts = _begun(context, counts)
        yield _entries("begun", pairs, facts, shard_of(_begun_hashes(pairs), shards))
        pairs, facts = _ended(_pairs(_halves(context)[1], word))
        yield _entries("ended", pairs, facts, shard_of(_ended_hashes(pairs), shards))

    return _per_shard(save)


def _save_pairs(folder: str, shards: int, starts: np.ndarray):
    def save(kind: str, shard: int, keys: list[bytes], numbers: list[bytes]) -> Iterator[pa.RecordBatch]:
        pairs, begun = _unpack(keys, np.uint64, 1)[:, 0], kind == "begun"
        hashes, facts, at = _summed((_begun_hashes if begun else _ended_hashes)(pairs),
                                    _unpack(numbers, np.uint32, _BEGUN if begun else 1))
        path = write_arrays(folder, f"{kind}-{shard}", _hash_table(hashes, facts, shards))
        yield _file(kind, shard, path, len(hashes), len(hashes), _count_of_counts(facts[:, 0]))
        if begun:
            return
        before, word = _halves(pairs[at])
        for (words, about), first in ((_ended(word), 0), (_begun(before, facts[:, 0]), 1)):
            rows = np.zeros((len(words), _FACTS), np.uint32)
            rows[:, first:first + about.shape[1]] = about
            yield _entries("facts", words.astype(np.uint64), rows, np.searchsorted(starts, words, "right") - 1)

    return _per_shard(save)


def _save_facts(folder: str, starts: np.ndarray):
    def save(kind: str, shard: int, keys: list[bytes], numbers: list[bytes]) -> list[pa.RecordBatch]:
        facts = np.zeros((starts[shard + 1] - starts[shard], _FACTS), np.int64)
        words, found, _ = _summed(_unpack(keys, np.uint64, 1)[:, 0], _unpack(numbers, np.uint32, _FACTS))
        facts[words.astype(np.int64) - starts[shard]] = found
        path = write_arrays(folder, f"facts-{shard}", _coded(facts))
        # The last shard holds one entry: the start of a text, which only comes before words.
        return [_file(kind, shard, path, len(facts), facts[:, 0].sum(),
                      np.r_[_count_of_counts(facts[:, 0]), facts[0]])]

    return _per_shard(save)


def train_ngram_model(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> NgramModel:
    """Count the texts of ``docs`` and save the model's arrays in ``folder``, a shared path."""
    plain = id_and_text(docs, id_col, text_col)
    # By size alone: each shard sends to each other one, so their number must not follow the partitions.
    shards = shard_count(plain, SHARD_BYTES, least=1)
    all_shards = shards << PART_BITS
    empty = write_arrays(folder, "empty", [])

    def summed(rows: DataFrame, save) -> DataFrame:
        return rows.groupBy("kind", "shard").applyInArrow(save, _STEP_DDL)

    def listed(rows: list, kind: str, count: int) -> list[tuple[str, int]]:
        found = {r["place"]: (r["path"], r["size"]) for r in rows if r["kind"] == kind}
        return [found.get(i, (empty, 0)) for i in range(count)]

    def seen(rows: list, kind: str) -> np.ndarray:
        return sum((np.array(r["seen"][:4]) for r in rows if r["kind"] == kind), np.zeros(4, np.int64))

    # One small row per saved file comes back; the arrays stay in their files.
    words = summed(plain.mapInArrow(_count_words(shards), _STEP_DDL), _save_words(folder)).collect()
    release_unused(docs.sparkSession)
    word_files = listed(words, "words", shards)
    starts = np.r_[0, np.cumsum([n for _, n in word_files])].astype(np.int64)
    starts = np.r_[starts, starts[-1] + 1]
    # Each part reads the numbers, which spares it cutting and looking up all words again.
    numbers = f"{folder}/word_numbers"
    plain.mapInArrow(_number_words(word_files), _NUMBERS_DDL).write.parquet(numbers, compression="zstd")
    numbered = docs.sparkSession.read.schema(_NUMBERS_DDL).parquet(numbers)
    about_words = [f"{folder}/about_words/part={part}" for part in range(1 << PART_BITS)]
    for part, path in enumerate(about_words):
        summed(summed(numbered.mapInArrow(_count_triples(int(starts[-2]), part, all_shards), _STEP_DDL),
                      _save_triples(folder, all_shards)),
               _save_pairs(folder, all_shards, starts)).write.parquet(path)
        release_unused(docs.sparkSession)
    rows = summed(docs.sparkSession.read.schema(_STEP_DDL).parquet(*about_words), _save_facts(folder, starts)).collect()
    start_facts = [np.array(r["seen"][4:]) for r in rows if r["kind"] == "facts" and r["place"] == shards]
    ended = listed(rows, "ended", all_shards)
    return NgramModel(
        word_files, [path for path, _ in listed(rows, "facts", shards)], listed(rows, "begun", all_shards), ended,
        listed(rows, "triples", all_shards), sum(r["total"] for r in words), seen(rows, "triples"), seen(rows, "ended"),
        seen(rows, "facts"), sum(n for _, n in ended), start_facts[0] if start_facts else np.zeros(_FACTS, np.int64))


def _interpolated(counts: np.ndarray, context: np.ndarray, cut: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted share of a context's entries, with what the discounts leave spread as ``lower``."""
    total = np.maximum(context[:, 0], 1)
    # Not a matrix product: that would start threads of its own in every task.
    off = context[:, 1] * cut[1] + context[:, 2] * cut[2] + context[:, 3] * cut[3]
    left = np.where(context[:, 0] > 0, off / total, 1.0)
    return (counts - cut[np.minimum(counts, 3)]) / total + left * lower


class Scorer:
    """The model mapped into this worker, giving log10 probabilities."""

    def __init__(self, model: NgramModel):
        self.model, self.words = model, Words(model.word_files, model.fact_files)
        self.begun, self.ended = HashTable(model.begun_files, _BEGUN), HashTable(model.ended_files, 1)
        self.triples = HashTable(model.triple_files, 1)
        self.triple_cut, self.pair_cut, self.word_cut = map(
            discounts, [model.triple_seen, model.pair_seen, model.word_seen])
        start = np.array([model.vocabulary])
        self.two_starts = self.begun.find(_begun_hashes(_pairs(start, start)))[0]

    def _single(self, contexts: np.ndarray) -> np.ndarray:
        """Chances of words by the number of different words before them, unknown words included."""
        size, (n1, n2) = self.model.vocabulary, self.model.word_seen[:2]
        spare = self.word_cut[1:] @ np.array([n1, n2, max(size - n1 - n2, 0)]) + 1e-3
        return ((contexts - self.word_cut[np.minimum(contexts, 3)] + spare / (size + 1))
                / (self.model.distinct_pairs + 1e-3))

    def score(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: known tokens, add-one score of single words, and the model's score."""
        first, size = _first_places(texts), self.model.vocabulary
        keys, inverse = np.unique(np.concatenate(texts), return_inverse=True)
        numbers = self.words.find(keys)
        counts = self.words.gather(self.words.counts, 1, numbers)[:, 0]
        base = np.log10((counts + 1) / (self.model.tokens + size + 1))
        facts = self.words.gather(self.words.facts, _FACTS, numbers)

        word = numbers[inverse]
        before = _previous(word, first, size)
        earlier = _previous(before, first, size)
        # An unknown word makes no known pair: its pairs and triples count as never seen.
        paired = (word >= 0) & (before >= 0)
        pairs = _pairs(before[paired], word[paired])
        ended, begun = np.zeros(len(word), np.int64), np.zeros((len(word), _BEGUN), np.int64)
        ended[paired] = self.ended.find(_ended_hashes(pairs))[:, 0]
        begun[paired] = self.begun.find(_begun_hashes(pairs))
        tripled = paired & (earlier >= 0)
        seen = np.zeros(len(word), np.int64)
        seen[tripled] = self.triples.find(
            _triple_hashes(_pairs(earlier[tripled], before[tripled]), word[tripled]))[:, 0]

        one_back = np.r_[facts[inverse[:1]], facts[inverse[:-1]]][:, 1:]
        one_back[first] = self.model.start_facts[1:]
        two_back = np.r_[begun[:1], begun[:-1]]
        two_back[first] = self.two_starts
        chance = _interpolated(ended, one_back, self.pair_cut, self._single(facts[:, 0])[inverse])
        chance = _interpolated(seen, two_back, self.triple_cut, chance)
        add = np.add.reduceat
        return add((counts > 0)[inverse].astype(np.int64), first), add(base[inverse], first), add(np.log10(chance), first)


def _score(model: NgramModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for ids, texts in _word_chunks(batches, SCORED_WORDS):
            known, base, score = scorer.score(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array(known, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(score, pa.float64())],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    Tokens are the words, A-Z taken as a-z, and the end of the text. ``score``
    is the text's log10 probability under the model, ``base_score`` that of its
    single words with add-one smoothing. Null and empty texts are their end alone.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        _score(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of those whose id's CRC-32 does not leave 2 by 7."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = train_ngram_model(docs.filter(~held_out), new_run_dir(spark, "ngram_model"))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
