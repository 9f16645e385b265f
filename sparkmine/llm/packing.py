"""Packing token sequences into training windows of several lengths.

Every task encodes its texts and packs them at once, so no text or id is
shuffled. Texts are routed to the shortest window they fit; texts longer than
the longest window first fill whole windows of their own. Windows are then
packed from the longest tier down: the tier's own texts first, then the largest
shorter ones that still fit, and a gap that no whole text fits is closed with
the head of one. The few ids left when a task ends are cut into windows of
falling powers of two, so nothing is padded.

Full windows of one tier form step groups of equal token count, so every
training step handles windows of one shape and the same number of tokens.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkmine.llm.tokens import ids_crc32, tokenizer_path, worker_encoder
from sparkmine.llm.words import id_and_text, text_slices
from sparkmine.sources.tables import table_path

TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 32 * 4096
#: Ids a task gathers before it packs them.
POOL_TOKENS = 2_000_000

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long, window long, step_group long")


@dataclass
class Packer:
    """Packs pieces ``(doc number, start, length)`` of one task into windows."""

    tiers: tuple[int, ...]
    windows: list[tuple[int, list[tuple[int, int, int]]]] = field(default_factory=list)
    pools: dict[int, list[tuple[int, int, int]]] = field(default_factory=dict)
    held: int = 0

    def add(self, doc: int, length: int) -> None:
        """Route one text: whole longest windows are cut off, the rest joins its tier's pool."""
        longest, start = self.tiers[-1], 0
        while length - start >= longest:
            self.windows.append((longest, [(doc, start, longest)]))
            start += longest
        if length > start:
            self._put(doc, start, length - start)

    def _put(self, doc: int, start: int, length: int) -> None:
        tier = next(t for t in self.tiers if length <= t)
        insort(self.pools.setdefault(tier, []), (length, doc, start))
        self.held += length

    def _take(self, room: int) -> tuple[int, int, int] | None:
        """The longest waiting piece of at most ``room`` ids."""
        for tier in reversed(self.tiers):
            pool = self.pools.get(tier)
            at = bisect_right(pool, (room, float("inf"), 0)) if pool else 0
            if at:
                length, doc, start = pool.pop(at - 1)
                self.held -= length
                return doc, start, length
        return None

    def _cut(self, room: int) -> tuple[int, int, int]:
        """The first ``room`` ids of the longest waiting piece; the rest waits on."""
        pool = next(self.pools[t] for t in reversed(self.tiers) if self.pools.get(t))
        length, doc, start = pool.pop()
        self.held -= length
        self._put(doc, start + room, length - room)
        return doc, start, room

    def _fill(self, window: int) -> None:
        room, pieces = window, []
        while room:
            piece = self._take(room) or self._cut(room)
            pieces.append(piece)
            room -= piece[2]
        self.windows.append((window, pieces))

    def pack(self) -> None:
        """Fill as many full windows as the waiting ids allow, longest tier first."""
        for window in reversed(self.tiers):
            while self.pools.get(window) and self.held >= window:
                self._fill(window)

    def finish(self) -> None:
        """Pack everything that waits, the last ids in falling powers of two."""
        self.pack()
        while self.held:
            self._fill(min(self.tiers[-1], 1 << (self.held.bit_length() - 1)))


def _pack(path: str, end_id: int, tiers: tuple[int, ...], step_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 33
        encoder = worker_encoder(path, end_id)
        packed = {t: 0 for t in tiers}
        number = 0
        doc_ids: list = []
        tokens: list[np.ndarray] = []
        packer = Packer(tiers)

        def emit() -> pa.RecordBatch:
            nonlocal number
            rows = []
            for window, pieces in packer.windows:
                group = None
                if window in packed:
                    group = base + packed[window] * window // step_tokens * len(tiers) + tiers.index(window)
                    packed[window] += 1
                offset = 0
                for doc, start, length in pieces:
                    ids = tokens[doc]
                    rows.append((doc_ids[doc], start, length, ids_crc32(ids[start:start + length]),
                                 len(ids), base + number, offset, window, group))
                    offset += length
                number += 1
            names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names)

        gathered = 0
        for ids, texts in text_slices(batches):
            for doc_id, encoded in zip(ids, encoder.encode([t.decode("utf-8", "replace") for t in texts]),
                                       strict=True):
                packer.add(len(tokens), len(encoded))
                doc_ids.append(doc_id)
                tokens.append(encoded)
                gathered += len(encoded)
            if gathered >= POOL_TOKENS:
                packer.finish()
                yield emit()
                packer, doc_ids, tokens, gathered = Packer(tiers), [], [], 0
        packer.finish()
        yield emit()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where its ids lie and in which window.

    ``start``/``length`` count ids of the document (its end id included),
    ``offset`` ids of the sequence, ``window`` is the sequence's length and
    ``step_group`` the training step it belongs to (null for the short rest
    windows). Null and empty texts are their end id alone; repeated rows are
    packed as often as they occur.
    """
    run = _pack(tokenizer, end_id, tuple(sorted(tiers)), step_tokens)
    return id_and_text(docs, id_col, text_col).mapInArrow(run, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents' word-level token ids into windows of up to 4096 ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(docs, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id=2)
