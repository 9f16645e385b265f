"""Phrases that occur together more often than their parts suggest.

All phrase lengths are counted from one table. Each word opens a window of up
to five words, its lead columns filled up with nulls where its piece of text
ends; Spark counts the distinct windows, and a ROLLUP over their columns sums
them to every shorter phrase, to single words and to each language's total.

Windows also end where no phrase worth counting can go on. Two passes before
find the words and pairs, then the triples of frequent pairs, that are frequent
enough, and a window stops before any other. A frequent phrase holds frequent
ones only, so its count is not touched, while most windows of ordinary prose
shrink to a word or two.

What is frequent is known by 64-bit hashes, saved as sorted arrays on the
shared folder and mapped by the workers. Should two share a hash, a window is
merely longer than needed; the counts come from the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.shared_arrays import map_file, write_arrays
from sparkmine.llm.words import hash_words, mix, text_slices
from sparkmine.session import checkpointed, new_run_dir
from sparkmine.sources.tables import table_path

LONGEST = 5
MIN_COUNT = 100
PER_LANGUAGE = 2000
#: Hashes in one file of frequent words and phrases.
FILE_HASHES = 4_000_000
#: About how many words go to Spark in one row.
_STRETCH = 4096
#: A-Z as a-z, and a line feed for every character that ends a piece.
_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


class Tokens:
    """The words of some texts of one language, as numbers into their vocabulary."""

    def __init__(self, lang: str, texts: list[bytes]):
        words: list[bytes] = []
        lengths = []
        for text in texts:
            for piece in text.translate(_PIECES).split(b"\n"):
                found = piece.split()
                if found:
                    words += found
                    lengths.append(len(found))
        coded = pa.array(words, pa.large_binary()).dictionary_encode()
        self.lang, self.vocabulary = lang, coded.dictionary
        self.words = coded.indices.to_numpy().astype(np.int64)
        last = np.zeros(len(words), bool)
        last[np.cumsum(np.array(lengths, np.int64)) - 1] = True
        #: Places whose word is followed by another one of its piece.
        self.followed = np.flatnonzero(~last)
        self.hashes = mix(hash_words(self.vocabulary.to_pylist()) ^ hash_words([lang.encode()]))

    def distinct_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the different pairs of neighbours, which one each place has, and their counts."""
        size = max(len(self.vocabulary), 1)
        pairs, which, counts = np.unique(self.words[self.followed] * size + self.words[self.followed + 1],
                                         return_inverse=True, return_counts=True)
        first, second = np.divmod(pairs, size)
        return mix(self.hashes[first] * _STEP + self.hashes[second]), which, counts

    def links(self, frequent: Frequent) -> np.ndarray:
        """For each place, whether its word and the next one are a frequent pair."""
        hashes, which, _ = self.distinct_pairs()
        linked = np.zeros(len(self.words) + 1, bool)
        linked[self.followed] = frequent.holds(hashes)[which]
        return linked

    def triples(self, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the triples whose two pairs are linked."""
        places = np.flatnonzero(linked[:-1] & linked[1:])
        first, second, third = (self.hashes[self.words[places + i]] for i in range(3))
        return places, mix((first * _STEP + second) * _STEP + third)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    for langs, texts in text_slices(batches, max_bytes=8_000_000):
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(langs, texts, strict=True):
            by_lang.setdefault(lang, []).append(text)
        for lang, own in by_lang.items():
            yield Tokens(lang, own)


def _count_words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _tokens(batches):
        pairs, _, seen = tokens.distinct_pairs()
        counts = np.concatenate([np.bincount(tokens.words, minlength=len(tokens.vocabulary)), seen])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([tokens.hashes, pairs]).view(np.int64)), pa.array(counts)], ["hash", "n"])


def _list_triples(files: list[tuple[int, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = Frequent(files)
        for tokens in _tokens(batches):
            _, hashes = tokens.triples(tokens.links(frequent))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.ones(len(hashes), np.int64))],
                                             ["hash", "n"])

    return run


def _save_hashes(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = np.concatenate([np.empty(0, np.int64), *(b.column(0).to_numpy() for b in batches)])
        if len(hashes):
            path = write_arrays(folder, "frequent", [hashes])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[:1]), pa.array([path])], ["low", "path"])

    return run


def _frequent_files(counted: DataFrame, min_count: int, folder: str) -> list[tuple[int, str]]:
    """Save the hashes that were counted often enough; lowest hash and path of each file."""
    hashes = checkpointed(counted.groupBy("hash").agg(F.sum("n").alias("n"))
                          .filter(F.col("n") >= min_count).select("hash"))
    parts = hashes.repartitionByRange(hashes.count() // FILE_HASHES + 1, "hash").sortWithinPartitions("hash")
    return [tuple(r) for r in parts.mapInArrow(_save_hashes(folder), "low long, path string").orderBy("low").collect()]


class Frequent:
    """The saved hashes, looked up file by file."""

    def __init__(self, files: list[tuple[int, str]]):
        self.lows = np.array([low for low, _ in files], np.int64)
        self.files = [map_file(path).view(np.int64) for _, path in files]

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        wanted = hashes.view(np.int64)
        order = np.argsort(wanted)
        wanted = wanted[order]
        cuts = np.r_[np.searchsorted(wanted, self.lows), len(wanted)]
        found = np.zeros(len(wanted), bool)
        for i, known in enumerate(self.files):
            part = wanted[cuts[i]:cuts[i + 1]]
            found[order[cuts[i]:cuts[i + 1]]] = known[np.minimum(np.searchsorted(known, part), len(known) - 1)] == part
        return found


def _window_lengths(short: list[tuple[int, str]], long: list[tuple[int, str]]):
    """Stretches of words, each with the length of the window it opens; infrequent words open none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_and_pairs, triples = Frequent(short), Frequent(long)
        for tokens in _tokens(batches):
            linked = tokens.links(words_and_pairs)
            places, hashes = tokens.triples(linked)
            goes_on = np.zeros(len(linked), bool)
            goes_on[places] = triples.holds(hashes)
            length = np.ones(len(linked), np.int8)
            for _ in range(LONGEST - 1):
                length[:-1] = np.where(goes_on[:-1], 1 + length[1:], 1 + linked[:-1])
            length = length[:-1]
            known = words_and_pairs.holds(tokens.hashes)[tokens.words]
            # A stretch may end after any word that opens a window of its own length only.
            ends = np.flatnonzero(length == 1) + 1
            wanted = np.searchsorted(ends, np.arange(_STRETCH, len(length), _STRETCH))
            offsets = np.unique(np.r_[0, ends[wanted], len(length)]).astype(np.int32)
            words = tokens.vocabulary.take(pa.array(tokens.words)).cast(pa.large_string()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([tokens.lang] * (len(offsets) - 1), pa.string()), pa.ListArray.from_arrays(offsets, words),
                 pa.ListArray.from_arrays(offsets, pa.array(np.where(known, length, 0).astype(np.int8)))],
                ["lang", "words", "length"])

    return run


def count_phrases(docs: DataFrame, folder: str, min_count: int = MIN_COUNT, lang_col: str = "lang",
                  text_col: str = "text") -> DataFrame:
    """``lang, words, n``: phrases of one to five words that occur ``min_count`` times or more.

    The row without words holds the number of all words of its language.
    """
    plain = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("binary").alias("text"))
    short = _frequent_files(plain.mapInArrow(_count_words_and_pairs, "hash long, n long"), min_count, folder)
    long = _frequent_files(plain.mapInArrow(_list_triples(short), "hash long, n long"), min_count, folder)
    stretches = plain.mapInArrow(_window_lengths(short, long), "lang string, words array<string>, length array<tinyint>")
    leads = [F.slice("words", F.lit(i), F.size("words")) for i in range(1, LONGEST + 1)]
    windows = (stretches.select("lang", F.inline(F.arrays_zip("length", *leads)).alias("length", *_WORDS))
               .select("lang", *[F.when(F.col("length") >= i, F.col(w)).alias(w) for i, w in enumerate(_WORDS, 1)])
               .groupBy("lang", *_WORDS).agg(F.count("*").alias("n")))
    # Of the 6 columns, a row that sums a phrase of k words keeps k + 1.
    kept = LONGEST - F.bit_count(F.grouping_id())
    words = F.filter(F.array(*_WORDS), lambda w: w.isNotNull())
    return (windows.rollup("lang", *_WORDS).agg(F.sum("n").alias("n"), kept.alias("length"))
            .select("lang", words.alias("words"), "length", "n")
            .filter((F.size("words") == F.col("length")) & ((F.col("length") == 0) | (F.col("n") >= min_count)))
            .select("lang", "words", "n"))


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, folder: str, min_count: int = MIN_COUNT, per_language: int = PER_LANGUAGE,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best phrases of two to five words.

    Words are compared with A-Z as a-z, and no phrase crosses one of ``.,;:!?``
    or a line end. A phrase that occurs ``a`` times is cut where its parts,
    occurring ``l`` and ``r`` times, explain it best: ``score`` is the lowest
    floor(1000 * a * n / (l * r)) over its cuts, ties to the shortest first
    part, ``n`` being the language's words. A phrase that only ever occurs
    within one longer phrase is left out. Equal scores are ordered by ``a``,
    then by phrase. Rows without a language count as ``und``; null and empty
    texts have no words. ``folder`` is a new folder that all workers see.
    """
    counts = checkpointed(count_phrases(docs, folder, min_count, lang_col, text_col))
    total = counts.filter(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    part = counts.filter(F.size("words") > 0).select("lang", _phrase(F.col("words")).alias("part"), "n")
    found = counts.filter(F.size("words") > 1).select("lang", "words", _phrase(F.col("words")).alias("phrase"),
                                                      F.col("n").alias("a"))
    size = F.size("words")
    cuts = (found.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .withColumn("left", _phrase(F.slice("words", F.lit(1), F.col("k"))))
            .withColumn("right", _phrase(F.slice("words", F.col("k") + 1, size - F.col("k")))))
    scored = (cuts.join(part.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(part.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(total, "lang"))
    # 38 digits hold these products; a long would not.
    score = F.expr("(1000BD * a * total) div (cast(l as decimal(19, 0)) * r)").cast("long")
    best = (scored.select("lang", "phrase", "a", F.col("total").alias("n"), F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
            .groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut")))
    # A phrase inside a longer one is also inside that one's phrases of one word less.
    shorter = F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))
    longer = (found.filter(size > 2).select("lang", F.explode(shorter).alias("words"), "a")
              .groupBy("lang", _phrase(F.col("words")).alias("phrase")).agg(F.max("a").alias("within")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(longer, ["lang", "phrase"], "left").filter("within is null or within < a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= per_language)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language in all documents."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")), new_run_dir(spark, "phrases"))
