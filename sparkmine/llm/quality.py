"""Quality rules: fixed limits on text statistics, then a trained classifier.

The classifier is a logistic regression over hashed word and letter n-grams,
fitted to a bounded sample of labelled documents and calibrated to a
probability. Texts are measured and scored together in one pass over the
corpus, in Arrow batches and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.calibration import calibrate
from sparkmine.llm.labelled import labelled_sample
from sparkmine.llm.words import hash_words, id_and_text, ngram_hashes, text_slices
from sparkmine.sources.tables import table_path

#: Labelled documents of each class that the classifier is fitted to.
PER_CLASS = 2000
#: Lowest calibrated probability of good quality that a kept text may have.
KEEP_FROM = 0.1
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
_BITS = 17
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_SPACES = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that the text holds more than once."""
    runs = ngram_hashes(hashes, window)
    if len(runs) < 2:
        return 0
    _, inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)
    change = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(counts[inverse] > 1)
    change[starts] += 1
    change[starts + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def measure(text: bytes, hashes: np.ndarray) -> tuple[int, int, int, int]:
    """``word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text."""
    letters = np.frombuffer(text, np.uint8)
    word_chars = int((((letters & 0xC0) != 0x80) & ~_SPACES[letters]).sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return word_chars, int(_SYMBOLS[letters].sum()), len(lines) - len(set(lines)), repeated_words(hashes)


def features(text: bytes, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-gram numbers with their damped counts, scaled to length 1.

    Words and word pairs take the lower half of the table, runs of four letters
    the upper half.
    """
    letters = np.frombuffer(text, np.uint8).astype(np.uint32)
    runs = np.empty(0, np.uint32)
    if len(letters) > 3:
        runs = letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24
        runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
    words = np.concatenate([hashes, ngram_hashes(hashes, 2)]) >> np.uint64(64 - _BITS)
    numbers, counts = np.unique(np.concatenate([words.astype(np.uint32), runs + np.uint32(1 << _BITS)]),
                                return_counts=True)
    values = np.log1p(counts)
    return numbers, (values / max(np.linalg.norm(values), 1e-9)).astype(np.float32)


def fit_logistic(numbers: list[np.ndarray], values: list[np.ndarray], good: np.ndarray,
                 steps: int = 200, penalty: float = 1e-5) -> np.ndarray:
    """Weights by number, the last one being the offset; both classes weigh the same."""
    row = np.repeat(np.arange(len(numbers)), [len(n) for n in numbers])
    column, value = np.concatenate(numbers), np.concatenate(values)
    share = np.where(good == 1, 0.5 / max(good.sum(), 1), 0.5 / max((1 - good).sum(), 1))
    size = 2 << _BITS
    weights, speed, spread = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        raw = np.bincount(row, weights=value * weights[column], minlength=len(numbers)) + weights[-1]
        gap = share * (1 / (1 + np.exp(-np.clip(raw, -35, 35))) - good)
        slope = np.append(np.bincount(column, weights=value * gap[row], minlength=size), gap.sum())
        slope += penalty * weights
        speed = 0.9 * speed + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        weights -= 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return weights


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_slices(batches):
        found = [features(t, hash_words(t.lower().split())) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([n.tobytes() for n, _ in found], pa.binary()),
             pa.array([v.tobytes() for _, v in found], pa.binary())], ["doc_id", "numbers", "counts"])


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS,
                      id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, float, float] | None:
    """Weights, slope and offset of the calibrated model; None without examples of both classes."""
    sample = labelled_sample(docs, labels, "quality", per_class, None, id_col, text_col)
    marks = sample.select(F.col("doc_id").alias("id"), "label", "fold")
    rows = (id_and_text(sample).mapInArrow(_sample_features, "doc_id long, numbers binary, counts binary")
            .join(marks, F.col("doc_id") == F.col("id")).orderBy("doc_id")
            .select("label", "fold", "numbers", "counts").toPandas())
    if rows["label"].nunique() < 2:
        return None
    numbers = [np.frombuffer(n, np.uint32) for n in rows["numbers"]]
    counts = [np.frombuffer(c, np.float32) for c in rows["counts"]]
    good, held = rows["label"].to_numpy(), rows["fold"].to_numpy() == 1
    learn = np.flatnonzero(~held)
    weights = fit_logistic([numbers[i] for i in learn], [counts[i] for i in learn], good[learn])
    raw = np.array([counts[i] @ weights[numbers[i]] + weights[-1] for i in np.flatnonzero(held)])
    slope, offset = calibrate(raw, good[held]) if len(set(good[held])) == 2 else (1.0, 0.0)
    return weights.astype(np.float32), slope, offset


_NAMES = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "raw"]


def _measure(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            rows = []
            for doc_id, text in zip(ids, texts, strict=True):
                words = text.split()
                hashes = hash_words(words)
                lower = text.lower()
                numbers, counts = features(text, hashes if lower == text else hash_words(lower.split()))
                raw = float(counts @ weights[numbers] + weights[-1])
                rows.append((doc_id, len(words), *measure(text, hashes), raw))
            kinds = [pa.int64()] * 6 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], _NAMES)

    return run


def quality_rules(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS,
                  keep_from: float = KEEP_FROM, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Statistics, ``base_failed``, ``quality`` and ``kept`` for every row of ``docs``.

    ``base_failed`` is true for texts of fewer than 10 words or with more than
    20 % of their words in repeated windows; null and empty texts fail.
    ``quality`` is the calibrated probability of a good text. A text is kept if
    it passes both. Without labelled examples of both classes only the fixed
    limits count.
    """
    model = fit_quality_model(docs, labels, per_class, id_col, text_col)
    weights, slope, offset = model or (np.zeros((2 << _BITS) + 1, np.float32), 0.0, 50.0)
    measured = id_and_text(docs, id_col, text_col).mapInArrow(
        _measure(weights), "doc_id long, n_words long, word_chars long, n_symbols long, "
                           "n_dup_lines long, n_repeat_words long, raw double")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    quality = 1 / (1 + F.exp(-(F.lit(slope) * F.col("raw") + F.lit(offset))))
    return measured.select(*_NAMES[:-1], failed.alias("base_failed"), quality.alias("quality"),
                           (~failed & (quality >= keep_from)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to all documents, learning from their quality labels."""
    return quality_rules(spark.read.parquet(table_path(data_dir, "documents")),
                         spark.read.parquet(table_path(data_dir, "labels")))
