"""Toxicity scores: how much better a toxic word model explains a text than an ordinary one.

Two class-conditional Kneser-Ney models (see ``toxicity_model``) are fitted to
a bounded sample of labelled documents, whose letter runs Spark counts. Every
text is then scored in one pass over the corpus without a shuffle: the
log-likelihood that the toxic model adds, per word of the text, calibrated to a
probability. Calibration is cross-fitted: each part of the sample is scored by
models of the other parts, so no text is judged by counts that hold it.

Texts without words, and null texts, have no evidence and get the low base
score. Without labelled examples of both classes every score is 0. Each input
row gives one output row, repeated ids included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import toxicity_model as model
from sparkmine.llm.calibration import calibrate
from sparkmine.llm.labelled import labelled_sample
from sparkmine.llm.words import id_and_text, text_slices
from sparkmine.session import checkpointed
from sparkmine.sources.tables import table_path

#: Labelled documents of each class that the models are fitted to.
PER_CLASS = 2000
TOXIC_FROM = 0.3
#: Share of toxic texts that calibration assumes.
TOXIC_TEXTS = 0.1
#: Parts of the sample that take turns in calibration.
PARTS = 3
#: Words whose evidence a worker keeps between batches.
_CACHE_WORDS = 400_000
#: Most text that a worker spells at a time; a letter takes some hundred bytes while it is looked up.
_SPELLED_BYTES = 500_000


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of (group, text): texts of each group per letter run of their different words."""
    for groups, texts in text_slices(batches, _SPELLED_BYTES):
        for group in set(groups):
            words = [w for g, text in zip(groups, texts, strict=True) if g == group
                     for w in set(text.lower().split())]
            lengths, runs = model.letter_runs(words)
            # A length fits in the bits above the letters, so one sort counts both.
            keys, counts = np.unique(runs | lengths.astype(np.uint64) << np.uint64(56), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), group)), pa.array(keys.astype(np.int64)), pa.array(counts)],
                ["group", "run", "n"])


def _run_counts(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths and letters of the sample's runs, and their texts by part and class.

    Only the distinct runs reach the driver, in Arrow form: their number
    follows the spellings in use, not the sample's words.
    """
    group = (F.col("part") * 2 + 1 - F.col("label")).cast("long").alias("group")
    found = (sample.select(group, F.col("text").cast("binary").alias("text"))
             .mapInArrow(_count_runs, "group long, run long, n long")
             .groupBy("group", "run").agg(F.sum("n").alias("n")).toArrow())
    keys, inverse = np.unique(found["run"].to_numpy(), return_inverse=True)
    texts = np.zeros((2 * PARTS, len(keys)), np.int64)
    texts[found["group"].to_numpy(), inverse] = found["n"].to_numpy()
    return keys >> 56, (keys & ((1 << 56) - 1)).astype(np.uint64), texts.reshape(PARTS, 2, len(keys))


def _evidence(tables: list[model.OrderTable]):
    """A function over Arrow batches of (doc_id, text): mean evidence per word."""
    cache: dict[bytes, float] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches, _SPELLED_BYTES):
            split = [text.lower().split() for text in texts]
            if len(cache) > _CACHE_WORDS:
                cache.clear()
            new = list({w for words in split for w in words if w not in cache})
            cache.update(zip(new, model.word_evidence(model.word_ratios(tables, new)).tolist(),
                             strict=True))
            means = [sum(map(cache.__getitem__, words)) / len(words) if words else 0.0
                     for words in split]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(means, pa.float64())], ["doc_id", "evidence"])

    return run


@dataclass
class ToxicityModel:
    """Letter tables of both classes, and the curve from evidence to probability."""

    tables: list[model.OrderTable]
    slope: float
    offset: float

    def score(self, docs: DataFrame, threshold: float = TOXIC_FROM, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
        """``doc_id, score, predicted`` for every row; ``predicted`` is 1 from ``threshold`` on."""
        plain = id_and_text(docs, id_col, text_col)
        if not self.tables:
            return plain.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
        score = 1 / (1 + F.exp(-(F.lit(self.slope) * F.col("evidence") + F.lit(self.offset))))
        return (plain.mapInArrow(_evidence(self.tables), "doc_id long, evidence double")
                .select("doc_id", score.alias("score"))
                .withColumn("predicted", (F.col("score") >= F.lit(threshold)).cast("int")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                 per_class: int = PER_CLASS, id_col: str = "doc_id",
                 text_col: str = "text") -> ToxicityModel:
    """Learn from the texts that ``labels`` marks in its column ``toxic`` (0 or 1).

    Only label rows for which ``learn_from`` is true are used. Without texts of
    both classes the model has no tables.
    """
    part = F.pmod(F.xxhash64(F.lit("part"), F.col("doc_id")), F.lit(PARTS)).cast("int")
    sample = checkpointed(labelled_sample(docs, labels, "toxic", per_class, learn_from, id_col, text_col)
                          .select("label", part.alias("part"), "text"))
    lengths, runs, texts = _run_counts(sample)
    total = texts.sum(0)
    if not total.any(1).all():
        return ToxicityModel([], 0.0, 0.0)
    evidence, toxic = [], []
    for number in range(PARTS):
        others = total - texts[number]
        used = others.any(0)
        if not used.any():
            continue
        tables = model.fit(lengths[used], runs[used], others[:, used])
        # The label takes the id's place, so it comes back beside the text's evidence.
        turn = id_and_text(sample.filter(F.col("part") == number), "label")
        found = turn.mapInArrow(_evidence(tables), "doc_id long, evidence double").toArrow()
        evidence.append(found["evidence"].to_numpy())
        toxic.append(found["doc_id"].to_numpy())
    slope, offset = calibrate(np.concatenate(evidence), np.concatenate(toxic), TOXIC_TEXTS)
    return ToxicityModel(model.fit(lengths, runs, total), slope, offset)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   per_class: int = PER_CLASS, threshold: float = TOXIC_FROM,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fit a model to the labelled rows of ``docs`` and score every row with it."""
    fitted = fit_toxicity(docs, labels, learn_from, per_class, id_col, text_col)
    return fitted.score(docs, threshold, id_col, text_col)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, holding out a quarter of the labels to measure the model on.

    A document is held out when the CRC-32 of its id leaves remainder 2 by 4.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(docs, labels, learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
