"""A count-based text classifier with a squared-likelihood score.

The model has two halves: class priors ``P(c)`` (share of training documents)
and term counts ``n(t, c)`` (training documents of class c holding term t,
zero-filled over vocabulary x classes). With ``V`` the vocabulary size, a
document's distinct vocabulary terms score each class as

    score(c) = P(c) * prod_t (n(t, c) / (V * P(c)))^2

which ranks classes like naive Bayes with the likelihood squared; it is not a
probability. There is no smoothing, so one zero count eliminates a class. The
score is computed in log space; zero counts are tracked apart, since
``log(0)`` would otherwise be skipped by ``sum`` and revive the class.

Counts are kept wide, one column per class, so scoring joins each document's
terms to one model row per term; no documents x classes product is formed.
The classes are model-sized and are read to the driver to name the columns.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.text import distinct_terms


def training_set(docs: DataFrame, text: str = "subject", label: str = "label",
                 order: str = "msg_id") -> DataFrame:
    """The last row per distinct text (by ``order``), then rows with a label."""
    return last_per_text(docs, text, order).filter(F.col(label).isNotNull())


def last_per_text(docs: DataFrame, text: str = "subject", order: str = "msg_id") -> DataFrame:
    """One row per distinct non-null text: the one with the greatest ``order``."""
    others = [c for c in docs.columns if c not in (text, order)]
    picked = (docs.filter(F.col(text).isNotNull())
              .groupBy(text)
              .agg(F.max_by(F.struct(order, *others), order).alias("_r")))
    return picked.select(text, *[F.col(f"_r.{c}").alias(c) for c in [order] + others])


def class_priors(train: DataFrame, label: str = "label") -> DataFrame:
    """``label, n_docs, prior``."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_docs"))
    total = train.count()
    return counts.select(F.col(label).alias("label"), "n_docs",
                         (F.col("n_docs") / F.lit(float(total))).alias("prior"))


def class_labels(priors: DataFrame) -> list[str]:
    return sorted(r[0] for r in priors.select("label").collect())


def wide_term_counts(train: DataFrame, labels: list[str], text: str = "subject",
                     label: str = "label") -> DataFrame:
    """``term`` plus one zero-filled document count column per class."""
    terms = train.select(F.col(label).alias("label"),
                         F.explode(distinct_terms(F.col(text))).alias("term"))
    counts = [F.count(F.when(F.col("label") == c, 1)).alias(_count_col(i)) for i, c in enumerate(labels)]
    if not counts:
        return terms.select("term").distinct()
    return terms.groupBy("term").agg(*counts)


def term_class_counts(wide: DataFrame, labels: list[str]) -> DataFrame:
    """Long form: ``term, label, n_docs`` for every vocabulary term and class."""
    pairs = F.array(*[F.struct(F.lit(c).alias("label"), F.col(_count_col(i)).alias("n_docs"))
                      for i, c in enumerate(labels)])
    return wide.select("term", F.inline(pairs))


def score(docs: DataFrame, wide: DataFrame, priors: DataFrame, labels: list[str],
          key: str = "msg_id", text: str = "subject", scoring: str = "squared",
          smoothing: float = 0.0) -> DataFrame:
    """``key, prediction, log_score`` for every row of ``docs``.

    Terms outside the vocabulary are skipped. The prediction is the class with
    the highest positive score, ties to the lowest label; null when every class
    has a zero count. ``scoring="standard"`` instead scores naive Bayes over
    document presence, ``P(c) * prod_t (n(t, c) + a) / (N_c + 2a)`` with
    ``a = smoothing`` and ``N_c`` the class's training documents.
    """
    if scoring == "standard":
        return _score_standard(docs, wide, priors, labels, key, text, smoothing)
    vocabulary = wide.count()
    prior = {r["label"]: r["prior"] for r in priors.collect()}
    terms = docs.select(key, F.explode(distinct_terms(F.col(text))).alias("term"))
    matched = terms.join(wide, "term")
    aggs = [F.count(F.lit(1)).alias("_k")]
    for i in range(len(labels)):
        n = F.col(_count_col(i))
        aggs.append(F.sum(F.when(n == 0, 1).otherwise(0)).alias(f"_z{i}"))
        aggs.append(F.sum(F.when(n > 0, F.log(n.cast("double")))).alias(f"_l{i}"))
    per_doc = matched.groupBy(key).agg(*aggs)
    scored = docs.select(key).join(per_doc, key, "left")
    candidates = []
    for i, c in enumerate(labels):
        p = prior[c]
        log_vp = math.log(vocabulary * p) if vocabulary else 0.0
        k = F.coalesce(F.col("_k"), F.lit(0))
        log_score = (F.lit(math.log(p))
                     + 2 * (F.coalesce(F.col(f"_l{i}"), F.lit(0.0)) - k * F.lit(log_vp)))
        alive = F.coalesce(F.col(f"_z{i}"), F.lit(0)) == 0
        # Higher score first; on equal scores the lower label (higher -i) wins.
        candidates.append(F.when(alive & F.lit(p > 0), F.struct(
            log_score.alias("s"), F.lit(-i).alias("o"), F.lit(c).alias("label"))))
    best = F.array_max(F.filter(F.array(*candidates), lambda x: x.isNotNull()))
    return scored.select(key, best.alias("_best")).select(
        key, F.col("_best.label").alias("prediction"), F.col("_best.s").alias("log_score"))


def _score_standard(docs: DataFrame, wide: DataFrame, priors: DataFrame, labels: list[str],
                    key: str, text: str, smoothing: float) -> DataFrame:
    stats = {r["label"]: (r["prior"], r["n_docs"]) for r in priors.collect()}
    terms = docs.select(key, F.explode(distinct_terms(F.col(text))).alias("term"))
    matched = terms.join(wide, "term")
    aggs = [F.count(F.lit(1)).alias("_k")]
    for i in range(len(labels)):
        n = F.col(_count_col(i)).cast("double") + F.lit(float(smoothing))
        aggs.append(F.sum(F.when(n == 0, 1).otherwise(0)).alias(f"_z{i}"))
        aggs.append(F.sum(F.when(n > 0, F.log(n))).alias(f"_l{i}"))
    per_doc = matched.groupBy(key).agg(*aggs)
    scored = docs.select(key).join(per_doc, key, "left")
    candidates = []
    for i, c in enumerate(labels):
        p, n_c = stats[c]
        denom = n_c + 2.0 * smoothing
        if p <= 0 or denom <= 0:
            continue
        k = F.coalesce(F.col("_k"), F.lit(0))
        log_score = (F.lit(math.log(p)) + F.coalesce(F.col(f"_l{i}"), F.lit(0.0))
                     - k * F.lit(math.log(denom)))
        alive = F.coalesce(F.col(f"_z{i}"), F.lit(0)) == 0
        candidates.append(F.when(alive, F.struct(
            log_score.alias("s"), F.lit(c).alias("label"))))
    if not candidates:
        return docs.select(key, F.lit(None).cast("string").alias("prediction"),
                           F.lit(None).cast("double").alias("log_score"))
    alive = F.filter(F.array(*candidates), lambda x: x.isNotNull())
    # Sums of logarithms differ in their last digits, so nearly equal scores tie.
    top = F.col("_best.s")
    tied = F.filter("_alive", lambda x: x["s"] >= top - 1e-9)
    return (scored.select(key, alive.alias("_alive")).withColumn("_best", F.array_max("_alive"))
            .select(key, F.array_min(F.transform(tied, lambda x: x["label"])).alias("prediction"),
                    top.alias("log_score")))


def class_metrics(pairs: DataFrame, labels: list[str], label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """``label, precision, recall, accuracy`` over (label, prediction) rows.

    A null prediction counts as wrong; an empty denominator gives 0.
    """
    totals = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col(label) == F.col(prediction), 1).otherwise(0)).alias("ok"),
        *[F.sum(F.when(F.col(label) == F.lit(c), 1).otherwise(0)).alias(f"_a{i}")
          for i, c in enumerate(labels)],
        *[F.sum(F.when(F.col(prediction) == F.lit(c), 1).otherwise(0)).alias(f"_p{i}")
          for i, c in enumerate(labels)],
        *[F.sum(F.when((F.col(prediction) == F.lit(c)) & (F.col(label) == F.lit(c)), 1)
                .otherwise(0)).alias(f"_t{i}") for i, c in enumerate(labels)])
    rows = F.array(*[F.struct(
        F.lit(c).alias("label"),
        F.coalesce(F.try_divide(F.col(f"_t{i}"), F.col(f"_p{i}")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col(f"_t{i}"), F.col(f"_a{i}")), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(F.col("ok"), F.col("n")), F.lit(0.0)).alias("accuracy"))
        for i, c in enumerate(labels)])
    return totals.select(F.inline(rows)).select(
        F.col("label"), F.col("precision").cast("double"), F.col("recall").cast("double"),
        F.col("accuracy").cast("double"))


def _count_col(i: int) -> str:
    return f"_n{i}"
