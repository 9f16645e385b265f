"""Jobs over labelled mail subjects (``mail_subjects``): a spam/ham count model.

Training rows are the last row (highest ``msg_id``) of each distinct subject,
without null labels; repeated subjects thus count once, with their latest label.
Terms are the distinct lower-cased white-space-separated tokens longer than
three characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.text import distinct_terms
from sparkmine.operators import text_model as ops
from sparkmine.operators.ranking import dense_number
from sparkmine.session import new_run_dir
from sparkmine.sources.tables import read_table


def subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_subjects")


class CountModel:
    """Priors, wide term counts and class labels trained on a subjects table."""

    def __init__(self, docs: DataFrame | None = None):
        if docs is None:
            return
        train = ops.training_set(docs)
        self.train = train
        self.priors = ops.class_priors(train).cache()
        self.labels = ops.class_labels(self.priors)
        self.wide = ops.wide_term_counts(train, self.labels).cache()

    def save(self, path: str) -> None:
        self.priors.write.mode("overwrite").parquet(f"{path}/priors")
        self.wide.write.mode("overwrite").parquet(f"{path}/counts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CountModel":
        model = cls()
        model.priors = spark.read.parquet(f"{path}/priors").cache()
        model.labels = ops.class_labels(model.priors)
        model.wide = spark.read.parquet(f"{path}/counts").cache()
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        rows = docs.filter(F.col("subject").isNotNull())
        return ops.score(rows, self.wide, self.priors, self.labels)


def subject_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``msg_id, terms`` for every row."""
    return subjects(spark, data_dir).select("msg_id", distinct_terms(F.col("subject")).alias("terms"))


def subject_dedup_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """``subject, msg_id, label``: the last row of each distinct subject."""
    return ops.last_per_text(subjects(spark, data_dir)).select("subject", "msg_id", "label")


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, n_docs, prior`` over the training rows."""
    return ops.class_priors(ops.training_set(subjects(spark, data_dir)))


def term_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, label, n_docs`` for every vocabulary term and class, zeros included."""
    model = CountModel(subjects(spark, data_dir))
    return ops.term_class_counts(model.wide, model.labels)


def spam_scoring_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``msg_id, prediction, log_score`` by standard naive Bayes with add-one smoothing.

    No count is zero then, so long subjects keep a class.
    """
    docs = subjects(spark, data_dir)
    model = CountModel(docs)
    return ops.score(docs.filter(F.col("subject").isNotNull()), model.wide, model.priors, model.labels,
                     scoring="standard", smoothing=1.0)


def spam_scoring(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every subject with the model trained on the whole table; write the scores."""
    docs = subjects(spark, data_dir)
    scored = CountModel(docs).score(docs)
    out = output_dir or new_run_dir(spark, "spam_scoring")
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def spam_training_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision and recall of the model on its own training rows."""
    model = CountModel(subjects(spark, data_dir))
    scored = model.score(model.train)
    pairs = model.train.select("msg_id", "label").join(scored, "msg_id")
    return ops.class_metrics(pairs, model.labels)


def spam_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well both scoring rules label the latest fifth of the mail, trained on the rest.

    One row per rule and label: ``scoring, label, n, precision, recall, accuracy``.
    """
    rows = dense_number(subjects(spark, data_dir).filter(F.col("subject").isNotNull()),
                        [F.col("msg_id").asc(), F.col("subject").asc(), F.col("label").asc()], "_place")
    last_old = 4 * rows.count() // 5
    model = CountModel(rows.filter(F.col("_place") <= last_old).drop("_place"))
    new = rows.filter((F.col("_place") > last_old) & F.col("label").isNotNull())
    counts = {r["label"]: r["count"] for r in new.groupBy("label").count().collect()}
    labels = sorted({*model.labels, *counts})
    sizes = spark.createDataFrame([(c, counts.get(c, 0)) for c in labels], "label string, n bigint")
    results = []
    for name, options in (("squared", {}), ("smoothed", {"scoring": "standard", "smoothing": 1.0})):
        scored = ops.score(new, model.wide, model.priors, model.labels, key="_place", **options)
        pairs = new.select("_place", "label").join(scored, "_place")
        results.append(ops.class_metrics(pairs, labels).join(sizes, "label").select(
            F.lit(name).alias("scoring"), "label", "n", "precision", "recall", "accuracy"))
    return results[0].unionByName(results[1])


# Result SQL (DuckDB). Terms split on runs of Unicode white space.

_TRAINING = r"""
WITH last_rows AS (
  SELECT subject, msg_id, label FROM mail_subjects WHERE subject IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY subject ORDER BY msg_id DESC) = 1
), train AS (SELECT * FROM last_rows WHERE label IS NOT NULL)
, train_terms AS (
  SELECT DISTINCT msg_id, label, t AS term FROM train,
    unnest(regexp_split_to_array(lower(subject),
      '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS u(t)
  WHERE length(t) > 3)
"""

SUBJECT_DEDUP_LAST_SQL = _TRAINING + "SELECT subject, msg_id, label FROM last_rows"

CLASS_PRIORS_SQL = _TRAINING + """
SELECT label, count(*)::BIGINT AS n_docs, count(*) / (SELECT count(*) FROM train) AS prior
FROM train GROUP BY label
"""

TERM_CLASS_COUNTS_SQL = _TRAINING + """
, vocab AS (SELECT DISTINCT term FROM train_terms)
, classes AS (SELECT DISTINCT label FROM train)
, counts AS (SELECT term, label, count(*) AS n FROM train_terms GROUP BY term, label)
SELECT v.term, c.label, coalesce(n, 0)::BIGINT AS n_docs
FROM vocab v CROSS JOIN classes c LEFT JOIN counts USING (term, label)
"""

_SCORING = _TRAINING + r"""
, vocab AS (SELECT DISTINCT term FROM train_terms)
, v AS (SELECT count(*)::DOUBLE AS v FROM vocab)
, classes AS (
  SELECT label, count(*) / (SELECT count(*) FROM train) AS prior FROM train GROUP BY label)
, counts AS (SELECT term, label, count(*) AS n FROM train_terms GROUP BY term, label)
, docs AS (SELECT msg_id, subject FROM mail_subjects WHERE subject IS NOT NULL)
, doc_terms AS (
  SELECT DISTINCT msg_id, t AS term FROM docs,
    unnest(regexp_split_to_array(lower(subject),
      '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS u(t)
  WHERE length(t) > 3 AND t IN (SELECT term FROM vocab))
, per_class AS (
  SELECT d.msg_id, c.label, c.prior,
         count(dt.term) AS k,
         sum(CASE WHEN dt.term IS NOT NULL AND coalesce(n.n, 0) = 0 THEN 1 ELSE 0 END) AS zeros,
         coalesce(sum(ln(n.n)) FILTER (WHERE n.n > 0), 0) AS log_counts
  FROM docs d CROSS JOIN classes c
  LEFT JOIN doc_terms dt ON dt.msg_id = d.msg_id
  LEFT JOIN counts n ON n.term = dt.term AND n.label = c.label
  GROUP BY d.msg_id, c.label, c.prior)
, alive AS (
  SELECT msg_id, label, ln(prior) + 2 * (log_counts - k * ln(v * prior)) AS s
  FROM per_class, v WHERE zeros = 0 AND prior > 0)
, best AS (
  SELECT msg_id, label, s FROM alive
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY s DESC, label) = 1)
"""

SPAM_SCORING_SQL = _SCORING + """
SELECT d.msg_id, b.label AS prediction, b.s AS log_score
FROM docs d LEFT JOIN best b USING (msg_id)
"""

SPAM_TRAINING_ACCURACY_SQL = _SCORING + """
, pairs AS (
  SELECT t.label, b.label AS prediction FROM train t LEFT JOIN best b USING (msg_id))
, overall AS (
  SELECT count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy FROM pairs)
SELECT c.label,
       coalesce(count(*) FILTER (WHERE p.prediction = c.label AND p.label = c.label)
                / nullif(count(*) FILTER (WHERE p.prediction = c.label), 0), 0) AS precision,
       coalesce(count(*) FILTER (WHERE p.prediction = c.label AND p.label = c.label)
                / nullif(count(*) FILTER (WHERE p.label = c.label), 0), 0) AS recall,
       any_value(o.accuracy) AS accuracy
FROM classes c CROSS JOIN pairs p CROSS JOIN overall o
GROUP BY c.label
"""

SUBJECT_TERMS_SQL = r"""
WITH parts AS (
  SELECT msg_id, regexp_split_to_array(lower(coalesce(subject, '')),
      '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS p
  FROM mail_subjects)
, toks AS (SELECT msg_id, unnest(p) AS t, generate_subscripts(p, 1) AS i FROM parts)
, firsts AS (SELECT msg_id, t, min(i) AS i FROM toks WHERE length(t) > 3 GROUP BY msg_id, t)
, lists AS (SELECT msg_id, list(t ORDER BY i) AS terms FROM firsts GROUP BY msg_id)
SELECT m.msg_id, coalesce(l.terms, []::VARCHAR[]) AS terms
FROM mail_subjects m LEFT JOIN lists l USING (msg_id)
"""
