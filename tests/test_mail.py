"""Subject terms and the squared-likelihood count model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from table_rows import duckdb_rows, spark_rows
from sparkmine.functions.text import distinct_terms
from sparkmine.operators import text_model as ops
from sparkmine.plans import mail as plans

# Five labelled subjects, made up for the test.
TRAIN = [(1, "Low cost easy loans", "spam"), (2, "Easy cash cost nothing", "spam"),
         (3, "Conferencing cost report easy read", "ham"), (4, "Team meeting report", "ham"),
         (5, "Project meeting notes", "ham")]


def model_for(spark, rows):
    return plans.CountModel(spark.createDataFrame(rows, "msg_id long, subject string, label string"))


def test_terms(spark):
    df = spark.createDataFrame([("Re: FREE  money NOW now!! ok",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(distinct_terms(F.col("s"))).collect()]
    assert got == [["free", "money", "now!!"], [], []]


@pytest.mark.parametrize("text,spam,ham,want", [
    ("easy cost", 1.205633e-2, 2.232653e-4, "spam"),
    ("cost easy conferencing", 0.0, 4.306816e-6, "ham"),
    ("cash report", 0.0, 0.0, None),
    ("unseen", 0.4, 0.6, "ham"),
])
def test_small_model_scores(spark, text, spam, ham, want):
    model = model_for(spark, TRAIN)
    assert model.wide.count() == 12
    q = spark.createDataFrame([(100, text)], "msg_id long, subject string")
    row = model.score(q).first()
    assert row.prediction == want
    best = max(spam, ham)
    if want is None:
        assert row.log_score is None
    else:
        assert row.log_score == pytest.approx(math.log(best), rel=1e-6)


def test_ties_go_to_lowest_label(spark):
    rows = [(1, "alpha gamma", "b"), (2, "alpha delta", "a")]
    model = model_for(spark, rows)
    q = spark.createDataFrame([(9, "alpha")], "msg_id long, subject string")
    assert model.score(q).first().prediction == "a"


def test_class_metrics(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (2, 1)],
                                  "label int, prediction int")
    got = {r.label: (r.precision, r.recall, r.accuracy)
           for r in ops.class_metrics(pairs, [0, 1, 2]).collect()}
    assert got[0] == pytest.approx((1.0, 0.5, 0.6))
    assert got[1] == pytest.approx((0.5, 1.0, 0.6))
    assert got[2] == pytest.approx((0.0, 0.0, 0.6))


@pytest.mark.parametrize("name", ["subject_terms", "subject_dedup_last", "class_priors", "term_class_counts",
                                  "spam_scoring", "spam_training_accuracy"])
def test_against_sql(spark, odd_dir, name):
    sql = getattr(plans, name.upper() + "_SQL")
    assert spark_rows(getattr(plans, name)(spark, odd_dir)) == duckdb_rows(odd_dir, sql)


def brute_force_scores(rows):
    last = {}
    for msg_id, subject, label in rows:
        if subject is not None and (subject not in last or msg_id > last[subject][0]):
            last[subject] = (msg_id, label)
    train = [(s, lab) for s, (m, lab) in last.items() if lab is not None]
    terms = lambda s: list(dict.fromkeys(t for t in s.lower().split() if len(t) > 3))
    labels = sorted({lab for _, lab in train})
    prior = {c: sum(1 for _, lab in train if lab == c) / len(train) for c in labels}
    counts = {}
    for s, lab in train:
        for t in terms(s):
            counts.setdefault(t, {c: 0 for c in labels})[lab] += 1
    v = len(counts)
    out = {}
    for msg_id, subject, _ in rows:
        if subject is None:
            continue
        best = None
        for i, c in enumerate(labels):
            ts = [t for t in terms(subject) if t in counts]
            if any(counts[t][c] == 0 for t in ts):
                continue
            s = math.log(prior[c]) + 2 * sum(math.log(counts[t][c] / (v * prior[c])) for t in ts)
            if best is None or s > best[0] + 1e-12:
                best = (s, c)
        out[msg_id] = (best[1], best[0]) if best else (None, None)
    return out


def test_scoring_matches_brute_force(spark, sf0001):
    rows = [tuple(r) for r in plans.subjects(spark, sf0001).collect()]
    want = brute_force_scores(rows)
    got = {r.msg_id: (r.prediction, r.log_score) for r in plans.spam_scoring(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    for k, (pred, score) in want.items():
        assert got[k][0] == pred
        if score is not None:
            assert got[k][1] == pytest.approx(score, rel=1e-9, abs=1e-9)


def test_training_accuracy_shape(spark, sf001):
    rows = plans.spam_training_accuracy(spark, sf001).collect()
    assert sorted(r.label for r in rows) == ["ham", "spam"]
    assert all(0 <= r.precision <= 1 and 0 <= r.recall <= 1 for r in rows)
    assert len({r.accuracy for r in rows}) == 1


def test_standard_scoring_with_smoothing(spark):
    model = model_for(spark, TRAIN)
    q = spark.createDataFrame([(100, "easy cash report"), (101, "unseen words here")],
                              "msg_id long, subject string")
    got = {r.msg_id: (r.prediction, r.log_score) for r in
           ops.score(q, model.wide, model.priors, model.labels, scoring="standard",
                     smoothing=1.0).collect()}
    # spam: 0.4 * (3/4)(2/4)(1/4); ham: 0.6 * (2/5)(1/5)(3/5), each count +1 over N_c + 2.
    spam = math.log(0.4 * (3 / 4) * (2 / 4) * (1 / 4))
    ham = math.log(0.6 * (2 / 5) * (1 / 5) * (3 / 5))
    assert got[100][0] == ("spam" if spam > ham else "ham")
    assert got[100][1] == pytest.approx(max(spam, ham))
    assert got[101] == ("ham", pytest.approx(math.log(0.6)))


def test_subject_terms_match_python_split(spark, odd_dir):
    got = {r.msg_id: r.terms for r in plans.subject_terms(spark, odd_dir).collect()}
    for r in plans.subjects(spark, odd_dir).collect():
        text = (r.subject or "").lower()
        assert got[r.msg_id] == list(dict.fromkeys(t for t in text.split() if len(t) > 3))
