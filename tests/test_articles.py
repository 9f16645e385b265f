"""Letter terms, term counts, stop words and lemmas."""

from __future__ import annotations

import pytest

from table_rows import duckdb_rows, spark_rows
from sparkmine.operators import lemmas as ops
from sparkmine.plans import articles as plans


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, contents string")


def stops(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def test_letter_terms_rules(spark):
    d = docs(spark, [(1, "The the ox, été abc1 And runs-fast!"), (2, None), (3, "")])
    got = {r.doc_id: r.terms for r in ops.letter_terms(d, stops(spark, ["The", "the", "and"])).collect()}
    assert got == {1: ["été", "and", "runs", "fast"], 2: [], 3: []}


def test_lemmas_are_known_words(spark):
    forms = spark.createDataFrame(
        [("mice", "mouse", 5), ("making", "make", 3), ("making", "making", 2), ("making", "making", 2), ("Loved", "love", 1),
         ("walks", "walk", 1), ("are", "be", 9), ("studies", "study", 1)], "form string, lemma string, uses long")
    d = docs(spark, [(1, "The mice are making 42 loved walked during morning always species"), (2, "Studied, studying ox."), (3, None)])
    got = {r.doc_id: r.lemmas for r in ops.lemmatize(d, stops(spark, ["the", "Always "]), forms).collect()}
    assert got == {1: ["mouse", "making", "love", "walk", "during", "morning", "species"], 2: ["study", "study"], 3: []}


def test_suffix_rules(spark):
    words = ["walked", "falling", "stopped", "classes", "cities", "bus", "cried", "running"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(ops.suffix_lemma(F.col("w"))).collect()]
    assert got == ["walk", "fall", "stop", "class", "city", "bus", "cry", "run"]


@pytest.mark.parametrize("name", ["stop_word_set", "article_letter_terms",
                                  "article_term_document_counts"])
def test_against_sql(spark, odd_dir, name):
    sql = getattr(plans, name.upper() + "_SQL")
    assert spark_rows(getattr(plans, name)(spark, odd_dir)) == duckdb_rows(odd_dir, sql)


def test_article_lemmas_shape(spark, sf0001):
    rows = plans.article_lemmas(spark, sf0001).collect()
    assert len(rows) == plans.articles(spark, sf0001).count()
    stop = {r.word.strip().lower() for r in plans.stop_words(spark, sf0001).collect()}
    assert all(not (set(r.lemmas) & stop) for r in rows)
