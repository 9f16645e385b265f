"""Jobs over prose documents (``articles``) and the stop-word list (``stop_words``).

Tokens are maximal runs of characters that are neither white space nor
punctuation; titles are not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.operators import lemmas as ops
from sparkmine.session import checkpointed
from sparkmine.sources.tables import read_table


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles", columns=["doc_id", "contents"])


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def stop_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stop words, compared exactly (no trimming or case folding)."""
    return stop_words(spark, data_dir).filter(F.col("word").isNotNull()).distinct()


def article_letter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, terms``: all-letter non-stop tokens longer than two, lower-cased, in order."""
    return ops.letter_terms(articles(spark, data_dir), stop_words(spark, data_dir))


def article_term_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, n_docs, n_occurrences`` over all articles' letter terms.

    Counts are first taken per (term, article), so a frequent term is
    reduced map-side before its final count.
    """
    terms = ops.letter_term_rows(articles(spark, data_dir), stop_words(spark, data_dir))
    per_doc = terms.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"),
                                       F.sum("n").cast("bigint").alias("n_occurrences"))


def article_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, lemmas``: each article's word lemmas in order, stop words dropped."""
    return ops.lemmatize(articles(spark, data_dir), stop_words(spark, data_dir),
                         read_table(spark, data_dir, "word_lemmas"))


def article_keywords(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """``doc_id, rank, lemma, n, weight``: each article's most characteristic lemmas.

    A lemma's weight is its number of occurrences in the article times the
    logarithm of how many times fewer articles hold it than hold any lemma.
    """
    lemmas = article_lemmas(spark, data_dir).select("doc_id", F.explode("lemmas").alias("lemma"))
    counts = checkpointed(lemmas.groupBy("doc_id", "lemma").agg(F.count(F.lit(1)).alias("n")))
    n_articles = counts.select("doc_id").distinct().count()
    spread = counts.groupBy("lemma").agg(F.count(F.lit(1)).alias("n_docs"))
    weight = F.round(F.col("n") * F.log(F.lit(float(n_articles)) / F.col("n_docs")), 6)
    best = Window.partitionBy("doc_id").orderBy(F.col("weight").desc(), "lemma")
    return (counts.join(spread, "lemma").withColumn("weight", weight)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("doc_id", "rank", "lemma", "n", "weight"))


# Result SQL (DuckDB). Tokens split on Unicode white space and punctuation.

_TERMS = r"""
WITH sw AS (SELECT list(word) AS words FROM stop_words)
, toks AS (
  SELECT doc_id, regexp_extract_all(coalesce(contents, ''),
    '[^\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\p{P}]+') AS t
  FROM articles)
, terms AS (
  SELECT doc_id, list_transform(list_filter(t, lambda x: length(x) > 2
      AND regexp_full_match(x, '\p{L}+') AND NOT list_contains(sw.words, x)), lambda x: lower(x)) AS terms
  FROM toks, sw)
"""

STOP_WORD_SET_SQL = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"

ARTICLE_LETTER_TERMS_SQL = _TERMS + "SELECT doc_id, terms FROM terms"

ARTICLE_TERM_DOCUMENT_COUNTS_SQL = _TERMS + """
, flat AS (SELECT doc_id, unnest(terms) AS term FROM terms)
SELECT term, count(DISTINCT doc_id)::BIGINT AS n_docs, count(*)::BIGINT AS n_occurrences
FROM flat GROUP BY term
"""
