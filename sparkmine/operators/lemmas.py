"""Document terms and dictionary lemmas.

``letter_terms`` keeps a document's all-letter tokens longer than two
characters that are not stop words, lower-cased, in order. The stop-word test
is exact and comes before lower-casing, so a capitalised form of a listed word
passes.

``lemmatize`` maps each lower-cased word to its lemma in a dictionary of word
forms. A form that the dictionary lacks loses a regular ending only if what
remains is a lemma of the dictionary; otherwise the word stays as it is. Stop
words are compared lower-cased here, so they always match.

Tokens are exploded with their positions, filtered through joins against the
small word tables, and regrouped per document in their original order; a
document is one group, bounded by its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.text import is_word, word_tokens

def letter_term_rows(docs: DataFrame, stop_words: DataFrame, key: str = "doc_id",
                     text: str = "contents", min_len: int = 3) -> DataFrame:
    """``key, pos, token, term``: one row per kept token."""
    tokens = docs.select(key, F.posexplode(word_tokens(F.col(text))).alias("pos", "token"))
    words = tokens.filter(is_word(F.col("token"), min_len))
    stops = stop_words.select(F.col("word").alias("token")).distinct()
    return words.join(stops, "token", "left_anti").withColumn("term", F.lower("token"))


def letter_terms(docs: DataFrame, stop_words: DataFrame, key: str = "doc_id",
                 text: str = "contents", min_len: int = 3) -> DataFrame:
    """``key, terms``: kept tokens lower-cased, in order, repeats kept."""
    kept = letter_term_rows(docs, stop_words, key, text, min_len)
    return _regroup(docs.select(key), kept, key, "term", "terms")


def suffix_lemma(word: Column) -> Column:
    """A lemma for a lower-cased regular form from its ending."""
    stem_ing = F.regexp_replace(word, "ing$", "")
    stem_ed = F.regexp_replace(word, "ed$", "")
    # A doubled final consonant left by the cut is undoubled ("running" -> "run"),
    # except l, s and z ("falling" -> "fall").
    doubled = "([b-df-hj-kmnp-rtv-xy])\\1$"

    return (F.when(word.rlike("ies$") & (F.length(word) > 4), F.regexp_replace(word, "ies$", "y"))
            .when(word.rlike("sses$"), F.regexp_replace(word, "sses$", "ss"))
            .when(word.rlike("[^su]s$") & (F.length(word) > 3), F.regexp_replace(word, "s$", ""))
            .when(word.rlike("ied$") & (F.length(word) > 4), F.regexp_replace(word, "ied$", "y"))
            .when(word.rlike("ing$") & (F.length(word) > 5),
                  F.when(stem_ing.rlike(doubled),
                         F.regexp_replace(stem_ing, ".$", "")).otherwise(stem_ing))
            .when(word.rlike("[^e]ed$") & (F.length(word) > 4),
                  F.when(stem_ed.rlike(doubled),
                         F.regexp_replace(stem_ed, ".$", "")).otherwise(stem_ed))
            .otherwise(word))


def best_lemmas(forms: DataFrame) -> DataFrame:
    """``form, lemma``: the lemma each lower-cased form is used with most, ties to the first by code point.

    ``forms`` holds ``form, lemma, uses``; repeated rows add up.
    """
    uses = (forms.select(F.lower("form").alias("form"), F.lower("lemma").alias("lemma"), "uses")
            .groupBy("form", "lemma").agg(F.sum("uses").alias("uses")))
    return uses.groupBy("form").agg(F.min(F.struct((-F.col("uses")).alias("u"), "lemma")).alias("b")).select(
        "form", F.col("b.lemma").alias("lemma"))


def lemmatize(docs: DataFrame, stop_words: DataFrame, forms: DataFrame, key: str = "doc_id",
              text: str = "contents", min_len: int = 3) -> DataFrame:
    """``key, lemmas``: the lemmas of each document's words in order, stop words dropped.

    Words and lemmas shorter than ``min_len`` letters are left out.
    """
    tokens = docs.select(key, F.posexplode(word_tokens(F.col(text))).alias("pos", "token"))
    words = (tokens.filter(is_word(F.col("token"), min_len))
             .select(key, "pos", F.lower("token").alias("form")))
    lexicon = best_lemmas(forms)
    # Each distinct word is looked up once, whatever its number of occurrences.
    distinct = words.select("form").distinct().join(lexicon, "form", "left").withColumn(
        "base", F.when(F.col("lemma").isNull(), suffix_lemma(F.col("form"))))
    bases = lexicon.select(F.col("lemma").alias("base"), F.col("lemma").alias("known")).distinct()
    stops = stop_words.select(F.lower(F.trim("word")).alias("_stop")).distinct()
    lemmas = (distinct.join(bases, "base", "left")
              .select("form", F.coalesce("lemma", "known", "form").alias("lemma"))
              .filter(F.length("lemma") >= min_len)
              .join(stops, F.col("form") == F.col("_stop"), "left_anti")
              .join(stops, F.col("lemma") == F.col("_stop"), "left_anti"))
    return _regroup(docs.select(key), words.join(lemmas, "form"), key, "lemma", "lemmas")


def _regroup(keys: DataFrame, rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    grouped = rows.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("pos", value))).alias("_pairs"))
    ordered = grouped.select(key, F.transform("_pairs", lambda p: p[value]).alias(out))
    return (keys.join(ordered, key, "left")
            .select(key, F.coalesce(out, F.array().cast("array<string>")).alias(out)))
