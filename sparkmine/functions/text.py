"""Column expressions that split text into terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space runs, and maximal runs of neither white space nor punctuation.
WHITE_SPACE_RUN = r"\p{IsWhite_Space}+"
WORD_RUN = r"[^\p{IsWhite_Space}\p{P}]+"
ALL_LETTERS = r"\A\p{L}+\z"


def distinct_terms(text: Column, min_len: int = 4) -> Column:
    """Lower-cased white-space-separated terms of at least ``min_len`` characters.

    Each term is kept once, in order of first occurrence; punctuation stays
    attached. A null or empty text gives an empty list.
    """
    tokens = F.split(F.lower(text), WHITE_SPACE_RUN)
    kept = F.array_distinct(F.filter(tokens, lambda t: F.length(t) >= min_len))
    return F.coalesce(kept, F.array().cast("array<string>"))


def word_tokens(text: Column) -> Column:
    """Maximal runs of characters that are neither white space nor punctuation."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_RUN), 0),
                      F.array().cast("array<string>"))


def is_word(token: Column, min_len: int = 3) -> Column:
    """True for tokens of at least ``min_len`` characters, all of them letters."""
    return (F.length(token) >= min_len) & token.rlike(ALL_LETTERS)
