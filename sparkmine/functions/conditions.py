"""Condition tokens of a weather-and-load reading.

A reading becomes a basket of prefixed tokens, one per usable column, so that
itemset mining can find which conditions occur together:

==============  ==========================================
column          token
==============  ==========================================
time (HHMM)     ``time`` + hour (time div 100)
wind_direction  ``dir`` + direction div 10
wind_speed      ``speed`` + the text as stored
precip          ``precip`` + the text as stored
temper          ``temp`` + the text as stored
humid           ``hu`` + the text as stored
pressure        ``pre`` + pressure truncated toward zero
weekday         ``day`` + the text as stored
holiday         ``holi`` + the text as stored
==============  ==========================================

A null or the missing marker ``N/A`` gives no token; date, cloud and load give
none. Text stays as stored: a double would print ``93`` as ``93.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "N/A"

# (prefix, column) pairs for the columns used verbatim as text.
TEXT_TOKENS = [("speed", "wind_speed"), ("precip", "precip"), ("temp", "temper"),
               ("hu", "humid"), ("day", "weekday"), ("holi", "holiday")]


def _present(text: Column) -> Column:
    return text.isNotNull() & (text != F.lit(MISSING))


def _token(prefix: str, text: Column) -> Column:
    return F.when(_present(text), F.concat(F.lit(prefix), text))


def condition_tokens() -> Column:
    """Distinct tokens of a reading, sorted by code point; empty if none."""
    hour = F.expr("time div 100").cast("string")
    direction = F.expr("wind_direction div 10").cast("string")
    pressure = F.col("pressure").try_cast("bigint").cast("string")
    tokens = [_token("time", hour), _token("dir", direction)]
    tokens += [_token(prefix, F.col(col)) for prefix, col in TEXT_TOKENS[:4]]
    tokens.append(_token("pre", pressure))
    tokens += [_token(prefix, F.col(col)) for prefix, col in TEXT_TOKENS[4:]]
    return F.array_sort(F.array_distinct(F.filter(F.array(*tokens), lambda t: t.isNotNull())))


def missing_to_null(col: str) -> Column:
    """The column with exactly ``N/A`` turned into null, all else untouched."""
    return F.when(F.col(col) != F.lit(MISSING), F.col(col)).alias(col)
