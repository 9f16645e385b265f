"""Column expressions that parse delimited text lines.

All of them run inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Java's String.trim() removes: U+0000 to U+0020.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# An optional minus sign and ASCII digits, nothing else.
_INTEGER_TEXT = r"\A-?[0-9]+\z"


def nonempty_tokens(line: Column, sep: str = " ") -> Column:
    """Split on single ``sep`` characters and drop empty tokens."""
    return F.filter(F.split(line, sep), lambda t: t != "")


def basket_tid(line: Column) -> Column:
    """The basket id: the first token, null when the line has none."""
    return F.get(nonempty_tokens(line), 0)


def basket_items(line: Column) -> Column:
    """The distinct items after the id, sorted by code point; empty if none."""
    tokens = nonempty_tokens(line)
    rest = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return F.coalesce(F.array_sort(F.array_distinct(rest)), F.array().cast("array<string>"))


def strict_int(text: Column, bits: int = 32) -> Column:
    """``text`` as an integer if it is an optional '-' and digits in range."""
    target = "int" if bits == 32 else "bigint"
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(target))


def java_trim(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.regexp_replace(text, _EDGE_CONTROL, "")


def name_line_fields(line: Column) -> tuple[Column, Column]:
    """(id, name) of an ``id<TAB>name`` line split at its first tab.

    The id is null when the line has no tab or the part before it is not a
    32-bit integer; the name keeps inner tabs and loses edge control chars.
    """
    parts = F.split(line, "\t", 2)
    has_tab = F.size(parts) == 2
    artist_id = F.when(has_tab, strict_int(F.get(parts, 0))).cast("bigint")
    name = F.when(has_tab, java_trim(F.get(parts, 1)))
    return artist_id, name


def alias_line_fields(line: Column) -> tuple[Column, Column]:
    """(alias, canonical) of a tab-separated line; null unless both are integers."""
    parts = F.split(line, "\t")
    first = F.get(parts, 0)
    second = F.get(parts, 1)
    alias = strict_int(first, 64)
    canonical = strict_int(second, 64)
    ok = (first != "") & alias.isNotNull() & canonical.isNotNull()
    return F.when(ok, alias), F.when(ok, canonical)

