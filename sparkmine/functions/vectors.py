"""Expressions over vectors kept as arrays of doubles."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared element differences, added left to right."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                       F.lit(0.0), lambda acc, v: acc + v)


def vector_literal(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Struct ``(neg_d2, index)`` of the nearest centre; ties go to the higher index.

    ``neg_d2`` is the negated squared distance, so ``array_max`` picks the
    smallest distance and, among equals, the largest index. The terms are
    written out as plain arithmetic, which Spark compiles; it interprets
    functions over arrays element by element.
    """
    scored = []
    for index, centre in enumerate(centres):
        gaps = [F.get(features, i) - F.lit(float(x)) for i, x in enumerate(centre)]
        d2 = reduce(operator.add, [gap * gap for gap in gaps])
        scored.append(F.struct((-d2).alias("neg_d2"), F.lit(index).alias("index")))
    return F.array_max(F.array(*scored))


def has_no_nulls(arr: Column) -> Column:
    return F.forall(arr, lambda x: x.isNotNull())
