"""Comparing two tables as multisets of rows, whatever their order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_differences(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: ``expected, actual, distinct_actual, differing``.

    ``differing`` counts the rows, repeats included, that only one side holds.
    Both tables need the same columns. Equal rows are counted where they lie
    before the shuffle, so a very common row costs no more than any other.
    """
    sides = [df.select(*expected.columns, F.lit(n).alias("_here")) for n, df in ((1, expected), (0, actual))]
    here = F.col("_here")
    counts = (sides[0].unionByName(sides[1]).groupBy(*expected.columns)
              .agg(F.sum(here).alias("_left"), F.sum(1 - here).alias("_right")))

    def total(column) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    return counts.agg(total("_left").alias("expected"), total("_right").alias("actual"),
                      total((F.col("_right") > 0).cast("int")).alias("distinct_actual"),
                      total(F.abs(F.col("_left") - F.col("_right"))).alias("differing"))


def fingerprint(df: DataFrame) -> tuple:
    """Row count and two sums of row hashes: equal for equal multisets of rows, without a shuffle.

    A changed, lost or repeated row changes the sums, but for a chance of about
    one in 2^100.
    """
    # The row's text gives the second hash other bits to work on than the first.
    hashes = [F.xxhash64(*df.columns), F.xxhash64(F.to_json(F.struct(*df.columns)), F.lit("second"))]
    return tuple(df.agg(F.count("*"), *[F.sum(h.cast("decimal(38,0)")) for h in hashes]).first())
