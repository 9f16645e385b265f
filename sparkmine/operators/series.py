"""Hamming-window smoothing of ordered series, in linear work per series.

For a series ``x[0..n-1]`` and window ``W`` (at most n):

* the series is extended at both ends by reflection through the end value,
  ``e[-m] = 2 x[0] - x[m-1]`` and ``e[n-1+m] = 2 x[n-1] - x[n-m]`` for
  ``m = 1..W-1``, so each end value appears once more;
* the weights are ``w[k] = 0.54 - 0.46 cos(theta k)``, ``theta = 2 pi / (W-1)``;
* ``y[i] = sum_k w[k] e[i+h-k] / sum_k w[k]`` with ``h = (W-1) div 2``.

A direct sum costs ``n * W``, which is quadratic when the window is the whole
series. Writing ``cos(theta (b - j)) = cos(theta b) cos(theta j) +
sin(theta b) sin(theta j)`` with ``b = i + h`` turns the numerator into three
sums over the window: of ``e``, ``e cos(theta j)`` and ``e sin(theta j)``. Each
is a difference of two prefix sums.

Nothing here runs a series in one task. Positions come from a range-partitioned
numbering, and prefix sums are computed per block of positions plus a running
offset over the block totals (one row per block). Values are centred on the
first value of their series before summing, which keeps cancellation small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.operators.ranking import dense_number

BLOCK = 1 << 16


def number_within(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 0-based position of each row within its ``keys`` group.

    ``keys`` plus ``order`` must be unique.
    """
    numbered = dense_number(df, [F.col(k).asc() for k in keys] + order, "_g")
    starts = numbered.groupBy(*keys).agg(F.min("_g").alias("_g0"))
    return (numbered.join(starts, keys)
            .withColumn(name, F.col("_g") - F.col("_g0"))
            .drop("_g", "_g0"))


def prefix_sums(df: DataFrame, keys: list[str], pos: str, values: list[str],
                block: int = BLOCK) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the group with position <= ``pos``.

    Positions must be unique within a group. Rows are summed per block of
    ``block`` positions; block totals are then accumulated per group.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(pos) / block))
    inner = Window.partitionBy(*keys, "_blk").orderBy(pos).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = blocked.select(*df.columns, "_blk",
                           *[F.sum(v).over(inner).alias(f"_loc_{v}") for v in values])
    totals = blocked.groupBy(*keys, "_blk").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_blk", *[
        F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0.0)).alias(f"_off_{v}")
        for v in values])
    joined = local.join(offsets, keys + ["_blk"])
    return joined.select(*df.columns, *[
        (F.col(f"_off_{v}") + F.col(f"_loc_{v}")).alias(f"cum_{v}") for v in values])


def hamming_weight_total(window: Column) -> Column:
    """Sum of the ``window`` Hamming weights (the cosine terms sum to 1 from W=3)."""
    return (F.when(window == 2, F.lit(0.54 * 2 - 0.46 * 2))
            .otherwise(F.lit(0.54) * window - F.lit(0.46)))


def smooth_series(df: DataFrame, keys: list[str], order: list[Column], value: str,
                  window_len: int | None = None, out: str = "smoothed") -> DataFrame:
    """Add ``out``: the Hamming-smoothed ``value`` of each series.

    A series is a ``keys`` group ordered by ``order`` (which must make rows
    unique). ``window_len=None`` uses the length of each series; a longer window
    is clamped to it, and a window of 1 returns the values unchanged. Values
    must not be null: a null stops the job with an error.
    """
    missing = F.raise_error(F.lit(f"null in column {value} of the series"))
    df = df.withColumn(value, F.coalesce(value, missing))
    positioned = number_within(df, keys, order, "_p")
    stats = positioned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(value, "_p").alias("_x0"),
        F.max_by(value, "_p").alias("_xl"))
    win = F.col("_n") if window_len is None else F.least(F.col("_n"), F.lit(window_len))
    stats = stats.withColumn("_w", win)
    base = positioned.join(stats, keys)
    centred = F.col(value) - F.col("_x0")
    first, last = F.lit(0.0), F.col("_xl") - F.col("_x0")
    # The extended series: the values, then the reflected ends.
    middle = base.select(*keys, F.col("_p").alias("_j"), centred.alias("_e"), "_w")
    left = (base.filter(F.col("_p") <= F.col("_w") - 2)
            .select(*keys, (-F.col("_p") - 1).alias("_j"), (2 * first - centred).alias("_e"), "_w"))
    right = (base.filter(F.col("_p") >= F.col("_n") - F.col("_w") + 1)
             .select(*keys, (2 * F.col("_n") - 1 - F.col("_p")).alias("_j"),
                     (2 * last - centred).alias("_e"), "_w"))
    extended = middle.unionByName(left).unionByName(right)
    theta = F.when(F.col("_w") > 1, F.lit(2 * math.pi) / (F.col("_w") - 1)).otherwise(F.lit(0.0))
    angle = theta * F.col("_j")
    terms = extended.select(
        *keys, "_j", (F.col("_j") + F.col("_w") - 1).alias("_q"),
        F.col("_e").alias("s0"),
        (F.col("_e") * F.cos(angle)).alias("sc"),
        (F.col("_e") * F.sin(angle)).alias("ss"))
    sums = prefix_sums(terms, keys, "_q", ["s0", "sc", "ss"]).select(
        *keys, "_j", "cum_s0", "cum_sc", "cum_ss")
    hi = sums.select(*keys, F.col("_j").alias("_b"),
                     *[F.col(f"cum_{v}").alias(f"hi_{v}") for v in ("s0", "sc", "ss")])
    lo = sums.select(*keys, F.col("_j").alias("_a"),
                     *[F.col(f"cum_{v}").alias(f"lo_{v}") for v in ("s0", "sc", "ss")])
    h = F.floor((F.col("_w") - 1) / 2)
    with_bounds = (base.withColumn("_b", F.col("_p") + h)
                   .withColumn("_a", F.col("_b") - F.col("_w")))
    joined = (with_bounds.join(hi, keys + ["_b"], "left")
              .join(lo, keys + ["_a"], "left"))
    window_sum = {v: F.col(f"hi_{v}") - F.coalesce(F.col(f"lo_{v}"), F.lit(0.0))
                  for v in ("s0", "sc", "ss")}
    b_angle = theta * F.col("_b")
    numerator = (F.lit(0.54) * window_sum["s0"]
                 - F.lit(0.46) * (F.cos(b_angle) * window_sum["sc"]
                                  + F.sin(b_angle) * window_sum["ss"]))
    smoothed = (F.when(F.col("_w") <= 1, F.col(value))
                .otherwise(numerator / hamming_weight_total(F.col("_w")) + F.col("_x0")))
    return joined.select(*df.columns, smoothed.alias(out))
