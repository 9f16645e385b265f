"""Dense 1-based numbering of rows in a total order, without a one-task window.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned on the order keys and sorted
within each partition; a row's position inside its partition comes from
``monotonically_increasing_id`` (whose low 33 bits count rows within the
partition), and partition offsets come from a per-partition count, which has
one row per partition.

The order keys must be unique. Range bounds come from sampling the input,
whose row order after a shuffle is not fixed, so two evaluations could place
rows differently; the tagged rows are therefore checkpointed once, and both
the partition counts and the numbering read that one copy (which also keeps
the numbering stable if a task is recomputed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import checkpointed

_LOW_BITS = (1 << 33) - 1
_QUANTILE_ACCURACY = 10_000


def dense_number(df: DataFrame, order: list[Column], name: str,
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n following ``order``; the order must be total."""
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = checkpointed(ordered
                          .withColumn("_mid", F.monotonically_increasing_id())
                          .withColumn("_part", F.shiftright(F.col("_mid"), 33))
                          .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this window is small by construction.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_mid", "_part", "_local", "_offset"))


def highest(df: DataFrame, n: int, value: str, tie: str, name: str) -> DataFrame:
    """The ``n`` rows of the highest ``value``, numbered from 1 in ``name``; ties go to the lower ``tie``.

    A quantile estimate leaves little more than the ``n`` rows, and only those
    are sorted. Should it lie too high, it is taken again further down. ``df``
    is read several times, so hand over a saved table; ``tie`` must be unique.
    """
    share = n / max(df.count(), 1) + 2 / _QUANTILE_ACCURACY
    while True:
        low = df.agg(F.percentile_approx(value, F.lit(max(0.0, 1 - share)), F.lit(_QUANTILE_ACCURACY))).first()[0]
        near = df.filter(F.col(value) >= F.lit(low))
        if share >= 1 or near.count() >= n:
            break
        share *= 2
    return dense_number(near, [F.col(value).desc(), F.col(tie)], name).filter(F.col(name) <= n)
