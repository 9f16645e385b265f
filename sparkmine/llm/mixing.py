"""Mixing sources to target weights by nested hash thresholds.

Every document gets an even hash of its id. Per source, word counts are summed
by hash bucket; the bucket in which the running sum passes the source's budget
is split again, twice, until the threshold stands between two documents. A
document is taken if its hash lies below the threshold, so choosing needs no
sort and no random draw, and reruns agree.

A source whose target exceeds its size is taken whole as often as it fits and
the rest by threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.words import WORD_PATTERN
from sparkmine.session import checkpointed
from sparkmine.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
_LEVELS = 3
_LEVEL_BITS = 12
_SPOT = "_spot"


def _spot(id_col: str = "doc_id"):
    """Where a document stands on the hash scale, 0 up to 2^36."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col).cast("long")), 64 - _LEVELS * _LEVEL_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target``: each source's share of all words.

    Sources in code-point order, null last, get ``weights`` in turn. A target
    stops at ``max_repeats`` times its source's size and what is left over goes
    to the others by weight; that is one common level of words per weight, found
    with running sums over the sources in the order in which they fill up. The
    table has one row per source, so these windows are small.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    rows = (sources.withColumn("weight", weight.cast("double"))
            .withColumn("most", F.col("source_size") * float(max_repeats))
            .withColumn("full_at", F.col("most") / F.col("weight")))
    everything = Window.partitionBy()
    before = F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - F.coalesce(before, F.lit(0.0))) / left
    levels = rows.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    return levels.select("source", "source_size",
                         F.least("most", F.col("weight") * F.coalesce(reached["level"], F.lit(0.0))).alias("target"))


def source_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``whole`` (full passes) and ``threshold`` (hash bound of the last pass).

    ``sizes`` holds ``source, size, _spot``. Each level reads only the documents
    of the bucket that the level above left open.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("whole", whole.cast("long"))
            .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("low", F.lit(0).cast("long")))
    for level in range(_LEVELS):
        width = 1 << (_LEVEL_BITS * (_LEVELS - 1 - level))
        span = width << _LEVEL_BITS
        opened = plan.select(F.col("source").alias("s"), "low")
        inside = (sizes.join(opened, F.col("source").eqNullSafe(F.col("s")))
                  .filter((F.col(_SPOT) >= F.col("low")) & (F.col(_SPOT) < F.col("low") + span)))
        sums = (inside.groupBy("source", (F.col(_SPOT) - F.col(_SPOT) % width).alias("bucket"))
                .agg(F.sum("size").alias("held")))
        upto = F.sum("held").over(Window.partitionBy("source").orderBy("bucket"))
        running = sums.withColumn("upto", upto)
        budgets = plan.select(F.col("source").alias("s"), "budget")
        # The first bucket that reaches the budget stays open; without one the source is used up.
        edge = (running.join(budgets, F.col("source").eqNullSafe(F.col("s")))
                .filter(F.col("upto") >= F.col("budget"))
                .groupBy("s").agg(F.min(F.struct("bucket", "upto", "held")).alias("edge")))
        joined = plan.join(edge, F.col("source").eqNullSafe(F.col("s")), "left")
        found = F.col("edge").isNotNull()
        plan = checkpointed(joined.select(
            "source", "source_size", "target", "whole",
            F.when(found, F.col("budget") - (F.col("edge.upto") - F.col("edge.held")))
            .otherwise(F.col("budget")).alias("budget"),
            F.when(found, F.col("edge.bucket")).otherwise(F.col("low") + span).alias("low"),
            F.coalesce("edge.held", F.lit(0)).alias("held")))
    # One document is left at the edge: take it if that comes nearer to the target.
    nearer = (F.col("held") > 0) & (2 * F.col("budget") >= F.col("held"))
    return plan.select("source", "source_size", "target", "whole",
                       (F.col("low") + nearer.cast("long")).alias("threshold"))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
             id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The per-source thresholds and the documents' ``doc_id, source, size``.

    ``size`` counts the text's words, 0 for null and empty texts.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sizes = checkpointed(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                     size.alias("size"), _spot(id_col).alias(_SPOT)))
    return source_thresholds(sizes, source_targets(sizes, weights, max_repeats)), sizes


def _copies():
    return (F.col("whole") + (F.col(_SPOT) < F.col("threshold")).cast("long")).alias("copies")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies`` for every row of ``docs``.

    ``taken`` is the document's words times ``copies``, how often the mix holds
    it. Rows repeated under one id are taken or left together. See ``mix_plan``.
    """
    plan, sizes = mix_plan(docs, **options)
    plan = plan.withColumnRenamed("source", "s")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "size", "source_size", "target", _copies())
            .withColumn("taken", F.col("size") * F.col("copies"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix holds, each as often as it is taken, all columns kept."""
    id_col, source_col = options.get("id_col", "doc_id"), options.get("source_col", "source")
    plan, _ = mix_plan(docs, **options)
    plan = plan.select(F.col("source").alias("_mix_source"), "whole", "threshold")
    rows = docs.select(F.struct("*").alias("_row"), F.col(source_col).alias("_source"), _spot(id_col).alias(_SPOT))
    return (rows.join(plan, F.col("_source").eqNullSafe(F.col("_mix_source")))
            .select("_row", F.explode(F.array_repeat(F.lit(1), _copies().cast("int"))).alias("_copy"))
            .select("_row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents' sources to the weights 5, 2, 1 in turn."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
