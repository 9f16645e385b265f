"""Loaders for the delimited text files the mining jobs were first written for.

Each is a whole-file Spark read followed by column expressions; none collects
anything. Where "the last line wins", a line's position is its file path and
a per-partition increasing id, which follows line order within a file. Points,
vectors and labelled texts carry an ``id``, their place among all lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.lines import (
    alias_line_fields, basket_items, basket_tid, name_line_fields, strict_int,
)
from sparkmine.operators.dedupe import dedupe_last

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("time", T.IntegerType()),
    T.StructField("wind_direction", T.IntegerType()),
    T.StructField("wind_speed", T.StringType()),
    T.StructField("precip", T.StringType()),
    T.StructField("temper", T.StringType()),
    T.StructField("humid", T.StringType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("cloud", T.StringType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("holiday", T.StringType()),
    T.StructField("load", T.DoubleType()),
])


def _lines(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.text(path)
    return text.select(F.col("value").alias("line"),
                       F.struct(F.col("_metadata.file_path").alias("file"),
                                F.monotonically_increasing_id().alias("row")).alias("_pos"))


def in_file_order(records: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``id`` and ``columns`` of each record of a file scan, ids counting from 0 in file order.

    Files follow one another by path. A large file is read in splits, so a
    record's id is its place within its split plus the records of all splits
    before; one small row per split is all that is gathered for that. Should a
    split be cut differently when the files are read again, the job fails
    rather than give wrong ids.
    """
    split = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start")]
    placed = records.select(*split, F.monotonically_increasing_id().alias("_row"),
                            *[c.alias(name) for name, c in columns.items()])
    sizes = placed.groupBy("_file", "_start").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file", "_start")) - F.col("_n")
    offsets = sizes.select("_file", "_start", "_first", before.alias("_before"))
    moved = F.raise_error(F.lit("the files were split differently when read again"))
    number = F.when(F.col("_before").isNull(), moved.cast("long")).otherwise(
        F.col("_before") + F.col("_row") - F.col("_first"))
    return (placed.join(F.broadcast(offsets), ["_file", "_start"], "left")
            .select(number.alias("id"), *columns))


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """``tid, items`` from space-separated transaction lines (id first)."""
    line = F.col("value")
    return spark.read.text(path).select(basket_tid(line).alias("tid"),
                                        basket_items(line).alias("items"))


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """``user, item, rating`` from lines of three integers between single spaces; any other line fails the job."""
    numbers = F.transform(F.split("value", " "), lambda t: strict_int(t))
    good = (F.size(numbers) == 3) & F.forall(numbers, lambda n: n.isNotNull())
    bad = F.raise_error(F.concat(F.lit("not three integers: "), F.col("value")))
    checked = F.when(good, numbers).otherwise(bad.cast("array<int>"))
    return spark.read.text(path).select(*[F.get(checked, i).alias(c) for i, c in enumerate(["user", "item", "rating"])])


def read_item_names(spark: SparkSession, path: str) -> DataFrame:
    """``item, name`` from ``id<TAB>name`` lines; malformed lines are dropped."""
    item, name = name_line_fields(F.col("value"))
    return (spark.read.text(path).select(item.alias("item"), name.alias("name"))
            .filter(F.col("item").isNotNull()))


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """``alias, canonical`` from tab-separated pairs; the last line for an alias wins."""
    lines = _lines(spark, path)
    alias, canonical = alias_line_fields(F.col("line"))
    parsed = (lines.select(alias.alias("alias"), canonical.alias("canonical"), "_pos")
              .filter(F.col("alias").isNotNull()))
    return dedupe_last(parsed, ["alias"], "_pos")


def read_labeled_vectors(spark: SparkSession, path: str, drop: Sequence[int] = (),
                         label_offset: float | None = None) -> DataFrame:
    """``id, features, label`` from comma-separated lines with the label last.

    ``drop`` lists 0-based columns to leave out of the features. With
    ``label_offset`` the label is numeric and the offset is subtracted;
    without it the label stays text.
    """
    fields = F.split(F.col("value"), ",")
    values = F.slice(fields, 1, F.size(fields) - 1)
    kept = F.filter(values, lambda v, i: ~i.isin(list(drop))) if drop else values
    label = F.element_at(fields, -1)
    if label_offset is not None:
        label = label.cast("double") - F.lit(float(label_offset))
    return in_file_order(spark.read.text(path), {"features": kept.cast("array<double>"), "label": label})


def read_vectors(spark: SparkSession, path: str, dims: int = 30) -> DataFrame:
    """``id, features``: the first ``dims`` space-separated numbers of each line."""
    tokens = F.filter(F.split(F.col("value"), " "), lambda t: t != "")
    return in_file_order(spark.read.text(path), {"features": F.slice(tokens, 1, dims).cast("array<double>")})


def read_labeled_text(spark: SparkSession, path: str) -> DataFrame:
    """``id, text, label`` from a two-column quoted CSV without a header.

    An empty text field is an empty text, not a missing one. Quoted line breaks
    are part of the text, so a file is read by one task: give a large table as
    several files.
    """
    raw = spark.read.csv(path, schema="text string, label string", escape='"', multiLine=True)
    return in_file_order(raw, {"text": F.coalesce("text", F.lit("")), "label": F.col("label")})


def read_time_series(spark: SparkSession, path: str, formats: Sequence[str]) -> DataFrame:
    """``ts, value``: the date in column 0 parsed by the first matching format."""
    raw = spark.read.csv(path, header=True)
    date, value = raw.columns[0], raw.columns[1]
    ts = F.coalesce(*[F.try_to_timestamp(F.col(date), F.lit(fmt)) for fmt in formats])
    return raw.select(ts.cast("timestamp_ntz").alias("ts"),
                      F.col(value).try_cast("double").alias("value"))


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Weather and load readings: CSV with a header, ``N/A`` read as null."""
    return spark.read.csv(path, header=True, schema=OBSERVATION_SCHEMA, nullValue="N/A",
                          mode="FAILFAST")


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """``word``: the distinct lines of a one-word-per-line file."""
    return spark.read.text(path).select(F.col("value").alias("word")).distinct()
