"""Readers for the Parquet tables the jobs mine.

Each table is one Parquet file or folder named ``<name>.parquet`` under a data
folder. ``read_table`` checks the stored schema against the declared one before
any row is read, prunes to the requested columns so that only they are scanned,
and can attach the row's position in the table (file, then row index) for jobs
where "the last line wins".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_POS = "_row_pos"

LOAD_READINGS_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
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

CONN_NUMERIC_COLUMNS = [
    "duration", "src_bytes", "dst_bytes", "wrong_fragment", "urgent", "hot",
    "num_failed_logins", "logged_in", "count", "srv_count", "serror_rate",
    "same_srv_rate",
]

SCHEMAS: dict[str, T.StructType] = {
    "plays": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("play_count", T.IntegerType()),
    ]),
    "artist_lines": T.StructType([T.StructField("line", T.StringType())]),
    "alias_lines": T.StructType([T.StructField("line", T.StringType())]),
    "basket_lines": T.StructType([T.StructField("line", T.StringType())]),
    "load_readings": LOAD_READINGS_SCHEMA,
    "terrain_cells": T.StructType([
        T.StructField("cell_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("cover_type", T.IntegerType()),
    ]),
    "conn_records": T.StructType(
        [T.StructField("conn_id", T.LongType()), T.StructField("duration", T.DoubleType())]
        + [T.StructField(c, T.StringType()) for c in ("protocol", "service", "flag")]
        + [T.StructField(c, T.DoubleType()) for c in CONN_NUMERIC_COLUMNS[1:]]
        + [T.StructField("label", T.StringType())]
    ),
    "mail_subjects": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("label", T.StringType()),
    ]),
    "articles": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("contents", T.StringType()),
    ]),
    "stop_words": T.StructType([T.StructField("word", T.StringType())]),
    "grid_nodes": T.StructType([
        T.StructField("node_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]),
    "grid_lines": T.StructType([
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("weight", T.DoubleType()),
    ]),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it under another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, expected: T.StructType, name: str) -> None:
    """Raise unless every declared column exists with the declared type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def row_position() -> Column:
    """Position of a row in its table: file path, then row index in the file."""
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None, with_position: bool = False,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, checked against its declared schema.

    ``columns`` prunes the scan. ``with_position`` adds ``_row_pos``, the row's
    place in the table, which orders "last one wins" rules.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    expected = schema or SCHEMAS.get(name)
    if expected is not None:
        check_schema(df.schema, expected, name)
        wanted = columns or expected.fieldNames()
    else:
        wanted = columns or df.columns
    cols = [F.col(c) for c in wanted]
    if with_position:
        cols.append(row_position().alias(ROW_POS))
    return df.select(*cols)
