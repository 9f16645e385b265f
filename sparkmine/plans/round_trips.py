"""Checks that text files hold what the tables hold: write a table as text, load it, compare.

Run after a change of export format, Spark version or loader. Each job writes to
a folder of its own and leaves the files there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.compare import fingerprint, row_differences
from sparkmine.operators.itemsets import parse_baskets
from sparkmine.plans.connections import DIMS, vectors
from sparkmine.session import new_run_dir, write_marker
from sparkmine.sources import text_files
from sparkmine.sources.tables import read_table

POINT_DIMS = 12


def basket_text_round_trip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """``tid, items`` of the transaction lines, loaded from the text files they were written to.

    Values that hold a line break can't be one line; they are set aside and
    counted in ``set_aside.txt``. The job fails if the loaded baskets are not
    those of the table.
    """
    out = output_dir or new_run_dir(spark, "basket_text_round_trip")
    lines = read_table(spark, data_dir, "basket_lines")
    broken = F.coalesce(F.col("line").rlike(r"[\r\n]"), F.lit(True))
    written = lines.filter(~broken)
    written.select(F.col("line").alias("value")).write.text(f"{out}/lines")
    write_marker(spark, f"{out}/set_aside.txt", str(lines.filter(broken).count()))
    loaded = text_files.read_baskets(spark, f"{out}/lines")
    want, got = fingerprint(parse_baskets(written)), fingerprint(loaded)
    if want != got:
        raise ValueError(f"the text files in {out} give other baskets than the table: {got[0]} rows for {want[0]}")
    return loaded


def _complete(df: DataFrame) -> DataFrame:
    return df.dropna()


def text_inputs_round_trip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """``file, written, loaded, distinct_rows, differing`` for plays, points, vectors and subjects.

    ``differing`` counts rows that only the table or only the loaded file
    holds. Rows with a null among the written values, and points without
    exactly twelve features, are not written.
    """
    out = output_dir or new_run_dir(spark, "text_inputs_round_trip")

    plays = _complete(read_table(spark, data_dir, "plays").toDF("user", "item", "rating"))
    plays.select(F.concat_ws(" ", *plays.columns)).write.text(f"{out}/plays")

    full = (F.size("features") == POINT_DIMS) & F.forall("features", lambda x: x.isNotNull())
    points = _complete(read_table(spark, data_dir, "terrain_cells", columns=["features", "cover_type"])
                       .select("features", F.col("cover_type").cast("double").alias("label"))).filter(full)
    numbers = F.col("features").cast("array<string>")
    points.select(F.concat_ws(",", numbers, F.col("label").cast("int"))).write.text(f"{out}/points")

    connections = vectors(spark, data_dir).select("features")
    connections.select(F.concat_ws(" ", numbers)).write.text(f"{out}/vectors")

    subjects = _complete(read_table(spark, data_dir, "mail_subjects", columns=["subject", "label"])
                         .toDF("text", "label"))
    subjects.write.csv(f"{out}/subjects", quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False,
                       ignoreTrailingWhiteSpace=False)

    pairs = {
        "plays": (plays, text_files.read_interactions(spark, f"{out}/plays")),
        "points": (points, text_files.read_labeled_vectors(spark, f"{out}/points", label_offset=0)),
        "vectors": (connections, text_files.read_vectors(spark, f"{out}/vectors", dims=DIMS)),
        "subjects": (subjects, text_files.read_labeled_text(spark, f"{out}/subjects")),
    }
    reports = [row_differences(table, loaded.select(*table.columns)).select(
        F.lit(name).alias("file"), F.col("expected").alias("written"), F.col("actual").alias("loaded"),
        F.col("distinct_actual").alias("distinct_rows"), "differing") for name, (table, loaded) in pairs.items()]
    return reduce(DataFrame.unionByName, reports)
