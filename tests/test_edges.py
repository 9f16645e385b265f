"""Rows at the edge of what each job accepts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from table_rows import spark_rows
from sparkmine.functions.lines import alias_line_fields, name_line_fields
from sparkmine.operators.classify import knn
from sparkmine.operators.itemsets import count_pairs, itemsets_by_size
from sparkmine.operators.series import smooth_series
from sparkmine.operators.text_model import term_class_counts, wide_term_counts
from sparkmine.plans import load, mail, terrain
from sparkmine.streaming import jobs


def test_line_ends_are_part_of_a_field(spark):
    lines = spark.createDataFrame([("12\n\tX",), ("13\t name \x85",), ("14\tB \n",)], "line string")
    number, name = name_line_fields(F.col("line"))
    assert [tuple(r) for r in lines.select(number, name).collect()] == [(None, "X"), (13, "name \x85"), (14, "B")]
    aliases = spark.createDataFrame([("12\t5\r",), ("12\t5",)], "line string")
    alias, canonical = alias_line_fields(F.col("line"))
    assert [tuple(r) for r in aliases.select(alias, canonical).collect()] == [(None, None), (12, 5)]


def test_null_features_are_set_aside(spark, tmp_path):
    cells = spark.createDataFrame([(1, None, 2), (2, [1.0] * 12, 3), (3, [1.0] * 11, 3)],
                                  "cell_id long, features array<double>, cover_type int")
    cells.write.parquet(str(tmp_path / "terrain_cells.parquet"))
    kept = terrain.terrain_labelled_points(spark, str(tmp_path), str(tmp_path / "out"))
    assert [r.cell_id for r in kept.collect()] == [2]
    assert sorted(r.cell_id for r in spark.read.parquet(str(tmp_path / "out/rows")).collect()) == [1, 3]


def test_label_named_like_a_column(spark):
    rows = spark.createDataFrame([("some words", "term"), ("other words", "ham")], "subject string, label string")
    wide = wide_term_counts(rows, ["ham", "term"])
    assert spark_rows(term_class_counts(wide, ["ham", "term"])) == sorted([
        ("other", "ham", 1), ("other", "term", 0), ("some", "ham", 0), ("some", "term", 1),
        ("words", "ham", 1), ("words", "term", 1)], key=repr)


def test_smoothing_rejects_nulls(spark):
    rows = spark.createDataFrame([(1, 1, 2.0), (1, 2, None)], "k int, t int, v double")
    with pytest.raises(Exception, match="null in column v"):
        smooth_series(rows, ["k"], [F.col("t")], "v").collect()


def test_neighbours_of_an_empty_training_table(spark):
    queries = spark.createDataFrame([(1, [1.0])], "query_id long, features array<double>")
    train = spark.createDataFrame([], "cell_id long, features array<double>, label double")
    got = knn(queries, train)
    assert got.columns == ["query_id", "rank", "cell_id", "label", "dist2"] and got.isEmpty()


def test_pairs_come_from_the_baskets(spark):
    baskets = spark.createDataFrame([([1, 2, 4], 2), ([2, 4], 1), ([3], 5)], "ranks array<int>, weight long")
    assert spark_rows(count_pairs(baskets)) == [((1, 2), 2), ((1, 4), 2), ((2, 4), 3)]


def test_latest_reading_does_not_depend_on_arrival(spark, tmp_path):
    table = tmp_path / "load_readings.parquet"
    old = (1, "20130101", 0, 1, "1", "1", "1", "1", 1.0, "1", "1", "0")
    for name, value in [("b", 2.0), ("a", 1.0)]:  # the file that sorts first arrives last
        spark.createDataFrame([(*old, value)], load.LOAD_READINGS_SCHEMA).coalesce(1).write.parquet(str(tmp_path / name))
        table.mkdir(exist_ok=True)
        part = next((tmp_path / name).glob("part-*.parquet"))
        (table / f"{name}.parquet").write_bytes(part.read_bytes())
        streamed = jobs.load_readings_latest_stream(spark, str(tmp_path), str(tmp_path / "state"))
    assert streamed.first().load == load.load_readings_latest(spark, str(tmp_path)).first().load == 2.0


def test_damaged_scores_are_an_error(spark, sf0001, tmp_path):
    state = tmp_path / "state"
    jobs.spam_scoring_stream(spark, sf0001, str(state)).count()
    for part in state.glob("*/table/**/part-*.parquet"):
        part.write_bytes(b"not a table")
        part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    with pytest.raises(Exception):
        jobs.spam_scoring_stream(spark, sf0001, str(state)).collect()


def test_smoothed_scores_follow_the_formula(spark, tmp_path):
    rows = [(1, "cheap pills today", "spam"), (2, "meeting today", "ham"), (3, "unknown", None), (4, None, "ham"),
            (5, "cheap cheap meeting lunch", "ham")]
    spark.createDataFrame(rows, "msg_id long, subject string, label string").write.parquet(
        str(tmp_path / "mail_subjects.parquet"))
    got = {r.msg_id: (r.prediction, r.log_score) for r in mail.spam_scoring_smoothed(spark, str(tmp_path)).collect()}
    # 1 spam and 2 ham rows; "cheap", "pills" and "today" are in 1, 1 and 1 spam, and in 1, 0 and 1 ham rows.
    spam, ham = 1 / 3 * (2 / 3) ** 3, 2 / 3 * (2 / 4) * (1 / 4) * (2 / 4)
    assert got[1] == ("spam", pytest.approx(math.log(max(spam, ham))))
    assert got[3] == ("ham", pytest.approx(math.log(2 / 3)))
    assert set(got) == {1, 2, 3, 5}


def test_itemsets_by_size_lists_each_size_once(spark):
    found = spark.createDataFrame([(["a"], 1, 5), (["b"], 1, 4), (["a", "b"], 2, 3)],
                                  "items array<string>, size int, freq long")
    rows = itemsets_by_size(found).orderBy("size").collect()
    assert [r["size"] for r in rows] == [1, 2]
