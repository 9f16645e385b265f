"""Text round trips keep every row, and a changed row is noticed."""

from __future__ import annotations

import pytest

from sparkmine.operators.compare import fingerprint, row_differences
from sparkmine.plans import baskets, round_trips
from table_rows import spark_rows


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_text_inputs_come_back_equal(spark, folder, request):
    rows = round_trips.text_inputs_round_trip(spark, request.getfixturevalue(folder)).collect()
    assert sorted(r.file for r in rows) == ["plays", "points", "subjects", "vectors"]
    assert all(r.written == r.loaded >= r.distinct_rows > 0 and r.differing == 0 for r in rows)


def test_subjects_keep_every_character(spark, tmp_path):
    # Made-up subjects with what CSV files tend to lose.
    texts = ['say "hi"', "a,b", "line\nbreak", "back\\slash", "  padded  ", "", '"', "cr\rlf\r\nend", "\\", 'x\\"y', "#", "\t"]
    tables = {"plays": ([(1, 2, 3)], "user_id long, artist_id long, play_count int"),
              "terrain_cells": ([(1, [1.0] * 12, 3)], "cell_id long, features array<double>, cover_type int"),
              "mail_subjects": ([(i, t, "ham") for i, t in enumerate(texts * 2)], "msg_id long, subject string, label string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    from sparkmine.sources.tables import SCHEMAS
    spark.createDataFrame([], SCHEMAS["conn_records"]).write.parquet(f"{tmp_path}/conn_records.parquet")
    rows = {r.file: tuple(r)[1:] for r in round_trips.text_inputs_round_trip(spark, str(tmp_path)).collect()}
    assert rows == {"plays": (1, 1, 1, 0), "points": (1, 1, 1, 0), "vectors": (0, 0, 0, 0), "subjects": (24, 24, 12, 0)}


def test_baskets_come_back_from_text(spark, odd_dir, tmp_path, monkeypatch):
    got = round_trips.basket_text_round_trip(spark, odd_dir)
    assert spark_rows(got) == spark_rows(baskets.basket_parse(spark, odd_dir))
    read = round_trips.text_files.read_baskets
    monkeypatch.setattr(round_trips.text_files, "read_baskets", lambda *a: read(*a).limit(5))
    with pytest.raises(ValueError, match="other baskets"):
        round_trips.basket_text_round_trip(spark, odd_dir)


def test_one_changed_row_is_a_difference(spark):
    left = spark.createDataFrame([("a", [1]), ("a", [1]), ("b", [])], "x string, y array<int>")
    right = spark.createDataFrame([("a", [1]), ("b", []), ("b", [])], "x string, y array<int>")
    assert tuple(row_differences(left, right).first()) == (3, 3, 2, 2)
    assert fingerprint(left) != fingerprint(right)
    assert fingerprint(left) == fingerprint(left.orderBy("x"))
