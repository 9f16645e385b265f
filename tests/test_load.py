"""Condition tokens, load patterns, latest readings and smoothing."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_rows import duckdb_rows, spark_rows
from sparkmine.operators.series import smooth_series
from sparkmine.plans import load as plans
from sparkmine.sources.tables import LOAD_READINGS_SCHEMA, SchemaMismatch, read_table


def direct_smooth(x, window):
    """Direct evaluation of the reflected-end Hamming smoother."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    w = min(window, n)
    if w <= 1:
        return x

    def extended(j):
        """The series, with each end mirrored through its own last value."""
        if j < 0:
            return 2 * x[0] - x[-1 - j]
        return x[j] if j < n else 2 * x[n - 1] - x[2 * n - 1 - j]

    weights = [0.54 - 0.46 * np.cos(2 * np.pi * m / (w - 1)) for m in range(w)]
    half = (w - 1) // 2
    return np.array([sum(weights[m] * extended(i + half - m) for m in range(w)) / sum(weights) for i in range(n)])


def test_readme_reading_tokens(spark):
    row = ("20140225", 1030, 88, "0.5", "0.6", "11.2", "93", 1022.5, "N/A", "3", "0", 15503.8)
    df = spark.createDataFrame([(1,) + row], LOAD_READINGS_SCHEMA)
    tokens = plans.tokenised(df).select("tokens").first()[0]
    assert tokens == sorted(["time10", "dir8", "speed0.5", "precip0.6", "temp11.2", "hu93",
                             "pre1022", "day3", "holi0"])
    assert plans.high_load(df).count() == 1
    at_limit = spark.createDataFrame([(1,) + row[:-1] + (14000.0,)], LOAD_READINGS_SCHEMA)
    assert plans.high_load(at_limit).count() == 0


def test_missing_and_null_give_no_token(spark):
    df = spark.createDataFrame(
        [(1, "20140101", None, None, "N/A", "N/A", " 1", "N/A", None, "N/A", "N/A", "N/A", 1.0)],
        LOAD_READINGS_SCHEMA)
    assert plans.tokenised(df).select("tokens").first()[0] == ["temp 1"]


@pytest.mark.parametrize("values,window,expected", [
    ([1, 2, 4, 8, 16], 3, [1.068966, 2.068966, 4.137931, 8.275862, 15.448276]),
    ([1, 2, 4, 8, 16], 4, [1.0, 1.594118, 3.141176, 6.282353, 11.811765]),
])
def test_smoothing_small_series(spark, values, window, expected):
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(values)], "k long, t long, v double")
    out = smooth_series(df, ["k"], [F.col("t")], "v", window_len=window).orderBy("t")
    got = [r["smoothed"] for r in out.collect()]
    assert got == pytest.approx(expected, abs=1e-6)


def test_smoothing_matches_direct_sum(spark):
    rng = np.random.default_rng(7)
    series = {1: rng.normal(100, 20, 41), 2: rng.normal(5, 1, 2), 3: np.array([7.0]),
              4: np.full(9, 3.5)}
    rows = [(k, i, float(v)) for k, xs in series.items() for i, v in enumerate(xs)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    out = smooth_series(df, ["k"], [F.col("t")], "v").collect()
    got = {(r.k, r.t): r.smoothed for r in out}
    for k, xs in series.items():
        want = direct_smooth(xs, len(xs))
        assert [got[(k, i)] for i in range(len(xs))] == pytest.approx(list(want), abs=1e-7)
    # A constant series smooths to itself.
    assert all(abs(got[(4, i)] - 3.5) < 1e-9 for i in range(9))


def test_smoothing_with_blocks(spark):
    from sparkmine.operators import series
    rng = np.random.default_rng(3)
    xs = rng.normal(1000, 300, 57)
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(xs)], "k long, t long, v double")
    old = series.BLOCK
    series.BLOCK = 8
    try:
        out = smooth_series(df, ["k"], [F.col("t")], "v", window_len=11).orderBy("t").collect()
    finally:
        series.BLOCK = old
    assert [r.smoothed for r in out] == pytest.approx(list(direct_smooth(xs, 11)), abs=1e-7)


def test_schema_is_checked(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "station_id long, date string")
    bad.write.parquet(str(tmp_path / "load_readings.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "load_readings")


@pytest.mark.parametrize("name", [
    "load_reading_tokens", "condition_token_support", "load_readings_typed",
    "load_condition_patterns", "high_load_patterns",
])
def test_against_sql(spark, sf001, name):
    sql = getattr(plans, name.upper() + "_SQL")
    assert spark_rows(getattr(plans, name)(spark, sf001)) == duckdb_rows(sf001, sql)


def test_latest_readings(spark, odd_dir):
    got = spark_rows(plans.load_readings_latest(spark, odd_dir))
    want = duckdb_rows(odd_dir, """
        SELECT * EXCLUDE (file_row_number) FROM load_readings_numbered
        QUALIFY row_number() OVER (PARTITION BY station_id, date, time
                                   ORDER BY file_row_number DESC) = 1""")
    assert got == want


def test_station_smoothing_per_station(spark, sf0001):
    out = plans.station_load_smoothing(spark, sf0001).collect()
    by_station = {}
    for r in out:
        by_station.setdefault(r.station_id, []).append((r.date, r.time, r.load, r.smoothed))
    for rows in by_station.values():
        rows.sort()
        xs = [r[2] for r in rows]
        want = direct_smooth(xs, len(xs))
        assert [r[3] for r in rows] == pytest.approx(list(want), rel=1e-9, abs=1e-6)


def test_fpgrowth_patterns_agree(spark, sf001):
    from sparkmine.plans import load as plans_load
    assert spark_rows(plans_load.condition_patterns_fpgrowth(spark, sf001)) == \
        spark_rows(plans_load.load_condition_patterns(spark, sf001))


def test_station_smoothing_odd_rows(spark, odd_dir):
    """Late corrections, repeats and nulls: smoothing follows the last reading per slot."""
    got = {(r.station_id, r.date, r.time): r.smoothed
           for r in plans.station_load_smoothing(spark, odd_dir).collect()}
    latest = duckdb_rows(odd_dir, """
        SELECT station_id, date, time, load FROM load_readings_numbered
        QUALIFY row_number() OVER (PARTITION BY station_id, date, time
                                   ORDER BY file_row_number DESC) = 1""", 12)
    series = {}
    for station, date, time, value in latest:
        if time is not None and value is not None:
            series.setdefault(station, []).append((date, time, value))
    assert len(got) == sum(len(v) for v in series.values())
    for station, rows in series.items():
        rows.sort()
        xs = np.array([r[2] for r in rows])
        want = direct_smooth(xs, len(xs))
        for (date, time, _), value in zip(rows, want):
            assert got[(station, date, time)] == pytest.approx(value, rel=1e-9)
