"""Chances of high load, and the final test of the cover-type models."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sparkmine.plans import load, terrain
from sparkmine.sources.tables import LOAD_READINGS_SCHEMA


def readings(spark, change_new=lambda load: load, level=lambda high: 15000.0 if high else 9000.0):
    """Made-up readings of 100 days: load is mostly high on hot afternoons."""
    rng, rows = random.Random(3), []
    for day in range(100):
        for half_hour in range(0, 48, 2):
            hot = rng.random() < 0.6
            high = (hot and half_hour >= 20) != (rng.random() < 0.1)
            value = level(high)
            rows.append((1 + day % 2, f"2015{day:04d}", half_hour // 2 * 100, 90, "N/A", "0.0", "33.5" if hot else "12.0",
                         "60", 1010.0, "3", str(day % 7 + 1), "0", change_new(value) if day >= 80 else value))
    rows.append((9, "20150099", None, None, "N/A", "N/A", "N/A", "N/A", None, "N/A", "1", "0", None))
    return spark.createDataFrame(rows, LOAD_READINGS_SCHEMA)


def test_forecast_beats_the_old_share(spark):
    rows = load.forecast_high_load(readings(spark)).collect()
    assert {r.date for r in rows} == {f"2015{day:04d}" for day in range(80, 100)}
    assert len(rows) == 20 * 24 + 1
    assert all(0 <= r.chance <= 1 and r.high == (None if r.load is None else r.load > 14000) for r in rows)
    known = [r for r in rows if r.high is not None]
    old = readings(spark).filter("date < '20150080'").agg(F.avg((F.col("load") > 14000).cast("int"))).first()[0]
    assert sum((r.chance - r.high) ** 2 for r in known) < 0.6 * sum((old - r.high) ** 2 for r in known)


def test_new_loads_do_not_change_the_forecast(spark):
    def chances(df):
        return {(r.station_id, r.date, r.time): r.chance for r in load.forecast_high_load(df).collect()}

    assert chances(readings(spark)) == chances(readings(spark, change_new=lambda value: 24000.0 - value))


def test_one_kind_of_old_reading(spark):
    for value, expected in [(9000.0, 0.0), (15000.0, 1.0), (None, 0.0)]:
        rows = load.forecast_high_load(readings(spark, level=lambda _: value)).collect()
        assert len(rows) == 481 and {r.chance for r in rows} == {expected}
    assert load.forecast_high_load(readings(spark).limit(0)).count() == 0


def test_final_test_counts_every_test_cell(spark, sf0001):
    rows = terrain.cover_type_final_test(spark, sf0001).collect()
    assert sorted((r.label, r.prediction) for r in rows) == [(a, b) for a in range(7) for b in range(7)]
    assert len({r.model for r in rows}) == 1
    points = terrain.split_points(terrain.labelled_points(terrain.cells(spark, sf0001))).filter("split = 'test'")
    expected = {int(r.label): r["count"] for r in points.groupBy("label").count().collect()}
    assert all(sum(r.n for r in rows if r.label == label) == expected.get(label, 0) for label in range(7))
