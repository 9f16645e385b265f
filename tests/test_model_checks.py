"""Connection anomalies, recommender comparison and the rankings below them."""

from __future__ import annotations

import math
import time

from pyspark.sql import functions as F

from sparkmine.operators.cluster import first_distinct, scaled
from sparkmine.operators.ranking import highest
from sparkmine.plans import connections
from sparkmine.session import release_unused
from table_rows import spark_rows


def test_anomalies_are_the_furthest_connections(spark, sf0001):
    rows = connections.connection_anomalies(spark, sf0001).collect()
    points = scaled(connections.vectors(spark, sf0001), connections.DIMS)
    by_id = {r.conn_id: r for r in points.collect()}
    assert [r["rank"] for r in sorted(rows, key=lambda r: (-r.distance, r.conn_id))] == list(range(1, math.ceil(len(by_id) / 100) + 1))
    assert all(math.isclose(r.distance, math.dist(by_id[r.conn_id].features, r.center), abs_tol=1e-9) for r in rows)
    assert all(r.label == by_id[r.conn_id].label for r in rows)


def test_scaled_columns(spark):
    points = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    assert spark_rows(scaled(points, 2)) == [((-0.707107, 0.0),), ((0.707107, 0.0),)]


def test_highest_keeps_ties_in_order(spark):
    table = spark.range(5000).withColumn("value", (F.col("id") % 50).cast("double")).checkpoint()
    rows = highest(table, 130, "value", "id", "rank").orderBy("rank").collect()
    want = sorted(((-(i % 50), i) for i in range(5000)))[:130]
    assert [(r["rank"], r.id) for r in rows] == [(n, i) for n, (_, i) in enumerate(want, 1)]
    assert highest(table.filter("false"), 0, "value", "id", "rank").collect() == []


def test_first_distinct_vectors_with_many_copies(spark):
    rows = [(i, [0.0 if i < 50 else float(i // 60)]) for i in range(300)]
    points = spark.createDataFrame(rows, "id long, features array<double>")
    assert first_distinct(points, 3, "id") == [[0.0], [1.0], [2.0]]
    assert len(first_distinct(points, 30, "id")) == 5


def test_shuffle_files_of_dropped_results_are_deleted(spark):
    def files() -> set[str]:
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {found.apply(i).getName() for i in range(found.size())}

    before = files()
    sums = spark.sparkContext.range(1000).map(lambda i: (i % 10, i)).reduceByKey(int.__add__)
    sums.collect()
    written = files() - before
    assert written
    del sums
    spark.range(1).collect()  # Spark's listeners refer to the latest job until the next one.
    release_unused(spark)
    deadline = time.monotonic() + 30
    while written & files() and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not written & files()
