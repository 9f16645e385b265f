"""Connection vectors, k-means fits, Lloyd iterations and distances."""

from __future__ import annotations

import pytest

from table_rows import duckdb_rows, spark_rows
from sparkmine.operators import cluster as ops
from sparkmine.plans import connections as plans

SQUARE = [(0.0, 0.0), (0.0, 4.0), (10.0, 0.0), (10.0, 4.0)]
START = [[0.0, 0.0], [10.0, 0.0], [99.0, 99.0]]


def points(spark, pts):
    return spark.createDataFrame([(i, list(p)) for i, p in enumerate(pts)],
                                 "conn_id long, features array<double>")


def test_lloyd_small(spark, tmp_path):
    df = points(spark, SQUARE)
    centres, rounds = ops.lloyd(df, START)
    assert centres == [[0.0, 2.0], [10.0, 2.0], [99.0, 99.0]]
    assert rounds == 2
    assert ops.clustering_score(df, centres) == pytest.approx(2.0)
    tie = ops.assign_clusters(points(spark, [(5.0, 2.0)]), centres).first()
    assert tie.cluster == 1


def test_lloyd_resumes(spark, tmp_path):
    df = points(spark, SQUARE + [(3.0, 1.0), (7.0, 9.0)])
    want = ops.lloyd(df, START)
    state = str(tmp_path / "state")
    first = ops.lloyd(df, START, max_rounds=1, state_dir=state)
    assert first[1] == 1
    assert ops.lloyd(df, START, state_dir=state) == want


def test_mllib_kmeans_planted(spark):
    pts = [(float(x), 0.0) for x in range(5)] + [(100.0 + x, 0.0) for x in range(5)]
    model = ops.mllib_kmeans(points(spark, pts), k=2)
    rows = ops.cluster_counts(points(spark, pts), ops.model_centres(model)).collect()
    assert sorted(r.n for r in rows) == [5, 5]


@pytest.mark.parametrize("name", ["connection_vectors", "label_centroids",
                                  "nearest_centre_distances"])
def test_against_sql(spark, odd_dir, name):
    sql = getattr(plans, name.upper() + "_SQL")
    assert spark_rows(getattr(plans, name)(spark, odd_dir), 4) == duckdb_rows(odd_dir, sql, 4)


def test_lloyd_job(spark, sf001):
    rows = plans.lloyd_kmeans(spark, sf001).collect()
    assert len(rows) == 5
    assert sum(r.n for r in rows) == plans.vectors(spark, sf001).count()
    assert len({r.rounds for r in rows}) == 1 and 1 <= rows[0].rounds <= 100


def test_model_jobs(spark, sf0001):
    km = plans.connection_kmeans(spark, sf0001).collect()
    assert sorted(r.cluster for r in km) == [0, 1]
    assert sum(r.n for r in km) == plans.vectors(spark, sf0001).count()
    scores = plans.clustering_score(spark, sf0001).collect()
    assert [r.k for r in scores] == [2, 5, 10, 20, 40]
    assert all(r.score >= 0 for r in scores)


def test_cluster_label_mix(spark, sf001):
    mix = plans.connection_cluster_labels(spark, sf001).collect()
    sizes = {r.cluster: r.n for r in plans.lloyd_kmeans(spark, sf001).collect()}
    per_cluster = {}
    for r in mix:
        per_cluster[r.cluster] = per_cluster.get(r.cluster, 0) + r.n
    assert per_cluster == {c: n for c, n in sizes.items() if n}
