"""Labelled points, splits, trees and exact nearest neighbours."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from table_rows import duckdb_rows, spark_rows
from sparkmine.operators import classify as ops
from sparkmine.plans import terrain as plans


def brute_knn(queries, train, k):
    out = {}
    for qid, q in queries:
        d = sorted((sum((a - b) ** 2 for a, b in zip(q, f)), cid) for cid, f in train)
        out[qid] = [(cid, d2) for d2, cid in d[:k]]
    return out


@pytest.mark.parametrize("seed,n,clustered", [(1, 300, False), (2, 500, True), (3, 2, False)])
def test_knn_matches_brute_force(spark, seed, n, clustered):
    rng = random.Random(seed)
    def point():
        if clustered and rng.random() < 0.4:
            return [round(rng.gauss(5, 0.1), 1), float(round(rng.gauss(0, 50)))]
        return [float(rng.randint(0, 100)), float(rng.randint(-500, 500))]
    train = [(i, point()) for i in range(n)]
    train += [(n + 1, list(train[0][1]))]  # an exact duplicate point, to test ties
    queries = [(1000 + i, point()) for i in range(25)] + [(2000, [1e4, 1e4])]
    tdf = spark.createDataFrame(train, "cell_id long, features array<double>")
    qdf = spark.createDataFrame(queries, "query_id long, features array<double>")
    got = {}
    for r in ops.knn(qdf, tdf, k=3, points_per_bucket=8).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.cell_id, r.dist2))
    want = brute_knn(queries, train, 3)
    for qid, rows in want.items():
        assert [(c, pytest.approx(d)) for _, c, d in sorted(got[qid])] == rows


def test_majority_vote_ties(spark):
    nb = spark.createDataFrame([(1, 1, 7), (1, 2, 3), (1, 3, 3), (2, 1, 5), (2, 2, 4), (2, 3, 6)],
                               "query_id long, rank int, cover_type int")
    got = {r.query_id: (r.prediction, r.votes) for r in ops.majority_vote(nb, "cover_type").collect()}
    assert got == {1: (3, 2), 2: (4, 1)}


def test_split_shares_and_stability(spark, sf001):
    a = plans.terrain_split(spark, sf001)
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    total = sum(counts.values())
    assert abs(counts["train"] / total - 0.8) < 0.03
    assert spark_rows(a) == spark_rows(plans.terrain_split(spark, sf001))
    per_cell = a.groupBy("cell_id").agg(F.countDistinct("split").alias("n"))
    assert per_cell.filter("n > 1").count() == 0


@pytest.mark.parametrize("name", ["terrain_labelled_points", "knn_cover_neighbours",
                                  "knn_cover_vote"])
def test_against_sql(spark, odd_dir, name):
    sql = getattr(plans, name.upper() + "_SQL")
    assert spark_rows(getattr(plans, name)(spark, odd_dir)) == duckdb_rows(odd_dir, sql)


def test_tree_jobs(spark, sf001):
    metrics = plans.cover_type_tree(spark, sf001).collect()
    assert sorted(r.label for r in metrics) == list(range(7))
    assert all(0 <= r.precision <= 1 and 0 <= r.recall <= 1 for r in metrics)
    grid = plans.cover_type_grid_search(spark, sf001).collect()
    assert len(grid) == 8
    assert [r.accuracy for r in grid] == sorted((r.accuracy for r in grid), reverse=True)
    preds = plans.cover_type_predictions(spark, sf001).collect()
    assert preds and all(1 <= r.cover_type <= 7 for r in preds)


def test_tree_learns_planted_rule(spark):
    rows = [(i, [float(i % 10), float(i % 7)], float(0 if i % 10 < 5 else 1)) for i in range(400)]
    df = spark.createDataFrame(rows, "cell_id long, features array<double>, label double")
    model = ops.train_tree(df, 7, max_depth=2, max_bins=32)
    assert ops.accuracy(ops.predict(model, df)) == 1.0


def test_a_larger_table_is_met_in_smaller_part(spark, data_root):
    shares = []
    for folder in ("sf0.01", "sf0.1"):
        queries, train = plans.unlabelled_and_labelled(spark, f"{data_root}/{folder}")
        shares.append(ops.share_met(queries, train))
    print("share of training rows met", shares)
    assert shares[1] < shares[0] < 1
