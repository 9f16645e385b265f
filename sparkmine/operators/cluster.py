"""k-means clustering: MLlib fits, Lloyd iterations from given centres, scores.

Points are ``features array<double>``. Centres are model-sized (k vectors) and
travel to the executors inside the query as a literal, so assigning points
needs no join and no shuffle; each Lloyd round is one partial aggregation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.vectors import nearest_centre, vector_literal
from sparkmine.session import list_children, path_exists, read_marker, write_marker


def mllib_kmeans(points: DataFrame, k: int = 2, max_iter: int = 20, tol: float = 1e-4,
                 seed: int = 1, features: str = "features"):
    """MLlib k-means with k-means|| starting centres."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = points.select(array_to_vector(features).alias("features"))
    return KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, initMode="k-means||",
                  featuresCol="features").fit(data)


def model_centres(model) -> list[list[float]]:
    return [[float(x) for x in c] for c in model.clusterCenters()]


def assign_clusters(points: DataFrame, centres: Sequence[Sequence[float]],
                    features: str = "features") -> DataFrame:
    """Add ``cluster`` (0-based, ties to the higher index) and ``distance``."""
    best = nearest_centre(F.col(features), centres)
    return (points.withColumn("_best", best)
            .withColumn("cluster", F.col("_best.index").cast("int"))
            .withColumn("distance", F.sqrt(-F.col("_best.neg_d2")))
            .drop("_best"))


def cluster_counts(points: DataFrame, centres: Sequence[Sequence[float]],
                   features: str = "features") -> DataFrame:
    """``cluster, center, n`` for the given centres over ``points``."""
    spark = points.sparkSession
    sizes = assign_clusters(points, centres, features).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"))
    table = spark.createDataFrame(list(enumerate(centres)), "cluster int, center array<double>")
    return (table.join(sizes, "cluster", "left")
            .select("cluster", "center", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def clustering_score(points: DataFrame, centres: Sequence[Sequence[float]],
                     features: str = "features") -> float:
    """Mean unsquared distance from each point to its nearest centre."""
    return assign_clusters(points, centres, features).agg(F.avg("distance")).first()[0]


def group_means(points: DataFrame, key: str, dims: int,
                features: str = "features") -> DataFrame:
    """``key, center, n``: element-wise mean vector and count per group."""
    return points.groupBy(key).agg(
        F.array(*[F.avg(F.col(features)[i]) for i in range(dims)]).alias("center"),
        F.count(F.lit(1)).alias("n"))


def first_distinct(points: DataFrame, k: int, order: str, features: str = "features"
                   ) -> list[list[float]]:
    """The first ``k`` distinct vectors, a vector placed by its smallest ``order``.

    Each step takes the first ``k`` rows that hold none of the vectors found so
    far, so only ``k`` rows per task are ever moved.
    """
    found: list[list[float]] = []
    left = points.select(order, features)
    while len(found) < k:
        rows = left.orderBy(order).limit(k).collect()
        if not rows:
            break
        new = []
        for row in rows:
            if row[features] not in found:
                found.append(row[features])
                new.append(row[features])
        for vector in new:
            left = left.filter(F.col(features) != vector_literal(vector))
    return [[float(x) for x in vector] for vector in found[:k]]


def scaled(points: DataFrame, dims: int, features: str = "features") -> DataFrame:
    """``points`` with each component at mean 0 and sample standard deviation 1; a constant one becomes 0."""
    value = [F.get(features, i) for i in range(dims)]
    facts = points.agg(*[F.avg(v) for v in value], *[F.stddev_samp(v) for v in value]).first()
    means, spreads = facts[:dims], facts[dims:]
    return points.withColumn(features, F.array(*[
        (v - F.lit(mean)) / F.lit(spread) if spread else F.lit(0.0) for v, mean, spread in zip(value, means, spreads)]))


def lloyd(points: DataFrame, centres: Sequence[Sequence[float]], tol: float = 1e-8,
          max_rounds: int = 100, features: str = "features",
          state_dir: str | None = None) -> tuple[list[list[float]], int]:
    """Lloyd iterations from ``centres``; returns the final centres and rounds run.

    Each round assigns every point to its nearest centre (ties to the higher
    index) and moves each centre to the mean of its points; a centre without
    points stays. It stops once the summed Euclidean movement is at most
    ``tol``, or after ``max_rounds``. With ``state_dir`` the centres are saved
    after every round, and a rerun resumes from the last saved round.
    """
    spark = points.sparkSession
    dims = len(centres[0]) if centres else 0
    current = [list(map(float, c)) for c in centres]
    rounds, done = 0, False
    if state_dir:
        saved = _load_last_round(spark, state_dir)
        if saved:
            rounds, current, done = saved
    while not done and rounds < max_rounds and current:
        means = {r["cluster"]: [float(x) for x in r["center"]]
                 for r in group_means(assign_clusters(points, current, features),
                                      "cluster", dims).collect()}
        moved = [means.get(i, c) for i, c in enumerate(current)]
        shift = sum(math.dist(a, b) for a, b in zip(current, moved))
        current, rounds = moved, rounds + 1
        done = shift <= tol
        if state_dir:
            _save_round(spark, state_dir, rounds, current, done)
    return current, rounds


def _save_round(spark: SparkSession, state_dir: str, rounds: int,
                centres: list[list[float]], done: bool) -> None:
    # k centres are model-sized: one small JSON file per round, no Spark job.
    text = json.dumps({"round": rounds, "centres": centres, "done": done})
    write_marker(spark, f"{state_dir}/round={rounds:05d}.json", text)


def _load_last_round(spark: SparkSession, state_dir: str):
    if not path_exists(spark, state_dir):
        return None
    saved = sorted(name for name in list_children(spark, state_dir)
                   if name.startswith("round=") and name.endswith(".json"))
    for name in reversed(saved):
        text = read_marker(spark, f"{state_dir}/{name}")
        try:
            state = json.loads(text)
        except (TypeError, ValueError):
            continue
        return int(state["round"]), state["centres"], bool(state["done"])
    return None
