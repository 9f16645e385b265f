"""Jobs over network connection summaries (``conn_records``): k-means.

A connection's vector is its twelve numeric columns in table order; the text
columns protocol, service and flag are left out, and rows with a null among the
numbers are set aside. Repeated rows count each time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import cluster as ops
from sparkmine.operators.ranking import highest
from sparkmine.session import checkpointed, input_fingerprint, new_run_dir, stable_dir
from sparkmine.sources.tables import CONN_NUMERIC_COLUMNS, read_table, table_path

DIMS = len(CONN_NUMERIC_COLUMNS)
SCORE_KS = (2, 5, 10, 20, 40)
LLOYD_K = 5
ANOMALY_K = 20


def _with_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "conn_records",
                      columns=["conn_id", *CONN_NUMERIC_COLUMNS, "label"])
    return rows.select("conn_id", F.array(*CONN_NUMERIC_COLUMNS).alias("features"), "label")


def _all_present() -> F.Column:
    # Plain per-column tests, so the scan can skip rows by Parquet statistics.
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in CONN_NUMERIC_COLUMNS])


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conn_id, features, label`` for rows whose twelve numbers are all present."""
    rows = read_table(spark, data_dir, "conn_records",
                      columns=["conn_id", *CONN_NUMERIC_COLUMNS, "label"])
    return rows.filter(_all_present()).select(
        "conn_id", F.array(*CONN_NUMERIC_COLUMNS).alias("features"), "label")


def connection_vectors(spark: SparkSession, data_dir: str,
                       reject_dir: str | None = None) -> DataFrame:
    """The vectors; rows with a null number are written aside with their count."""
    rejected = _with_vectors(spark, data_dir).filter(~_all_present())
    out = reject_dir or new_run_dir(spark, "connection_vectors_rejected")
    (rejected.withColumn("reason", F.lit("null numeric field"))
     .write.mode("errorifexists").parquet(f"{out}/rows"))
    count = spark.read.parquet(f"{out}/rows").count()
    spark.createDataFrame([(count,)], "rejected bigint").write.mode("errorifexists").json(
        f"{out}/count")
    return vectors(spark, data_dir)


def connection_kmeans(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Two clusters with MLlib's default k-means: ``cluster, center, n``."""
    points = vectors(spark, data_dir).persist()
    model = ops.mllib_kmeans(points, k=2, max_iter=20, tol=1e-4, seed=seed)
    return ops.cluster_counts(points, ops.model_centres(model))


def clustering_score(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """``k, score``: mean distance to the nearest fitted centre for several k."""
    points = vectors(spark, data_dir).persist()
    rows = []
    for k in SCORE_KS:
        model = ops.mllib_kmeans(points, k=k, max_iter=20, tol=1e-4, seed=seed)
        rows.append((k, float(ops.clustering_score(points, ops.model_centres(model)))))
    return spark.createDataFrame(rows, "k int, score double")


def starting_centres(points: DataFrame, k: int = LLOYD_K) -> list[list[float]]:
    """The first ``k`` distinct vectors in ``conn_id`` order."""
    return ops.first_distinct(points, k, "conn_id")


def lloyd_kmeans(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Lloyd k-means (k=5) from fixed starting centres until no centre moves.

    Centres are saved after each round under ``state_dir`` (by default a folder
    keyed on the input), so a rerun after a stop resumes from the last round.
    """
    points = vectors(spark, data_dir).persist()
    start = starting_centres(points)
    state = state_dir or stable_dir(spark, "lloyd_kmeans",
                                    input_fingerprint(spark, table_path(data_dir, "conn_records")),
                                    start)
    centres, rounds = ops.lloyd(points, start, tol=1e-8, max_rounds=100, state_dir=state)
    counts = ops.cluster_counts(points, centres)
    return counts.select("cluster", "center", "n", F.lit(rounds).cast("int").alias("rounds"))


def connection_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cluster, label, n``: connections of each label in each Lloyd cluster.

    Clusters are those of ``lloyd_kmeans`` (its saved rounds are reused), so
    the label mix shows which kinds of traffic each cluster gathers.
    """
    points = vectors(spark, data_dir).persist()
    start = starting_centres(points)
    state = stable_dir(spark, "lloyd_kmeans",
                       input_fingerprint(spark, table_path(data_dir, "conn_records")), start)
    centres, _ = ops.lloyd(points, start, tol=1e-8, max_rounds=100, state_dir=state)
    return (ops.assign_clusters(points, centres).groupBy("cluster", "label")
            .agg(F.count(F.lit(1)).alias("n")))


def connection_anomalies(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """``rank, conn_id, label, cluster, center, distance``: the 1 % of connections furthest from any cluster.

    Columns are scaled to equal spread before clustering, so that byte counts
    don't drown the rest; ``center`` and ``distance`` are in those units. The
    first rows are the ones to look at by hand. Equal distances are ranked by
    ``conn_id``, of which each counts once.
    """
    points = ops.scaled(vectors(spark, data_dir), DIMS).persist()
    if points.isEmpty():
        return spark.createDataFrame([], "rank bigint, conn_id bigint, label string, cluster int, "
                                         "center array<double>, distance double")
    centres = ops.model_centres(ops.mllib_kmeans(points, k=ANOMALY_K, seed=seed))
    placed = checkpointed(ops.assign_clusters(points.dropDuplicates(["conn_id"]), centres)
                          .select("conn_id", "label", "cluster", "distance"))
    points.unpersist()
    worst = highest(placed, -(-placed.count() // 100), "distance", "conn_id", "rank")
    table = spark.createDataFrame(list(enumerate(centres)), "cluster int, center array<double>")
    return (worst.join(F.broadcast(table), "cluster")
            .select("rank", "conn_id", "label", "cluster", "center", "distance"))


def nearest_centre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conn_id, cluster, distance`` to the nearest of the five starting centres.

    Rows with the same ``conn_id`` are copies, so one is kept per id.
    """
    points = vectors(spark, data_dir)
    centres = starting_centres(points)
    one_per_id = points.dropDuplicates(["conn_id"])
    return ops.assign_clusters(one_per_id, centres).select("conn_id", "cluster", "distance")


def label_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, center, n``: element-wise mean vector per label."""
    return ops.group_means(vectors(spark, data_dir), "label", DIMS)


# Result SQL (DuckDB).

_VECTORS = """
WITH v AS (
  SELECT conn_id, label, [duration, src_bytes, dst_bytes, wrong_fragment, urgent, hot,
          num_failed_logins, logged_in, count, srv_count, serror_rate, same_srv_rate] AS f
  FROM conn_records
  WHERE duration IS NOT NULL AND src_bytes IS NOT NULL AND dst_bytes IS NOT NULL
    AND wrong_fragment IS NOT NULL AND urgent IS NOT NULL AND hot IS NOT NULL
    AND num_failed_logins IS NOT NULL AND logged_in IS NOT NULL AND count IS NOT NULL
    AND srv_count IS NOT NULL AND serror_rate IS NOT NULL AND same_srv_rate IS NOT NULL
)
"""

CONNECTION_VECTORS_SQL = _VECTORS + "SELECT conn_id, f AS features, label FROM v"

LABEL_CENTROIDS_SQL = _VECTORS + """
SELECT label, [avg(f[1]), avg(f[2]), avg(f[3]), avg(f[4]), avg(f[5]), avg(f[6]), avg(f[7]),
               avg(f[8]), avg(f[9]), avg(f[10]), avg(f[11]), avg(f[12])] AS center,
       count(*)::BIGINT AS n
FROM v GROUP BY label
"""

NEAREST_CENTRE_DISTANCES_SQL = _VECTORS + """
, firsts AS (SELECT f, min(conn_id) AS first_id FROM v GROUP BY f)
, centres AS (
  SELECT f AS c, (row_number() OVER (ORDER BY first_id) - 1)::INTEGER AS idx
  FROM firsts ORDER BY first_id LIMIT 5)
, ids AS (SELECT conn_id, any_value(f) AS f FROM v GROUP BY conn_id)
, d AS (
  SELECT conn_id, idx,
         list_reduce(list_transform(list_zip(f, c), lambda p: (p[1] - p[2]) * (p[1] - p[2])),
                     lambda a, b: a + b) AS d2
  FROM ids, centres)
SELECT conn_id, arg_max(idx, [-d2, idx]) AS cluster, sqrt(min(d2)) AS distance
FROM d GROUP BY conn_id
"""
