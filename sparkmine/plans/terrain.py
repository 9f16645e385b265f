"""Jobs over labelled terrain samples (``terrain_cells``): trees and neighbours.

A labelled point has exactly twelve non-null features and a cover type; its
label is the cover type minus one (0-6). Rows with the same ``cell_id`` are
copies. Cells without a cover type are the ones to classify.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.vectors import has_no_nulls
from sparkmine.operators import classify as ops
from sparkmine.operators.text_model import class_metrics
from sparkmine.session import (
    input_fingerprint, list_children, new_run_dir, path_exists, stable_dir, write_marker,
)
from sparkmine.sources.tables import read_table, table_path

N_FEATURES = 12
N_CLASSES = 7
SPLIT_SEED = 42


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "terrain_cells")


def _well_formed() -> F.Column:
    return F.coalesce((F.size("features") == N_FEATURES) & has_no_nulls(F.col("features")), F.lit(False))


def labelled_points(df: DataFrame) -> DataFrame:
    """``cell_id, features, label`` for well-formed rows with a cover type."""
    return (df.filter(_well_formed() & F.col("cover_type").isNotNull())
            .select("cell_id", "features", (F.col("cover_type") - 1).cast("double").alias("label")))


def unlabelled_cells(df: DataFrame) -> DataFrame:
    """Distinct well-formed cells without a cover type."""
    return (df.filter(_well_formed() & F.col("cover_type").isNull())
            .dropDuplicates(["cell_id"]).select("cell_id", "features"))


def split_points(points: DataFrame) -> DataFrame:
    """Add ``split``: train, validation or test in shares 0.8 / 0.1 / 0.1 by cell."""
    return points.withColumn("split", ops.hash_split(F.col("cell_id"), seed=SPLIT_SEED))


def terrain_labelled_points(spark: SparkSession, data_dir: str,
                            reject_dir: str | None = None) -> DataFrame:
    """The labelled points; malformed or unlabelled rows are written aside with a count."""
    df = cells(spark, data_dir)
    rejected = df.filter(~(_well_formed() & F.col("cover_type").isNotNull()))
    out = reject_dir or new_run_dir(spark, "terrain_rejected")
    reason = (F.when(F.col("cover_type").isNull(), F.lit("no cover type"))
              .otherwise(F.lit("not twelve features")))
    rejected.withColumn("reason", reason).write.mode("errorifexists").parquet(f"{out}/rows")
    count = spark.read.parquet(f"{out}/rows").count()
    spark.createDataFrame([(count,)], "rejected bigint").write.mode("errorifexists").json(
        f"{out}/count")
    return labelled_points(df)


def terrain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cell_id, split`` for every labelled point row."""
    return split_points(labelled_points(cells(spark, data_dir))).select("cell_id", "split")


def _fitted_tree(spark: SparkSession, data_dir: str, model_dir: str):
    """Fit the tree to the training points and save it in ``model_dir``, a new folder."""
    points = split_points(labelled_points(cells(spark, data_dir)))
    model = ops.train_tree(points.filter(F.col("split") == "train"), N_CLASSES, "gini", 4, 100, seed=SPLIT_SEED)
    model.save(f"{model_dir}/model")
    write_marker(spark, f"{model_dir}/_DONE")
    return model


def _saved_tree(spark: SparkSession, data_dir: str, models_dir: str | None = None):
    """The tree that an earlier run saved for the same cells; fitted and saved if there is none."""
    from pyspark.ml.classification import DecisionTreeClassificationModel

    root = models_dir or stable_dir(spark, "cover_type_tree",
                                    input_fingerprint(spark, table_path(data_dir, "terrain_cells")))
    for name in list_children(spark, root):
        if path_exists(spark, f"{root}/{name}/_DONE"):
            return DecisionTreeClassificationModel.load(f"{root}/{name}/model")
    return _fitted_tree(spark, data_dir, f"{root}/{uuid.uuid4().hex[:8]}")


def cover_type_tree(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Depth-4 gini tree: per-class precision and recall and overall accuracy on validation.

    The fitted tree is kept in ``models_dir`` for later prediction.
    """
    model = _saved_tree(spark, data_dir, models_dir)
    validation = split_points(labelled_points(cells(spark, data_dir))).filter(F.col("split") == "validation")
    pairs = ops.predict(model, validation).select(
        F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))
    return class_metrics(pairs, list(range(N_CLASSES))).select(
        F.col("label").cast("int"), "precision", "recall", "accuracy")


def cover_type_map(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """``cell_id, cover_type, share`` for every well-formed cell, labelled or not, by the saved tree.

    ``share`` is how much of the cell's leaf carried the predicted type in training.
    """
    points = cells(spark, data_dir).filter(_well_formed()).dropDuplicates(["cell_id"]).select("cell_id", "features")
    found = ops.predict(_saved_tree(spark, data_dir, models_dir), points, with_share=True)
    return found.select("cell_id", (F.col("prediction") + 1).cast("int").alias("cover_type"), "share")


def cover_type_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation accuracy of eight tree settings, best first."""
    points = split_points(labelled_points(cells(spark, data_dir))).persist()
    train = points.filter(F.col("split") == "train")
    validation = points.filter(F.col("split") == "validation")
    rows = ops.tune_tree(train, validation, N_CLASSES, seed=SPLIT_SEED)
    return spark.createDataFrame(rows, "impurity string, depth int, bins int, accuracy double")


def cover_type_final_test(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """How often each cover type of the test cells is predicted as each, by the best of nine models.

    Eight trees and a forest are fitted to the training cells, and the one that
    labels most validation cells correctly is saved in ``model_dir``, a new folder.
    Only this one sees the test cells, so their counts are an honest estimate.
    Returns ``label, prediction, n, model`` for all 49 pairs of labels.
    """
    points = split_points(labelled_points(cells(spark, data_dir))).persist()
    train, validation, test = (points.filter(F.col("split") == name) for name in ops.SPLIT_NAMES)
    forest = ops.train_forest(train, N_CLASSES, seed=SPLIT_SEED)
    name, model, best = "forest", forest, ops.accuracy(ops.predict(forest, validation))
    for setting, tree, share in ops.candidate_trees(train, validation, N_CLASSES, seed=SPLIT_SEED):
        if share > best:
            name, model, best = "-".join(map(str, setting)), tree, share
    model.save(f"{model_dir or new_run_dir(spark, 'cover_type_final_test')}/model")
    counts = (ops.predict(model, test)
              .groupBy(F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))
              .agg(F.count("*").alias("n")))
    pairs = spark.range(N_CLASSES * N_CLASSES).select(
        F.expr(f"int(id div {N_CLASSES})").alias("label"), (F.col("id") % N_CLASSES).cast("int").alias("prediction"))
    return (pairs.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("n", F.lit(0).cast("long")).alias("n"), F.lit(name).alias("model")))


def cover_type_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cell_id, cover_type`` predicted by the saved depth-4 tree for unlabelled cells."""
    model = _saved_tree(spark, data_dir)
    queries = unlabelled_cells(cells(spark, data_dir))
    return ops.predict(model, queries).select(
        "cell_id", (F.col("prediction") + 1).cast("int").alias("cover_type"))


def unlabelled_and_labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The cells to classify (as ``query_id``) and those to learn from, each cell once."""
    df = cells(spark, data_dir)
    train = (df.filter(_well_formed() & F.col("cover_type").isNotNull())
             .dropDuplicates(["cell_id"]).select("cell_id", "features", "cover_type"))
    queries = unlabelled_cells(df).withColumnRenamed("cell_id", "query_id")
    return queries, train


def _neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.knn(*unlabelled_and_labelled(spark, data_dir), k=3)


def knn_cover_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, rank, cell_id, cover_type, dist2``: three nearest labelled cells."""
    return _neighbours(spark, data_dir).select("query_id", "rank", "cell_id", "cover_type", "dist2")


def knn_cover_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, prediction, votes``: majority cover type of the three neighbours."""
    return ops.majority_vote(_neighbours(spark, data_dir), "cover_type")


# Result SQL (DuckDB).

_POINTS = """
WITH ok AS (
  SELECT * FROM terrain_cells
  WHERE len(features) = 12 AND list_count(features) = 12
)
"""

TERRAIN_LABELLED_POINTS_SQL = _POINTS + """
SELECT cell_id, features, (cover_type - 1)::DOUBLE AS label FROM ok WHERE cover_type IS NOT NULL
"""

_NEAREST_THREE = _POINTS + """
, train AS (SELECT DISTINCT cell_id, features, cover_type FROM ok WHERE cover_type IS NOT NULL)
, queries AS (SELECT DISTINCT cell_id AS query_id, features AS q FROM ok WHERE cover_type IS NULL)
, d AS (
  SELECT query_id, cell_id, cover_type,
         list_reduce(list_transform(list_zip(q, features), lambda p: (p[1] - p[2]) * (p[1] - p[2])),
                     lambda a, b: a + b) AS dist2
  FROM queries, train)
, top3 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY dist2, cell_id) AS rank FROM d)
  WHERE rank <= 3)
"""

KNN_COVER_NEIGHBOURS_SQL = _NEAREST_THREE + """
SELECT query_id, rank::INTEGER AS rank, cell_id, cover_type, dist2 FROM top3
"""

KNN_COVER_VOTE_SQL = _NEAREST_THREE + """
, v AS (SELECT query_id, cover_type, count(*) AS votes FROM top3 GROUP BY query_id, cover_type)
SELECT query_id, arg_max(cover_type, [votes, -cover_type]) AS prediction,
       max(votes)::INTEGER AS votes
FROM v GROUP BY query_id
"""
