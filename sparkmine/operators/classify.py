"""Decision trees, hold-out splits and exact nearest-neighbour classification."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.vectors import squared_distance, vector_literal
from sparkmine.session import checkpointed

SPLIT_NAMES = ("train", "validation", "test")
#: Features that the neighbour grid is cut along, and training rows that give a query its first radius.
GRID_FEATURES = 3
RADIUS_SAMPLE = 256


def hash_split(key: Column, weights: Sequence[float] = (0.8, 0.1, 0.1), seed: int = 42,
               names: Sequence[str] = SPLIT_NAMES) -> Column:
    """The split of a row, chosen from a hash of ``key``.

    The choice depends only on the key and seed, not on partitioning or row
    order, so copies of a row land together and a rerun gives the same sets.
    """
    u = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    total = float(sum(weights))
    expr = None
    edge = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        edge += w / total
        expr = (F.when(u < F.lit(edge), F.lit(name)) if expr is None
                else expr.when(u < F.lit(edge), F.lit(name)))
    return expr.otherwise(F.lit(names[-1]))


def with_class_count(label: Column, num_classes: int, name: str = "label") -> Column:
    """``label`` tagged as nominal with ``num_classes`` values for MLlib."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": num_classes, "name": name}}
    return label.cast("double").alias(name, metadata=meta)


def train_tree(train: DataFrame, num_classes: int, impurity: str = "gini", max_depth: int = 4,
               max_bins: int = 100, seed: int = 42, features: str = "features",
               label: str = "label"):
    """Fit a multiclass decision tree with all features continuous."""
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.functions import array_to_vector

    data = train.select(array_to_vector(features).alias("features"),
                        with_class_count(F.col(label), num_classes))
    tree = DecisionTreeClassifier(impurity=impurity, maxDepth=max_depth, maxBins=max_bins,
                                  seed=seed, featuresCol="features", labelCol="label")
    return tree.fit(data)


def predict(model, points: DataFrame, features: str = "features", with_share: bool = False) -> DataFrame:
    """Add ``prediction`` (a class index) from any fitted classifier.

    ``with_share`` adds ``share``, the model's probability of that class: for a
    tree, the share of the leaf's training points that carry it.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array

    data = points.withColumn("_vec", array_to_vector(features))
    model = model.copy().setFeaturesCol("_vec")
    out = model.transform(data)
    share = [F.array_max(vector_to_array("probability")).alias("share")] if with_share else []
    return out.select(*points.columns, F.col("prediction"), *share)


def accuracy(predictions: DataFrame, label: str = "label") -> float:
    """Share of rows predicted correctly."""
    ok = F.when(F.col(label) == F.col("prediction"), 1.0).otherwise(0.0)
    value = predictions.agg(F.avg(ok)).first()[0]
    return float(value) if value is not None else 0.0


def train_forest(train: DataFrame, num_classes: int, trees: int = 30, max_depth: int = 12,
                 max_bins: int = 100, seed: int = 42, features: str = "features", label: str = "label"):
    """Fit a multiclass random forest with all features continuous."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    data = train.select(array_to_vector(features).alias("features"),
                        with_class_count(F.col(label), num_classes))
    return RandomForestClassifier(numTrees=trees, maxDepth=max_depth, maxBins=max_bins, seed=seed,
                                  featuresCol="features", labelCol="label").fit(data)


def candidate_trees(train: DataFrame, validation: DataFrame, num_classes: int,
                    impurities: Sequence[str] = ("gini", "entropy"), depths: Sequence[int] = (1, 20),
                    bins: Sequence[int] = (10, 300), seed: int = 42) -> Iterator[tuple[tuple[str, int, int], object, float]]:
    """Each setting (impurity, depth, bins) with its fitted tree and validation accuracy."""
    for setting in product(impurities, depths, bins):
        model = train_tree(train, num_classes, *setting, seed)
        yield setting, model, accuracy(predict(model, validation))


def tune_tree(train: DataFrame, validation: DataFrame, num_classes: int,
              impurities: Sequence[str] = ("gini", "entropy"), depths: Sequence[int] = (1, 20),
              bins: Sequence[int] = (10, 300), seed: int = 42) -> list[tuple[str, int, int, float]]:
    """Validation accuracy of each setting, best first."""
    results = [(*setting, share) for setting, _, share in
               candidate_trees(train, validation, num_classes, impurities, depths, bins, seed)]
    return sorted(results, key=lambda r: -r[3])


def _grid_search(queries: DataFrame, train: DataFrame, k: int, query_id: str, train_id: str, features: str,
                 points_per_bucket: int) -> tuple[DataFrame, DataFrame, Callable[[DataFrame], DataFrame]]:
    """Which buckets each query has to meet, the training rows by bucket, and the search among them."""
    dims = train.select(F.max(F.size(features))).first()[0] or 0
    spreads = train.agg(F.count(F.lit(1)).alias("n"),
                        *[F.stddev_pop(F.col(features)[i]).alias(f"s{i}") for i in range(dims)]).first()
    axes = sorted(range(dims), key=lambda i: -(spreads[f"s{i}"] or 0.0))[:GRID_FEATURES]
    slices = max(1, round((spreads["n"] / points_per_bucket) ** (1 / max(1, len(axes)))))
    shares = [i / slices for i in range(1, slices)]
    cuts = (train.agg(*[F.percentile_approx(F.col(features)[a], shares) for a in axes]).first()
            if shares and axes else [[]] * len(axes))

    def slice_of(x: Column, at: int) -> Column:
        """Number of the axis's cuts below ``x``."""
        if not cuts[at]:
            return F.lit(0).cast("long")
        return F.array_position(F.sort_array(F.array_append(vector_literal(cuts[at]), x)), x) - 1

    def bucket(slice_numbers: Sequence[Column]) -> Column:
        number = F.lit(0).cast("long")
        for part in slice_numbers:
            number = number * slices + part
        return number

    # Saved once: the bounds and both searches read it.
    placed = checkpointed(train.withColumn(
        "_bucket", bucket([slice_of(F.col(features)[a], i) for i, a in enumerate(axes)])))
    bounds = placed.groupBy("_bucket").agg(
        F.array(*[F.min(F.col(features)[i]) for i in range(dims)]).alias("_low"),
        F.array(*[F.max(F.col(features)[i]) for i in range(dims)]).alias("_high"))

    def nearest(probes: DataFrame) -> DataFrame:
        pairs = probes.join(placed, "_bucket").withColumn("dist2", squared_distance(F.col("_q"), F.col(features)))
        order = Window.partitionBy(query_id).orderBy(F.col("dist2"), F.col(train_id))
        return (pairs.withColumn("rank", F.row_number().over(order))
                .filter(F.col("rank") <= k).drop("_bucket", features))

    picked = train.select(features, train_id).orderBy(F.xxhash64(train_id)).limit(max(RADIUS_SAMPLE, k)).collect()
    sample = F.from_json(F.lit(json.dumps([list(r[0]) for r in picked])), "array<array<double>>")
    reach = F.try_element_at(F.array_sort(F.transform(sample, lambda p: squared_distance(F.col("_q"), p))), F.lit(k))
    q = queries.select(query_id, F.col(features).alias("_q"))
    own = q.withColumn("_bucket", bucket([slice_of(F.col("_q")[a], i) for i, a in enumerate(axes)]))
    held = (nearest(own).groupBy(query_id).agg(F.max("dist2").alias("_kth"), F.count(F.lit(1)).alias("_found"))
            .filter(F.col("_found") >= k))
    # Fewer than k training rows leave the radius open. The slack absorbs rounding.
    radius2 = F.coalesce(F.least(reach, F.col("_kth")), F.lit(float("inf"))) * (1 + 1e-9)
    probes = q.join(held, query_id, "left").select(query_id, "_q", radius2.alias("_r2"))
    for i, axis in enumerate(axes):
        x = F.col("_q")[axis]
        r = F.sqrt("_r2") + F.abs(x) * 1e-9
        probes = probes.withColumn(f"_s{i}", F.explode(F.sequence(slice_of(x - r, i), slice_of(x + r, i))))
    gap2 = F.lit(0.0)
    for i in range(dims):
        x = F.col("_q")[i]
        gap = F.greatest(F.col("_low")[i] - x, x - F.col("_high")[i], F.lit(0.0))
        gap2 = gap2 + gap * gap
    probes = (probes.withColumn("_bucket", bucket([F.col(f"_s{i}") for i in range(len(axes))]))
              .join(bounds, "_bucket").filter(gap2 <= F.col("_r2")).select(query_id, "_q", "_bucket"))
    return probes, placed, nearest


def knn(queries: DataFrame, train: DataFrame, k: int = 3, query_id: str = "query_id",
        train_id: str = "cell_id", features: str = "features",
        points_per_bucket: int = 256) -> DataFrame:
    """Exact ``k`` nearest training rows per query: ``query_id, rank, <train cols>, dist2``.

    Distances are squared Euclidean over all features; ties go to the lower
    training id. Training rows lie in the buckets of a grid over their most
    spread features, cut at quantiles. A query starts with a radius that holds
    ``k`` rows of a small fixed sample, shrinks it to the ``k``-th distance in
    its own bucket, and then meets only the buckets whose bounds, taken over all
    features, come within that radius. More rows make more and smaller buckets,
    so the share of them that a query meets falls. All steps are equi-joins on
    the bucket, and the per-query top-k keeps only k rows per task before its
    shuffle. Without training rows the result is empty.
    """
    probes, _, nearest = _grid_search(queries, train, k, query_id, train_id, features, points_per_bucket)
    result = nearest(probes).drop("_q")
    return result.select(query_id, F.col("rank").cast("int"),
                         *[c for c in result.columns if c not in (query_id, "rank")])


def share_met(queries: DataFrame, train: DataFrame, k: int = 3, query_id: str = "query_id",
              train_id: str = "cell_id", features: str = "features", points_per_bucket: int = 256) -> float:
    """The share of all pairs of query and training row that ``knn`` compares."""
    probes, placed, _ = _grid_search(queries, train, k, query_id, train_id, features, points_per_bucket)
    sizes = placed.groupBy("_bucket").agg(F.count("*").alias("n"))
    met = probes.join(sizes, "_bucket").agg(F.sum("n")).first()[0] or 0
    return met / max(queries.count() * placed.count(), 1)


def majority_vote(neighbours: DataFrame, label: str, query_id: str = "query_id") -> DataFrame:
    """``query_id, prediction, votes``: the most common label, ties to the lowest."""
    votes = neighbours.groupBy(query_id, label).agg(F.count(F.lit(1)).alias("votes"))
    best = votes.groupBy(query_id).agg(
        F.max_by(F.struct(F.col(label).alias("prediction"), "votes"),
                 F.struct("votes", (-F.col(label)).alias("_neg"))).alias("_b"))
    return best.select(query_id, F.col("_b.prediction").alias("prediction"),
                       F.col("_b.votes").cast("int").alias("votes"))
