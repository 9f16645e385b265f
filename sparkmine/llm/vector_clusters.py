"""k-means on whole-numbered vectors, exact in every step.

A vector finds its centroid in a tournament. For each pair of centroids the
plane halfway between them is laid down once, as a whole-numbered normal and a
threshold; which side of it a vector lies on tells which of the two is nearer.
k - 1 such tests leave the nearest centroid, a vector on the plane going to the
smaller number. Only the winner's distance is worked out.

Each round is one pass over the vectors that returns sums per task and
centroid, added up in Spark, so no vector is moved and a common vector costs no
more than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import checkpointed
from sparkmine.sources.tables import table_path

_CHUNK = 8192


def whole_vectors(batch: pa.RecordBatch, dims: int, scale: float) -> tuple[pa.Array, np.ndarray]:
    """Ids and floor(scale * x) of the rows whose vector has ``dims`` finite components."""
    sized = pc.equal(pc.fill_null(pc.list_value_length(batch.column(1)), 0), dims)
    batch = batch.filter(sized)
    values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    finite = np.isfinite(values).all(1)
    values = np.floor(scale * values[finite])
    # Within this bound no product, distance or threshold leaves the range of a long.
    if np.abs(values).max(initial=0) > 2.0 ** 30 / dims ** 0.5:
        raise OverflowError(f"a component times {scale} is too large for exact distances")
    return batch.column(0).filter(pa.array(finite)), values.astype(np.int64)


class Tournament:
    """The planes between all pairs of centroids, and the search with them."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, np.int64)
        squares = (self.centroids ** 2).sum(1)
        self.normals = 2 * (self.centroids[None] - self.centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of each vector's nearest centroid."""
        best = np.zeros(len(vectors), np.int64)
        for at in range(0, len(vectors), _CHUNK):
            part, winner = vectors[at:at + _CHUNK], best[at:at + _CHUNK]
            for rival in range(1, len(self.centroids)):
                side = np.einsum("nd,nd->n", part, self.normals[winner, rival]) - self.thresholds[winner, rival]
                winner[side > 0] = rival
        return best


def _sums(centroids: list[list[int]], dims: int, scale: float):
    """Per task and centroid: its vectors' sum, followed by their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        totals = np.zeros((len(centroids), dims + 1), np.int64)
        for batch in batches:
            _, vectors = whole_vectors(batch, dims, scale)
            np.add.at(totals, tournament.nearest(vectors), np.c_[vectors, np.ones(len(vectors), np.int64)])
        used = np.flatnonzero(totals[:, dims])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(totals[used].tolist(), pa.list_(pa.int64()))], ["cluster", "totals"])

    return run


def _assign(centroids: list[list[int]], dims: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for batch in batches:
            ids, vectors = whole_vectors(batch, dims, scale)
            cluster = tournament.nearest(vectors)
            distance = ((vectors - tournament.centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def _whole(dims: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = whole_vectors(batch, dims, scale)
            yield pa.RecordBatch.from_arrays([ids, pa.array(list(vectors), pa.list_(pa.int64()))], ["vec_id", "vector"])

    return run


def starting_centroids(vectors: DataFrame, k: int, dims: int, scale: float, seed: int) -> list[list[int]]:
    """The ``k`` vectors whose ids have the lowest SHA-256 with the seed, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    whole = vectors.mapInArrow(_whole(dims, scale), "vec_id long, vector array<long>")
    return [r["vector"] for r in whole.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()]


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: float = 256.0,
                    seed: int = 2, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """``vec_id, cluster, distance`` per vector, and the final centroids.

    Components are taken as floor(scale * x). Vectors of another length and
    those with a null or non-finite component take no part; rows repeated under
    one id count each time, rows without an id start no cluster before the
    others. With fewer than ``k`` vectors each starts a cluster. Every round
    moves each centroid to the rounded-down mean of its vectors; one without
    vectors stays. ``distance`` is squared. Components so large that a distance
    could leave the range of a long are an error.
    """
    plain = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    centroids = starting_centroids(plain, k, dims, scale, seed)
    for _ in range(rounds if centroids else 0):
        parts = plain.mapInArrow(_sums(centroids, dims, scale), "cluster int, totals array<long>")
        # At most k * (dims + 1) sums reach the driver, whatever the number of tasks.
        sums = (parts.select("cluster", F.posexplode("totals").alias("place", "total"))
                .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
        totals: dict[int, dict[int, int]] = {}
        for row in sums.collect():
            totals.setdefault(row["cluster"], {})[row["place"]] = int(row["total"])
        for cluster, total in totals.items():
            centroids[cluster] = [total[place] // total[dims] for place in range(dims)]
    if not centroids:
        return plain.filter("false").select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    return plain.mapInArrow(_assign(centroids, dims, scale), "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, with each cluster's and the whole inertia."""
    found, centroids = cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    found = checkpointed(found)
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for i, c in enumerate(centroids)]
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster, so the broadcast is as small as k.
    return (found.join(F.broadcast(facts), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
