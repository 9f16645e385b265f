"""Exact top-k search by inner product, with norm-sorted pruning.

Vectors are scaled to whole numbers, so scores are exact. The longest vectors
are scored first; they give every query a score to beat, and an SVD of them
gives a rotation that puts most of a vector's length into its first
components. The other vectors are then scanned where they lie, by falling
length. A vector is dropped for a query when length times length, or the first
components' product plus the remainders' lengths (Cauchy-Schwarz), cannot reach
the query's current k-th score. The rest is scored in full.

Queries go to the tasks in blocks of bounded size, one scan per block; only
entries that can still be among a query's best leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.session import checkpointed
from sparkmine.sources.tables import table_path

#: Numbers in one block of queries, and how many of the longest vectors are scored first.
BLOCK_NUMBERS = 2_000_000
LEADERS = 2048
_CHUNK = 1024
_SCHEMA = "query_id long, vec_id long, score long"
_EXACT = float(1 << 52)


def _whole_numbers(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """``rows x width`` of floor(scale * x); shorter vectors are filled up with 0."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, place] = np.floor(scale * values)
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; beyond the range of a long they stop at its bounds."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(queries.shape[1], 1)
    if most < _EXACT:
        return (queries @ vectors.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (queries, vectors)]
    limits = np.iinfo(np.int64)
    return np.clip(whole[0] @ whole[1].T, limits.min, limits.max).astype(np.int64)


class QueryBlock:
    """A block of queries with their rotation and the scores they must reach."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.queries, self.rotation, self.k = ids, queries, rotation, k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.head = max(1, queries.shape[1] // 4)
        turned = queries @ rotation
        self.first = turned[:, :self.head]
        self.rest = np.linalg.norm(turned[:, self.head:], axis=1)
        self.floor = np.full(len(ids), np.iinfo(np.int64).min)

    def search(self, ids: np.ndarray, vectors: np.ndarray, best: list[list[tuple[int, int]]]) -> None:
        """Merge the vectors into ``best``: per query, up to k of (-score, vec_id), best first."""
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        slack = 1 + 1e-9
        for at in range(0, len(order), _CHUNK):
            part = order[at:at + _CHUNK]
            floor = self.floor.astype(np.float64)
            live = np.flatnonzero(self.lengths * lengths[part[0]] * slack + 1 >= floor)
            if not len(live):
                break
            turned = vectors[part] @ self.rotation
            rest = np.linalg.norm(turned[:, self.head:], axis=1)
            bound = self.first[live] @ turned[:, :self.head].T + np.outer(self.rest[live], rest)
            # Rounding errors follow the lengths, not the bound, which may cancel to almost 0.
            error = 1e-9 * np.outer(self.lengths[live], lengths[part]) + 1
            reach = np.maximum(bound + error, np.iinfo(np.int64).min) >= floor[live, None]
            rows, columns = np.flatnonzero(reach.any(1)), np.flatnonzero(reach.any(0))
            if not len(rows):
                continue
            scores = _products(self.queries[live[rows]], vectors[part[columns]])
            names = ids[part[columns]]
            for row, query in enumerate(live[rows]):
                good = (scores[row] >= self.floor[query]) & (names != self.ids[query])
                if good.any():
                    found = best[query] + [(-int(s), int(v)) for s, v in
                                           zip(scores[row][good], names[good], strict=True)]
                    best[query] = sorted(found)[:self.k]
                    if len(best[query]) == self.k:
                        self.floor[query] = max(self.floor[query], -best[query][-1][0])


def _scan(block: QueryBlock, width: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in block.ids]
        for batch in batches:
            block.search(batch.column(0).to_numpy(), _whole_numbers(batch.column(1), width, scale), best)
        rows = [(int(q), v, -s) for q, found in zip(block.ids, best, strict=True) for s, v in found]
        columns = zip(*rows, strict=True) if rows else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns],
                                         ["query_id", "vec_id", "score"])

    return run


def _collect(rows: DataFrame, width: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    table = rows.select("vec_id", "vector").toArrow().combine_chunks()
    if not table.num_rows:
        return np.empty(0, np.int64), np.empty((0, width))
    vectors = table["vector"].combine_chunks()
    return table["vec_id"].to_numpy(), _whole_numbers(vectors, width, scale)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    Queries are the rows for which ``is_query`` (on column ``vec_id``) is true;
    candidates are all rows with another id. Equal scores rank by lower id; a
    query with fewer candidates gets them all. Vectors that are null or hold a
    null, NaN or infinite component, and rows without an id, take no part;
    shorter vectors count as filled up with zeros. A candidate row that is
    repeated counts as often as it occurs, a repeated query once.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite))
    width, queries = rows.agg(F.max(F.size("vector")), F.count(F.when(is_query, 1))).first()
    if not queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, 1)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    lead_ids, leaders = _collect(rows.orderBy(length.desc(), "vec_id").limit(LEADERS), width, scale)
    rotation = np.linalg.svd(leaders.T @ leaders / max(1.0, np.abs(leaders).max() ** 2))[0]
    blocks = -(-queries * width // BLOCK_NUMBERS)
    found = None
    for number in range(blocks):
        mine = is_query & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
        ids, wanted = _collect(rows.filter(mine).dropDuplicates(["vec_id"]), width, scale)
        block = QueryBlock(ids, wanted, rotation, k)
        # The k-th best leader bounds the k-th best vector from below; rows of the query's own id do not count.
        if len(lead_ids) >= k:
            scores = _products(wanted, leaders)
            scores[ids[:, None] == lead_ids] = np.iinfo(np.int64).min
            block.floor = np.sort(scores, axis=1)[:, -k].copy()
        # Saved at once, so that the driver holds one block of queries at a time.
        part = checkpointed(rows.mapInArrow(_scan(block, width, scale), _SCHEMA))
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings closest to every hundredth embedding, by inner product."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return exact_top_k(vectors, F.col("vec_id") % 100 == 0)
