"""Approximate nearest neighbours by low-dimensional stable projections.

Vectors are projected to a few dimensions by a Gaussian matrix, which keeps
distances stable: for points at distance d, the squared projected distance over
d^2 is chi-square distributed.  A kd-tree over the projections gives neighbours
in the order of projected distance; each is verified on the original vectors,
until a true neighbour better than the k-th found would almost surely have shown
up already.

Rows are dealt to blocks at random and queries to groups; each block meets each
group once, so no task holds more than one block and one group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIMENSIONS = 8
LEAF = 32
STEP_LEAVES = 8
CERTAINTY = 0.95
BLOCK_ROWS = 16_384
GROUP_QUERIES = 1024


def chi_square(value: np.ndarray | float, dimensions: int = DIMENSIONS) -> float:
    """P(chi-square with an even number of degrees of freedom <= value)."""
    half = value / 2
    return 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(dimensions // 2)) if half < 700 else 1.0


class ProjectionTree:
    """A kd-tree over the projections of (ids, vectors); its leaves keep the bounds of their points."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 0):
        self.matrix = np.random.default_rng(seed).standard_normal((vectors.shape[1], DIMENSIONS))
        points = vectors @ self.matrix
        parts = [np.arange(len(ids))]
        while len(parts[0]) > LEAF:
            halves = []
            for part in parts:
                widest = np.ptp(points[part], axis=0).argmax()
                middle = len(part) // 2
                part = part[np.argpartition(points[part, widest], middle)]
                halves += [part[:middle], part[middle:]]
            parts = halves
        order = np.concatenate(parts)
        self.ids, self.vectors = ids[order], vectors[order]
        self.starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        self.low = np.minimum.reduceat(points[order], self.starts[:-1])
        self.high = np.maximum.reduceat(points[order], self.starts[:-1])

    def nearest(self, own_id: int, vector: np.ndarray, k: int, certainty: float = CERTAINTY) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances) of the k nearest found, without rows of the query's own id; ties go to the smaller id."""
        point = vector @ self.matrix
        gaps = (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)
        order = np.argsort(gaps, kind="stable")
        ids, distances = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), STEP_LEAVES):
            if len(ids) == k:
                reach, worst = gaps[order[at]], distances[-1]
                if (worst == 0 and reach > 0) or (worst > 0 and chi_square(reach / worst**2) >= certainty):
                    break
            rows = np.concatenate([np.arange(self.starts[n], self.starts[n + 1]) for n in order[at : at + STEP_LEAVES]])
            rows = rows[self.ids[rows] != own_id]
            away = np.sqrt(((self.vectors[rows] - vector) ** 2).sum(axis=1))
            ids, distances = np.concatenate([ids, self.ids[rows]]), np.concatenate([distances, away])
            best = np.lexsort((ids, distances))[:k]
            ids, distances = ids[best], distances[best]
        return ids, distances


def _matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().astype(np.float64).reshape(table.num_rows, -1)


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that aren't zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, certainty: float = CERTAINTY) -> DataFrame:
    """(query_id, rank, vec_id, score) for tables of (vec_id, embedding).

    ``score`` is the Euclidean distance in double precision.  Vectors that are
    null, zero or not finite take no part; vectors only meet those of the same
    length.  ``vec_id`` is the key: rows that repeat it count once.  Of vectors
    that are exactly equal only the k + 1 smallest ids can be among the k
    nearest of any query, so only these are searched.
    """

    def prepared(table: DataFrame) -> DataFrame:
        rows = table.select("vec_id", F.col("embedding").alias("vector")).where("vec_id is not null").where(usable(F.col("vector")))
        return rows.dropDuplicates(["vec_id"]).withColumn("length", F.size("vector"))

    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = prepared(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    asked = prepared(queries)
    blocks = 1 + vectors.count() // BLOCK_ROWS
    groups = 1 + queries.count() // GROUP_QUERIES

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        table = table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(found: pa.Table, wanted: pa.Table) -> pa.Table:
        results = []
        if found.num_rows and wanted.num_rows:
            tree = ProjectionTree(found["vec_id"].to_numpy(), _matrix(found))
            for query, vector in zip(wanted["vec_id"].to_pylist(), _matrix(wanted)):
                ids, distances = tree.nearest(query, vector, k, certainty)
                results.append((np.full(len(ids), query), ids, distances))
        columns = [np.concatenate(c) for c in zip(*results)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ("length", "block", "group")
    left = dealt(rows, "block", blocks, "group", groups).groupBy(*keys)
    right = dealt(asked, "group", groups, "block", blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 10 nearest of every vector whose id is divisible by 100, among all others."""
    vectors = spark.read.parquet(f"{lake_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
