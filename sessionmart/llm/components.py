"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.config import scratch_folder

SALTS = 64
MANY = 1000
ONE_TASK_EDGES = 1_000_000


def local_roots(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, smallest node of each one's component) of a graph that fits in memory."""
    nodes, place = np.unique(np.concatenate([one, other]), return_inverse=True)
    a, b = place[: len(one)], place[len(one) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all() and (root[a] == root[b]).all():
            return nodes, nodes[root]


def _with_least(edges: DataFrame, least: DataFrame, many: int | None) -> DataFrame:
    """Join edges (u, v) with the one row (u, m, n) of their node, where n counts the edges of u.

    Nodes with more than ``many`` edges are dealt to several tasks.  With ``many`` at
    a thousandth of all edges there are a thousand of them at most, so their list is
    broadcast.  Without ``many`` no node is.
    """
    if many is None:
        return edges.join(least, "u")
    busy = F.col("n") > many
    spread = edges.join(F.broadcast(least.where(busy).select("u", F.lit(True).alias("busy"))), "u", "left")
    spread = spread.select("u", "v", F.when(F.col("busy"), F.pmod(F.xxhash64("v"), F.lit(SALTS))).otherwise(0).cast("int").alias("salt"))
    salts = F.when(busy, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return spread.join(least.select("u", "m", F.explode(salts).alias("salt")), ["u", "salt"])


def components(edges: DataFrame, one_task_edges: int = ONE_TASK_EDGES) -> DataFrame:
    """(node, component) for every node of edges (a, b); a component's name is its smallest node.

    Every round points all neighbours of a node to the smallest of them, first
    the larger neighbours, then the smaller ones, until only stars are left.
    Rounds are written to the shared folder.  Minima are combined before the
    shuffle.  Up to ``one_task_edges`` edges could all be one node's and still be
    joined in one task; of more, those of a node with very many are joined in several.
    """
    spark, last = edges.sparkSession, None
    state = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        folder = scratch_folder(spark, "components")
        state.write.parquet(folder)
        state = spark.read.schema("u long, v long").parquet(folder)
        now = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == last or not now[0]:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(state.select("v", "v").distinct())
        last = now
        both = state.union(state.select("v", "u"))
        many = max(MANY, 2 * now[0] // 1000) if now[0] > one_task_edges else None
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count("*").alias("n"))
        larger = _with_least(both.where("v > u"), least, many).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        smaller = _with_least(larger, least, many).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        state = smaller.union(least.select("u", "m")).distinct()
