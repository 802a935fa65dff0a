"""Nearest neighbours of embeddings by cosine.

Vectors are scaled to length one and projected onto a few random directions
with normally distributed weights. Such a projection is stable: the squared
distance of two projected vectors is their true squared distance times a
chi-squared variable. Each block of vectors is indexed by a kd-tree over the
projections. A query takes the tree's leaves from near to far, verifies their
vectors exactly, and stops when a vector nearer than the worst of its best
``k`` would, by the chi-squared distribution, have turned up with probability
``FOUND`` already.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import top_k_per_group
from quarry.session import read_table

NEIGHBOURS = 5
#: Every so many ids is a query.
QUERY_EVERY = 50
DIRECTIONS = 8
FOUND = 0.97
#: Vectors in a block and in a leaf, and queries that meet a block in one task.
BLOCK_ROWS = 16_384
LEAF_ROWS = 48
QUERY_ROWS = 4_096


def chi_squared_quantile(p: float, freedom: int) -> float:
    """Where the chi-squared distribution with an even number of degrees of freedom reaches ``p``."""
    reach = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if reach(middle) < p else (low, middle)
    return high


class ProjectedTree:
    """Leaves of a kd-tree over projected unit vectors, with the box around each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors**2).sum(1))
        self.directions = np.random.default_rng(11).normal(size=(vectors.shape[1], DIRECTIONS))
        points = (vectors / self.lengths[:, None]) @ self.directions
        open_, self.leaves = [np.arange(len(ids))], []
        while open_:
            part = open_.pop()
            if len(part) <= LEAF_ROWS:
                self.leaves.append(part)
                continue
            axis = np.ptp(points[part], axis=0).argmax()
            half = len(part) // 2
            part = part[np.argpartition(points[part, axis], half)]
            open_ += [part[:half], part[half:]]
        self.low = np.array([points[x].min(0) for x in self.leaves])
        self.high = np.array([points[x].max(0) for x in self.leaves])
        self.limit = chi_squared_quantile(FOUND, DIRECTIONS)

    def nearest(self, own: int, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of about the ``k`` nearest vectors, without the one called ``own``."""
        length = math.sqrt((vector**2).sum())
        point = (vector / length) @ self.directions
        away = (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(1)
        order = away.argsort()
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        at, step = 0, 2
        while at < len(order):
            if len(ids) == k and away[order[at]] > self.limit * max(0.0, 2 - 2 * scores[-1]) + 1e-9:
                break
            rows = np.concatenate([self.leaves[i] for i in order[at : at + step]])
            rows = rows[self.ids[rows] != own]
            cosines = (self.vectors[rows] * vector).sum(1) / (self.lengths[rows] * length)
            ids, scores = np.concatenate((ids, self.ids[rows])), np.concatenate((scores, cosines))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            at, step = at + step, min(16, step * 2)
        return ids, scores


def _search(k: int):
    def matrix(table: pa.Table) -> np.ndarray:
        rows = table.column("vector").combine_chunks()
        return rows.flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, 1))

    def run(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(block):
            tree = ProjectedTree(block.column("vec_id").to_numpy(), matrix(block))
            for own, vector in zip(queries.column("vec_id").to_pylist(), matrix(queries)):
                ids, scores = tree.nearest(own, vector, k)
                found.append((np.full(len(ids), own), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest of ``embeddings`` for each of ``queries``, both (vec_id, embedding).

    Returns query_id, rank from 1, vec_id and score, the cosine in double
    precision; ties go to the smaller id. A query never finds its own id.
    Vectors that are NULL or zero or hold NULL or non-finite components take no
    part; vectors of another length are never near. Of equal vectors only the
    smallest ids can be among the nearest, so a hot vector is cut to those
    before it moves. Repeated rows count once.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    fit = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where("vec_id is not null")
        rows = rows.where(F.forall("vector", fit) & F.exists("vector", lambda x: x != 0))
        return rows.withColumn("size", F.size("vector"))

    data = top_k_per_group(usable(embeddings).distinct(), "vector", [F.col("vec_id")], k + 1, "nth").drop("nth")
    asked = usable(queries).distinct()
    blocks = max(1, -(-embeddings.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    data = data.withColumn("block", part(blocks)).withColumn("group", every(groups))
    asked = asked.withColumn("group", part(groups)).withColumn("block", every(blocks))
    key = ["size", "block", "group"]
    found = asked.groupBy(*key).cogroup(data.groupBy(*key)).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    best = top_k_per_group(found.distinct(), "query_id", [F.col("score").desc(), F.col("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")


def embeddings_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    table = read_table(spark, base, "embeddings")
    return nearest_neighbours(table, table.where(F.col("vec_id") % QUERY_EVERY == 0))
