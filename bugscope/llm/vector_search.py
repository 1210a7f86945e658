"""Exact search for the vectors with the largest inner products.

Vectors of one length can be compared by distance: padding every vector to the
longest one's norm turns the largest inner product into the smallest distance.
Distances to many pivots, computed once per vector, then bound every pair's
distance from below. Candidates are evaluated in the order of their bounds, and
a query stops when the next bound can't beat its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugscope.llm.vectors import whole_vectors
from bugscope.sources.catalog import read_table

TOP_K = 5
PIVOTS = 32
QUERY_BLOCK = 5_000       # queries that a task answers
CANDIDATE_BLOCK = 10_000  # from so many vectors
STEP = 64                 # candidates a query evaluates between two looks at its bound


def _matrix(lists: list, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, longer ones are cut to ``width``."""
    out = np.zeros((len(lists), width), np.int64)
    for row, values in zip(out, lists, strict=True):
        row[:len(values)] = values[:width]
    return out


class PivotTable:
    """Distances of vectors, padded to one norm, to the pivots."""

    def __init__(self, pivots: np.ndarray, norm: float):
        self.pivots, self.norm = pivots.astype(float), norm
        self.pivot_pad = np.sqrt(np.maximum(norm - (self.pivots**2).sum(1), 0))

    def of(self, vectors: np.ndarray) -> np.ndarray:
        v = vectors.astype(float)
        pad = np.sqrt(np.maximum(self.norm - (v**2).sum(1), 0))
        product = v @ self.pivots.T + pad[:, None] * self.pivot_pad
        return np.sqrt(np.maximum(2 * self.norm - 2 * product, 0))


def top_of_batch(query: np.ndarray, to_pivots: np.ndarray, own_id: int, ids: np.ndarray, vectors: np.ndarray,
                 distances: np.ndarray, norm: float, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    """Update a query's ``best`` (-score, id) pairs with a batch of candidates."""
    nearest = np.abs(distances - to_pivots).max(1)
    # Largest possible score; the addition makes up for rounding.
    bound = norm - nearest**2 / 2 + 1e-6 * norm + 1
    order = np.argsort(-bound)
    for at in range(0, len(order), STEP):
        some = order[at:at + STEP]
        if len(best) == k and bound[some[0]] < -best[-1][0]:
            break
        scores = vectors[some] @ query
        # Repeats of a row take one place, or they would push out others.
        best = sorted({*best, *((-s, i) for s, i in zip(scores.tolist(), ids[some].tolist(), strict=True)
                                if i != own_id and (len(best) < k or s >= -best[-1][0]))})[:k]
    return best


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = TOP_K,
                    query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables hold ``vec_id`` and ``vector`` (integers). A query never finds
    rows with its own id; fewer candidates than ``k`` give fewer rows; ties go
    to the smaller id. Repeated rows of either table count once. Vectors
    shorter than the longest end in zeros. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    both = vectors.select("vector").union(queries.select("vector"))
    shape = both.agg(F.max(F.size("vector")).alias("width"), F.max(square).alias("norm")).first()
    width, norm = shape["width"] or 0, shape["norm"] or 0.0
    picked = vectors.select(F.xxhash64("vec_id").alias("at"), "vector").orderBy("at").limit(PIVOTS).collect()
    table = PivotTable(_matrix([r["vector"] for r in picked], width), norm)

    def search(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(found):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        wanted, candidates = _matrix(asked["vector"], width), _matrix(found["vector"], width)
        to_pivots, distances = table.of(wanted), table.of(candidates)
        ids, hits = found["vec_id"].to_numpy(np.int64), []
        for name, query, near in zip(asked["vec_id"].tolist(), wanted, to_pivots, strict=True):
            best = top_of_batch(query, near, name, ids, candidates, distances, norm, [], k)
            hits += [(name, i, -s) for s, i in best]
        return pd.DataFrame(hits, columns=["query_id", "vec_id", "score"], dtype=np.int64)

    # Every block of queries meets every block of candidates in a task of its own.
    row = F.xxhash64("vec_id", "vector")
    query_blocks = max(1, math.ceil(queries.count() / query_block))
    blocks = max(1, math.ceil(vectors.count() / candidate_block))
    asked = queries.select("vec_id", "vector", F.pmod(row, F.lit(query_blocks)).cast("int").alias("asked"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    candidates = vectors.select("vec_id", "vector", F.pmod(row, F.lit(blocks)).cast("int").alias("block"),
                                F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("asked"))
    found = asked.groupBy("asked", "block").cogroup(candidates.groupBy("asked", "block")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    ranks = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.distinct().withColumn("rank", ranks).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding among all others."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), "vec_id")
    return nearest_vectors(vectors.filter("vec_id % 50 = 0"), vectors)
