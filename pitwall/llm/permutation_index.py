"""Nearest neighbours by cosine from a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots, nearest first: similar
vectors see the pivots in similar orders.  Vectors are dealt into blocks by a hash of their id, and each
block has an inverted file that lists for every pivot the vectors that have it among their nearest, with
its position.  A query walks the lists of its own nearest pivots and sums up how far positions are apart
(the footrule distance; a pivot missing from a vector's order counts as last).  The nearest by that
distance are then ranked by the exact cosine in double precision, and the best of all blocks are merged.
Queries go to every block, themselves in blocks, so no task holds more than one block of each.

The numbers of pivots and of candidates both grow with the square root of the number of vectors, at every
size.  So lists stay short in a large table: with ``n`` vectors a query reads and compares about ``sqrt(n)``
times as much as with one, not ``n`` times.  Pivots are drawn from the vectors; every vector is indexed.

Defined results: vectors that are null, zero, of another length than most, or hold a null or non-finite
component take no part, nor do rows without an id; rows that repeat an id count once; equal scores are
ranked by the smaller id, copies of a vector included; fewer than ``k`` other vectors give as many rows;
an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Pivots for a table of ``n`` vectors: this times the square root of ``n``.
PIVOTS_PER_ROOT = 4
#: Never more than these, which every task holds in memory.
MAX_PIVOTS = 16384
#: How many of its nearest pivots represent a vector in the inverted file.
POSTED = 128
#: How many of its nearest pivots' lists a query walks.  Half as many as are posted finds more than as many:
#: a query's far pivots say little.
WALKED = 64
#: Vectors that are compared exactly with a query: this times the square root of ``n``.
CANDIDATES_PER_ROOT = 8
BLOCK_ROWS = 8192
#: Vectors whose distances to all pivots lie in memory at a time.
_ORDERED_ROWS = 512


def usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .where(finite & F.exists("vector", lambda x: x != 0))
            .groupBy("id").agg(F.min("vector").alias("vector")))
    return rows


def draw_pivots(vectors: DataFrame, n: int) -> np.ndarray:
    """Up to ``n`` different vectors, those whose ids have the smallest hashes, at length one."""
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(2 * n).toArrow()["vector"]
    drawn = _matrix(drawn)
    different = drawn[np.sort(np.unique(drawn, axis=0, return_index=True)[1])[:n]]
    return different / np.linalg.norm(different, axis=1, keepdims=True)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in vectors.chunks]).reshape(len(vectors), -1)


class BlockIndex:
    """The inverted file of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, posted: int):
        by_id = np.argsort(ids)
        self.ids, self.vectors, self.pivots = ids[by_id], vectors[by_id], pivots
        self.lengths = np.sqrt((self.vectors ** 2).sum(axis=1))
        self.posted = min(posted, len(pivots))
        order = self.order(self.vectors, self.posted)
        posts = np.argsort(order, axis=None, kind="stable")
        self.listed, self.position = posts // self.posted, posts % self.posted
        self.starts = np.searchsorted(order.ravel()[posts], np.arange(len(pivots) + 1))

    def order(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest pivots of each vector, nearest first."""
        orders = [np.zeros((0, n), np.int64)]
        for i in range(0, len(vectors), _ORDERED_ROWS):
            far = -(vectors[i:i + _ORDERED_ROWS] @ self.pivots.T)
            near = np.sort(np.argpartition(far, n - 1, axis=1)[:, :n], axis=1)
            by_distance = np.argsort(np.take_along_axis(far, near, axis=1), axis=1, kind="stable")
            orders.append(np.take_along_axis(near, by_distance, axis=1))
        return np.concatenate(orders)

    def nearest(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int, candidates: int) -> tuple:
        """Ids and cosines of the ``k`` best candidates other than the query."""
        n = len(self.ids)
        if candidates < n:
            saved = np.zeros(n, np.int64)  # distance to a vector that has none of the pivots, less its distance
            for at, pivot in enumerate(order):
                posts = slice(self.starts[pivot], self.starts[pivot + 1])
                saved[self.listed[posts]] += self.posted - at - np.abs(self.position[posts] - at)
            ranked = saved * n + np.arange(n)[::-1]  # of equal distances the smaller id first
            chosen = np.sort(np.argpartition(-ranked, candidates)[:candidates + 1])
        else:
            chosen = np.arange(n)
        chosen = chosen[self.ids[chosen] != query_id]
        # Summed row by row, so that equal vectors get equal scores.
        cosine = (self.vectors[chosen] * query).sum(axis=1) / (self.lengths[chosen] * np.sqrt((query ** 2).sum()))
        best = np.lexsort((self.ids[chosen], -cosine))[:k]
        return self.ids[chosen][best], cosine[best]


def _split(rows: DataFrame, size: int, seed: int) -> tuple[int, Column]:
    """How many blocks of about ``size`` rows there are, and each row's block."""
    n = max(1, -(-rows.count() // size))
    return n, F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")


def search(df: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
           pivots_per_root: float = PIVOTS_PER_ROOT, posted: int = POSTED, walked: int = WALKED,
           candidates_per_root: float = CANDIDATES_PER_ROOT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``k`` nearest of every row where ``is_query`` holds.

    ``is_query`` is a condition on the column ``id``.
    """
    rows = usable(df, id_col, vector_col).checkpoint()
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, id long, score double"
    if usual is None:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    rows = rows.where(F.size("vector") == usual["n"])
    root = math.sqrt(usual["count"])
    chosen = draw_pivots(rows, min(MAX_PIVOTS, math.ceil(pivots_per_root * root)))
    queries = rows.where(is_query)
    blocks, block = _split(rows, block_rows, 0)
    query_blocks, query_block = _split(queries, block_rows, 1)
    vectors = rows.select("id", "vector", block.alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asked = queries.select("id", "vector", query_block.alias("query_block"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def best_of_block(held: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(held) and len(asked):
            index = BlockIndex(held["id"].to_numpy(), _matrix(held["vector"]), chosen, posted)
            candidates = max(k, math.ceil(len(held) * candidates_per_root / root))
            vectors = _matrix(asked["vector"])
            orders = index.order(vectors, min(walked, index.posted))
            for query_id, query, order in zip(asked["id"].to_pylist(), vectors, orders):
                ids, scores = index.nearest(query_id, query, order, k, candidates)
                found.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found)))))

    found = (vectors.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block"))
             .applyInArrow(best_of_block, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth, searched among all."""
    found = search(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")
