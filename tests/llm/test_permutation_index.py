import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import permutation_index


def nearest(vectors, query, k):
    """By full search: (id, cosine), ties to the smaller id."""
    q = np.array(vectors[query])
    cosine = {i: float(np.dot(v, q) / np.linalg.norm(v) / np.linalg.norm(q)) for i, v in vectors.items() if i != query}
    return sorted(cosine.items(), key=lambda x: (-round(x[1], 12), x[0]))[:k]


def test_recall_and_scores(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    vectors = {r.vec_id: np.array(r.embedding, float)
               for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    hits = total = 0
    rows = permutation_index.nearest_embeddings_job(spark, folder).collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, {})[r.rank] = r
    assert set(found) == {i for i in vectors if i % 50 == 0}
    for query, ranks in found.items():
        want = dict(nearest(vectors, query, 5))
        assert sorted(ranks) == [1, 2, 3, 4, 5]
        scores = [ranks[i].score for i in range(1, 6)]
        assert scores == sorted(scores, reverse=True)
        for r in ranks.values():
            assert r.vec_id != query and (r.vec_id not in want or math.isclose(r.score, want[r.vec_id], rel_tol=1e-12))
            hits += r.vec_id in want
            total += 1
    assert hits / total > 0.95


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_odd_vectors(spark, block_rows):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [1.0, 1.0]), (5, None), (6, [0.0, 0.0]),
            (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]), (10, [1.0]), (None, [1.0, 0.0]), (3, [0.0, 1.0]), (50, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = permutation_index.search(frame, F.col("id").isin(0, 5, 50), k=3, block_rows=block_rows).collect()
    assert [(r.query_id, r["rank"], r.id) for r in sorted(got)] == [(0, 1, 1), (0, 2, 2), (0, 3, 4)]
    assert permutation_index.search(frame.limit(0), F.col("id") == 0).count() == 0
    few = permutation_index.search(frame.where("vec_id < 2"), F.col("id") == 0)
    assert [tuple(r) for r in few.collect()] == [(0, 1, 1, 1.0)]


def test_very_common_vector(spark):
    rows = [(i, [1.0, 2.0, 3.0] if i % 3 else [float(i), 1.0, -2.0]) for i in range(3000)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = permutation_index.search(frame, F.col("id") == 1, block_rows=900).orderBy("rank").collect()
    assert [r.id for r in got] == [2, 4, 5, 7, 8]
