import os
from collections import defaultdict

import pytest

from pitwall.llm import mixing
from tests.llm.docs import documents


def shared(sizes, weights, passes):
    """Targets by resharing what capped sources leave until nothing changes."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share >= passes * sizes[s]}
        for s in full or free:
            target[s] = passes * sizes[s] if full else weight[s] * share
        left -= sum(target[s] for s in full)
        free -= full or free
    return target


def check(docs, rows, passes=3):
    source = {r.doc_id: r.source for r in docs.collect()}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= passes * r.size
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    want = shared(size, mixing.DEFAULT_WEIGHTS, passes)
    for s in size:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= 0.51
    return taken


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sources_reach_their_targets(spark, data_dir, name):
    docs = spark.read.parquet(os.path.join(data_dir, name, "documents.parquet")).dropDuplicates(["doc_id"])
    first = mixing.mixture(docs, rows_per_block=7).collect()
    check(docs, first)
    assert sorted(first) == sorted(mixing.mixture(docs.repartition(5), rows_per_block=7).collect())


def test_one_large_source_and_odd_rows(spark):
    rows = [(i, "w " * (i % 9), "big") for i in range(200)] + [(300, "a b", "a"), (301, "c", None), (302, None, "none")]
    docs = documents(spark, rows)
    taken = check(docs, mixing.mixture(docs, rows_per_block=10).collect())
    assert taken["none"] == 0 and taken["a"] == 6
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_mixed_documents_repeat_whole(spark):
    docs = documents(spark, [(1, "a b", "a"), (2, "c " * 50, "b"), (3, "d " * 50, "b"), (4, "", "b")])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    times = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert times[1] == 3 and times[4] == 1
    assert mixed.distinct().count() == len(times)
