import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from pitwall.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, words string, id_a string"


def plain_trie(rows, turnless=()):
    """The same tree from a dictionary of all prefixes."""
    turns = defaultdict(list, {conv: [] for conv in turnless})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1].split()) if path else 0
    return sorted((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(children[path]), leaves[path],
                   saved[path], hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest())
                  for path, convs in members.items())


def tree(spark, rows):
    made = spark.createDataFrame([(*r, 5, "x", "y") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in conversation_trie.shared_beginnings(made).collect())


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("stretch", [2, 128])
def test_agrees_with_a_dictionary_of_prefixes(spark, monkeypatch, small_blocks, stretch):
    monkeypatch.setattr(conversation_trie, "STRETCH", stretch)
    rnd = random.Random(5)
    rows = []  # made-up chats with few different turns, so that many begin alike
    for conv in range(-3, 60):
        for turn in range(rnd.randint(1, 7)):
            rows.append((conv, rnd.choice([turn, turn, None]), rnd.choice(["user", "user", "user", None]), rnd.choice(["hi", "hi there you", "", None])))
    rows += [(70 + i, t, "user", "same words again") for i in range(30) for t in range(5)]
    rows += rows[:4] + [(None, 1, "user", "nobody's"), (200, 1, "user", "long " * 20_000)]
    assert tree(spark, rows) == plain_trie(rows)


def test_empty_table_and_turnless_conversations(spark):
    assert tree(spark, []) == []
    turns = conversation_trie.number_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    ids = spark.createDataFrame([(4,), (10,)], "conv_id long")
    assert [tuple(r) for r in conversation_trie.trie(turns, ids).collect()] == [
        (4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,10").hexdigest())]


def test_extents_reach_as_far_as_all_rows_between_share_enough():
    shared = np.array([0, 3, 2, 2, 0, 1, 5, 5, 4])
    minima = conversation_trie.range_minima(shared)
    for at in range(len(shared)):
        for depth in range(1, 6):
            left, right = at, at
            while left > 0 and shared[left] >= depth:
                left -= 1
            while right + 1 < len(shared) and shared[right + 1] >= depth:
                right += 1
            found = conversation_trie.extents(minima, np.array([at]), np.array([depth]))
            assert (found[0][0], found[1][0]) == (left, right)
