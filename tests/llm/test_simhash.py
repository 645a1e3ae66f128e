import os
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pitwall.llm import simhash
from pitwall.llm.components import connected_components
from tests.llm.docs import brute_components, documents


def plain_fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


@pytest.mark.parametrize("text", ["", None, "one", "a b c", "A b\tC\nd e", "w " * 500, "É é ß " * 100])
def test_fingerprint(text):
    assert simhash.fingerprint((text or "").encode()) % (1 << 64) == plain_fingerprint(text)


def test_fingerprint_of_a_text_beyond_one_block():
    text = " ".join(str(i % 977) for i in range(simhash._BLOCK + 500))
    assert simhash.fingerprint(text.encode()) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_groups_match_all_pairs(spark, data_dir, name):
    docs = spark.read.parquet(os.path.join(data_dir, name, "documents.parquet")).where("doc_id < 250")
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    want = brute_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {k: (prints[k], want[k]) for k in prints}


@pytest.mark.parametrize("max_bits, longest", [(2, simhash.CROWD), (3, 40), (4, simhash.CROWD), (4, 60)])
def test_links_in_a_crowd_and_at_random(spark, max_bits, longest):
    random.seed(max_bits)
    centre = random.getrandbits(64)
    values = {centre ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 6))) for _ in range(150)}
    values |= {random.getrandbits(64) for _ in range(50)}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.link_fingerprints(frame, max_bits, longest)
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= max_bits for r in links.collect())
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = brute_components(signed, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= max_bits)
    assert {v: got.get(v, v) for v in signed} == want


def test_unlinked_crowd_is_spread():
    """Fingerprints that share a segment and no links are passed on whole, over any number of batches."""
    keys = np.repeat([1, 5, 9], [3, 100, 2])
    values = np.arange(105, dtype=np.int64) << 20
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[i:i + 7]), pa.array(values[i:i + 7])], ["key", "fingerprint"])
               for i in range(0, 105, 7)]
    rows = pa.Table.from_batches(simhash._links(batches, 4, 20)).to_pylist()
    passed = [(r["crowd"], r["a"]) for r in rows if r["crowd"] is not None]
    assert passed == [(5, int(v)) for v in values[3:103]]
    assert {r["a"] for r in rows if r["crowd"] is None} <= {int(v) for v in np.r_[values[:3], values[103:]]}


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = [(a, b) for a, b in zip(order, order[1:])] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 for n in order} | {100: 100, 101: 100}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text), (3, text), (9, text + " end"), (1, None), (2, ""), (None, "other words here"),
            (8, "quite another text than any of these")]
    docs = documents(spark, rows)
    left = simhash.keep_one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == [1, 3, 8, None]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0
