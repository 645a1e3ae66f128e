"""Near-duplicate groups by SimHash fingerprints that differ in few bits.

A text's fingerprint has 64 bits; a bit is set if it is set in more than half of the hashes of the
text's word shingles.  Two texts are linked when their fingerprints differ in at most ``max_bits``
bits, and groups are the connected components of these links.

Candidates come from deletion variants.  The fingerprint is cut into so few segments that of two
linked fingerprints at least one segment differs by one bit at most: four differing bits over three
segments.  Each segment is indexed once for each of its bits, with that bit left out, so such a pair
shares a variant exactly.  Equal variants meet by one shuffle and sort, and every candidate is verified
on all 64 bits.  Copies are reduced to one fingerprint first.  Where many fingerprints share a variant,
the task walks from fingerprint to neighbouring fingerprint and returns the links it walked, at most
one less than there are fingerprints, never all pairs; no link between groups is lost.  A crowd too large
for one task is posted again under the variants of another cut of the bits, which spreads it over tasks;
linked fingerprints share a variant under every cut, so they meet again.

Defined results: words are what ASCII white space separates, after lower-casing A to Z; a text of fewer
words than a shingle is one shingle; a text without words, or null, has fingerprint zero and is linked
like any other; a null id never names a group that has another; repeated rows are copies; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.exact_dedup import keep_rows, text_digest

SHINGLE_WORDS = 4
MAX_BITS = 4
_SEED = 42
#: Shingles whose bits are counted at a time.
_BLOCK = 1 << 16
#: Runs of equal variants up to this length are compared pair by pair.
_SHORT_RUN = 8
#: Longest run of equal variants that one task walks; its time can grow with the square of this.
CROWD = 1 << 17


def _bit_counts(digests: bytes) -> np.ndarray:
    """How many of the 8-byte digests have each bit, highest bit first."""
    lanes = np.unpackbits(np.frombuffer(digests, np.uint8)).view(np.uint64).reshape(-1, 8)
    # A byte of a lane counts one bit, up to 255 digests at a time.
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[min(shingle_words, len(words)):]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(ends), _BLOCK):
        counts += _bit_counts(b"".join([xxhash.xxh64_digest(joined[a:b - 1], _SEED)
                                        for a, b in zip(starts[i:i + _BLOCK], ends[i:i + _BLOCK])]))
    return int(np.packbits(counts * 2 > len(ends)).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x or b"", shingle_words) for x in texts.to_pylist()], pa.int64())

    return F.arrow_udf(apply, "long")(text.cast("binary"))


def segment_bounds(max_bits: int) -> list[tuple[int, int]]:
    """Fewest segments of 64 bits of which one holds at most one of ``max_bits`` differing bits."""
    n = max_bits // 2 + 1
    return [(64 * i // n, 64 * (i + 1) // n) for i in range(n)]


def _variants(crowd: Column, value: Column, max_bits: int, cut: int) -> Column:
    """A key for each bit of the fingerprint: the crowd it is in, the bit's number and its segment without the bit.

    Segments of the first cut are runs of bits; every further cut takes them in other steps.
    """
    keys = []
    for low, high in segment_bounds(max_bits):
        segment = [i * 3 ** cut % 64 for i in range(low, high)]
        for bit in segment:
            mask = sum(1 << i for i in segment if i != bit)
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.xxhash64(crowd, F.lit(bit), value.bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)


def _walk(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join all values of a run which are connected by links, each value reached once."""
    left, found = values, []
    while left.size:
        if not found:
            found, left = [left[0]], left[1:]
        at = found.pop()
        near = np.bitwise_count(left ^ at) <= max_bits
        if near.any():
            yield at, left[near]
            found.extend(left[near])
            left = left[~near]


def _run_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Verified links among values with equal keys; ``keys`` are sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    lengths = np.diff(np.r_[starts, len(keys)])
    long_run = np.repeat(lengths > _SHORT_RUN, lengths)
    a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for step in range(1, min(_SHORT_RUN, len(keys))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & ~long_run[step:])
        at = at[np.bitwise_count(values[at] ^ values[at + step]) <= max_bits]
        a.append(values[at])
        b.append(values[at + step])
    for i in np.flatnonzero(lengths > _SHORT_RUN):
        for value, near in _walk(values[starts[i]:starts[i] + lengths[i]], max_bits):
            a.append(np.full(len(near), value))
            b.append(near)
    # A pair meets at many variants: one link is enough.
    pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], axis=1), axis=0).view(np.int64)
    return _rows(pairs[:, 0], pairs[:, 1], None)


def _rows(a: np.ndarray, b: np.ndarray | None, crowd: np.ndarray | None) -> pa.RecordBatch:
    columns = [pa.nulls(len(a), pa.int64()) if x is None else pa.array(x) for x in (a, b, crowd)]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "crowd"])


def _links(batches: Iterable[pa.RecordBatch], max_bits: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Links of one partition, whose rows come sorted by key; a run may reach over many batches.

    Fingerprints of runs beyond ``longest`` are passed on as ``a`` with their key as ``crowd``.
    """
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    crowd = None
    for batch in batches:
        keys = batch.column("key").to_numpy()
        values = batch.column("fingerprint").to_numpy().view(np.uint64)
        if crowd is not None:
            same = np.searchsorted(keys, crowd, "right")
            yield _rows(values[:same].view(np.int64), None, keys[:same])
            keys, values = keys[same:], values[same:]
        if not len(keys):
            continue
        crowd = None
        last = np.searchsorted(keys, keys[-1])
        if last or (waiting and waiting[-1][0][-1] != keys[0]):
            waiting.append((keys[:last], values[:last]))
            yield _run_links(*map(np.concatenate, zip(*waiting)), max_bits)
            waiting = []
        waiting.append((keys[last:], values[last:]))
        if sum(len(k) for k, _ in waiting) > longest:
            crowd = keys[-1]
            for k, v in waiting:
                yield _rows(v.view(np.int64), None, k)
            waiting = []
    if waiting:
        yield _run_links(*map(np.concatenate, zip(*waiting)), max_bits)


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, longest: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect the same fingerprints as all pairs within ``max_bits`` bits do.

    ``distinct`` has one row per ``fingerprint``.
    """
    left, links = distinct.select(F.lit(0).cast("long").alias("crowd"), "fingerprint"), None
    for cut in count():
        posted = left.select(F.explode(_variants(F.col("crowd"), F.col("fingerprint"), max_bits, cut)).alias("key"),
                             "fingerprint")
        found = (posted.repartition("key").sortWithinPartitions("key")
                 .mapInArrow(lambda batches: _links(batches, max_bits, longest), "a long, b long, crowd long")
                 .checkpoint())
        new = found.where("crowd IS NULL").select("a", "b")
        links = new if links is None else links.union(new)
        left = found.where("crowd IS NOT NULL").select("crowd", F.col("a").alias("fingerprint"))
        if left.isEmpty():
            return links


def _grouped(rows: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Per distinct fingerprint its component and the smallest ``first`` of its own rows."""
    distinct = rows.groupBy("fingerprint").agg(F.min(first).alias("first")).checkpoint()
    found = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    return (distinct.join(found, F.col("fingerprint") == F.col("node"), "left")
            .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its ``fingerprint`` and ``component_id``, the smallest id that links reach from it."""
    rows = docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    grouped = _grouped(rows, F.col("doc_id"), max_bits)
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id").checkpoint()
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the smallest id of their group, with their own columns."""
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("digest"),
                       fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
    stays = (_grouped(rows, first, max_bits).groupBy("component").agg(F.min("first").alias("first"))
             .select("first.doc_id", "first.digest", F.lit(True).alias("stays")))
    marked = rows.alias("r").join(stays.alias("s"), F.expr("r.doc_id <=> s.doc_id AND r.digest = s.digest"), "left")
    return keep_rows(docs, marked.select("r.doc_id", "r.digest", F.coalesce("stays", F.lit(False)).alias("kept")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with its fingerprint in hex and its group."""
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the whole of ``documents`` by four-word shingles and fingerprints within four bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
