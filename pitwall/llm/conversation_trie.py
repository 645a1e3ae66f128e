"""The tree of shared beginnings of conversations, and what a model saves by reading each of them once.

A node is a distinct sequence of first turns (role and text); the root is the empty one.  Its members are the
conversations that start with it.

Turns become 128-bit hashes, and every prefix has the XOR of its turns' hashes, each mixed with its position.
Conversations are laid out in the order of these, so that members of a node are neighbours, and for neighbours it is known how many
turns they share.  A sparse table of range minima over these numbers lets every prefix find by binary search how far to the
left and to the right its members reach; sums over members are then differences of running sums.

All this happens block by block.  A node whose members lie in several blocks is found in each of them, and one
grouping by prefix adds the parts up: a beginning that a third of all conversations share costs one row a block.
Conversations are cut into stretches of :data:`STRETCH` turns, which know the prefix before them, so a conversation of any
length spreads over tasks too.

Sums over subtrees need the finished nodes.  The smallest member of a node owns it, so each conversation owns the
last part of its own path.  What a node's subtree saves is what its members own, less what its own owner has above it.

Defined results: turns are ordered by number, null first, then by role and text; a repeated turn counts as often as it
comes; null role and text are empty; rows without a conversation id are left out; an empty table gives an empty result.
Hashes of 128 bits make two different prefixes alike with a chance below one in 10^15 for 10^11 of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.mixing import word_count

STRETCH = 128
PREFIX = ["id_a", "id_b"]
PARTS = ("id_a long, id_b long, parent_a long, parent_b long, depth long, words long, conv_id long, "
         "first_sum long, second_sum long")
ENDS = "id_a long, id_b long, first_id long, ids string"
DIGESTS = "id_a long, id_b long, ends_sha256 string"


def number_turns(conversations: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, from 1, with a 128-bit hash of it and its number of words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = (conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("conv_id", F.xxhash64("role", "text").alias("hash_a"), F.xxhash64(F.lit(1), "role", "text").alias("hash_b"),
                      word_count(F.col("text")).alias("words"), F.monotonically_increasing_id().alias("row"))
              .withColumn("part", F.shiftright("row", 33)).checkpoint())
    # A long conversation runs over several partitions; each goes on counting where the one before it stopped.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("turns"))
            .select("conv_id", "part", (F.coalesce(F.sum("turns").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return placed.join(runs, ["conv_id", "part"]).select(
        "conv_id", (F.col("row") + F.col("shift")).alias("position"), "hash_a", "hash_b", "words")


def _stretches(turns: DataFrame) -> DataFrame:
    """A row per stretch: how many turns are ``earlier``, the prefix of these, its turns in order, and whether the conversation ends there."""
    mixed = [F.xxhash64(f"hash_{x}", "position").alias(x) for x in "ab"]
    rows = (turns.select("conv_id", (F.col("position") - 1 - (F.col("position") - 1) % STRETCH).alias("earlier"), "position", *mixed, "words")
            .groupBy("conv_id", "earlier")
            .agg(F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b"),
                 F.array_sort(F.collect_list(F.struct("position", "a", "b", "words"))).alias("t")))
    by_stretch = Window.partitionBy("conv_id").orderBy("earlier")
    before = by_stretch.rowsBetween(Window.unboundedPreceding, -1)
    starts = [F.coalesce(F.bit_xor(f"all_{x}").over(before), F.lit(0)).alias(f"start_{x}") for x in "ab"]
    return rows.select("conv_id", "earlier", "all_a", "all_b", *starts, F.lead("earlier").over(by_stretch).isNull().alias("last"),
                       *[F.col(f"t.{x}").alias(x) for x in ("a", "b", "words")])


def range_minima(values: np.ndarray) -> np.ndarray:
    """Row k, column i: the least of the 2**k values from i on."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        step = 1 << (len(table) - 1)
        shorter = table[-1]
        table.append(np.r_[np.minimum(shorter[:-step], shorter[step:]), shorter[-step:]])
    return np.stack(table)


def extents(minima: np.ndarray, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share the first ``depth`` turns of the rows ``at``.

    ``minima`` is of the numbers of turns that each row shares with the one before it.  Both searches halve their
    step, and neither needs the other or any other prefix.
    """
    left, right, rows = at.copy(), at.copy(), minima.shape[1]
    for k in reversed(range(len(minima))):
        step = 1 << k
        inside = right + step < rows
        right += step * (inside & (minima[k][np.where(inside, right + 1, 0)] >= depth))
        inside = left >= step
        left -= step * (inside & (minima[k][np.where(inside, left - step + 1, 0)] >= depth))
    return left, right


def _least(minima: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    k = np.log2(right - left + 1).astype(int)
    return np.minimum(minima[k, left], minima[k, right + 1 - (1 << k)])


def _block_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each block of sorted stretches, with their smallest member and two sums over their members."""
    for batch in batches:
        if not batch.num_rows:
            continue
        col = {name: batch.column(name) for name in batch.schema.names}
        lengths = col["a"].value_lengths().to_numpy().astype(int)
        turn = np.arange(lengths.max())
        present = turn < lengths[:, None]
        prefix = []
        for x in "ab":
            hashes = np.zeros(present.shape, np.int64)
            hashes[present] = col[x].flatten().to_numpy()
            hashes[:, 0] ^= col[f"start_{x}"].to_numpy()
            prefix.append(np.bitwise_xor.accumulate(hashes, axis=1))
        words = np.zeros(present.shape, np.int64)
        words[present] = col["words"].flatten().to_numpy()
        same = present[1:] & present[:-1] & np.all([p[1:] == p[:-1] for p in prefix], axis=0)
        shared = np.r_[0, np.logical_and.accumulate(same, axis=1).sum(axis=1)]
        row, at = np.nonzero(present & (turn >= shared[:, None]))  # every prefix once, at its first row
        left, right = extents(range_minima(shared), row, at + 1)
        conv = _least(range_minima(col["conv_id"].to_numpy()), left, right)
        sums = [np.r_[0, np.cumsum(col[s].to_numpy())] for s in ("first_value", "second_value")]
        parents = [np.where(at > 0, p[row, at - 1], col[f"start_{x}"].to_numpy()[row]) for x, p in zip("ab", prefix)]
        depth = col["earlier"].to_numpy()[row] + at + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(v) for v in (*[p[row, at] for p in prefix], *parents, depth, words[row, at], conv,
                                   *[s[right + 1] - s[left] for s in sums])],
            [field.split()[0] for field in PARTS.split(", ")])


def _nodes(stretches: DataFrame) -> DataFrame:
    """All nodes below the root; ``first_value`` and ``second_value`` are summed over their members."""
    order = ["earlier", "start_a", "a", "conv_id"]
    columns = ["conv_id", "earlier", "start_a", "start_b", "a", "b", "words", "first_value", "second_value"]
    return (stretches.repartitionByRange(*order).sortWithinPartitions(*order).select(*columns).mapInArrow(_block_nodes, PARTS)
            .groupBy(*PREFIX).agg(*[F.min(c).alias(c) for c in ("parent_a", "parent_b", "depth", "words", "conv_id")],
                                  *[F.sum(c).alias(c) for c in ("first_sum", "second_sum")]))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, ids = (batch.column(c).to_numpy() for c in ("id_a", "id_b", "conv_id"))
        starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(ids) else np.zeros(0, int)
        texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(ids) else []
        yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(texts, pa.string())],
                                         ["id_a", "id_b", "first_id", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the pieces of each node, which come in order and may run over batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("id_a", "id_b", "ids"))):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      ["id_a", "id_b", "ends_sha256"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id`` in ascending order, joined by commas.

    Ids are joined by many tasks in pieces; a node's digest then reads its few pieces one after another.
    """
    order = [*PREFIX, "conv_id"]
    pieces = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_joined_ids, ENDS)
    return pieces.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "first_id").mapInArrow(_digests, DIGESTS)


def trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes of numbered turns (see :func:`number_turns`); ``conversations`` has each ``conv_id`` once, turnless ones too.

    Per node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in the subtree), ``saved_tokens`` (words that needn't be read again if each node of the subtree is
    read once) and ``ends_sha256`` (digest of the conversations that end here).
    """
    stretches = _stretches(turns).checkpoint()
    one = {"first_value": F.lit(1).cast("long"), "second_value": F.lit(0).cast("long")}
    found = _nodes(stretches.withColumns(one)).withColumnRenamed("first_sum", "n_convs").drop("second_sum").checkpoint()
    zero = F.lit(0).cast("long")
    root = (conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
            .select(zero.alias("id_a"), zero.alias("id_b"), F.lit(None).cast("long").alias("parent_a"),
                    F.lit(None).cast("long").alias("parent_b"), zero.alias("depth"), zero.alias("words"), "conv_id", "n_convs"))
    nodes = found.unionByName(root)
    children = (found.groupBy(F.col("parent_a").alias("id_a"), F.col("parent_b").alias("id_b"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    saved = (F.col("n_convs") - 1) * F.col("words")
    family = (nodes.join(children, PREFIX, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
              .withColumn("saved", saved).checkpoint())

    owned = family.groupBy("conv_id").agg(F.sum("saved").alias("first_value"), F.count_if(F.col("n_children") == 0).alias("second_value"))
    below = _nodes(stretches.join(owned, "conv_id")).select(*PREFIX, "first_sum", "second_sum")
    in_all = owned.agg(F.sum("first_value").alias("first_sum"), F.sum("second_value").alias("second_sum"))
    below = below.union(in_all.select(zero, zero, "first_sum", "second_sum"))
    # Only nodes that save something count above others, so long tails of single conversations stay out of this window.
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    higher = (family.where("saved > 0 OR n_convs > 1").select(*PREFIX, F.coalesce(F.sum("saved").over(above), F.lit(0)).alias("higher")))

    ended = stretches.where("last").select("conv_id", *[F.col(f"start_{x}").bitwiseXOR(F.col(f"all_{x}")).alias(f"id_{x}") for x in "ab"])
    turnless = conversations.join(ended, "conv_id", "left_anti").select("conv_id", zero.alias("id_a"), zero.alias("id_b"))
    digests = ends_digests(ended.unionByName(turnless))
    parents = family.select(F.col("id_a").alias("parent_a"), F.col("id_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    alone = F.col("n_convs") == 1
    return (family.join(below, PREFIX, "left").join(higher, PREFIX, "left").join(digests, PREFIX, "left")
            .join(parents, ["parent_a", "parent_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("second_sum").alias("n_leaves"),
                    F.when(alone, 0).otherwise(F.col("first_sum") - F.col("higher")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """The tree of a table of turns (``conv_id``, ``turn``, ``role``, ``text``); see :func:`trie`."""
    ids = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    return trie(number_turns(conversations), ids)
