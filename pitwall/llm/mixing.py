"""Mixing sources to target weights, to the word.

Every document gets a random key, a hash of its id, and each source is laid out in the order of its
keys.  The running sum of document sizes along that order says where a source's budget ends: documents
before the cut are taken whole, the one at the cut up to the budget, the rest not.  A budget beyond the
source's size takes all of it once or more, and cuts the last pass.

The order is never made in one task: each source is range-split by key into blocks of about
``rows_per_block`` rows, sums run inside a block, and a small table of block totals gives each block
its start.  Keys depend on ids and the seed alone, so reruns agree.

Defined results: a null text has size 0 and takes 0; a null source is a source of its own, the last;
repeated rows are documents of their own that happen to be equal; a source without words has target 0;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)
DEFAULT_MAX_PASSES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], max_passes: int) -> DataFrame:
    """Share the sum of all sizes among sources by weight, none above ``max_passes`` times its size.

    ``totals`` has one row per source (``source``, ``source_size``).  Weights go to the sources in the
    order of their names by code point, repeating, null last.  Sources are capped in the order of cap to
    weight: one is capped if the share per weight left by the earlier ones exceeds its own.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "place")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    shares = (
        totals.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size").cast("double") * max_passes)
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("all_sizes", F.sum("source_size").over(everything).cast("double"))
        .withColumn("all_weights", F.sum("weight").over(everything))
        .withColumn("share", (F.col("all_sizes") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
                    / (F.col("all_weights") - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
        .withColumn("capped", F.col("room") <= F.col("share")))
    # The first source that isn't capped has the share that holds for all that follow.
    final = F.min(F.when(~F.col("capped"), F.struct("room", "place", "share"))).over(everything)["share"]
    return shares.select("source", "place", "source_size",
                         F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * final).alias("target"))


def mixture(docs: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, max_passes: int = DEFAULT_MAX_PASSES,
            seed: int = 0, rows_per_block: int = 5_000) -> DataFrame:
    """Per document its size in words and the words that the mix takes of it, all passes together."""
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = source_targets(totals.drop("rows"), weights, max_passes)
    plan = (targets.alias("t").join(totals.alias("n"), F.expr("t.source <=> n.source"))
            .select(F.col("t.source").alias("_source"), "place", "t.source_size", "target",
                    F.ceil(F.col("rows") / rows_per_block).alias("blocks")))
    # 63 random bits; the upper 31 also choose the block, so blocks are ranges of keys.
    keyed = (sizes.join(plan, F.expr("source <=> _source"))
             .withColumn("key", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1))
             .withColumn("block", F.shiftright(F.shiftright("key", 32) * F.col("blocks"), 31)))
    blocks = keyed.groupBy("place", "block").agg(F.sum("size").alias("block_size"))
    starts = blocks.select("place", "block", F.coalesce(F.sum("block_size").over(
        Window.partitionBy("place").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("start"))
    inside = Window.partitionBy("place", "block").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    summed = keyed.withColumn("sum_here", F.sum("size").over(inside)).join(starts, ["place", "block"])
    before = F.col("start") + F.col("sum_here") - F.col("size")
    passes = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    left = F.round("target").cast("long") - passes * F.col("source_size") - before
    return summed.select("doc_id", "size", "source_size", "target",
                         (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))).cast("long")
                         .alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, max_passes: int = DEFAULT_MAX_PASSES,
                  seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns.

    Texts stay whole, so the document at a source's cut comes in full.  Documents without words are
    neither taken nor missed by any budget; they stay once.  Rows that share an id come equally often, as
    the one that the mix takes most.
    """
    times = (mixture(docs, weights, max_passes, seed)
             .withColumn("times", F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(1))
             .groupBy("doc_id").agg(F.max("times").alias("times")).where("times > 0"))
    return (docs.select("doc_id", F.struct("*").alias("row")).alias("d")
            .join(times.alias("t"), F.expr("d.doc_id <=> t.doc_id"))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("pass")).select("row.*"))


def mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the whole of ``documents``."""
    return mixture(spark.read.parquet(f"{tables_dir}/documents.parquet"))
