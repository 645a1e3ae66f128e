"""Table statistics: describe, null profile, histogram, kernel density, running sums.

Everything reduces the data with map-side combined aggregates first, so the
work after the shuffle is proportional to the number of distinct values or
bins, never to the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.quantiles import exact_quantiles


def unpivot_values(df: DataFrame, columns: list[str], name_col: str = "column_name",
                   value_col: str = "value") -> DataFrame:
    """Long form: one row per input row and column, with the value as double."""
    pairs = [F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in columns]
    return df.select(F.explode(F.array(*pairs)).alias("p")).select(f"p.{name_col}", f"p.{value_col}")


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per column."""
    long = unpivot_values(df, columns)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = exact_quantiles(long, ["column_name"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(basic, "column_name", "left").join(quarts, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "q25", "q50", "q75", "max"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: type name, non-null, null and blank-text counts, from one aggregate."""
    aggs = []
    types = {}
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        types[f.name] = f.dataType.simpleString()
        blank = F.count_if(c.rlike(r"^\s*$")) if types[f.name] == "string" else F.lit(0)
        aggs.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(types[f.name]).alias("data_type"),
                             F.count(c).alias("non_null"), F.count_if(c.isNull()).alias("nulls"),
                             blank.cast("bigint").alias("empty")).alias(f"s{len(aggs)}"))
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(aggs))])).alias("s")).select("s.*")


def _scalars(df: DataFrame, value_col: str):
    """Min, max, count and sample deviation of a column: one bounded row for the driver."""
    return df.agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi"), F.count(value_col).alias("n"),
                  F.stddev_samp(value_col).alias("s")).first()


def histogram(df: DataFrame, value_col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from the smallest to the largest value; the last bin is closed.

    All bins are listed, empty ones with count 0.  When every value is equal
    there is a single bin holding all rows.
    """
    spark = df.sparkSession
    st = _scalars(df, value_col)
    schema = "bin int, lower double, upper double, count bigint"
    if st is None or st["n"] == 0:
        return spark.createDataFrame([], schema)
    lo, hi = float(st["lo"]), float(st["hi"])
    if lo == hi:
        cnt = df.where(F.col(value_col).isNotNull()).agg(F.count(F.lit(1)).alias("count"))
        return cnt.select(F.lit(1).alias("bin"), F.lit(lo).alias("lower"), F.lit(hi).alias("upper"), "count")
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col(value_col) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.where(F.col(value_col).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def kernel_density(df: DataFrame, value_col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, bandwidth ``s * n^(-1/5)``.

    Values are counted first; each distinct value then adds its weighted kernel
    to every grid point, so the work is grid size times distinct values.
    No rows when there are fewer than two values or no spread.
    """
    spark = df.sparkSession
    st = _scalars(df, value_col)
    schema = "grid_index int, x double, density double"
    if st is None or st["n"] is None or st["n"] < 2 or not st["s"]:
        return spark.createDataFrame([], schema)
    n, s, lo, hi = int(st["n"]), float(st["s"]), float(st["lo"]), float(st["hi"])
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    counts = df.where(F.col(value_col).isNotNull()).groupBy(F.col(value_col).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    g = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index")
    spread = counts.select("v", "c", g)
    x = F.lit(lo) + F.col("grid_index") * F.lit(step)
    z = (x - F.col("v")) / F.lit(h)
    contrib = F.col("c") * F.exp(-z * z / 2)
    norm = n * h * math.sqrt(2 * math.pi)
    return (spread.groupBy("grid_index").agg(F.sum(contrib).alias("_k"))
            .select(F.col("grid_index").cast("int"), (F.lit(lo) + F.col("grid_index") * F.lit(step)).alias("x"),
                    (F.col("_k") / F.lit(norm)).alias("density")))


def segmented_running_sum(df: DataFrame, partition_cols: list[str], block_order: list[Column],
                          row_order: list[Column], value_col: str, out_col: str) -> DataFrame:
    """Running sum of ``value_col`` per partition in (block, row) order, without one task per partition.

    ``block_order`` are the leading sort expressions (a coarse block, such as one
    race); ``row_order`` orders rows inside a block.  Block totals get their own
    small running sum, which is joined back as an offset, so the row-level window
    only ever spans one block.  Null keys are matched null-safely.
    """
    bcols = [f"_b{i}" for i in range(len(block_order))]
    with_b = df.select("*", *[e.alias(n) for e, n in zip(block_order, bcols)])
    totals = with_b.groupBy(*partition_cols, *bcols).agg(F.sum(value_col).alias("_bt"))
    wb = (Window.partitionBy(*partition_cols).orderBy(*bcols)
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*[F.col(c).alias(f"_o_{c}") for c in partition_cols + bcols],
                            F.coalesce(F.sum("_bt").over(wb), F.lit(0.0)).alias("_offset"))
    cond = [with_b[c].eqNullSafe(offsets[f"_o_{c}"]) for c in partition_cols + bcols]
    joined = with_b.join(offsets, cond, "left")
    wr = (Window.partitionBy(*partition_cols, *bcols).orderBy(*row_order)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.withColumn(out_col, F.col("_offset") + F.sum(value_col).over(wr))
    return out.drop(*bcols, "_offset", *[f"_o_{c}" for c in partition_cols + bcols])
