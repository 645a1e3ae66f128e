"""Exact row numbers within very large groups.

A window ``row_number()`` over a group sorts the whole group in one task.  Here
each group is cut into ordered buckets at approximate quantiles of the sort
value (a bounded sketch per group), rows are numbered inside their bucket, and
each bucket's offset is the count of rows in the group's earlier buckets.  The
result is exact: approximation only affects how evenly the buckets are filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _count_below(bounds: Column, v: Column) -> Column:
    return F.aggregate(bounds, F.lit(0), lambda acc, b: acc + F.when(b < v, 1).otherwise(0))


def row_number_within(df: DataFrame, group_cols: list[str], value_col: str, tie_cols: list[str], out_col: str,
                      buckets: int = 32, accuracy: int = 1000, with_group_min: str | None = None) -> DataFrame:
    """Number rows from 1 within each group, ordered by ``value_col`` then ``tie_cols`` (ascending).

    Rows with a null ``value_col`` are numbered after all others.  With
    ``with_group_min`` the group's smallest value is added under that name.
    """
    probs = [i / buckets for i in range(1, buckets)]
    stats = df.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, probs, accuracy).alias("_bounds"), F.min(value_col).alias("_gmin"))
    v = F.col(value_col)
    bucketed = (df.join(stats, group_cols, "left")
                .withColumn("_bucket", F.when(v.isNull(), F.lit(buckets)).otherwise(_count_below(F.col("_bounds"), v)))
                .drop("_bounds"))
    sizes = bucketed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*group_cols, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(v.asc_nulls_last(), *[F.col(c) for c in tie_cols])
    numbered = bucketed.withColumn("_local", F.row_number().over(local))
    out = (numbered.join(offsets, group_cols + ["_bucket"], "left")
           .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int")))
    if with_group_min:
        out = out.withColumnRenamed("_gmin", with_group_min)
    else:
        out = out.drop("_gmin")
    return out.drop("_bucket", "_local", "_offset")


def row_number_overall(df: DataFrame, order: list[Column], out_col: str = "rank") -> DataFrame:
    """Number all rows from 1 under ``order``, which must be total, without sorting them in one task.

    Rows are range-partitioned by the order and numbered inside their partition;
    each partition starts after the rows of those before it.  The partitioning is
    checkpointed, so a recomputed task can't deal rows differently.
    """
    placed = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    here = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (placed.withColumn("_here", here).join(starts, "_part")
            .withColumn(out_col, (F.col("_start") + F.col("_here")).cast("int")).drop("_part", "_here", "_start"))
