"""Per-group top-k without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank",
                    salt_col: str | None = None, salt_buckets: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them from 1.

    ``order`` must be a total order within a group.  The rows are first cut to
    ``k`` per (group, salt bucket) -- salted by a hash of ``salt_col`` -- so a
    huge group is pre-filtered across many tasks; the final ranking then sees at
    most ``k * salt_buckets`` rows per group.
    """
    if salt_col is not None:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets)))
        w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
        df = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
