"""Exact quantiles computed from value counts.

Sorting every value of a group in one task fails when one group holds a large
share of the data.  Counting each distinct value first (a map-side combined
aggregate) shrinks a group to its distinct values; a running count over those
locates the order statistics, and one more aggregate reads them off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float],
                    count_col: str | None = None, mean_col: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles per group, nulls skipped.

    The q-quantile of n sorted values sits at 0-based position ``q*(n-1)``
    (so 1, 2, 3, 4 give 1.75, 2.5, 3.25 for the quartiles, and the median of an
    even count is the mean of the two middle values).  ``probs`` maps output
    column -> q.  Groups without values are absent.  ``count_col`` and
    ``mean_col`` name optional output columns with n and the mean, read off the
    same value counts (no second pass over the rows).
    """
    vals = df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col).cast("double")))
    counts = vals.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    w_run = (Window.partitionBy(*group_cols).orderBy(value_col)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy(*group_cols)
    ranked = counts.select(*group_cols, value_col, "_c",
                           F.sum("_c").over(w_run).alias("_cum"),
                           F.sum("_c").over(w_all).alias("_n"))
    aggs = []
    for name, q in probs.items():
        h = F.lit(q) * (F.col("_n") - 1)
        lo_pos = F.floor(h) + 1
        hi_pos = F.ceil(h) + 1
        aggs += [F.min(F.when(F.col("_cum") >= lo_pos, F.col(value_col))).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("_cum") >= hi_pos, F.col(value_col))).alias(f"_{name}_hi"),
                 F.first(h - F.floor(h)).alias(f"_{name}_frac")]
    aggs.append(F.first("_n").alias("_n"))
    aggs.append(F.sum(F.col(value_col).cast("double") * F.col("_c")).alias("_sum"))
    agg = ranked.groupBy(*group_cols).agg(*aggs)
    out = [F.col(c) for c in group_cols]
    if count_col:
        out.append(F.col("_n").cast("bigint").alias(count_col))
    if mean_col:
        out.append((F.col("_sum") / F.col("_n")).alias(mean_col))
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double"), F.col(f"_{name}_frac")
        out.append((lo + frac * (hi - lo)).alias(name))
    return agg.select(*out)
