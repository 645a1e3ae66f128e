"""Range (interval) join and as-of join as binned equi-joins.

Spark has no dedicated range-join algorithm: an equi-join on the group keys alone
compares every point with every interval of its group.  Here each interval is
copied into the fixed-width time bins it overlaps, each point falls in exactly one
bin, and the join runs on ``keys + bin`` with the exact bounds as a residual
filter.  A point therefore meets only the few intervals near it, and no group is
ever processed as a whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_COL = "_bin"


def bin_of(t, bin_size: int) -> Column:
    """The bin holding time ``t``."""
    c = F.col(t) if isinstance(t, str) else t
    return F.floor(c / F.lit(bin_size)).cast("bigint")


def explode_bins(intervals: DataFrame, start: str, end: str, bin_size: int) -> DataFrame:
    """One row per (interval, bin it overlaps) for the half-open span ``[start, end)``.

    Empty or inverted spans overlap no bin and vanish.
    """
    first = bin_of(start, bin_size)
    last = bin_of(F.col(end) - 1, bin_size)
    return intervals.where(F.col(end) > F.col(start)).withColumn(
        BIN_COL, F.explode(F.sequence(first, last)))


def interval_join(points: DataFrame, intervals: DataFrame, keys: list[str], point_time: str,
                  start: str, end: str, bin_size: int, how: str = "inner") -> DataFrame:
    """Join each point to every interval of the same ``keys`` with ``start <= t < end``.

    ``points`` and ``intervals`` must not share column names other than ``keys``.
    With ``how='left'`` points in no interval are kept with null interval columns.
    """
    binned_points = points.withColumn(BIN_COL, bin_of(point_time, bin_size))
    binned_iv = explode_bins(intervals, start, end, bin_size)
    cond = [binned_points[k] == binned_iv[k] for k in keys + [BIN_COL]]
    cond.append(binned_iv[start] <= binned_points[point_time])
    cond.append(binned_points[point_time] < binned_iv[end])
    joined = binned_points.join(binned_iv, cond, how)
    out = [binned_points[k] for k in keys]
    out += [binned_points[c] for c in points.columns if c not in keys]
    out += [binned_iv[c] for c in intervals.columns if c not in keys]
    return joined.select(*out)


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
              bin_size: int, prefix: str = "") -> DataFrame:
    """Give each left row the right row of its ``keys`` with the largest time not after its own.

    The right side becomes validity intervals ``[time, next time)`` (the last one
    stays open to the end of the left data of its keys), and the left side is
    range-joined to them with :func:`interval_join`.  The matched right row is
    taken whole, so a null field is never filled from an older row.  Left rows
    before the first right row get nulls.  Right columns other than the keys are
    prefixed with ``prefix``.
    """
    payload = [c for c in right.columns if c not in keys]
    r = right.select(*keys, *[F.col(c).alias(prefix + c) for c in payload])
    rt = prefix + right_time
    w = Window.partitionBy(*keys).orderBy(F.col(rt), *[F.col(prefix + c) for c in payload if c != right_time])
    r = r.withColumn("_iv_end", F.lead(rt).over(w))
    horizon = left.groupBy(*keys).agg((F.max(left_time) + 1).alias("_horizon"))
    r = (r.join(horizon, keys, "left")
         .withColumn("_iv_end", F.coalesce("_iv_end", F.greatest(F.col("_horizon"), F.col(rt) + 1)))
         .withColumn("_iv_start", F.col(rt))
         .drop("_horizon"))
    joined = interval_join(left, r, keys, left_time, "_iv_start", "_iv_end", bin_size, how="left")
    return joined.drop("_iv_start", "_iv_end")
