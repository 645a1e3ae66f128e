"""Small, generic DataFrame operators used by the jobs.

Each is one native Spark operation (a projection, filter, window or union), so
it adds no shuffle of its own except where a key-based choice needs one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Substring rewrites applied, in this order, to flattened API column names.
NAME_REWRITES = [
    (".", "_"),
    ("Driver_", "driver_"),
    ("Constructor_", "constructor_"),
    ("Circuit_", "circuit_"),
    ("Time_", "time_"),
    ("AverageSpeed_", "avgSpeed_"),
]


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of every non-struct field; arrays stay whole."""
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_paths(f.dataType, path + "."))
        else:
            out.append(path)
    return out


def normalize_name(dotted: str) -> str:
    name = dotted
    for old, new in NAME_REWRITES:
        name = name.replace(old, new)
    return name


def struct_flatten(df: DataFrame) -> DataFrame:
    """Expand nested structs into flat columns named by :func:`normalize_name`.

    ``Driver.driverId`` becomes ``driver_driverId`` and ``FastestLap.Time.time``
    becomes ``FastestLap_time_time``; arrays are kept as they are.  One projection.
    """
    cols = []
    for path in leaf_paths(df.schema):
        ref = ".".join(f"`{p}`" for p in path.split("."))
        cols.append(F.col(ref).alias(normalize_name(path)))
    return df.select(*cols)


def select_present(df: DataFrame, wanted: list[str]) -> DataFrame:
    """Keep those of ``wanted`` that exist, in ``wanted`` order (optional channels vanish)."""
    have = set(df.columns)
    return df.select(*[c for c in wanted if c in have])


def scope_filter(df: DataFrame, first_season: int | None = None, last_season: int | None = None,
                 session_types=None, driver_col: str | None = None, drivers=None) -> DataFrame:
    """Restrict to an inclusive season range, a list of session types and/or drivers.

    Plain column predicates, so they reach the Parquet scan (and prune season
    partitions of partitioned tables).
    """
    cond = F.lit(True)
    if first_season is not None:
        cond = cond & (F.col("season") >= first_season)
    if last_season is not None:
        cond = cond & (F.col("season") <= last_season)
    if session_types is not None:
        cond = cond & F.col("session_type").isin(*session_types)
    if drivers is not None and driver_col:
        cond = cond & F.col(driver_col).isin(*drivers)
    return df.where(cond)


def drop_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no null in ``subset`` (in any column when none is given)."""
    return df.na.drop(how="any", subset=subset)


def fill_nulls(df: DataFrame, value, subset: list[str] | None = None) -> DataFrame:
    """Replace nulls with ``value`` in columns of a matching type (numbers stay numbers, text stays text)."""
    return df.na.fill(value, subset=subset)


def union_all_by_name(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column name, null-filling missing columns and keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under an explicit order (``order`` should be total).

    Spark plans this as a window group limit, so each task keeps one running
    row per key instead of sorting the whole group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sort_nulls_last(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending multi-key sort with nulls last (Spark's default puts them first)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def head(df: DataFrame, order: list[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows under an explicit order (a top-n report)."""
    return df.orderBy(*order).limit(n)


def interval_seconds(c) -> Column:
    """Day-time interval -> fractional seconds (microsecond exact)."""
    col = F.col(c) if isinstance(c, str) else c
    base = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz").cast("timestamp")
    return (F.unix_micros(base + col) - F.unix_micros(base)) / 1e6
