"""Access to the stored racing tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_sessions(spark: SparkSession, base_dir: str, name: str, first_season: int | None = None,
                  last_season: int | None = None, session_types=None) -> DataFrame:
    """Read a timing table restricted to chosen seasons and session types.

    The predicates are pushed into the Parquet scan, and prune ``season``
    partitions when the table is partitioned by season.
    """
    from pyspark.sql import functions as F
    df = read_table(spark, base_dir, name)
    if first_season is not None:
        df = df.where(F.col("season") >= first_season)
    if last_season is not None:
        df = df.where(F.col("season") <= last_season)
    if session_types is not None:
        df = df.where(F.col("session_type").isin(*session_types))
    return df
