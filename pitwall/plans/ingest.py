"""Saved API pages -> the eight flat results tables, plus a rejects table.

Every job reads only the latest usable fetch of each page key; bad pages are
never fatal -- they are listed with a reason by :func:`quarantine_bad_pages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.frames import scope_filter
from pitwall.sources import pages as P
from pitwall.sources.tables import read_table


def _chosen(spark: SparkSession, base_dir: str, *endpoints: str, table: str = "race_pages") -> DataFrame:
    return P.latest_usable(read_table(spark, base_dir, table), *endpoints)


def ingest_result_pages_job(spark, base_dir):
    return P.result_records(_chosen(spark, base_dir, "results"), "results")


def ingest_sprint_pages_job(spark, base_dir):
    return P.result_records(_chosen(spark, base_dir, "sprint"), "sprint")


def ingest_qualifying_pages_job(spark, base_dir):
    return P.qualifying_records(_chosen(spark, base_dir, "qualifying"))


def ingest_pitstop_pages_job(spark, base_dir):
    return P.pitstop_records(_chosen(spark, base_dir, "pitstops"))


def ingest_standings_pages_job(spark, base_dir):
    return P.standings_records(_chosen(spark, base_dir, "driverStandings", "constructorStandings"))


def ingest_driver_pages_job(spark, base_dir):
    return P.driver_records(_chosen(spark, base_dir, "drivers"))


def ingest_constructor_pages_job(spark, base_dir):
    return P.constructor_records(_chosen(spark, base_dir, "constructors"))


def ingest_season_pages_job(spark, base_dir):
    return P.season_records(_chosen(spark, base_dir, "seasons", table="archive_pages"))


def ingest_circuit_pages_job(spark, base_dir):
    return P.circuit_records(_chosen(spark, base_dir, "circuits", table="archive_pages"))


def ingest_lap_pages_job(spark, base_dir):
    return P.lap_records(_chosen(spark, base_dir, "laps", table="archive_pages"))


def quarantine_bad_pages_job(spark, base_dir):
    """Write the rejects beside the ingest outputs and return them."""
    from pitwall.session import job_dir
    df = P.quarantine_bad_pages(read_table(spark, base_dir, "race_pages"))
    path = f"{job_dir(spark, 'api_tables', base_dir)}/rejects"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def latest_page_per_key_job(spark, base_dir):
    return P.latest_page_per_key(read_table(spark, base_dir, "race_pages"))


def ingest_all(pages: DataFrame, out_dir: str, first_season: int | None = None,
               last_season: int | None = None) -> dict:
    """Write the eight flat tables and the rejects for a season range.

    Dimension pages (drivers, constructors), which have no season, are always
    read.  Each table is fully overwritten, so a rerun over the same input
    rewrites the same tables.  Results-like tables are partitioned by season.
    Returns table name -> (path, schema).
    """
    in_season = scope_filter(pages.where(F.col("season").isNotNull()), first_season, last_season)
    scoped = pages.where(F.col("season").isNull()).unionByName(in_season)
    latest = P.latest_page_per_key(scoped).select("page_id", "endpoint").checkpoint()

    def chosen(*endpoints: str) -> DataFrame:
        return P.latest_usable(scoped, *endpoints, latest=latest)

    outputs = {
        "results": (P.result_records(chosen("results"), "results"), ["season"]),
        "qualifying": (P.qualifying_records(chosen("qualifying")), ["season"]),
        "sprint": (P.result_records(chosen("sprint"), "sprint"), ["season"]),
        "pitstops": (P.pitstop_records(chosen("pitstops")), ["season"]),
        "driver_standings": (P.standings_records(chosen("driverStandings"), ("driver",)), ["season"]),
        "constructor_standings": (P.standings_records(chosen("constructorStandings"), ("constructor",)), ["season"]),
        "drivers": (P.driver_records(chosen("drivers")), []),
        "constructors": (P.constructor_records(chosen("constructors")), []),
        "rejects": (P.quarantine_bad_pages(scoped), []),
    }
    paths = {}
    for name, (df, parts) in outputs.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        paths[name] = (path, df.schema)
    return paths


def ingest_all_pages(spark: SparkSession, pages: DataFrame, out_dir: str, first_season: int | None = None,
                     last_season: int | None = None) -> DataFrame:
    """Run :func:`ingest_all` and report the row count of every written table."""
    paths = ingest_all(pages, out_dir, first_season, last_season)
    counts = None
    for name, (path, schema) in paths.items():
        c = spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def ingest_all_pages_job(spark, base_dir):
    from pitwall.session import job_dir
    return ingest_all_pages(spark, read_table(spark, base_dir, "race_pages"), job_dir(spark, "api_tables", base_dir))
