"""Jobs over every field of the saved API records: CSV export, log of corrections, rescue of damaged pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import job_dir, path_exists
from pitwall.sources import pages as P
from pitwall.sources.csv import read_whole_csv, write_csv
from pitwall.sources.page_records import TABLES, page_records
from pitwall.sources.tables import read_table

FIELD_COLUMNS = ["table_name", "page_id", "record_index", "column_name", "value"]
#: Field that names whom or what a record is about; for tables not listed, the driver.
ENTITY_FIELDS = {"Constructors": "constructorId", "ConstructorStandings": "constructor_constructorId",
                 "Circuits": "circuitId", "Seasons": "season"}
#: Field that tells an entity's records in one round apart.
PART_FIELDS = {"Laps": "number", "PitStops": "stop"}


def all_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "race_pages").unionByName(read_table(spark, base_dir, "archive_pages"))


def record_fields(records: DataFrame, *more: str) -> DataFrame:
    """One row per record and field."""
    return records.select("*", F.explode("fields").alias("column_name", "value")).select(*FIELD_COLUMNS, *more)


def export_api_tables(spark: SparkSession, pages: DataFrame, out_dir: str) -> dict[str, list[str]]:
    """Write every field of the latest usable pages' records as CSV, one table per kind, and list the bad pages.

    A table's columns are all fields that any of its records has, so a field that only some pages hold is a column too.
    Tables without records are not written, and a rerun replaces what it writes.  Returns each table's columns.
    """
    stored = f"{out_dir}/records"
    page_records(P.latest_bodies(pages)).write.mode("overwrite").partitionBy("table_name").parquet(stored)
    records = spark.read.parquet(stored)
    fields = records.select("table_name", F.explode(F.map_keys("fields")).alias("field")).groupBy("table_name").agg(
        F.array_sort(F.collect_set("field")).alias("fields"))
    columns = {row.table_name: row.fields for row in fields.collect()}  # as many rows as there are kinds of records
    for table in TABLES.values():
        path = f"{out_dir}/{table}"
        if table in columns or path_exists(spark, path):
            own = records.where(F.col("table_name") == table)
            wide = own.select("page_id", "record_index", *[F.col("fields")[c].alias(c) for c in columns.get(table, [])])
            write_csv(wide, path, skip_empty=False)
    P.quarantine_bad_pages(pages).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return columns


def exported_fields(spark: SparkSession, out_dir: str, columns: dict[str, list[str]]) -> DataFrame:
    """The exported CSV tables, read back as one row per record and field."""
    tables = [spark.createDataFrame([], "table_name string, page_id long, record_index int, column_name string, value string")]
    for table, names in columns.items():
        rows = read_whole_csv(spark, f"{out_dir}/{table}", ["page_id", "record_index", *names])
        fields = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in names]))
        tables.append(rows.select(F.lit(table).alias("table_name"), F.col("page_id").cast("long"), F.col("record_index").cast("int"),
                                  fields.alias("f")).select("table_name", "page_id", "record_index", "f.*").where("value <> ''"))
    return reduce(DataFrame.unionByName, tables)


def export_api_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = job_dir(spark, "api_export", base_dir)
    return exported_fields(spark, out_dir, export_api_tables(spark, all_pages(spark, base_dir), out_dir))


def _field_by_table(fields: dict[str, str], default: Column) -> Column:
    chosen = reduce(lambda c, item: c.when(F.col("table_name") == item[0], F.col("fields")[item[1]]), fields.items(), F)
    return chosen.otherwise(default)


def change_log(pages: DataFrame) -> DataFrame:
    """Every value that a later fetch of the same record changed, added or took away.

    A record is known by its table, season, round, entity and part; if a page holds several such, by their order too.
    """
    driver = F.coalesce(F.col("fields")["driver_driverId"], F.col("fields")["driverId"])
    named = (page_records(pages.where(P.is_readable(F.col("body"))))
             .withColumns({"entity_id": _field_by_table(ENTITY_FIELDS, driver), "part": _field_by_table(PART_FIELDS, F.lit(None))})
             .where("entity_id IS NOT NULL"))
    key = ["table_name", "season", "round", "entity_id", "part"]
    in_page = Window.partitionBy(*key, "page_id").orderBy("record_index")
    versions = Window.partitionBy(*key, "copy").orderBy("fetched_at", "page_id")
    pairs = (named.withColumn("copy", F.row_number().over(in_page))
             .withColumns({"before": F.lag("fields").over(versions), "version": F.row_number().over(versions)})
             .where("version > 1"))
    either = F.array_union(F.map_keys("before"), F.map_keys("fields"))
    return (pairs.select("*", F.explode(either).alias("column_name"))
            .select(*key, "column_name", F.try_element_at("before", F.col("column_name")).alias("old_value"),
                    F.try_element_at("fields", F.col("column_name")).alias("new_value"), "page_id", "record_index", "fetched_at")
            .where("NOT old_value <=> new_value"))


def change_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_log(all_pages(spark, base_dir))


def recover_cut_pages(pages: DataFrame) -> DataFrame:
    """The whole records of pages that are cut off or damaged, one row per field.

    ``superseded`` tells whether a usable page was saved for the same request, so that the record isn't needed.
    """
    usable = P.is_readable(F.col("body"))
    good = pages.where(usable).select(*[F.col(c).alias(f"good_{c}") for c in P.PAGE_KEY]).distinct()
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"good_{c}")) for c in P.PAGE_KEY])
    records = page_records(pages.where(~usable), mend=True)
    return record_fields(records.join(good, same, "left").withColumn("superseded", F.col("good_endpoint").isNotNull()), "superseded")


def recover_cut_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rescued records beside the exported tables; the pages stay among the rejects."""
    path = f"{job_dir(spark, 'api_export', base_dir)}/recovered"
    recover_cut_pages(all_pages(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
