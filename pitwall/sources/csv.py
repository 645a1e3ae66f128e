"""Header CSV dimension files -> typed tables, and the CSV sink.

The files carry a UTF-8 byte-order mark, quoted fields with commas and doubled
quotes, and empty fields for missing values.  A declared schema avoids the
inference pass; Spark strips the byte-order mark from the header.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Column layouts of the four dimension files.
DIMENSION_SCHEMAS = {
    "seasons": "season int, url string",
    "drivers": ("driverId string, url string, givenName string, familyName string, dateOfBirth date, "
                "nationality string, permanentNumber int, code string"),
    "constructors": "constructorId string, url string, name string, nationality string",
    "circuits": ("circuitId string, url string, circuitName string, Location_lat double, Location_long double, "
                 "Location_locality string, Location_country string"),
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read header CSV with a declared schema; empty fields and the text ``\\N`` become null."""
    df = (spark.read.schema(schema)
          .option("header", True).option("escape", '"').option("multiLine", False)
          .option("encoding", "UTF-8").option("mode", "PERMISSIVE").option("enforceSchema", False)
          .csv(path))
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.select(*[F.when(F.col(c) != "\\N", F.col(c)).alias(c) if c in strings else F.col(c)
                       for c in df.columns])


def read_dimension(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read one of the dimension files (seasons, drivers, constructors, circuits)."""
    return read_csv(spark, path, DIMENSION_SCHEMAS[kind])


def import_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``<folder>/<kind>`` of every dimension into typed Parquet tables and report them.

    The tables are written to ``<folder>/tables/<kind>``.  One row per table: its rows, its columns with
    their types, and how many values are missing.
    """
    reports = []
    for kind in DIMENSION_SCHEMAS:
        path = f"{folder}/tables/{kind}"
        read_dimension(spark, f"{folder}/{kind}", kind).write.mode("overwrite").parquet(path)
        table = spark.read.parquet(path)
        missing = sum((F.count_if(F.col(c).isNull()) for c in table.columns), F.lit(0))
        columns = ", ".join(f"{name} {kind}" for name, kind in table.dtypes)
        reports.append(table.agg(F.count(F.lit(1)).alias("rows"), missing.alias("missing_values")).select(
            F.lit(kind).alias("table_name"), "rows", F.lit(columns).alias("columns"), "missing_values"))
    return reduce(DataFrame.unionByName, reports)


def write_csv(df: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Overwrite ``path`` with header CSV; an empty frame is not written when ``skip_empty``.

    Values keep their spaces and line breaks.  Returns whether anything was written.
    """
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("overwrite").options(header=True, escape='"', **_KEEP_SPACES).csv(path)
    return True


def read_whole_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read what :func:`write_csv` wrote, as text, with line breaks inside values."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(header=True, escape='"', multiLine=True, **_KEEP_SPACES).csv(path)
