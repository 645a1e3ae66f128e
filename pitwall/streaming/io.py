"""Stream sources over stored tables and an idempotent upsert sink.

Upsert sink: each micro-batch's changed rows are written under the batch's
number, replacing that folder if the batch is replayed after a restart, so the
sink is exactly-once.  Readers take, per key, the row of the highest number.  At
the end of a run the current rows are written as one new table beside the old
one, which the next run continues; until it is complete the old one counts, so a
restart at any point loses nothing, and a read merges one run's changes at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` as a stream of arriving files, in file order.

    The table may be one file or a folder of files; new files dropped into the
    folder are picked up by later runs.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.option("recursiveFileLookup", True).parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.option("recursiveFileLookup", True).parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _versions(spark: SparkSession, side: str) -> list[int]:
    """Numbers of the row sets in one of the sink's two tables; none while it is incomplete."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(side)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    found = [int(n.split("=")[1]) for n in names if n.startswith(f"{BATCH_COL}=")]
    # Batches appear whole, each in its own folder; only a whole table needs Spark's mark that it is complete.
    return found if "_SUCCESS" in names or not any(n % 2 for n in found) else []


def _current_side(spark: SparkSession, path: str) -> tuple[str, str, list[int]]:
    """The table that counts, the other one, and the numbers of its row sets."""
    sides = [f"{path}/a", f"{path}/b"]
    found = [_versions(spark, side) for side in sides]
    newest = int(max(found[1], default=-1) > max(found[0], default=-1))
    return sides[newest], sides[1 - newest], found[newest]


def upsert_stream(rows: DataFrame, path: str, key_cols: list[str], schema: str, checkpoint: str,
                  name: str, changed: Callable[[DataFrame, int], DataFrame] | None = None) -> DataFrame:
    """Merge a stream of changed rows into the table at ``path`` and return its current rows.

    With ``changed`` the stream may hold other rows, of which it makes a batch's changed rows.
    """
    spark = rows.sparkSession
    side, _, _ = _current_side(spark, path)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Even numbers are batches; a whole table gets the odd number after its last batch.
        rows = changed(batch, batch_id) if changed else batch
        (rows.withColumn(BATCH_COL, F.lit(2 * batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(side))

    run_to_completion(rows.writeStream.outputMode("update").foreachBatch(write), checkpoint, name)
    compact(spark, path, key_cols, schema)
    return current_rows(spark, path, key_cols, schema)


def compact(spark: SparkSession, path: str, key_cols: list[str], schema: str) -> None:
    """Write the current rows as one new table, if there are several row sets to merge."""
    _, other, versions = _current_side(spark, path)
    if len(versions) > 1:
        (current_rows(spark, path, key_cols, schema)
         .withColumn(BATCH_COL, F.lit(max(versions) // 2 * 2 + 1).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BATCH_COL).parquet(other))


def current_rows(spark: SparkSession, path: str, key_cols: list[str], schema: str) -> DataFrame:
    """The latest written row of every key in an upsert sink (empty when nothing was written)."""
    cols = [c.strip().split()[0] for c in schema.split(",")]
    side, _, versions = _current_side(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    logged = spark.read.schema(f"{schema}, {BATCH_COL} bigint").parquet(side)
    if len(versions) == 1:
        return logged.select(*cols)
    payload = [c for c in cols if c not in key_cols]
    latest = (logged.groupBy(*key_cols)
              .agg(F.max_by(F.struct(*payload), F.col(BATCH_COL)).alias("_row")))
    return latest.select(*key_cols, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*cols)


def run_to_completion(writer, checkpoint: str, name: str):
    """Process everything available now, then stop; the checkpoint makes reruns resume."""
    q = writer.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
