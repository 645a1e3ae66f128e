"""Streaming jobs over the timing and results tables.

No job sets a watermark: the car data arrives late and out of order, and no
row may be lost for lateness.  Small results (a lap's row, a driver's points) are
kept as aggregate state; car samples, which are many, are stored in tables, and
what they touch is worked out again from there.  Each job writes into a sink
folder with its own checkpoint, runs what is available, and can be restarted
at any point without losing or double-counting rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StructField, StructType

from pitwall.functions import duckdb_sql as Q
from pitwall.functions.text import nan_to_null, number_text
from pitwall.plans.sessions import FEATURE_SCHEMA
from pitwall.plans.timing import (CAR_KEY, FEATURE_SESSIONS, LAP_TELEMETRY_SUMMARY_SQL, SESSION_KEY, distinct_samples,
                                  lap_telemetry_summary, session_features, spread)
from pitwall.session import path_exists
from pitwall.sources import pages as P
from pitwall.streaming.io import BATCH_COL, run_to_completion, table_stream, upsert_stream

LAP_SUMMARY_SCHEMA = ("lap_id bigint, season int, round int, session_type string, Driver string, "
                      "DriverNumber string, LapNumber int, samples bigint, mean_throttle double, "
                      "mean_brake double, max_speed double")


def store_rows(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows in a folder of their own, which a replay of the batch replaces."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{BATCH_COL}={batch_id}")


def stored_rows(spark: SparkSession, path: str, schema: StructType, last: int | None = None,
                like: DataFrame | None = None) -> DataFrame:
    """Rows stored up to batch ``last``, with the batch's number; only of the sessions in ``like``, if given."""
    columns = StructType([*schema.fields, StructField(BATCH_COL, LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    rows = spark.read.schema(columns).parquet(path)
    if last is not None:
        rows = rows.where(F.col(BATCH_COL) <= last)
    if like is None:
        return rows
    touched = like.select(*[F.col(c).alias(f"_{c}") for c in SESSION_KEY]).distinct().checkpoint()
    first, final = touched.agg(F.min("_season"), F.max("_season")).first()
    # The range lets Parquet skip other seasons' rows; the join, in which null equals null, picks the sessions.
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SESSION_KEY])
    return rows.where(F.col("season").isNull() | F.col("season").between(first, final)).join(touched, same, "left_semi")


def upsert_summary(samples: DataFrame, summary: Callable[[DataFrame], DataFrame], path: str, key_cols: list[str],
                   schema: str, checkpoint: str, name: str) -> DataFrame:
    """Keep ``summary`` of all distinct samples current in an upsert sink, and return its rows.

    Arriving samples are stored as they are, and the sessions that a batch touches are summed up again from all that is
    stored of them.  So late and repeated rows count as they should, and no row is held in memory between batches.
    """
    spark, stored = samples.sparkSession, f"{path}/samples"

    def summed_up(batch: DataFrame, batch_id: int) -> DataFrame:
        store_rows(batch, stored, batch_id)
        arrived = spark.read.schema(samples.schema).parquet(f"{stored}/{BATCH_COL}={batch_id}")
        known = stored_rows(spark, stored, samples.schema, batch_id, like=arrived) if batch_id else arrived
        return summary(known.select(*samples.columns))

    return upsert_stream(samples, path, key_cols, schema, checkpoint, name, summed_up)


def stream_lap_telemetry(spark: SparkSession, samples: DataFrame, laps: DataFrame, out_path: str,
                         checkpoint: str) -> DataFrame:
    """Per-lap throttle, brake and top speed, kept current as samples stream in."""
    return upsert_summary(samples, lambda known: lap_telemetry_summary(known, laps), out_path, ["lap_id"],
                          LAP_SUMMARY_SCHEMA, checkpoint, "stream_lap_telemetry")


def stream_sample_dedup(spark: SparkSession, samples: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Each distinct car-data row exactly once, appended to a Parquet table.

    The table itself tells which rows are known, so there is no state beside it.
    """
    # Grouping turns -0.0 into 0.0, so a bit for each of these columns tells where it was.
    bits = {f.name: 1 << i for i, f in enumerate(samples.schema.fields) if isinstance(f.dataType, (DoubleType, FloatType))}
    signs = reduce(Column.__add__, [F.when((F.col(c) == 0) & (F.col(c).cast("string") == "-0.0"), bit).otherwise(0)
                                    for c, bit in bits.items()], F.lit(0))

    def append(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        if batch_id:
            new = stored_rows(spark, out_path, samples.schema, batch_id - 1, like=batch).unionByName(new)
        new = (spread(new, new.count(), *CAR_KEY).withColumn("_signs", signs).groupBy(*samples.columns)
               .agg(F.min(BATCH_COL).alias(BATCH_COL), F.min("_signs").alias("_signs"))
               .where(F.col(BATCH_COL) == batch_id)
               .select(*[F.when(F.col("_signs").bitwiseAND(bits[c]) > 0, -0.0).otherwise(F.col(c)).alias(c) if c in bits else c
                         for c in samples.columns]))
        store_rows(new, out_path, batch_id)

    run_to_completion(samples.writeStream.foreachBatch(append), checkpoint, "stream_sample_dedup")
    return stored_rows(spark, out_path, samples.schema).drop(BATCH_COL)


LAP_INGEST_SCHEMA = ("lap_id bigint, season int, round int, session_type string, Driver string, DriverNumber string, "
                     "LapNumber int, LapTime bigint, TrackStatus string, laps_seen bigint")


def stream_lap_ingest(spark: SparkSession, laps: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Lap table keyed by lap id, merging repeated deliveries and counting them."""
    cols = ["season", "round", "session_type", "Driver", "DriverNumber", "LapNumber", "LapTime", "TrackStatus"]
    agg = laps.groupBy("lap_id").agg(F.max(F.struct(*cols)).alias("r"), F.count(F.lit(1)).alias("laps_seen"))
    out = agg.select("lap_id", *[F.col(f"r.{c}").alias(c) for c in cols], "laps_seen")
    return upsert_stream(out, out_path, ["lap_id"], LAP_INGEST_SCHEMA, checkpoint, "stream_lap_ingest")


MINUTE_SCHEMA = ("season int, round int, session_type string, window_start timestamp_ntz, samples bigint, "
                 "mean_speed double, max_speed double")


def minute_speed(samples: DataFrame) -> DataFrame:
    """Sample count, mean and top speed of each session's minutes."""
    agg = (distinct_samples(samples).groupBy(*SESSION_KEY, F.window("Date", "1 minute").alias("w"))
           .agg(F.count(F.lit(1)).alias("samples"), F.avg(nan_to_null("Speed")).alias("mean_speed"),
                F.max(nan_to_null("Speed")).alias("max_speed")))
    return agg.select(*SESSION_KEY, F.col("w.start").cast("timestamp_ntz").alias("window_start"), "samples",
                      "mean_speed", "max_speed")


def stream_minute_speed(spark: SparkSession, samples: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """One-minute tumbling windows of car data per session, updated as late rows arrive."""
    return upsert_summary(samples, minute_speed, out_path, SESSION_KEY + ["window_start"], MINUTE_SCHEMA, checkpoint,
                          "stream_minute_speed")


TOP_SPEED_SCHEMA = ("season int, round int, session_type string, DriverNumber string, Driver string, samples bigint, "
                    "top_speed double")


def session_top_speed(samples: DataFrame) -> DataFrame:
    """Each car's top speed and sample count per session."""
    return distinct_samples(samples).groupBy(*CAR_KEY).agg(
        F.max("Driver").alias("Driver"), F.count(F.lit(1)).alias("samples"), F.max(nan_to_null("Speed")).alias("top_speed"))


def stream_session_top_speed(spark: SparkSession, samples: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Each car's top speed and sample count per session, kept current."""
    return upsert_summary(samples, session_top_speed, out_path, CAR_KEY, TOP_SPEED_SCHEMA, checkpoint,
                          "stream_session_top_speed")


LIVE_POINTS_SCHEMA = "season int, driver_driverId string, points double, results bigint, wins bigint"


def stream_live_points(spark: SparkSession, results: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Running championship points, result count and race wins per driver and season."""
    r = results.where(F.col("driver_driverId").isNotNull()).dropDuplicates()
    agg = r.groupBy("season", "driver_driverId").agg(
        F.sum(F.coalesce(number_text("points"), F.lit(0.0))).alias("points"),
        F.count(F.lit(1)).alias("results"),
        F.count_if((F.col("result_kind") == "race") & (number_text("position") == 1)).alias("wins"))
    return upsert_stream(agg, out_path, ["season", "driver_driverId"], LIVE_POINTS_SCHEMA, checkpoint, "stream_live_points")


RESULT_UPSERT_COLS = ["constructor_constructorId", "position", "positionText", "points", "status", "time_millis"]
RESULT_UPSERT_SCHEMA = ("season int, round int, driver_driverId string, page_id bigint, "
                        "constructor_constructorId string, position string, positionText string, points string, "
                        "status string, time_millis string")
REJECT_SCHEMA = "page_id bigint, endpoint string, season int, round int, fetched_at timestamp_ntz, reason string"


def stream_results_upsert(spark: SparkSession, pages: DataFrame, out_path: str, rejects_path: str,
                          checkpoint: str) -> DataFrame:
    """Merge result records of arriving pages into a current results table.

    The winner per driver and race is the record of the latest fetch (then page
    id, then position in the page), kept as aggregate state, so a late-arriving
    older page never replaces a newer record.  Unparsable pages go to a
    rejects table by a second query over the same stream.
    """
    parsed = P.parse_pages(pages)
    good = parsed.where(F.col("usable"))
    records = (good.where(F.col("endpoint") == "results")
               .select("page_id", "season", "round", "fetched_at", F.explode("doc.MRData.RaceTable.Races").alias("race"))
               .select("*", F.posexplode("race.Results").alias("item_index", "item"))
               .select("season", "round", "page_id", "fetched_at", "item_index",
                       F.col("item.Driver.driverId").alias("driver_driverId"),
                       F.col("item.Constructor.constructorId").alias("constructor_constructorId"),
                       F.col("item.position").alias("position"), F.col("item.positionText").alias("positionText"),
                       F.col("item.points").alias("points"), F.col("item.status").alias("status"),
                       F.col("item.Time.millis").alias("time_millis"))
               .where(F.col("driver_driverId").isNotNull()))
    key = ["season", "round", "driver_driverId"]
    agg = records.groupBy(*key).agg(F.max(F.struct("fetched_at", "page_id", "item_index", *RESULT_UPSERT_COLS)).alias("r"))
    out = agg.select(*key, F.col("r.page_id").alias("page_id"), *[F.col(f"r.{c}").alias(c) for c in RESULT_UPSERT_COLS])
    current = upsert_stream(out, out_path, key, RESULT_UPSERT_SCHEMA, checkpoint + "/upsert", "stream_results_upsert")
    rejects = (parsed.where(~F.col("usable"))
               .select("page_id", "endpoint", "season", "round", "fetched_at", F.lit("unparsable").alias("reason")))
    rw = rejects.writeStream.outputMode("append").format("parquet").option("path", rejects_path)
    run_to_completion(rw, checkpoint + "/rejects", "stream_results_rejects")
    return current


ONSET_SCHEMA = "season int, round int, session_type string, time_s double, AirTemp double, TrackTemp double"
READING_COLS = [*SESSION_KEY, "Time", "AirTemp", "TrackTemp", "Rainfall"]


def rain_onsets(readings: DataFrame) -> DataFrame:
    """Wet readings whose predecessor in the session was dry, or that come first."""
    before = F.lag("Rainfall").over(Window.partitionBy(*SESSION_KEY).orderBy("Time"))
    return (readings.distinct().withColumn("_before", before).where("Rainfall AND NOT coalesce(_before, false)")
            .select(*SESSION_KEY, (F.col("Time") / 1000.0).alias("time_s"), "AirTemp", "TrackTemp"))


def stream_rain_onsets(spark: SparkSession, weather: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Append an alert for each rain onset as its reading arrives; return the onsets that hold in the end.

    Readings are stored, about one a minute, and the sessions that a batch touches
    are looked at again as a whole, so late readings count.  Only onsets without an
    earlier alert are appended (table ``alerts``); a later reading may show that an
    alert was none, so the result is read from the readings.
    """
    stored, alerts = f"{out_path}/readings", f"{out_path}/alerts"
    schema = weather.select(*READING_COLS).schema

    def append(rows: DataFrame, path: str, batch_id: int) -> None:
        (rows.withColumn("_batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(path))

    def write(batch: DataFrame, batch_id: int) -> None:
        append(batch.select(*READING_COLS), stored, batch_id)
        touched = spark.read.schema(schema).parquet(stored).join(batch.select(*SESSION_KEY), SESSION_KEY, "left_semi")
        new = rain_onsets(touched)
        if path_exists(spark, alerts):
            sent = spark.read.schema(f"{ONSET_SCHEMA}, _batch bigint").parquet(alerts).where(F.col("_batch") < batch_id)
            new = new.join(sent, [*SESSION_KEY, "time_s"], "left_anti")
        append(new, alerts, batch_id)

    run_to_completion(weather.writeStream.foreachBatch(write), checkpoint, "stream_rain_onsets")
    if not path_exists(spark, stored):
        return spark.createDataFrame([], ONSET_SCHEMA)
    return rain_onsets(spark.read.schema(schema).parquet(stored))


def refresh_features_on_arrival(spark: SparkSession, laps: DataFrame, samples: DataFrame, out_path: str,
                                checkpoint: str) -> DataFrame:
    """Keep the session features current while laps and car samples arrive, in any order.

    Both streams run as one, so a batch and its checkpoint cover both.  Rows are stored by session and batch, a replayed
    batch replacing its own; then the features of the sessions that the batch touches are worked out from all that is stored of
    them.  Other sessions' partitions are neither read nor written.
    """
    stored = {"laps": (laps.schema, f"{out_path}/laps"), "samples": (samples.schema, f"{out_path}/samples")}
    features = f"{out_path}/features"

    def tagged(df: DataFrame, kind: str) -> DataFrame:
        rows = [F.struct("*").alias(k) if k == kind else F.lit(None).cast(schema).alias(k) for k, (schema, _) in stored.items()]
        return df.where(F.col("session_type").isin(*FEATURE_SESSIONS)).select(*SESSION_KEY, *rows)

    def write(df: DataFrame, path: str, *partitions: str) -> None:
        (df.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(path))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select(*SESSION_KEY).distinct().checkpoint()
        if touched.isEmpty():
            return
        now = {}
        for kind, (schema, path) in stored.items():
            write(batch.where(F.col(kind).isNotNull()).select(f"{kind}.*", F.lit(batch_id).cast("long").alias("_batch")),
                  path, *SESSION_KEY, "_batch")
            known = (spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema))
            # There are at most as many sessions as the calendar has, and a broadcast lets Spark skip the others' folders.
            now[kind] = known.join(F.broadcast(touched), SESSION_KEY, "left_semi").select(*schema.names)
        write(session_features(now["laps"], now["samples"]), features, *SESSION_KEY)

    arrivals = tagged(laps, "laps").unionByName(tagged(samples, "samples"))
    run_to_completion(arrivals.writeStream.foreachBatch(refresh), checkpoint, "refresh_features_on_arrival")
    if not path_exists(spark, features):
        return spark.createDataFrame([], FEATURE_SCHEMA)
    return spark.read.schema(FEATURE_SCHEMA).parquet(features).select(*[c.split()[0] for c in FEATURE_SCHEMA.split(", ")])


# --------------------------------------------------------- (spark, table folder) entry points

# Version of the streaming plans' state layout; a change that makes old checkpoints unreadable
# bumps it, so the next run starts a fresh checkpoint instead of failing on the old one.
STATE_VERSION = "v3"


def _paths(spark: SparkSession, name: str, base_dir: str) -> tuple[str, str]:
    from pitwall.session import job_dir
    root = job_dir(spark, f"streams/{STATE_VERSION}/{name}", base_dir)
    return f"{root}/table", f"{root}/checkpoint"


def stream_lap_telemetry_job(spark, base_dir):
    out, ckpt = _paths(spark, "stream_lap_telemetry", base_dir)
    return stream_lap_telemetry(spark, table_stream(spark, base_dir, "car_samples"),
                                spark.read.parquet(f"{base_dir}/timing_laps.parquet"), out, ckpt)


def refresh_features_on_arrival_job(spark, base_dir):
    out, ckpt = _paths(spark, "refresh_features_on_arrival", base_dir)
    return refresh_features_on_arrival(spark, table_stream(spark, base_dir, "timing_laps"),
                                       table_stream(spark, base_dir, "car_samples"), out, ckpt)


def stream_sample_dedup_job(spark, base_dir):
    out, ckpt = _paths(spark, "stream_sample_dedup", base_dir)
    return stream_sample_dedup(spark, table_stream(spark, base_dir, "car_samples"), out, ckpt)


def stream_lap_ingest_job(spark, base_dir):
    out, ckpt = _paths(spark, "stream_lap_ingest", base_dir)
    return stream_lap_ingest(spark, table_stream(spark, base_dir, "timing_laps"), out, ckpt)


def stream_minute_speed_job(spark, base_dir):
    out, ckpt = _paths(spark, "stream_minute_speed", base_dir)
    return stream_minute_speed(spark, table_stream(spark, base_dir, "car_samples"), out, ckpt)


def stream_session_top_speed_job(spark, base_dir):
    out, ckpt = _paths(spark, "stream_session_top_speed", base_dir)
    return stream_session_top_speed(spark, table_stream(spark, base_dir, "car_samples"), out, ckpt)


def stream_live_points_job(spark, base_dir):
    out, ckpt = _paths(spark, "stream_live_points", base_dir)
    return stream_live_points(spark, table_stream(spark, base_dir, "race_results"), out, ckpt)


def stream_results_upsert_job(spark, base_dir):
    out, ckpt = _paths(spark, "stream_results_upsert", base_dir)
    return stream_results_upsert(spark, table_stream(spark, base_dir, "race_pages"), out, out + "_rejects", ckpt)


def stream_rain_onsets_job(spark, base_dir):
    out, ckpt = _paths(spark, "stream_rain_onsets", base_dir)
    return stream_rain_onsets(spark, table_stream(spark, base_dir, "weather"), out, ckpt)


# ------------------------------------------------------------ expected-result SQL (DuckDB)
# A stream's final result equals these batch statements over the whole input.

STREAM_LAP_TELEMETRY_SQL = LAP_TELEMETRY_SUMMARY_SQL

STREAM_SAMPLE_DEDUP_SQL = "SELECT DISTINCT * FROM car_samples"

STREAM_LAP_INGEST_SQL = """
SELECT lap_id, max(season) AS season, max(round) AS round, max(session_type) AS session_type, max(Driver) AS Driver,
       max(DriverNumber) AS DriverNumber, max(LapNumber) AS LapNumber, max(LapTime) AS LapTime,
       max(TrackStatus) AS TrackStatus, count(*) AS laps_seen
FROM timing_laps GROUP BY lap_id
"""

STREAM_MINUTE_SPEED_SQL = f"""
SELECT season, round, session_type, time_bucket(INTERVAL 1 minute, Date) AS window_start, count(*) AS samples,
       avg(Speed) AS mean_speed, max(Speed) AS max_speed
FROM {Q.DISTINCT_SAMPLES} GROUP BY ALL
"""

STREAM_SESSION_TOP_SPEED_SQL = f"""
SELECT season, round, session_type, DriverNumber, max(Driver) AS Driver, count(*) AS samples, max(Speed) AS top_speed
FROM {Q.DISTINCT_SAMPLES} GROUP BY season, round, session_type, DriverNumber
"""

STREAM_LIVE_POINTS_SQL = f"""
SELECT season, driver_driverId, sum(coalesce({Q.num('points')}, 0.0)) AS points, count(*) AS results,
       count(*) FILTER (WHERE result_kind = 'race' AND {Q.num('position')} = 1) AS wins
FROM (SELECT DISTINCT * FROM race_results WHERE driver_driverId IS NOT NULL) GROUP BY ALL
"""

STREAM_RAIN_ONSETS_SQL = """
WITH w AS (SELECT DISTINCT * FROM weather),
o AS (SELECT *, lag(Rainfall) OVER (PARTITION BY season, round, session_type ORDER BY Time) AS prev FROM w)
SELECT season, round, session_type, Time / 1000.0 AS time_s, AirTemp, TrackTemp FROM o
WHERE Rainfall AND (prev IS NULL OR NOT prev)
"""
