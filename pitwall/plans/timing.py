"""Lap, car-data and weather jobs over the timing feed.

Tables: ``timing_laps`` (one row per lap; repeats share a ``lap_id``),
``car_samples`` (the largest table, one row per car-data sample, with late and
repeated rows) and ``weather`` (about one reading a minute per session).

Samples are tied to laps by a binned range join on the car's session
(:mod:`pitwall.operators.intervals`), so each sample meets only the laps near it
in time; all per-lap and per-car figures are then ordinary aggregates with
map-side combining.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import duckdb_sql as Q
from pitwall.functions.text import event_date_text, ms_to_seconds, nan_to_null
from pitwall.operators.intervals import BIN_COL, asof_join, bin_of, explode_bins
from pitwall.operators.quantiles import exact_quantiles
from pitwall.operators.topk import top_k_per_group
from pitwall.sources.tables import read_table

SESSION_KEY = ["season", "round", "session_type"]
CAR_KEY = SESSION_KEY + ["DriverNumber"]
FEATURE_SESSIONS = ("FP2", "FP3", "Q")
ALL_SESSIONS = ("FP1", "FP2", "FP3", "Q", "R")
# Laps last one to two minutes; 60 s bins give each sample one or two candidate laps.
LAP_BIN_MS = 60_000
# Rows of car data that one task de-duplicates or sorts: about 100 MB.
SAMPLES_PER_TASK = 400_000
# Weather arrives about once a minute; 10 min bins hold about ten readings.
WEATHER_BIN_MS = 600_000
# DRS flag codes that mean the flap is open.
DRS_OPEN_CODES = (10, 12, 14)
# Track-status digits: 1 green, 2 yellow, 4 safety car, 5 red, 6 and 7 virtual safety car.
STATUS_DIGITS = ("1", "2", "3", "4", "5", "6", "7")
# Lap columns the lap-time statistics and the clean-lap rule read.
LAP_FEATURE_COLUMNS = ["season", "round", "session_type", "Driver", "DriverNumber", "Team", "LapNumber", "LapStartTime",
                       "Time", "LapTime", "Sector1Time", "Sector2Time", "Sector3Time", "TrackStatus", "PitInTime",
                       "PitOutTime"]


# ------------------------------------------------------------------ building blocks

def distinct_laps(laps: DataFrame, *cols: str) -> DataFrame:
    """One row per ``lap_id``, keeping ``cols`` (all columns when none are named).

    Rows sharing a lap id are verbatim copies, so a hash ``distinct`` over the
    projected columns removes them: it aggregates map-side with no per-group
    buffers and shuffles only the columns the job uses.
    """
    if cols:
        laps = laps.select("lap_id", *[c for c in cols if c != "lap_id"])
    return laps.distinct()


def clean_lap_condition():
    """Green-flag laps that neither start nor end in the pit lane."""
    return (F.col("TrackStatus") == "1") & F.col("PitInTime").isNull() & F.col("PitOutTime").isNull()


def spread(samples: DataFrame, rows: int, *keys: str, ordered: bool = False) -> DataFrame:
    """Partition ``samples``, about ``rows`` many, by ``keys``, so that a task's share doesn't grow with the table.

    Tasks get rows by the keys' hash or, with ``ordered``, a range of the keys.
    """
    deal = samples.repartitionByRange if ordered else samples.repartition
    tasks = -(-rows // SAMPLES_PER_TASK)
    usual = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return deal(tasks, *keys) if tasks > usual else deal(*keys)


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Car-data samples with verbatim repeats removed (NaN equals NaN).

    The rows are hash-partitioned by car session first; the de-duplication and
    any later grouping or window per car reuse that one exchange.  A car's
    session is a bounded group (one car, one session), so no task is hot.
    """
    return spread(samples, samples.count(), *CAR_KEY).distinct()


def assign_samples(samples: DataFrame, laps: DataFrame, lap_cols: dict[str, str] | None = None,
                   bin_size: int = LAP_BIN_MS, dedup: bool = True) -> DataFrame:
    """Attach each sample to the laps of its car whose span holds it.

    A sample belongs to a lap of the same season, round, session and car number
    when ``LapStartTime <= SessionTime < Time``.  Output: the sample's columns
    plus ``lap_id``, ``lap_number``, ``lap_start`` and the extra lap columns
    ``lap_cols`` (source -> output name).  Samples in no lap are dropped.

    With ``dedup`` the samples are first hash-partitioned on car and time bin
    and then de-duplicated; the de-duplication and the range join both reuse
    that one partitioning, so the largest table is shuffled once.  Pass whole
    sample rows when de-duplicating: only verbatim copies are merged.  Samples of a
    stored table (:func:`store_samples`) have both behind them and aren't shuffled at all.
    """
    cols = {"lap_id": "lap_id", "LapNumber": "lap_number", "LapStartTime": "lap_start", "Time": "lap_end"}
    cols.update(lap_cols or {})
    iv = laps.select(*CAR_KEY, *[F.col(src).alias(dst) for src, dst in cols.items()])
    binned_iv = explode_bins(iv, "lap_start", "lap_end", bin_size)
    pts = samples
    if BIN_COL not in samples.columns:
        pts = samples.withColumn(BIN_COL, bin_of("SessionTime", bin_size))
        if dedup:
            pts = spread(pts, samples.count(), *CAR_KEY, BIN_COL).distinct()
    # A task's laps are few and fit a hash table, so the samples needn't be sorted.
    joined = pts.join(binned_iv.hint("shuffle_hash"), CAR_KEY + [BIN_COL], "inner").where(
        (F.col("lap_start") <= F.col("SessionTime")) & (F.col("SessionTime") < F.col("lap_end")))
    return joined.drop(BIN_COL, "lap_end")


def store_samples(samples: DataFrame, path: str, buckets: int | None = None, bin_size: int = LAP_BIN_MS) -> DataFrame:
    """Write each distinct sample once, bucketed by car and time bin, and return the stored table.

    Jobs that assign samples to laps read it in place of the raw samples, with the same ``bin_size``, and shuffle only
    laps.  Choose ``buckets`` so that one holds a few hundred megabytes; it defaults to the session's shuffle partitions.
    """
    spark = samples.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key, name = [*CAR_KEY, BIN_COL], f"car_samples_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    (samples.withColumn(BIN_COL, bin_of("SessionTime", bin_size)).repartition(buckets, *key).distinct()
     .write.mode("overwrite").bucketBy(buckets, *key).sortBy(*key).option("path", path).saveAsTable(name))
    return spark.table(name)


def session_context(calendar: DataFrame) -> DataFrame:
    """Event context per session: ``raceName``, ``circuit_name``, ``circuit_country``, ``event_date``.

    Testing events can list one session key twice; the earliest session wins.
    """
    one = (calendar.groupBy(*SESSION_KEY)
           .agg(F.min(F.struct("session_start", "EventName", "Location", "Country", "EventDate")).alias("c")))
    return one.select(*SESSION_KEY, F.col("c.EventName").alias("raceName"),
                      F.col("c.Location").alias("circuit_name"), F.col("c.Country").alias("circuit_country"),
                      F.col("c.EventDate").alias("_event_ts"))


def attach_context(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stamp session context on every row; sessions missing from the calendar get
    null names and an empty ``event_date``.  The calendar has a row per session, so it is broadcast."""
    ctx = session_context(calendar)
    clash = [c for c in ("raceName", "circuit_name", "circuit_country", "event_date") if c in df.columns]
    base = df.drop(*clash)
    return (base.join(F.broadcast(ctx), SESSION_KEY, "left")
            .select(*base.columns, "raceName", "circuit_name", "circuit_country",
                    event_date_text("_event_ts").alias("event_date")))


def write_table(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite",
                gathered: bool = False) -> None:
    """Write Parquet partitioned by ``partition_by``; a full rewrite replaces the table.

    Rows are gathered by partition first, large partitions in several tasks, so that
    each one gets few files of a good size.  Rows that are ``gathered`` already, as
    those of :func:`telemetry_table`, aren't moved again.
    """
    ((df if gathered else df.hint("rebalance", *partition_by)).write.mode(mode).option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(path))


def read_back(spark: SparkSession, path: str, schema_df: DataFrame) -> DataFrame:
    """Read a written table back with the column order and types of ``schema_df``."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_df.schema.fields])


def _job_path(spark: SparkSession, name: str, base_dir: str) -> str:
    from pitwall.session import job_dir
    return job_dir(spark, name, base_dir)


# ------------------------------------------------------------------------- laps

def clean_laps(laps: DataFrame) -> DataFrame:
    """Representative laps: one row per lap id that passes the clean-lap rule."""
    return (distinct_laps(laps, *SESSION_KEY, "Driver", "DriverNumber", "Team", "LapNumber", "LapTime", "TrackStatus", "PitInTime", "PitOutTime")
            .where(clean_lap_condition())
            .select("lap_id", *SESSION_KEY, "Driver", "DriverNumber", "Team", "LapNumber",
                    ms_to_seconds("LapTime").alias("lap_time_s")))


def clean_laps_job(spark, base_dir):
    return clean_laps(read_table(spark, base_dir, "timing_laps"))


def _lap_stat_aggs():
    lap_s = ms_to_seconds("LapTime")
    return [
        F.min(F.struct("LapNumber", "Team"))["Team"].alias("team"),
        F.min(lap_s).alias("best_lap_s"),
        F.avg(lap_s).alias("mean_lap_s"),
        F.stddev_samp(lap_s).alias("lap_consistency"),
        F.avg(ms_to_seconds("Sector1Time")).alias("mean_s1"),
        F.avg(ms_to_seconds("Sector2Time")).alias("mean_s2"),
        F.avg(ms_to_seconds("Sector3Time")).alias("mean_s3"),
        F.count(F.lit(1)).alias("lap_count"),
    ]


def lap_time_stats(laps: DataFrame, min_laps: int = 3) -> DataFrame:
    """Clean-lap time statistics per session and driver code, for codes with ``min_laps`` or more."""
    clean = distinct_laps(laps, *LAP_FEATURE_COLUMNS).where(clean_lap_condition())
    return (clean.groupBy(*SESSION_KEY, F.col("Driver").alias("driver_id")).agg(*_lap_stat_aggs())
            .where(F.col("lap_count") >= min_laps))


def lap_time_stats_job(spark, base_dir):
    return lap_time_stats(read_table(spark, base_dir, "timing_laps"))


def lap_table(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every lap once, renamed, durations in seconds, with the session's event context."""
    renamed = distinct_laps(laps).select(
        "lap_id", *SESSION_KEY,
        F.col("Driver").alias("driver_id"), F.col("DriverNumber").alias("driver_number"),
        F.col("Team").alias("team"), F.col("LapNumber").alias("lap_number"),
        ms_to_seconds("LapTime").alias("lap_time"),
        ms_to_seconds("Sector1Time").alias("sector1_time"),
        ms_to_seconds("Sector2Time").alias("sector2_time"),
        ms_to_seconds("Sector3Time").alias("sector3_time"),
        F.col("Compound").alias("tyre_compound"), F.col("TyreLife").alias("tyre_life"),
        F.col("FreshTyre").alias("fresh_tyre"),
        ms_to_seconds("PitInTime").alias("pit_in_time"), ms_to_seconds("PitOutTime").alias("pit_out_time"),
        F.col("SpeedI1").alias("speed_trap_I1"), F.col("SpeedI2").alias("speed_trap_I2"),
        F.col("SpeedFL").alias("speed_trap_FL"), F.col("SpeedST").alias("speed_trap_ST"),
        F.col("TrackStatus").alias("track_status"), F.col("IsPersonalBest").alias("is_personal_best"),
        F.col("Position").alias("position"),
    )
    return attach_context(renamed, calendar)


def lap_table_job(spark, base_dir):
    df = lap_table(read_table(spark, base_dir, "timing_laps"), read_table(spark, base_dir, "race_calendar"))
    path = _job_path(spark, "lap_table", base_dir)
    write_table(df, path, ["season"])
    return read_back(spark, path, df)


def weather_table(weather: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weather readings as delivered, time in seconds, with session context."""
    w = weather.select(*SESSION_KEY, ms_to_seconds("Time").alias("Time"), "AirTemp", "Humidity", "Pressure",
                       "Rainfall", "TrackTemp", "WindDirection", "WindSpeed")
    return attach_context(w, calendar)


def weather_table_job(spark, base_dir):
    return weather_table(read_table(spark, base_dir, "weather"), read_table(spark, base_dir, "race_calendar"))


def lap_weather_asof(laps: DataFrame, weather: DataFrame, bin_size: int = WEATHER_BIN_MS) -> DataFrame:
    """Each lap with the session's latest weather reading at or before the lap start."""
    left = distinct_laps(laps, *SESSION_KEY, "LapStartTime")
    right = weather.distinct().select(*SESSION_KEY, "Time", "AirTemp", "TrackTemp", "Humidity", "Rainfall",
                                      "WindSpeed")
    joined = asof_join(left, right, SESSION_KEY, "LapStartTime", "Time", bin_size, prefix="w_")
    return joined.select("lap_id", ms_to_seconds("w_Time").alias("weather_time"),
                         F.col("w_AirTemp").alias("AirTemp"), F.col("w_TrackTemp").alias("TrackTemp"),
                         F.col("w_Humidity").alias("Humidity"), F.col("w_Rainfall").alias("Rainfall"),
                         F.col("w_WindSpeed").alias("WindSpeed"))


def lap_weather_asof_job(spark, base_dir):
    return lap_weather_asof(read_table(spark, base_dir, "timing_laps"), read_table(spark, base_dir, "weather"))


# ------------------------------------------------------------------ samples x laps

def samples_to_laps(samples: DataFrame, laps: DataFrame, bin_size: int = LAP_BIN_MS) -> DataFrame:
    """Every distinct sample with the lap(s) whose span holds it."""
    return (assign_samples(samples, distinct_laps(laps, *CAR_KEY, "LapNumber", "LapStartTime", "Time"), bin_size=bin_size)
            .select(*CAR_KEY, "SessionTime", nan_to_null("Speed").alias("Speed"), "lap_id", "lap_number"))


def samples_to_laps_job(spark, base_dir):
    return samples_to_laps(read_table(spark, base_dir, "car_samples"), read_table(spark, base_dir, "timing_laps"))


def lap_telemetry_summary(samples: DataFrame, laps: DataFrame, bin_size: int = LAP_BIN_MS) -> DataFrame:
    """Per lap: sample count, mean throttle, braking share and top speed."""
    a = assign_samples(samples, distinct_laps(laps, *CAR_KEY, "LapNumber", "LapStartTime", "Time", "Driver"), {"Driver": "lap_driver"},
                       bin_size=bin_size)
    return (a.groupBy("lap_id", *SESSION_KEY, F.col("lap_driver").alias("Driver"), "DriverNumber",
                      F.col("lap_number").alias("LapNumber"))
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.avg("Throttle").alias("mean_throttle"),
                 F.avg(F.col("Brake").cast("int")).alias("mean_brake"),
                 F.max(nan_to_null("Speed")).alias("max_speed")))


def lap_telemetry_summary_job(spark, base_dir):
    return lap_telemetry_summary(read_table(spark, base_dir, "car_samples"),
                                 read_table(spark, base_dir, "timing_laps"))


def with_lap_distance(assigned: DataFrame, rows: int, *parts: str) -> DataFrame:
    """Add ``time_s`` (lap-relative seconds) and ``distance_m`` (running integral of speed) to about ``rows`` samples.

    The window is one lap of one car, a bounded group.  A null or NaN speed adds 0.
    With ``parts``, columns of the lap, each task gets laps next to each other in these, ready to be written by them.
    """
    w = Window.partitionBy(*parts, "lap_id").orderBy("time_s", "_tie")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = ((F.col("SessionTime") - F.col("lap_start")) / 1000.0)
    df = assigned.withColumn("time_s", t).withColumn("_tie", F.xxhash64(*[c for c in assigned.columns]))
    df = spread(df, rows, *parts, "lap_id", ordered=bool(parts))
    step = F.col("time_s") - F.coalesce(F.lag("time_s").over(w), F.lit(0.0))
    speed = F.coalesce(nan_to_null("Speed"), F.lit(0.0))
    return (df.withColumn("_step", step)
            .withColumn("distance_m", F.sum(speed / 3.6 * F.col("_step")).over(run))
            .drop("_step", "_tie"))


def lap_distance(samples: DataFrame, laps: DataFrame, bin_size: int = LAP_BIN_MS) -> DataFrame:
    """Distance covered within the lap at every sample."""
    a = with_lap_distance(assign_samples(samples, distinct_laps(laps, *CAR_KEY, "LapNumber", "LapStartTime", "Time"),
                                         bin_size=bin_size)
                          .select("lap_id", "lap_start", "SessionTime", "Speed"), samples.count())
    return a.select("lap_id", "SessionTime", "time_s", "distance_m")


def lap_distance_job(spark, base_dir):
    return lap_distance(read_table(spark, base_dir, "car_samples"), read_table(spark, base_dir, "timing_laps"))


def lap_delta_trace(samples: DataFrame, laps: DataFrame, step: int = 100, bin_size: int = LAP_BIN_MS) -> DataFrame:
    """Time that each car's best lap gains or loses on the session's fastest, every ``step`` metres.

    A car enters with its fastest clean lap that has samples.  Its distance is only
    worked out for these laps, after a first pass has found which laps have samples.
    A lap's trace runs straight from sample to sample, starting at 0 m and 0 s.
    """
    timed = laps.join(clean_laps(laps).where("lap_time_s IS NOT NULL").select("lap_id", "lap_time_s"), "lap_id")
    spans = distinct_laps(timed, *CAR_KEY, "LapNumber", "LapStartTime", "Time", "lap_time_s")
    points = samples.select(*CAR_KEY, "SessionTime").distinct()
    seen = assign_samples(points, spans, {"lap_time_s": "lap_time_s"}, bin_size=bin_size, dedup=False)
    fastest = F.min(F.struct("lap_time_s", "lap_id"))
    best = seen.groupBy(*CAR_KEY).agg(fastest.alias("b")).select(*CAR_KEY, "b.*")
    reference = best.groupBy(*SESSION_KEY).agg(fastest["lap_id"].alias("reference_lap_id"))
    entered = best.join(reference, SESSION_KEY).select(*CAR_KEY, "lap_id", "reference_lap_id").checkpoint()

    in_time = Window.partitionBy("lap_id").orderBy("time_s", "distance_m")
    d0, t0 = (F.coalesce(F.lag(c).over(in_time), F.lit(0.0)) for c in ("distance_m", "time_s"))
    first, last = F.floor(F.col("d0") / step) + 1, F.floor(F.col("distance_m") / step)
    reached = (lap_distance(samples, laps.join(entered, "lap_id", "left_semi"), bin_size)
               .withColumns({"d0": d0, "t0": t0}).where(first <= last)
               .select("*", F.explode(F.sequence(first, last)).alias("n"))
               .select("lap_id", (F.col("n") * step).cast("int").alias("at_m"),
                       (F.col("t0") + (F.col("n") * step - F.col("d0")) / (F.col("distance_m") - F.col("d0"))
                        * (F.col("time_s") - F.col("t0"))).alias("reached_s")))
    own = entered.join(reached, "lap_id")
    against = reached.select(F.col("lap_id").alias("reference_lap_id"), "at_m", F.col("reached_s").alias("reference_s"))
    return (own.join(against, ["reference_lap_id", "at_m"])
            .select(*CAR_KEY, F.col("at_m").alias("distance_m"), "lap_id", "reference_lap_id",
                    F.col("reached_s").alias("time_s"), "reference_s",
                    (F.col("reached_s") - F.col("reference_s")).alias("delta_s")))


def lap_delta_trace_job(spark, base_dir):
    return lap_delta_trace(read_table(spark, base_dir, "car_samples"), read_table(spark, base_dir, "timing_laps"))


def telemetry_table(samples: DataFrame, laps: DataFrame, calendar: DataFrame, bin_size: int = LAP_BIN_MS) -> DataFrame:
    """Every sample of every lap with lap-relative time, distance, driver, lap and session context.

    Feeds without positions give null ``X``, ``Y`` and ``Z``.
    """
    dl = distinct_laps(laps, *CAR_KEY, "LapNumber", "LapStartTime", "Time", "Driver", "Team")
    car = dl.groupBy(*CAR_KEY).agg(F.min(F.struct("LapNumber", "Team"))["Team"].alias("team"))
    # The team joins the laps, which are few.  The event's texts come last, so they aren't shuffled with every sample.
    told = dl.drop("Team").join(car, CAR_KEY)
    context = ["team", "raceName", "circuit_name", "circuit_country", "event_date"]
    a = with_lap_distance(assign_samples(samples.drop(*context), told, {"Driver": "driver_id", "team": "team"},
                                         bin_size=bin_size).drop("Driver"), samples.count(), "season", "session_type")
    a = attach_context(a, calendar)
    position = [nan_to_null(c).alias(c) if c in samples.columns else F.lit(None).cast("double").alias(c) for c in "XYZ"]
    return a.select(*SESSION_KEY, "driver_id", F.col("DriverNumber").alias("driver_number"), "team",
                    "lap_number", F.col("time_s").alias("Time"), F.col("distance_m").alias("Distance"),
                    nan_to_null("Speed").alias("Speed"), nan_to_null("Throttle").alias("Throttle"), "Brake",
                    "nGear", nan_to_null("RPM").alias("RPM"), "DRS", *position, *context[1:])


def telemetry_table_job(spark, base_dir):
    df = telemetry_table(read_table(spark, base_dir, "car_samples"), read_table(spark, base_dir, "timing_laps"),
                         read_table(spark, base_dir, "race_calendar"))
    path = _job_path(spark, "telemetry_table", base_dir)
    write_table(df, path, ["season", "session_type"], gathered=True)
    return read_back(spark, path, df)


def lap_driving_profile(samples: DataFrame, laps: DataFrame, bin_size: int = LAP_BIN_MS) -> DataFrame:
    """Per lap: full-throttle share, DRS-open share, mean gear and sample count."""
    a = assign_samples(samples, distinct_laps(laps, *CAR_KEY, "LapNumber", "LapStartTime", "Time"), bin_size=bin_size)
    return a.groupBy("lap_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(F.when(F.col("Throttle") >= 99, 1.0).otherwise(0.0)).alias("full_throttle_share"),
        F.avg(F.when(F.col("DRS").isin(*DRS_OPEN_CODES), 1.0).otherwise(0.0)).alias("drs_open_share"),
        F.avg("nGear").alias("mean_gear"))


def lap_driving_profile_job(spark, base_dir):
    return lap_driving_profile(read_table(spark, base_dir, "car_samples"), read_table(spark, base_dir, "timing_laps"))


def lap_telemetry_profile(stored: DataFrame, laps: DataFrame, bin_size: int = LAP_BIN_MS) -> DataFrame:
    """Both lap summaries side by side: throttle, brake and speed beside full throttle, open flap and gear."""
    profile = lap_driving_profile(stored, laps, bin_size).drop("samples")
    return lap_telemetry_summary(stored, laps, bin_size).join(profile, "lap_id")


def lap_telemetry_profile_job(spark, base_dir):
    """Store the samples once, then summarise every lap twice without shuffling them again."""
    stored = store_samples(read_table(spark, base_dir, "car_samples"), _job_path(spark, "stored_samples", base_dir))
    return lap_telemetry_profile(stored, read_table(spark, base_dir, "timing_laps"))


# -------------------------------------------------------------- session features

FEATURE_COLUMNS = ["best_lap_s", "mean_lap_s", "lap_consistency", "mean_s1", "mean_s2", "mean_s3",
                   "mean_throttle", "mean_brake", "max_speed", "lap_count"]


def session_features(laps: DataFrame, samples: DataFrame, sessions=FEATURE_SESSIONS, min_laps: int = 3,
                     bin_size: int = LAP_BIN_MS) -> DataFrame:
    """Per practice/qualifying session and driver code: lap-time and car-data features.

    Clean laps give the lap-time statistics; samples inside those laps give
    per-lap throttle, brake and top speed, averaged so that every lap weighs the
    same.  Codes with fewer than ``min_laps`` clean laps are dropped; a code with
    no samples keeps its row with null car-data features.
    """
    clean = (distinct_laps(laps.where(F.col("session_type").isin(*sessions)), *LAP_FEATURE_COLUMNS)
             .where(clean_lap_condition()))
    stats = (clean.groupBy(*SESSION_KEY, F.col("Driver").alias("driver_id")).agg(*_lap_stat_aggs())
             .where(F.col("lap_count") >= min_laps))
    s = samples.where(F.col("session_type").isin(*sessions))
    a = assign_samples(s, clean, {"Driver": "driver_id"}, bin_size=bin_size)
    per_lap = a.groupBy(*SESSION_KEY, "driver_id", "lap_id").agg(
        F.avg("Throttle").alias("lap_throttle"),
        F.avg(F.col("Brake").cast("int")).alias("lap_brake"),
        F.max(nan_to_null("Speed")).alias("lap_speed"))
    tele = per_lap.groupBy(*SESSION_KEY, "driver_id").agg(
        F.avg("lap_throttle").alias("mean_throttle"), F.avg("lap_brake").alias("mean_brake"),
        F.max("lap_speed").alias("max_speed"))
    return (stats.join(tele, SESSION_KEY + ["driver_id"], "left")
            .select(*SESSION_KEY, "driver_id", "team", *FEATURE_COLUMNS))


def session_features_job(spark, base_dir):
    df = session_features(read_table(spark, base_dir, "timing_laps"), read_table(spark, base_dir, "car_samples"))
    path = _job_path(spark, "session_features", base_dir)
    write_table(df, path, SESSION_KEY)
    return read_back(spark, path, df)


# ----------------------------------------------------------------------- stints

def with_stints(laps: DataFrame) -> DataFrame:
    """Number each car's tyre stints in a session.

    A stint starts at the car's first lap and at every later lap with a pit-out
    time.  The window is one car's session, a bounded group.
    """
    w = Window.partitionBy(*CAR_KEY).orderBy("LapNumber", "lap_id")
    starts = F.when(F.col("PitOutTime").isNotNull() & (F.row_number().over(w) > 1), 1).otherwise(0)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return laps.withColumn("_start", starts).withColumn("stint", (1 + F.sum("_start").over(run)).cast("int")).drop("_start")


def tyre_stints(laps: DataFrame) -> DataFrame:
    """One row per stint: lap range, length and the compound most of its laps ran."""
    st = with_stints(distinct_laps(laps, *CAR_KEY, "LapNumber", "PitOutTime", "Compound")).withColumn("_cmp", F.upper(F.trim("Compound")))
    span = st.groupBy(*CAR_KEY, "stint").agg(F.min("LapNumber").alias("first_lap"), F.max("LapNumber").alias("last_lap"),
                                             F.count(F.lit(1)).alias("laps"))
    mode = (st.where(F.col("_cmp").isNotNull()).groupBy(*CAR_KEY, "stint", "_cmp").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*CAR_KEY, "stint").agg(F.min(F.struct(-F.col("_n"), F.col("_cmp"))).alias("_m"))
            .select(*CAR_KEY, "stint", F.col("_m._cmp").alias("compound")))
    return span.join(mode, CAR_KEY + ["stint"], "left").select(*CAR_KEY, "stint", "first_lap", "last_lap", "laps", "compound")


def tyre_stints_job(spark, base_dir):
    return tyre_stints(read_table(spark, base_dir, "timing_laps"))


def stint_degradation(laps: DataFrame, min_laps: int = 3) -> DataFrame:
    """Least-squares slope of lap time on tyre age per race stint, over clean laps."""
    st = with_stints(distinct_laps(laps.where(F.col("session_type") == "R"), *CAR_KEY, "LapNumber", "LapTime",
                                   "TyreLife", "TrackStatus", "PitInTime", "PitOutTime"))
    used = clean_lap_condition() & F.col("LapTime").isNotNull() & F.col("TyreLife").isNotNull()
    y = F.when(used, ms_to_seconds("LapTime"))
    x = F.when(used, F.col("TyreLife"))
    agg = st.groupBy("season", "round", "DriverNumber", "stint").agg(
        F.count(x).alias("laps_used"), F.covar_pop(x, y).alias("_cov"), F.var_pop(x).alias("_var"),
        F.avg(y).alias("mean_lap_s"))
    slope = F.when((F.col("laps_used") >= min_laps) & (F.col("_var") > 0), F.col("_cov") / F.col("_var"))
    return agg.select("season", "round", "DriverNumber", "stint", "laps_used", slope.alias("slope_s_per_lap"), "mean_lap_s")


def stint_degradation_job(spark, base_dir):
    return stint_degradation(read_table(spark, base_dir, "timing_laps"))


# ------------------------------------------------------------- per-car summaries

def theoretical_best_lap(laps: DataFrame) -> DataFrame:
    """Best lap, best sectors, their sum and the gap between them, per car and session."""
    agg = distinct_laps(laps, *CAR_KEY, "LapTime", "Sector1Time", "Sector2Time", "Sector3Time").groupBy(*CAR_KEY).agg(
        F.min(ms_to_seconds("LapTime")).alias("best_lap_s"),
        F.min(ms_to_seconds("Sector1Time")).alias("best_s1"),
        F.min(ms_to_seconds("Sector2Time")).alias("best_s2"),
        F.min(ms_to_seconds("Sector3Time")).alias("best_s3"))
    theo = F.col("best_s1") + F.col("best_s2") + F.col("best_s3")
    return agg.withColumn("theoretical_s", theo).withColumn("delta_s", F.col("best_lap_s") - F.col("theoretical_s"))


def theoretical_best_lap_job(spark, base_dir):
    return theoretical_best_lap(read_table(spark, base_dir, "timing_laps"))


def race_lap_chart(laps: DataFrame) -> DataFrame:
    """Running order and gap to the leader at the end of every race lap.

    Cars are numbered per (race, lap) by lap end time, then car number.  A race lap has as many rows as the field
    has cars, so each is ranked in one piece and the laps are shuffled once.
    """
    r = distinct_laps(laps.where(F.col("session_type") == "R").repartition("season", "round", "LapNumber"),
                      "season", "round", "LapNumber", "DriverNumber", "Driver", "Time")
    grp = ["season", "round", "LapNumber"]
    order = Window.partitionBy(*grp).orderBy(F.col("Time").asc_nulls_last(), "DriverNumber", "lap_id")
    return r.select(*grp, "DriverNumber", "Driver", F.row_number().over(order).alias("running_position"),
                    ((F.col("Time") - F.min("Time").over(Window.partitionBy(*grp))) / 1000.0).alias("gap_to_leader_s"))


def race_position_changes(laps: DataFrame) -> DataFrame:
    """Positions gained or lost per car over a race, from the running order at each lap end.

    Start is the car's running position after its first completed lap, finish
    after its last; both are read from the lap chart with ``min_by``/``max_by``
    aggregates per car, which combine map-side.
    """
    chart = race_lap_chart(laps)
    per_car = chart.groupBy("season", "round", "DriverNumber").agg(
        F.min(F.struct("LapNumber", "Driver"))["Driver"].alias("Driver"),
        F.count(F.lit(1)).alias("laps_completed"),
        F.min_by("running_position", "LapNumber").alias("start_position"),
        F.max_by("running_position", "LapNumber").alias("finish_position"),
        F.min("running_position").alias("best_position"))
    return per_car.select("season", "round", "DriverNumber", "Driver", "laps_completed", "start_position",
                          "finish_position", "best_position",
                          (F.col("start_position") - F.col("finish_position")).alias("positions_gained"))


def race_position_changes_job(spark, base_dir):
    return race_position_changes(read_table(spark, base_dir, "timing_laps"))


def race_lap_chart_job(spark, base_dir):
    return race_lap_chart(read_table(spark, base_dir, "timing_laps"))


def track_status_summary(laps: DataFrame) -> DataFrame:
    """Laps run under each track-status digit per session, with their share.

    One aggregate counts every digit at once, then the counts are unpivoted.
    """
    dl = distinct_laps(laps, *SESSION_KEY, "TrackStatus")
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.coalesce(F.col("TrackStatus").contains(d), F.lit(False))).alias(f"d{d}") for d in STATUS_DIGITS]
    per = dl.groupBy(*SESSION_KEY).agg(*aggs)
    stacked = per.select(*SESSION_KEY, "_total", F.explode(F.array(*[
        F.struct(F.lit(d).alias("status_digit"), F.col(f"d{d}").alias("laps")) for d in STATUS_DIGITS])).alias("s"))
    return (stacked.select(*SESSION_KEY, "s.status_digit", "s.laps", (F.col("s.laps") / F.col("_total")).alias("share"))
            .where(F.col("laps") > 0))


def track_status_summary_job(spark, base_dir):
    return track_status_summary(read_table(spark, base_dir, "timing_laps"))


def speed_trap_leaders(laps: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` fastest cars through the main speed trap in each session."""
    cars = (distinct_laps(laps, *CAR_KEY, "SpeedST", "LapNumber", "Driver").groupBy(*CAR_KEY)
            .agg(F.max("SpeedST").alias("top_speed"), F.min(F.struct("LapNumber", "Driver"))["Driver"].alias("Driver"))
            .where(F.col("top_speed").isNotNull()))
    top = top_k_per_group(cars, SESSION_KEY, [F.desc("top_speed"), F.asc("DriverNumber")], k, salt_col="DriverNumber")
    return top.select(*SESSION_KEY, F.col("rank").cast("int"), "DriverNumber", "Driver", "top_speed")


def speed_trap_leaders_job(spark, base_dir):
    return speed_trap_leaders(read_table(spark, base_dir, "timing_laps"))


def compound_pace(laps: DataFrame) -> DataFrame:
    """Clean-lap count, mean and exact median lap time per session and compound."""
    clean = (distinct_laps(laps, *SESSION_KEY, "Compound", "LapTime", "TrackStatus", "PitInTime", "PitOutTime")
             .where(clean_lap_condition() & F.col("LapTime").isNotNull())
             .withColumn("compound", F.upper(F.trim("Compound"))).where(F.col("compound").isNotNull()))
    grp = SESSION_KEY + ["compound"]
    stats = exact_quantiles(clean, grp, "LapTime", {"_median_ms": 0.5}, count_col="laps", mean_col="_mean_ms")
    return stats.select(*grp, "laps", (F.col("_mean_ms") / 1000.0).alias("mean_lap_s"),
                        (F.col("_median_ms") / 1000.0).alias("median_lap_s"))


def compound_pace_job(spark, base_dir):
    return compound_pace(read_table(spark, base_dir, "timing_laps"))


def approx_lap_time_quantiles(laps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of clean lap times per session and code.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so even a code holding a large share of all laps stays cheap.
    """
    clean = (distinct_laps(laps, *SESSION_KEY, "Driver", "LapTime", "TrackStatus", "PitInTime", "PitOutTime")
             .where(clean_lap_condition() & F.col("LapTime").isNotNull()))
    q = F.percentile_approx(ms_to_seconds("LapTime"), [0.5, 0.9], accuracy)
    return (clean.groupBy(*SESSION_KEY, "Driver").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
            .select(*SESSION_KEY, "Driver", "laps", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s")))


def approx_lap_time_quantiles_job(spark, base_dir):
    return approx_lap_time_quantiles(read_table(spark, base_dir, "timing_laps"))


# --------------------------------------------------------------- car-data summaries

def gear_usage(samples: DataFrame) -> DataFrame:
    """Share of each car's distinct samples spent in each gear, per session."""
    per = distinct_samples(samples).groupBy(*CAR_KEY, "nGear").agg(F.count(F.lit(1)).alias("samples"))
    total = F.sum("samples").over(Window.partitionBy(*CAR_KEY))
    return per.withColumn("share", F.col("samples") / total)


def gear_usage_job(spark, base_dir):
    return gear_usage(read_table(spark, base_dir, "car_samples"))


def braking_events(samples: DataFrame) -> DataFrame:
    """Runs of consecutive braking samples per car and session.

    Samples are ordered by session time (braking last among equal times); a run
    starts at a braking sample whose predecessor is not braking.  The window is
    one car's session.
    """
    s = distinct_samples(samples).select(*CAR_KEY, "SessionTime", "Brake")
    w = Window.partitionBy(*CAR_KEY).orderBy("SessionTime", "Brake")
    start = F.col("Brake") & ~F.coalesce(F.lag("Brake").over(w), F.lit(False))
    runs = (s.withColumn("_start", F.when(start, 1).otherwise(0))
            .withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    braking = F.when(F.col("Brake"), F.col("SessionTime"))
    events = runs.groupBy(*CAR_KEY, "_run").agg((F.max(braking) - F.min(braking)).alias("_span"),
                                                F.count(braking).alias("_n"))
    return events.groupBy(*CAR_KEY).agg(F.count_if(F.col("_n") > 0).alias("events"), F.sum("_n").alias("brake_samples"),
                                        F.max("_span").alias("longest_ms"))


def braking_events_job(spark, base_dir):
    return braking_events(read_table(spark, base_dir, "car_samples"))


def weather_session_summary(weather: DataFrame) -> DataFrame:
    """Temperature ranges, rain share and strongest wind per session."""
    return weather.distinct().groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("AirTemp").alias("air_min"), F.avg("AirTemp").alias("air_mean"), F.max("AirTemp").alias("air_max"),
        F.min("TrackTemp").alias("track_min"), F.max("TrackTemp").alias("track_max"),
        (F.count_if(F.col("Rainfall")) / F.count(F.lit(1))).alias("rain_share"),
        F.max("WindSpeed").alias("wind_max"),
        F.coalesce(F.bool_or("Rainfall"), F.lit(False)).alias("rained"))


def weather_session_summary_job(spark, base_dir):
    return weather_session_summary(read_table(spark, base_dir, "weather"))


def approx_distinct_cars(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cars and codes per season (HyperLogLog++), exact sample count."""
    return samples.groupBy("season").agg(
        F.approx_count_distinct("DriverNumber", rsd).alias("cars"),
        F.approx_count_distinct("Driver", rsd).alias("codes"),
        F.count(F.lit(1)).alias("samples"))


def approx_distinct_cars_job(spark, base_dir):
    return approx_distinct_cars(read_table(spark, base_dir, "car_samples"))


def heavy_hitter_codes(samples: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Driver codes carrying at least ``min_share`` of all car-data samples.

    Counting per code combines map-side, so the result holds one row per code
    whatever the table size; the share is taken against the grand total.
    """
    per = samples.groupBy("Driver").agg(F.count(F.lit(1)).alias("est_samples"))
    total = F.sum("est_samples").over(Window.partitionBy())
    return (per.withColumn("share", F.col("est_samples") / total)
            .where(F.col("share") >= min_share))


def heavy_hitter_codes_job(spark, base_dir):
    return heavy_hitter_codes(read_table(spark, base_dir, "car_samples"))


# ------------------------------------------------------------ expected-result SQL (DuckDB)

_DL = Q.DISTINCT_LAPS
_DS = Q.DISTINCT_SAMPLES
_CAL = ("(SELECT * FROM race_calendar QUALIFY row_number() OVER "
        "(PARTITION BY season, round, session_type ORDER BY session_start, EventName) = 1)")
_CTX = ("c.EventName AS raceName, c.Location AS circuit_name, c.Country AS circuit_country, "
        "coalesce(strftime(c.EventDate, '%Y-%m-%d %H:%M:%S'), '') AS event_date")
_IN_LAP = ("s.season = l.season AND s.round = l.round AND s.session_type = l.session_type "
           "AND s.DriverNumber = l.DriverNumber AND s.SessionTime >= l.LapStartTime AND s.SessionTime < l.Time")
_LAP_STATS = """min({'l': LapNumber, 't': Team}).t AS team, min(LapTime / 1000.0) AS best_lap_s,
  avg(LapTime / 1000.0) AS mean_lap_s, stddev_samp(LapTime / 1000.0) AS lap_consistency,
  avg(Sector1Time / 1000.0) AS mean_s1, avg(Sector2Time / 1000.0) AS mean_s2, avg(Sector3Time / 1000.0) AS mean_s3,
  count(*) AS lap_count"""

CLEAN_LAPS_SQL = f"""
SELECT lap_id, season, round, session_type, Driver, DriverNumber, Team, LapNumber, LapTime / 1000.0 AS lap_time_s
FROM {_DL} WHERE {Q.CLEAN_LAP}
"""

LAP_TIME_STATS_SQL = f"""
SELECT season, round, session_type, Driver AS driver_id, {_LAP_STATS}
FROM {_DL} WHERE {Q.CLEAN_LAP} GROUP BY season, round, session_type, Driver HAVING count(*) >= 3
"""

SESSION_FEATURES_SQL = f"""
WITH l AS (SELECT * FROM {_DL} WHERE session_type IN ('FP2', 'FP3', 'Q') AND {Q.CLEAN_LAP}),
st AS (SELECT season, round, session_type, Driver AS driver_id, {_LAP_STATS}
       FROM l GROUP BY season, round, session_type, Driver HAVING count(*) >= 3),
pl AS (SELECT l.season, l.round, l.session_type, l.Driver AS driver_id, l.lap_id, avg(s.Throttle) AS th,
              avg(CAST(s.Brake AS INTEGER)) AS br, max({Q.nan_null('s.Speed')}) AS sp
       FROM l JOIN {_DS} s ON {_IN_LAP} GROUP BY ALL),
te AS (SELECT season, round, session_type, driver_id, avg(th) AS mean_throttle, avg(br) AS mean_brake,
              max(sp) AS max_speed FROM pl GROUP BY ALL)
SELECT st.season, st.round, st.session_type, st.driver_id, team, best_lap_s, mean_lap_s, lap_consistency,
       mean_s1, mean_s2, mean_s3, mean_throttle, mean_brake, max_speed, lap_count
FROM st LEFT JOIN te USING (season, round, session_type, driver_id)
"""

SAMPLES_TO_LAPS_SQL = f"""
SELECT s.season, s.round, s.session_type, s.DriverNumber, s.SessionTime, {Q.nan_null('s.Speed')} AS Speed,
       l.lap_id, l.LapNumber AS lap_number
FROM {_DS} s JOIN {_DL} l ON {_IN_LAP}
"""

LAP_TELEMETRY_SUMMARY_SQL = f"""
SELECT l.lap_id, l.season, l.round, l.session_type, l.Driver, l.DriverNumber, l.LapNumber, count(*) AS samples,
       avg(s.Throttle) AS mean_throttle, avg(CAST(s.Brake AS INTEGER)) AS mean_brake,
       max({Q.nan_null('s.Speed')}) AS max_speed
FROM {_DS} s JOIN {_DL} l ON {_IN_LAP} GROUP BY ALL
"""

LAP_DRIVING_PROFILE_SQL = f"""
SELECT l.lap_id, count(*) AS samples, avg(CASE WHEN s.Throttle >= 99 THEN 1.0 ELSE 0.0 END) AS full_throttle_share,
       avg(CASE WHEN s.DRS IN (10, 12, 14) THEN 1.0 ELSE 0.0 END) AS drs_open_share, avg(s.nGear) AS mean_gear
FROM {_DS} s JOIN {_DL} l ON {_IN_LAP} GROUP BY l.lap_id
"""

LAP_TELEMETRY_PROFILE_SQL = f"""
SELECT s.*, p.full_throttle_share, p.drs_open_share, p.mean_gear
FROM ({LAP_TELEMETRY_SUMMARY_SQL}) s JOIN ({LAP_DRIVING_PROFILE_SQL}) p USING (lap_id)
"""

LAP_DISTANCE_SQL = f"""
WITH a AS (SELECT l.lap_id, s.SessionTime, (s.SessionTime - l.LapStartTime) / 1000.0 AS time_s,
                  coalesce({Q.nan_null('s.Speed')}, 0.0) AS v
           FROM {_DS} s JOIN {_DL} l ON {_IN_LAP}),
b AS (SELECT *, time_s - coalesce(lag(time_s) OVER (PARTITION BY lap_id ORDER BY SessionTime), 0.0) AS step FROM a)
SELECT lap_id, SessionTime, time_s,
       sum(v / 3.6 * step) OVER (PARTITION BY lap_id ORDER BY SessionTime ROWS UNBOUNDED PRECEDING) AS distance_m
FROM b
"""

TELEMETRY_TABLE_SQL = f"""
WITH a AS (SELECT s.*, l.Driver AS driver_id, l.LapNumber AS lap_number, l.lap_id,
                  (s.SessionTime - l.LapStartTime) / 1000.0 AS time_s
           FROM {_DS} s JOIN {_DL} l ON {_IN_LAP}),
b AS (SELECT *, time_s - coalesce(lag(time_s) OVER (PARTITION BY lap_id ORDER BY SessionTime), 0.0) AS step FROM a),
d AS (SELECT *, sum(coalesce({Q.nan_null('Speed')}, 0.0) / 3.6 * step)
                OVER (PARTITION BY lap_id ORDER BY SessionTime ROWS UNBOUNDED PRECEDING) AS dist FROM b),
car AS (SELECT season, round, session_type, DriverNumber, min({{'l': LapNumber, 't': Team}}).t AS team
        FROM {_DL} GROUP BY ALL)
SELECT d.season, d.round, d.session_type, d.driver_id, d.DriverNumber AS driver_number, car.team, d.lap_number,
       d.time_s AS Time, d.dist AS Distance, {Q.nan_null('d.Speed')} AS Speed, {Q.nan_null('d.Throttle')} AS Throttle,
       d.Brake, d.nGear, {Q.nan_null('d.RPM')} AS RPM, d.DRS, {Q.nan_null('d.X')} AS X, {Q.nan_null('d.Y')} AS Y,
       {Q.nan_null('d.Z')} AS Z, {_CTX}
FROM d LEFT JOIN car USING (season, round, session_type, DriverNumber)
LEFT JOIN {_CAL} c ON c.season = d.season AND c.round = d.round AND c.session_type = d.session_type
"""

LAP_TABLE_SQL = f"""
SELECT l.lap_id, l.season, l.round, l.session_type, l.Driver AS driver_id, l.DriverNumber AS driver_number,
  l.Team AS team, l.LapNumber AS lap_number, l.LapTime / 1000.0 AS lap_time, l.Sector1Time / 1000.0 AS sector1_time,
  l.Sector2Time / 1000.0 AS sector2_time, l.Sector3Time / 1000.0 AS sector3_time, l.Compound AS tyre_compound,
  l.TyreLife AS tyre_life, l.FreshTyre AS fresh_tyre, l.PitInTime / 1000.0 AS pit_in_time,
  l.PitOutTime / 1000.0 AS pit_out_time, l.SpeedI1 AS speed_trap_I1, l.SpeedI2 AS speed_trap_I2,
  l.SpeedFL AS speed_trap_FL, l.SpeedST AS speed_trap_ST, l.TrackStatus AS track_status,
  l.IsPersonalBest AS is_personal_best, l.Position AS position, {_CTX}
FROM {_DL} l LEFT JOIN {_CAL} c ON c.season = l.season AND c.round = l.round AND c.session_type = l.session_type
"""

WEATHER_TABLE_SQL = f"""
SELECT w.season, w.round, w.session_type, w.Time / 1000.0 AS Time, w.AirTemp, w.Humidity, w.Pressure, w.Rainfall,
       w.TrackTemp, w.WindDirection, w.WindSpeed, {_CTX}
FROM weather w LEFT JOIN {_CAL} c ON c.season = w.season AND c.round = w.round AND c.session_type = w.session_type
"""

LAP_WEATHER_ASOF_SQL = f"""
WITH l AS (SELECT lap_id, season, round, session_type, LapStartTime FROM {_DL}),
w AS (SELECT DISTINCT season, round, session_type, Time, AirTemp, TrackTemp, Humidity, Rainfall, WindSpeed FROM weather)
SELECT l.lap_id, w.Time / 1000.0 AS weather_time, w.AirTemp, w.TrackTemp, w.Humidity, w.Rainfall, w.WindSpeed
FROM l ASOF LEFT JOIN w ON l.season = w.season AND l.round = w.round AND l.session_type = w.session_type
  AND l.LapStartTime >= w.Time
"""

THEORETICAL_BEST_LAP_SQL = f"""
SELECT season, round, session_type, DriverNumber, min(LapTime / 1000.0) AS best_lap_s,
  min(Sector1Time / 1000.0) AS best_s1, min(Sector2Time / 1000.0) AS best_s2, min(Sector3Time / 1000.0) AS best_s3,
  min(Sector1Time / 1000.0) + min(Sector2Time / 1000.0) + min(Sector3Time / 1000.0) AS theoretical_s,
  min(LapTime / 1000.0) - (min(Sector1Time / 1000.0) + min(Sector2Time / 1000.0) + min(Sector3Time / 1000.0)) AS delta_s
FROM {_DL} GROUP BY ALL
"""

RACE_LAP_CHART_SQL = f"""
SELECT season, round, LapNumber, DriverNumber, Driver,
  CAST(row_number() OVER (PARTITION BY season, round, LapNumber ORDER BY Time, DriverNumber) AS INTEGER) AS running_position,
  (Time - min(Time) OVER (PARTITION BY season, round, LapNumber)) / 1000.0 AS gap_to_leader_s
FROM {_DL} WHERE session_type = 'R'
"""

TRACK_STATUS_SUMMARY_SQL = f"""
WITH l AS (SELECT *, count(*) OVER (PARTITION BY season, round, session_type) AS total,
                  unnest(['1', '2', '3', '4', '5', '6', '7']) AS status_digit FROM {_DL})
SELECT season, round, session_type, status_digit, count(*) AS laps, count(*) / any_value(total) AS share
FROM l WHERE contains(TrackStatus, status_digit) GROUP BY season, round, session_type, status_digit
"""

SPEED_TRAP_LEADERS_SQL = f"""
WITH c AS (SELECT season, round, session_type, DriverNumber, max(SpeedST) AS top_speed,
                  min({{'l': LapNumber, 'd': Driver}}).d AS Driver
           FROM {_DL} GROUP BY ALL HAVING max(SpeedST) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY season, round, session_type ORDER BY top_speed DESC, DriverNumber)
                     AS INTEGER) AS rank FROM c)
SELECT season, round, session_type, rank, DriverNumber, Driver, top_speed FROM r WHERE rank <= 3
"""

COMPOUND_PACE_SQL = f"""
SELECT season, round, session_type, upper(trim(Compound)) AS compound, count(*) AS laps,
       avg(LapTime / 1000.0) AS mean_lap_s, median(LapTime) / 1000.0 AS median_lap_s
FROM {_DL} WHERE {Q.CLEAN_LAP} AND LapTime IS NOT NULL AND Compound IS NOT NULL GROUP BY ALL
"""

_STINTS = f"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY season, round, session_type, DriverNumber
                                        ORDER BY LapNumber, lap_id) AS rn FROM {_DL}{{where}}),
s AS (SELECT *, CAST(1 + sum(CASE WHEN PitOutTime IS NOT NULL AND rn > 1 THEN 1 ELSE 0 END)
        OVER (PARTITION BY season, round, session_type, DriverNumber ORDER BY LapNumber, lap_id
              ROWS UNBOUNDED PRECEDING) AS INTEGER) AS stint FROM l)
"""

TYRE_STINTS_SQL = _STINTS.format(where="") + """,
span AS (SELECT season, round, session_type, DriverNumber, stint, min(LapNumber) AS first_lap, max(LapNumber) AS last_lap,
                count(*) AS laps FROM s GROUP BY ALL),
m AS (SELECT season, round, session_type, DriverNumber, stint, upper(trim(Compound)) AS compound, count(*) AS n
      FROM s WHERE Compound IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY season, round, session_type, DriverNumber, stint
                                                    ORDER BY n DESC, compound) = 1)
SELECT span.*, best.compound FROM span LEFT JOIN best USING (season, round, session_type, DriverNumber, stint)
"""

STINT_DEGRADATION_SQL = _STINTS.format(where=" WHERE session_type = 'R'") + f""",
u AS (SELECT *, ({Q.CLEAN_LAP} AND LapTime IS NOT NULL AND TyreLife IS NOT NULL) AS used FROM s)
SELECT season, round, DriverNumber, stint, count(*) FILTER (WHERE used) AS laps_used,
  CASE WHEN count(*) FILTER (WHERE used) >= 3 AND var_pop(TyreLife) FILTER (WHERE used) > 0
       THEN covar_pop(LapTime / 1000.0, TyreLife) FILTER (WHERE used) / var_pop(TyreLife) FILTER (WHERE used) END
    AS slope_s_per_lap,
  avg(LapTime / 1000.0) FILTER (WHERE used) AS mean_lap_s
FROM u GROUP BY season, round, DriverNumber, stint
"""

GEAR_USAGE_SQL = f"""
WITH g AS (SELECT season, round, session_type, DriverNumber, nGear, count(*) AS samples FROM {_DS} GROUP BY ALL)
SELECT *, samples / sum(samples) OVER (PARTITION BY season, round, session_type, DriverNumber) AS share FROM g
"""

BRAKING_EVENTS_SQL = f"""
WITH s AS (SELECT season, round, session_type, DriverNumber, SessionTime, Brake FROM {_DS}),
r AS (SELECT *, CASE WHEN Brake AND NOT coalesce(lag(Brake) OVER w, false) THEN 1 ELSE 0 END AS st FROM s
      WINDOW w AS (PARTITION BY season, round, session_type, DriverNumber ORDER BY SessionTime, Brake)),
g AS (SELECT *, sum(st) OVER (PARTITION BY season, round, session_type, DriverNumber ORDER BY SessionTime, Brake
                              ROWS UNBOUNDED PRECEDING) AS run FROM r),
e AS (SELECT season, round, session_type, DriverNumber, run, max(SessionTime) - min(SessionTime) AS span, count(*) AS n
      FROM g WHERE Brake GROUP BY ALL),
pe AS (SELECT season, round, session_type, DriverNumber, count(*) AS events, sum(n) AS brake_samples,
              max(span) AS longest_ms FROM e GROUP BY ALL),
cars AS (SELECT DISTINCT season, round, session_type, DriverNumber FROM s)
SELECT cars.*, CAST(coalesce(events, 0) AS BIGINT) AS events, CAST(coalesce(brake_samples, 0) AS BIGINT) AS brake_samples,
       CAST(longest_ms AS BIGINT) AS longest_ms
FROM cars LEFT JOIN pe USING (season, round, session_type, DriverNumber)
"""

WEATHER_SESSION_SUMMARY_SQL = """
SELECT season, round, session_type, count(*) AS readings, min(AirTemp) AS air_min, avg(AirTemp) AS air_mean,
  max(AirTemp) AS air_max, min(TrackTemp) AS track_min, max(TrackTemp) AS track_max,
  count(*) FILTER (WHERE Rainfall) / count(*) AS rain_share, max(WindSpeed) AS wind_max,
  coalesce(bool_or(Rainfall), false) AS rained
FROM (SELECT DISTINCT * FROM weather) GROUP BY ALL
"""

HEAVY_HITTER_CODES_SQL = """
SELECT Driver, count(*) AS est_samples, count(*) / sum(count(*)) OVER () AS share
FROM car_samples GROUP BY Driver QUALIFY share >= 0.05
"""

RACE_POSITION_CHANGES_SQL = f"""
WITH c AS ({RACE_LAP_CHART_SQL})
SELECT season, round, DriverNumber, min({{'l': LapNumber, 'd': Driver}}).d AS Driver, count(*) AS laps_completed,
       arg_min(running_position, LapNumber) AS start_position, arg_max(running_position, LapNumber) AS finish_position,
       min(running_position) AS best_position,
       arg_min(running_position, LapNumber) - arg_max(running_position, LapNumber) AS positions_gained
FROM c GROUP BY season, round, DriverNumber
"""

LAP_DELTA_TRACE_SQL = f"""
WITH d AS ({LAP_DISTANCE_SQL}), c AS ({CLEAN_LAPS_SQL}),
e AS (SELECT season, round, session_type, DriverNumber, lap_id, lap_time_s FROM c
      WHERE lap_time_s IS NOT NULL AND lap_id IN (SELECT lap_id FROM d)
      QUALIFY row_number() OVER (PARTITION BY season, round, session_type, DriverNumber ORDER BY lap_time_s, lap_id) = 1),
r AS (SELECT *, first_value(lap_id) OVER (PARTITION BY season, round, session_type ORDER BY lap_time_s, lap_id)
             AS reference_lap_id FROM e),
s AS (SELECT lap_id, time_s, distance_m, coalesce(lag(time_s) OVER w, 0) AS t0, coalesce(lag(distance_m) OVER w, 0) AS d0
      FROM d WHERE lap_id IN (SELECT lap_id FROM e) WINDOW w AS (PARTITION BY lap_id ORDER BY time_s, distance_m)),
n AS (SELECT *, unnest(range(CAST(floor(d0 / 100) AS BIGINT) + 1, CAST(floor(distance_m / 100) AS BIGINT) + 1)) AS k FROM s),
p AS (SELECT lap_id, CAST(k * 100 AS INTEGER) AS m, t0 + (k * 100 - d0) / (distance_m - d0) * (time_s - t0) AS t FROM n)
SELECT season, round, session_type, DriverNumber, a.m AS distance_m, r.lap_id, reference_lap_id, a.t AS time_s,
       b.t AS reference_s, a.t - b.t AS delta_s
FROM r JOIN p a ON a.lap_id = r.lap_id JOIN p b ON b.lap_id = r.reference_lap_id AND b.m = a.m
"""
