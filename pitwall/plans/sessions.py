"""Calendar-driven jobs: schedules, the session grid, pending work, exports and
the resumable session-feature job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.timing import (LAP_TABLE_SQL, SESSION_FEATURES_SQL, TELEMETRY_TABLE_SQL, WEATHER_TABLE_SQL,
                                  ALL_SESSIONS, FEATURE_SESSIONS, SESSION_KEY, lap_table, session_features,
                                  telemetry_table, weather_table, write_table)
from pitwall.operators.frames import scope_filter
from pitwall.session import path_exists, remove_new_folder
from pitwall.sources.tables import read_table


def scheduled(calendar: DataFrame) -> DataFrame:
    """Championship calendar rows (testing left out)."""
    return calendar.where(~F.col("is_testing"))


def season_schedule(calendar: DataFrame) -> DataFrame:
    """One row per championship round with name, date, circuit, format and session count.

    Values come from the round's race row, or from any row when there is none.
    """
    vals = F.struct(F.col("EventName").alias("raceName"), F.to_date("EventDate").alias("race_date"), "circuit_id",
                    "Location", "Country", (F.col("EventFormat") == "sprint").alias("sprint"))
    agg = scheduled(calendar).groupBy("season", "round").agg(
        F.max(F.when(F.col("session_type") == "R", vals)).alias("r"), F.min(vals).alias("a"),
        F.count(F.lit(1)).alias("sessions"))
    return agg.select("season", "round", F.coalesce("r", "a").alias("v"), "sessions").select(
        "season", "round", "v.raceName", "v.race_date", "v.circuit_id", "v.Location", "v.Country", "v.sprint",
        "sessions")


def season_schedule_job(spark, base_dir):
    return season_schedule(read_table(spark, base_dir, "race_calendar"))


def session_grid(calendar: DataFrame, laps: DataFrame, samples: DataFrame, session_types=ALL_SESSIONS) -> DataFrame:
    """Every championship round crossed with the session types, with the timing data that exists."""
    cal = scheduled(calendar)
    rounds = cal.select("season", "round").distinct()
    grid = rounds.select("season", "round", F.explode(F.array(*[F.lit(s) for s in session_types])).alias("session_type"))
    listed = cal.select(*SESSION_KEY).distinct().withColumn("scheduled", F.lit(True))
    lap_counts = laps.groupBy(*SESSION_KEY).agg(F.count_distinct("lap_id").alias("laps"),
                                                F.count_distinct("DriverNumber").alias("cars"))
    sample_counts = samples.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("samples"))
    return (grid.join(listed, SESSION_KEY, "left").join(lap_counts, SESSION_KEY, "left")
            .join(sample_counts, SESSION_KEY, "left")
            .select(*SESSION_KEY, F.coalesce("scheduled", F.lit(False)).alias("scheduled"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("laps", "cars", "samples")]))


def session_grid_job(spark, base_dir):
    t = lambda n: read_table(spark, base_dir, n)
    return session_grid(t("race_calendar"), t("timing_laps"), t("car_samples"))


def pending_sessions(calendar: DataFrame, laps: DataFrame, features: DataFrame,
                     session_types=FEATURE_SESSIONS) -> DataFrame:
    """Scheduled feature sessions without session features, and whether they have laps at all."""
    sched = (scheduled(calendar).where(F.col("session_type").isin(*session_types))
             .select(*SESSION_KEY).distinct())
    pending = sched.join(features.select(*SESSION_KEY), SESSION_KEY, "left_anti")
    lapped = laps.select(*SESSION_KEY).distinct().withColumn("has_laps", F.lit(True))
    return (pending.join(lapped, SESSION_KEY, "left")
            .select(*SESSION_KEY, F.coalesce("has_laps", F.lit(False)).alias("has_laps")))


def pending_sessions_job(spark, base_dir):
    t = lambda n: read_table(spark, base_dir, n)
    feats = session_features(t("timing_laps"), t("car_samples"))
    return pending_sessions(t("race_calendar"), t("timing_laps"), feats)


def export_sessions(spark: SparkSession, calendar: DataFrame, laps: DataFrame, samples: DataFrame,
                    weather: DataFrame, out_dir: str, first_season: int | None = None,
                    last_season: int | None = None, session_types=ALL_SESSIONS) -> DataFrame:
    """Write lap, telemetry and weather tables for the chosen sessions, partitioned by season.

    Sessions are the championship calendar's sessions in the season range with a
    listed type.  Each table is replaced as a whole on rerun; one without rows
    is not kept, or has no data files where an earlier export wrote some.  Returns rows and distinct sessions per table.
    """
    sessions = scope_filter(scheduled(calendar), first_season, last_season, session_types)
    keys = sessions.select(*SESSION_KEY).distinct()

    def scope(df: DataFrame) -> DataFrame:
        return df.join(keys, SESSION_KEY, "left_semi")

    tables = {
        "laps": lap_table(scope(laps), calendar),
        "telemetry": telemetry_table(scope(samples), scope(laps), calendar),
        "weather": weather_table(scope(weather), calendar),
    }
    stats = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        # Overwriting with no rows leaves no data files, so an earlier export never outlives a rerun.
        is_new = not path_exists(spark, path)
        write_table(df, path, ["season"], gathered=name == "telemetry")
        written = spark.read.schema(df.schema).parquet(path)
        row = written.agg(F.count(F.lit(1)).alias("rows"),
                          F.count_distinct(*SESSION_KEY).alias("sessions")).first()
        stats.append((name, int(row["rows"]), int(row["sessions"])))
        if is_new and not row["rows"]:
            remove_new_folder(spark, path)
    return spark.createDataFrame(stats, "table_name string, rows bigint, sessions bigint")


def export_sessions_job(spark, base_dir):
    from pitwall.session import job_dir
    t = lambda n: read_table(spark, base_dir, n)
    return export_sessions(spark, t("race_calendar"), t("timing_laps"), t("car_samples"), t("weather"),
                           job_dir(spark, "session_export", base_dir))


FEATURE_SCHEMA = ("season int, round int, session_type string, driver_id string, team string, best_lap_s double, "
                  "mean_lap_s double, lap_consistency double, mean_s1 double, mean_s2 double, mean_s3 double, "
                  "mean_throttle double, mean_brake double, max_speed double, lap_count bigint")


def incremental_session_features(spark: SparkSession, laps: DataFrame, samples: DataFrame, out_path: str,
                                 sessions=FEATURE_SESSIONS) -> DataFrame:
    """Compute session features only for sessions not yet in ``out_path``, and add them.

    The output table is its own progress record: a session with rows is done
    and never recomputed; a session that produced no rows leaves no trace and is
    tried again next run.  New sessions are written with dynamic partition
    overwrite on (season, round, session_type), so only their partitions are
    created and Spark's commit protocol leaves each one complete or absent.
    """
    candidates = laps.where(F.col("session_type").isin(*sessions)).select(*SESSION_KEY).distinct()
    if path_exists(spark, out_path):
        done = spark.read.schema(FEATURE_SCHEMA).parquet(out_path).select(*SESSION_KEY).distinct()
        candidates = candidates.join(done, SESSION_KEY, "left_anti")
    # There are at most as many sessions as the calendar has, and a broadcast saves shuffling and sorting every sample.
    todo_laps, todo_samples = (df.join(F.broadcast(candidates), SESSION_KEY, "left_semi") for df in (laps, samples))
    fresh = session_features(todo_laps, todo_samples, sessions)
    (fresh.hint("rebalance", *SESSION_KEY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*SESSION_KEY).parquet(out_path))
    return spark.read.schema(FEATURE_SCHEMA).parquet(out_path).select(*[c.split()[0] for c in FEATURE_SCHEMA.split(", ")])


def incremental_session_features_job(spark, base_dir):
    from pitwall.session import job_dir
    t = lambda n: read_table(spark, base_dir, n)
    return incremental_session_features(spark, t("timing_laps"), t("car_samples"),
                                        job_dir(spark, "incremental_session_features", base_dir))


# ------------------------------------------------------------ expected-result SQL (DuckDB)

SEASON_SCHEDULE_SQL = """
WITH c AS (SELECT * FROM race_calendar WHERE NOT is_testing),
pick AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY season, round
         ORDER BY CASE WHEN session_type = 'R' THEN 0 ELSE 1 END, EventName, EventDate, circuit_id, Location, Country) = 1),
n AS (SELECT season, round, count(*) AS sessions FROM c GROUP BY ALL)
SELECT season, round, EventName AS raceName, CAST(EventDate AS DATE) AS race_date, circuit_id, Location, Country,
       EventFormat = 'sprint' AS sprint, sessions
FROM pick JOIN n USING (season, round)
"""

SESSION_GRID_SQL = """
WITH c AS (SELECT * FROM race_calendar WHERE NOT is_testing),
r AS (SELECT DISTINCT season, round FROM c),
g AS (SELECT season, round, unnest(['FP1', 'FP2', 'FP3', 'Q', 'R']) AS session_type FROM r),
l AS (SELECT season, round, session_type, count(DISTINCT lap_id) AS laps, count(DISTINCT DriverNumber) AS cars
      FROM timing_laps GROUP BY ALL),
s AS (SELECT season, round, session_type, count(*) AS samples FROM car_samples GROUP BY ALL)
SELECT g.season, g.round, g.session_type,
  EXISTS (SELECT 1 FROM c WHERE c.season = g.season AND c.round = g.round AND c.session_type = g.session_type) AS scheduled,
  coalesce(laps, 0) AS laps, coalesce(cars, 0) AS cars, coalesce(samples, 0) AS samples
FROM g LEFT JOIN l USING (season, round, session_type) LEFT JOIN s USING (season, round, session_type)
"""

PENDING_SESSIONS_SQL = f"""
WITH f AS ({SESSION_FEATURES_SQL}),
sched AS (SELECT DISTINCT season, round, session_type FROM race_calendar
          WHERE NOT is_testing AND session_type IN ('FP2', 'FP3', 'Q'))
SELECT s.season, s.round, s.session_type,
  EXISTS (SELECT 1 FROM timing_laps l WHERE l.season = s.season AND l.round = s.round AND l.session_type = s.session_type)
    AS has_laps
FROM sched s WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.season = s.season AND f.round = s.round
                                 AND f.session_type = s.session_type)
"""

INCREMENTAL_SESSION_FEATURES_SQL = SESSION_FEATURES_SQL

_EXPORTED = """EXISTS (SELECT 1 FROM race_calendar c2 WHERE NOT c2.is_testing AND c2.season = x.season
  AND c2.round = x.round AND c2.session_type = x.session_type AND c2.session_type IN ('FP1', 'FP2', 'FP3', 'Q', 'R'))"""

EXPORT_SESSIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows,
  count(DISTINCT (x.season, x.round, x.session_type)) AS sessions FROM ({sql}) x WHERE {_EXPORTED}"""
    for name, sql in (("laps", LAP_TABLE_SQL), ("telemetry", TELEMETRY_TABLE_SQL), ("weather", WEATHER_TABLE_SQL)))
