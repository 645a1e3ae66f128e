"""Exploratory analysis of constructor and driver results.

The analysis rows are race results (not sprints) with points read as number
text and missing points counted as 0.  Chart-shaped outputs (histogram, density,
top-k trend) are returned as tables, ready for any plotting tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import duckdb_sql as Q
from pitwall.functions.text import number_text, whole_number
from pitwall.operators.frames import sort_nulls_last
from pitwall.operators.ranking import row_number_overall
from pitwall.operators.stats import describe, histogram, kernel_density, null_profile, segmented_running_sum
from pitwall.sources.tables import read_table


def analysis_rows(results: DataFrame) -> DataFrame:
    """Race rows with ``pts`` = points as a number, 0 when missing."""
    return (results.where(F.col("result_kind") == "race")
            .withColumn("pts", F.coalesce(number_text("points"), F.lit(0.0))))


def constructor_points_by_season(results: DataFrame) -> DataFrame:
    rows = analysis_rows(results).where(F.col("constructor_constructorId").isNotNull())
    return rows.groupBy("season", "constructor_constructorId").agg(
        F.sum("pts").alias("points"), F.count(F.lit(1)).alias("races"))


def constructor_points_by_season_job(spark, base_dir):
    return constructor_points_by_season(read_table(spark, base_dir, "race_results"))


def constructor_totals(results: DataFrame) -> DataFrame:
    rows = analysis_rows(results).where(F.col("constructor_constructorId").isNotNull())
    return rows.groupBy("constructor_constructorId").agg(F.sum("pts").alias("points"))


def top_constructors(results: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` constructors with most points; ties by id.  A top-k report, so the limit is the feature."""
    top = constructor_totals(results).orderBy(F.desc("points"), F.asc("constructor_constructorId")).limit(k)
    w = Window.orderBy(F.desc("points"), F.asc("constructor_constructorId"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "constructor_constructorId", "points")


def top_constructors_job(spark, base_dir):
    return top_constructors(read_table(spark, base_dir, "race_results"))


def top_constructor_trend(results: DataFrame, k: int = 5) -> DataFrame:
    """Season totals of the ``k`` constructors with most points overall."""
    top = top_constructors(results, k).select("constructor_constructorId")
    per = constructor_points_by_season(results)
    return per.join(top, "constructor_constructorId", "left_semi").select("constructor_constructorId", "season", "points")


def top_constructor_trend_job(spark, base_dir):
    return top_constructor_trend(read_table(spark, base_dir, "race_results"))


def constructor_result_counts(results: DataFrame) -> DataFrame:
    """Result rows per constructor, most frequent first."""
    counts = (results.where((F.col("result_kind") == "race") & F.col("constructor_constructorId").isNotNull())
              .groupBy("constructor_constructorId").agg(F.count(F.lit(1)).alias("count")))
    return row_number_overall(counts, [F.desc("count"), F.asc("constructor_constructorId")])


def constructor_result_counts_job(spark, base_dir):
    return constructor_result_counts(read_table(spark, base_dir, "race_results"))


DESCRIBE_COLUMNS = ["points", "grid", "laps", "position"]


def results_describe(results: DataFrame) -> DataFrame:
    rows = results.where(F.col("result_kind") == "race").select(*[number_text(c).alias(c) for c in DESCRIBE_COLUMNS])
    return describe(rows, DESCRIBE_COLUMNS)


def results_describe_job(spark, base_dir):
    return results_describe(read_table(spark, base_dir, "race_results"))


def null_profile_job(spark, base_dir):
    return null_profile(read_table(spark, base_dir, "race_results"))


def points_histogram(results: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(analysis_rows(results), "pts", bins)


def points_histogram_job(spark, base_dir):
    return points_histogram(read_table(spark, base_dir, "race_results"))


def points_density(results: DataFrame, points: int = 200) -> DataFrame:
    return kernel_density(analysis_rows(results), "pts", points)


def points_density_job(spark, base_dir):
    return points_density(read_table(spark, base_dir, "race_results"))


def race_dates(calendar: DataFrame) -> DataFrame:
    """Race day of each round, from the calendar's race session."""
    return (calendar.where(F.col("session_type") == "R").groupBy("season", "round")
            .agg(F.min(F.to_date("EventDate")).alias("race_date")))


def constructor_performance(results: DataFrame, calendar: DataFrame, drivers: DataFrame) -> DataFrame:
    """Race results with date, driver attributes, points per lap, winner flag and running constructor points.

    The running sum is ordered by race date (missing dates last), season, round
    and driver, and never resets.  It is computed race by race
    (:func:`segmented_running_sum`), so a dominant constructor is not summed in
    a single task.
    """
    rows = (results.where(F.col("result_kind") == "race")
            .select("season", "round", "constructor_constructorId", "driver_driverId",
                    F.coalesce(number_text("points"), F.lit(0.0)).alias("points"),
                    F.coalesce(number_text("laps").try_cast("int"), F.lit(0)).alias("laps"),
                    number_text("position").try_cast("int").alias("position")))
    dated = rows.join(race_dates(calendar), ["season", "round"], "left")
    people = drivers.select(F.col("driverId").alias("driver_driverId"), "givenName", "familyName", "nationality")
    enriched = (dated.join(people, "driver_driverId", "left")
                .withColumn("constructor_efficiency",
                            F.when(F.col("laps") != 0, F.col("points") / F.col("laps")))
                .withColumn("is_winner", F.when(F.col("position") == 1, 1).otherwise(0)))
    block = [F.col("race_date").isNull(), F.col("race_date"), F.col("season"), F.col("round")]
    within = [F.col("driver_driverId").asc_nulls_last(), F.col("points"), F.col("laps"), F.col("position")]
    out = segmented_running_sum(enriched, ["constructor_constructorId"], block, within, "points", "cumulative_points")
    return out.select("season", "round", "race_date", "constructor_constructorId", "driver_driverId", "givenName",
                      "familyName", "nationality", "points", "laps", "position", "constructor_efficiency",
                      "is_winner", "cumulative_points")


def constructor_performance_job(spark, base_dir):
    from pitwall.plans.timing import read_back
    from pitwall.session import job_dir
    df = constructor_performance(read_table(spark, base_dir, "race_results"),
                                 read_table(spark, base_dir, "race_calendar"), read_table(spark, base_dir, "drivers"))
    path = job_dir(spark, "constructor_performance", base_dir)
    (sort_nulls_last(df, ["race_date", "season", "round", "constructor_constructorId", "driver_driverId"])
     .write.mode("overwrite").parquet(path))
    return read_back(spark, path, df)


def teammate_qualifying_duel(qualifying: DataFrame) -> DataFrame:
    """Qualifying head-to-heads against team-mates, per season, constructor and driver.

    Instead of pairing drivers, each driver counts, within the team's round,
    the team-mates it faced (all ranked team-mates but itself) and those it beat
    (team-mates placed strictly behind), read off two window counts.
    """
    q = (qualifying.distinct()
         .select("season", "round", "constructor_constructorId", "driver_driverId",
                 whole_number("position").alias("qpos"))
         .where(F.col("qpos").isNotNull() & F.col("constructor_constructorId").isNotNull())
         .groupBy("season", "round", "constructor_constructorId", "driver_driverId")
         .agg(F.min("qpos").alias("qpos")))
    team = ["season", "round", "constructor_constructorId"]
    n_team = F.count(F.lit(1)).over(Window.partitionBy(*team))
    at_or_ahead = F.count(F.lit(1)).over(Window.partitionBy(*team).orderBy("qpos")
                                         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    per_round = q.select(*team, "driver_driverId", (n_team - 1).alias("duels"), (n_team - at_or_ahead).alias("wins"))
    return (per_round.groupBy("season", "constructor_constructorId", "driver_driverId")
            .agg(F.sum("duels").cast("bigint").alias("duels"), F.sum("wins").cast("bigint").alias("wins"))
            .where(F.col("duels") > 0))


def teammate_qualifying_duel_job(spark, base_dir):
    return teammate_qualifying_duel(read_table(spark, base_dir, "qualifying"))


# ------------------------------------------------------------ expected-result SQL (DuckDB)

_ROWS = f"(SELECT *, coalesce({Q.num('points')}, 0.0) AS pts FROM race_results WHERE result_kind = 'race')"

CONSTRUCTOR_POINTS_BY_SEASON_SQL = f"""
SELECT season, constructor_constructorId, sum(pts) AS points, count(*) AS races
FROM {_ROWS} WHERE constructor_constructorId IS NOT NULL GROUP BY ALL
"""

_TOTALS = f"""(SELECT constructor_constructorId, sum(pts) AS points FROM {_ROWS}
  WHERE constructor_constructorId IS NOT NULL GROUP BY ALL)"""

TOP_CONSTRUCTORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY points DESC, constructor_constructorId) AS INTEGER) AS rank,
       constructor_constructorId, points
FROM {_TOTALS} ORDER BY points DESC, constructor_constructorId LIMIT 10
"""

TOP_CONSTRUCTOR_TREND_SQL = f"""
WITH top AS (SELECT constructor_constructorId FROM {_TOTALS} ORDER BY points DESC, constructor_constructorId LIMIT 5)
SELECT constructor_constructorId, season, sum(pts) AS points FROM {_ROWS}
WHERE constructor_constructorId IN (SELECT constructor_constructorId FROM top) GROUP BY ALL
"""

CONSTRUCTOR_RESULT_COUNTS_SQL = """
SELECT constructor_constructorId, count,
       CAST(row_number() OVER (ORDER BY count DESC, constructor_constructorId) AS INTEGER) AS rank
FROM (SELECT constructor_constructorId, count(*) AS count FROM race_results
      WHERE result_kind = 'race' AND constructor_constructorId IS NOT NULL GROUP BY constructor_constructorId)
"""

RESULTS_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT {Q.num(c)} AS v FROM race_results WHERE result_kind = 'race')""" for c in DESCRIBE_COLUMNS)

POINTS_HISTOGRAM_SQL = f"""
WITH r AS (SELECT pts FROM {_ROWS}),
lo AS (SELECT min(pts) AS v FROM r), hi AS (SELECT max(pts) AS v FROM r),
c AS (SELECT least(CAST(floor((pts - (SELECT v FROM lo)) / (((SELECT v FROM hi) - (SELECT v FROM lo)) / 30))
                        AS INTEGER) + 1, 30) AS bin, count(*) AS cnt
      FROM r WHERE (SELECT v FROM lo) < (SELECT v FROM hi) GROUP BY 1),
bins AS (SELECT unnest(range(1, 31)) AS bin WHERE (SELECT v FROM lo) < (SELECT v FROM hi))
SELECT CAST(bins.bin AS INTEGER) AS bin,
       (SELECT v FROM lo) + (bins.bin - 1) * ((SELECT v FROM hi) - (SELECT v FROM lo)) / 30 AS lower,
       CASE WHEN bins.bin = 30 THEN (SELECT v FROM hi)
            ELSE (SELECT v FROM lo) + bins.bin * ((SELECT v FROM hi) - (SELECT v FROM lo)) / 30 END AS upper,
       CAST(coalesce(cnt, 0) AS BIGINT) AS count
FROM bins LEFT JOIN c ON c.bin = bins.bin
UNION ALL
SELECT 1, (SELECT v FROM lo), (SELECT v FROM hi), count(*) FROM r
HAVING count(*) > 0 AND (SELECT v FROM lo) = (SELECT v FROM hi)
"""

POINTS_DENSITY_SQL = f"""
WITH r AS (SELECT pts FROM {_ROWS}),
s AS (SELECT min(pts) AS lo, max(pts) AS hi, count(*) AS n, stddev_samp(pts) AS sd FROM r),
vc AS (SELECT pts AS v, count(*) AS c, unnest(range(0, 200)) AS grid_index FROM r GROUP BY pts),
k AS (SELECT grid_index, (SELECT lo FROM s) + grid_index * ((SELECT hi FROM s) - (SELECT lo FROM s)) / 199 AS x,
             (SELECT sd FROM s) * pow((SELECT n FROM s), -0.2) AS h, v, c FROM vc)
SELECT CAST(grid_index AS INTEGER) AS grid_index, x,
       sum(c * exp(-pow((x - v) / h, 2) / 2)) / ((SELECT n FROM s) * h * sqrt(2 * pi())) AS density
FROM k WHERE (SELECT n FROM s) >= 2 AND (SELECT sd FROM s) > 0 GROUP BY grid_index, x, h
"""

CONSTRUCTOR_PERFORMANCE_SQL = f"""
WITH d AS (SELECT season, round, min(CAST(EventDate AS DATE)) AS race_date FROM race_calendar
           WHERE session_type = 'R' GROUP BY ALL),
r AS (SELECT season, round, constructor_constructorId, driver_driverId,
             coalesce({Q.num('points')}, 0.0) AS points, coalesce(TRY_CAST({Q.num('laps')} AS INTEGER), 0) AS laps,
             TRY_CAST({Q.num('position')} AS INTEGER) AS position
      FROM race_results WHERE result_kind = 'race')
SELECT r.season, r.round, d.race_date, r.constructor_constructorId, r.driver_driverId, dr.givenName, dr.familyName,
  dr.nationality, r.points, r.laps, r.position,
  CASE WHEN r.laps <> 0 THEN r.points / r.laps END AS constructor_efficiency,
  CASE WHEN r.position = 1 THEN 1 ELSE 0 END AS is_winner,
  sum(r.points) OVER (PARTITION BY r.constructor_constructorId ORDER BY d.race_date NULLS LAST, r.season, r.round,
      r.driver_driverId NULLS LAST, r.points, r.laps, r.position ROWS UNBOUNDED PRECEDING) AS cumulative_points
FROM r LEFT JOIN d USING (season, round) LEFT JOIN drivers dr ON dr.driverId = r.driver_driverId
"""

TEAMMATE_QUALIFYING_DUEL_SQL = f"""
WITH q AS (SELECT season, round, constructor_constructorId, driver_driverId, min({Q.whole('position')}) AS p
           FROM (SELECT DISTINCT * FROM qualifying) WHERE {Q.whole('position')} IS NOT NULL
             AND constructor_constructorId IS NOT NULL GROUP BY ALL),
c AS (SELECT *, count(*) OVER (PARTITION BY season, round, constructor_constructorId) - 1 AS duels,
             count(*) OVER (PARTITION BY season, round, constructor_constructorId ORDER BY p DESC
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wins_raw
      FROM q)
SELECT season, constructor_constructorId, driver_driverId, CAST(sum(duels) AS BIGINT) AS duels,
       CAST(sum(coalesce(wins_raw, 0)) AS BIGINT) AS wins
FROM c GROUP BY ALL HAVING sum(duels) > 0
"""

# Column layout of the raw results table, as stored.
RESULT_COLUMNS = ["season", "round", "raceName", "date", "circuit_id", "circuit_name", "circuit_location",
                  "circuit_country", "result_kind", "driver_driverId", "constructor_constructorId", "number",
                  "position", "positionText", "points", "grid", "laps", "status", "time_millis", "time_time",
                  "FastestLap_rank", "FastestLap_lap", "FastestLap_time_time", "FastestLap_avgSpeed_speed"]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{"int" if c in ("season", "round") else "string"}' AS data_type,
  count({c}) AS non_null, count(*) - count({c}) AS nulls,
  {"0" if c in ("season", "round") else f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$'))"} AS empty
FROM race_results""" for c in RESULT_COLUMNS)
