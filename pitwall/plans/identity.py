"""Who drove: drivers behind shared timing codes, and behind cars whose codes can't be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import duckdb_sql as Q
from pitwall.functions.text import duration_seconds, whole_number
from pitwall.plans.timing import SESSION_KEY, distinct_laps
from pitwall.sources import pages as P
from pitwall.sources.tables import read_table


def lap_drivers_by_season(laps: DataFrame, drivers: DataFrame, results: DataFrame, constructors: DataFrame) -> DataFrame:
    """Each lap with the driver who raced under its code in that season.

    Several drivers of a season may share a code; the lap's team, if it is a known constructor, then decides.
    ``candidates`` is how many share it.  A lap whose driver stays open is kept without one.
    """
    def named(column: str) -> str:
        return f"{column} IS NOT NULL AND {column} <> ''"

    teams = constructors.where(named("name")).select("constructorId", F.col("name").alias("Team")).distinct()
    entered = (results.select("season", F.col("driver_driverId").alias("driverId"), F.col("constructor_constructorId").alias("constructorId"))
               .distinct().join(drivers.where(named("code") + " AND " + named("driverId")).select("driverId", "code").distinct(), "driverId"))
    coded = entered.groupBy("season", F.col("code").alias("Driver")).agg(
        F.count_distinct("driverId").alias("candidates"), F.min("driverId").alias("any_driver"))
    in_team = entered.join(teams, "constructorId").groupBy("season", F.col("code").alias("Driver"), "Team").agg(
        F.count_distinct("driverId").alias("team_candidates"), F.min("driverId").alias("team_driver"))
    lap = distinct_laps(laps, *SESSION_KEY, "Driver", "Team")
    # Laps outnumber their seasons, codes and teams by far, so the driver is found once for each of those.
    known = teams.select("Team").distinct().withColumn("known", F.lit(True))
    driver = (F.when(F.col("known"), F.when(F.col("team_candidates") == 1, F.col("team_driver")))
              .when(F.col("candidates") == 1, F.col("any_driver")))
    found = (lap.select("season", "Driver", "Team").distinct().join(coded, ["season", "Driver"])
             .join(known, "Team", "left").join(in_team, ["season", "Driver", "Team"], "left")
             .select("season", "Driver", "Team", driver.alias("driver_driverId"), "candidates"))
    same = F.expr("l.season = f.season AND l.Driver = f.Driver AND l.Team <=> f.Team")
    return lap.alias("l").join(found.alias("f"), same, "left").select(
        "l.*", "driver_driverId", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))


def lap_drivers_by_season_job(spark, base_dir):
    t = lambda name: read_table(spark, base_dir, name)
    constructors = P.constructor_records(P.latest_usable(t("race_pages"), "constructors"))
    return lap_drivers_by_season(t("timing_laps"), t("drivers"), t("race_results"), constructors)


def link_cars_by_lap_times(laps: DataFrame, timings: DataFrame) -> DataFrame:
    """Race cars matched with the API's drivers by equal lap times alone.

    Only cars and drivers that share a lap time in the same lap ever meet.  A link needs more equal laps than either
    has with anyone else in the race, so nobody is linked twice.  ``timings`` is as :func:`pages.lap_records` gives it.
    """
    race = ["season", "round"]
    car_laps = (laps.where("session_type = 'R'").select(*race, "DriverNumber", F.col("LapNumber").alias("lap"), F.col("LapTime").alias("ms"))
                .dropna().distinct())
    driver_laps = timings.select(*race, F.col("driverId").alias("driver_driverId"), whole_number("number").alias("lap"),
                                 F.round(duration_seconds("time") * 1000).cast("long").alias("ms")).dropna().distinct()
    equal = (car_laps.join(driver_laps, [*race, "lap", "ms"]).groupBy(*race, "DriverNumber", "driver_driverId")
             .agg(F.count_distinct("lap").alias("laps_equal")))

    def best(column: str) -> Column:
        others = Window.partitionBy(*race, column).orderBy(F.col("laps_equal").desc())
        rivals = F.lead("laps_equal").over(others)
        return (F.row_number().over(others) == 1) & (F.coalesce(rivals, F.lit(0)) < F.col("laps_equal"))

    links = (equal.withColumns({"car_best": best("DriverNumber"), "driver_best": best("driver_driverId")})
             .where("car_best AND driver_best").drop("car_best", "driver_best"))
    both = (links.join(car_laps.drop("ms").distinct(), [*race, "DriverNumber"])
            .join(driver_laps.drop("ms").distinct(), [*race, "driver_driverId", "lap"]))
    return (both.groupBy(*race, "DriverNumber", "driver_driverId")
            .agg(F.count(F.lit(1)).alias("laps_compared"), F.first("laps_equal").alias("laps_equal"))
            .withColumn("confidence", F.col("laps_equal") / F.col("laps_compared")))


def link_cars_by_lap_times_job(spark, base_dir):
    timings = P.lap_records(P.latest_usable(read_table(spark, base_dir, "archive_pages"), "laps"))
    return link_cars_by_lap_times(read_table(spark, base_dir, "timing_laps"), timings)


# ------------------------------------------------------------ expected-result SQL (DuckDB)

LAP_DRIVERS_BY_SEASON_SQL = f"""
WITH lap AS (SELECT DISTINCT lap_id, season, round, session_type, Driver, Team FROM timing_laps),
team AS (SELECT DISTINCT constructorId, name FROM ({P.INGEST_CONSTRUCTOR_PAGES_SQL}) WHERE name <> ''),
entry AS (SELECT DISTINCT r.season, d.code, d.driverId, t.name FROM race_results r
          JOIN drivers d ON d.driverId = r.driver_driverId AND d.code <> ''
          LEFT JOIN team t ON t.constructorId = r.constructor_constructorId),
pair AS (SELECT lap_id, e.driverId, bool_or(e.name = l.Team) OR l.Team NOT IN (SELECT name FROM team) AS stays
         FROM lap l JOIN entry e ON e.season = l.season AND e.code = l.Driver GROUP BY lap_id, l.Team, e.driverId)
SELECT l.*, CASE WHEN count(*) FILTER (WHERE stays) = 1 THEN min(driverId) FILTER (WHERE stays) END AS driver_driverId,
       count(driverId) AS candidates
FROM lap l LEFT JOIN pair USING (lap_id) GROUP BY ALL
"""

LINK_CARS_BY_LAP_TIMES_SQL = f"""
WITH car AS (SELECT DISTINCT season, round, DriverNumber, LapNumber AS lap, LapTime AS ms FROM timing_laps
             WHERE session_type = 'R' AND LapTime IS NOT NULL),
driver AS (SELECT DISTINCT season, round, driverId, {Q.whole('number')} AS lap,
                  CAST(round({Q.duration('time')} * 1000) AS BIGINT) AS ms
           FROM ({P.INGEST_LAP_PAGES_SQL}) WHERE driverId IS NOT NULL),
pair AS (SELECT season, round, DriverNumber, driverId, count(DISTINCT lap) AS laps_compared,
                count(DISTINCT lap) FILTER (WHERE car.ms = driver.ms) AS laps_equal
         FROM car JOIN driver USING (season, round, lap) WHERE driver.ms IS NOT NULL GROUP BY ALL)
SELECT season, round, DriverNumber, driverId AS driver_driverId, laps_compared, laps_equal, laps_equal / laps_compared AS confidence
FROM pair p WHERE laps_equal > 0 AND NOT EXISTS (
  FROM pair o WHERE (o.season, o.round) = (p.season, p.round) AND o.laps_equal >= p.laps_equal
    AND (o.DriverNumber = p.DriverNumber) <> (o.driverId = p.driverId))
"""
