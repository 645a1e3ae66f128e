"""Cleaning and per-driver summaries of the results-API tables.

The results tables hold raw API text: numbers as text with padding and junk,
durations as clock text, dates in mixed formats and repeated rows.  These jobs
type them once, with native expressions, so later joins and features work on
clean columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import duckdb_sql as Q
from pitwall.functions.text import (duration_seconds, is_classified, is_dnf, iso_date, number_text,
                                    whole_number)
from pitwall.operators.frames import union_all_by_name
from pitwall.sources.tables import read_table

RESULT_KEY = ["season", "round", "driver_driverId"]


# ---------------------------------------------------------------- race results

def clean_results(results: DataFrame) -> DataFrame:
    """Type race rows of the raw results table; one output row per input row."""
    return (
        results.where(F.col("result_kind") == "race")
        .select(
            "season", "round", "driver_driverId", "constructor_constructorId",
            whole_number("position").alias("position"),
            whole_number("grid").alias("grid"),
            number_text("points").alias("points"),
            whole_number("laps").alias("laps"),
            whole_number("time_millis", "bigint").alias("time_millis"),
            whole_number("FastestLap_rank").alias("FastestLap_rank"),
            whole_number("FastestLap_lap").alias("FastestLap_lap"),
            iso_date("date").alias("race_date"),
            duration_seconds("FastestLap_time_time").alias("fastest_lap_s"),
            duration_seconds("time_time").alias("finish_time_s"),
            is_classified("positionText").alias("is_classified"),
            is_dnf("status").alias("is_dnf"),
        )
    )


def clean_results_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_results(read_table(spark, base_dir, "race_results"))


def dedup_results(results: DataFrame) -> DataFrame:
    """One row per season, round, kind and driver, keeping one whole input row.

    A ``max`` over a struct of the row picks a single input row deterministically
    and aggregates map-side, so a heavily repeated key never lands whole in one task.
    """
    key = ["season", "round", "result_kind", "driver_driverId"]
    kept = ["constructor_constructorId", "position", "positionText", "points", "status"]
    rest = [c for c in results.columns if c not in key]
    return (
        results.where(F.col("driver_driverId").isNotNull())
        .groupBy(*key)
        .agg(F.max(F.struct(*rest)).alias("row"), F.count(F.lit(1)).alias("copies"))
        .select(*key, *[F.col(f"row.{c}").alias(c) for c in kept], "copies")
    )


def dedup_results_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_results(read_table(spark, base_dir, "race_results"))


def driver_season_summary(results: DataFrame) -> DataFrame:
    """Starts, wins, podiums, retirements and points per driver and season."""
    rows = (
        results.where((F.col("result_kind") == "race") & F.col("driver_driverId").isNotNull())
        .distinct()
        .select("season", "driver_driverId",
                number_text("position").alias("pos"),
                F.coalesce(number_text("points"), F.lit(0.0)).alias("pts"),
                is_dnf("status").alias("dnf"))
    )
    return rows.groupBy("season", "driver_driverId").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("pos") == 1).alias("wins"),
        F.count_if(F.col("pos").between(1, 3)).alias("podiums"),
        F.sum("dnf").cast("bigint").alias("dnfs"),
        F.sum("pts").alias("points"),
        F.min("pos").alias("best_finish"),
    )


def driver_season_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_season_summary(read_table(spark, base_dir, "race_results"))


# ------------------------------------------------------------------ qualifying

def clean_qualifying(qualifying: DataFrame) -> DataFrame:
    """Numeric qualifying position and the three session times in seconds."""
    return qualifying.select(
        "season", "round", "driver_driverId",
        whole_number("position").alias("quali_position"),
        duration_seconds("Q1").alias("Q1_s"),
        duration_seconds("Q2").alias("Q2_s"),
        duration_seconds("Q3").alias("Q3_s"),
    )


def clean_qualifying_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_qualifying(read_table(spark, base_dir, "qualifying"))


def duration_text_seconds(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Every distinct duration text of results and qualifying, with its seconds.

    Texts are counted first and parsed once per distinct value.
    """
    texts = union_all_by_name([
        results.select(F.explode(F.array("time_time", "FastestLap_time_time")).alias("text")),
        qualifying.select(F.explode(F.array("Q1", "Q2", "Q3")).alias("text")),
    ]).where(F.col("text").isNotNull())
    return (
        texts.groupBy("text").agg(F.count(F.lit(1)).alias("uses"))
        .select("text", duration_seconds("text").alias("seconds"), "uses")
    )


def duration_text_seconds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration_text_seconds(read_table(spark, base_dir, "race_results"),
                                 read_table(spark, base_dir, "qualifying"))


# ------------------------------------------------------------------- pit stops

def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total and mean stop time and first stop lap per driver and race.

    Durations are read as plain number text, so clock text such as ``32:04.660``
    is null while the stop still counts.
    """
    stops = (
        pit_stops.where(F.col("driverId").isNotNull())
        .select("season", "round", F.col("driverId").alias("driver_driverId"), "stop",
                number_text("duration").alias("dur"), number_text("lap").alias("lap_n"))
    )
    return stops.groupBy(*RESULT_KEY).agg(
        F.count("stop").alias("pitstop_count"),
        F.coalesce(F.sum("dur"), F.lit(0.0)).alias("pit_duration_total_s"),
        F.avg("dur").alias("pit_duration_mean_s"),
        F.min("lap_n").alias("first_pit_lap"),
    )


def pit_stop_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pit_stop_summary(read_table(spark, base_dir, "pit_stops"))


# ------------------------------------------------------------------- standings

def _standings_pre(standings: DataFrame, kind: str, id_col: str, fields: dict) -> DataFrame:
    """Values from the entity's previous standings row of the season, with defaults.

    ``fields`` maps output name -> (source column, default).  The window is one
    entity's season, so it stays small however many entrants there are.
    """
    w = Window.partitionBy("entity_id", "season").orderBy("round")
    rows = standings.where(F.col("kind") == kind)
    out = [F.col("season"), F.col("round"), F.col("entity_id").alias(id_col)]
    for name, (src, default) in fields.items():
        out.append(F.coalesce(F.lag(number_text(src)).over(w), F.lit(float(default))).alias(name))
    return rows.select(*out)


def driver_standings_pre(standings: DataFrame) -> DataFrame:
    """Championship points, wins and rank each driver carries into each round."""
    return _standings_pre(standings, "driver", "driver_driverId", {
        "driver_points_pre": ("points", 0), "driver_wins_pre": ("wins", 0),
        "driver_rank_pre": ("position", 99)})


def constructor_standings_pre(standings: DataFrame) -> DataFrame:
    """Championship points and rank each constructor carries into each round."""
    return _standings_pre(standings, "constructor", "constructor_constructorId", {
        "constructor_points_pre": ("points", 0), "constructor_rank_pre": ("position", 99)})


def driver_standings_pre_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_standings_pre(read_table(spark, base_dir, "standings"))


def constructor_standings_pre_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return constructor_standings_pre(read_table(spark, base_dir, "standings"))


def standings_results_check(standings: DataFrame, results: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Published driver standings that disagree with points summed from results.

    Result points are summed per driver, season and round first, then carried as a
    running total over the rounds of the season (one small window per driver and
    season), and finally compared with each published standings row.
    """
    per_round = (
        results.where(F.col("driver_driverId").isNotNull()).distinct()
        .groupBy("season", "round", F.col("driver_driverId").alias("entity_id"))
        .agg(F.sum(F.coalesce(number_text("points"), F.lit(0.0))).alias("round_points"))
    )
    published = (
        standings.where(F.col("kind") == "driver")
        .select("season", "round", "entity_id", number_text("points").alias("published_points"))
    )
    keys = published.select("season", "round", "entity_id").distinct()
    timeline = keys.join(per_round, ["season", "round", "entity_id"], "full_outer")
    w = (Window.partitionBy("season", "entity_id").orderBy("round")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = timeline.select(
        "season", "round", "entity_id",
        F.sum(F.coalesce(F.col("round_points"), F.lit(0.0))).over(w).alias("expected_points"))
    return (
        published.join(running, ["season", "round", "entity_id"], "left")
        .select("season", "round", F.col("entity_id").alias("driver_driverId"), "published_points",
                F.coalesce("expected_points", F.lit(0.0)).alias("expected_points"))
        .where(F.col("published_points").isNull()
               | (F.abs(F.col("published_points") - F.col("expected_points")) > tolerance))
    )


def standings_results_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the mismatch report as a Parquet table and return it."""
    from pitwall.session import job_dir
    df = standings_results_check(read_table(spark, base_dir, "standings"),
                                 read_table(spark, base_dir, "race_results"))
    path = job_dir(spark, "standings_mismatches", base_dir)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# --------------------------------------------------------------------- drivers

def clean_drivers(drivers: DataFrame) -> DataFrame:
    """Trimmed names, birth date as a date and empty codes as null."""
    code = F.regexp_replace(F.col("code"), r"^\s+|\s+$", "")
    return drivers.select(
        "driverId",
        F.regexp_replace("givenName", r"^\s+|\s+$", "").alias("given_name"),
        F.regexp_replace("familyName", r"^\s+|\s+$", "").alias("family_name"),
        iso_date("dateOfBirth").alias("date_of_birth"),
        "nationality",
        F.col("permanentNumber").cast("int").alias("permanent_number"),
        F.when(code != "", code).alias("code"),
    )


def clean_drivers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_drivers(read_table(spark, base_dir, "drivers"))


def driver_code_map(drivers: DataFrame) -> DataFrame:
    """Three-letter timing code -> driver id.

    Codes are not unique; the greatest driver id wins, which makes the choice
    independent of file order.  ``sharing`` says how many drivers use the code.
    """
    return (
        drivers.where(F.col("code").isNotNull() & (F.col("code") != ""))
        .groupBy("code")
        .agg(F.max("driverId").alias("driverId"), F.count(F.lit(1)).alias("sharing"))
    )


def driver_code_map_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_code_map(read_table(spark, base_dir, "drivers"))


# ------------------------------------------------------------ derived pre-race features

def qualifying_once(qualifying: DataFrame) -> DataFrame:
    """One row per driver and round: position, session times, best time and gap to pole.

    Of repeated rows the best placed one is kept whole.  ``best_s`` is the fastest
    of all the driver's times; the pole time is that of the driver in position 1,
    who need not have been the fastest of every session.  It is a per-round
    aggregate joined back, so a round with a very large field is not held in one
    window.
    """
    times = ["Q1_s", "Q2_s", "Q3_s"]
    rows = clean_qualifying(qualifying)
    best = (rows.groupBy(*RESULT_KEY)
            .agg(F.min(F.struct(F.col("quali_position").isNull().alias("unplaced"), "quali_position", *times)).alias("q"),
                 F.min(F.least(*times)).alias("best_s"))
            .select(*RESULT_KEY, "q.quali_position", *[f"q.{t}" for t in times], "best_s"))
    pole = best.where("quali_position = 1").groupBy("season", "round").agg(F.min("best_s").alias("pole_s"))
    gap = F.col("best_s") - F.col("pole_s")
    return (best.join(pole, ["season", "round"], "left")
            .withColumns({"gap_s": gap, "gap_pct": F.lit(100.0) * gap / F.col("pole_s")}))


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each driver's best qualifying time and its gap to the round's pole time."""
    return qualifying_once(qualifying).select(*RESULT_KEY, "best_s", "pole_s", "gap_s", "gap_pct")


def qualifying_gap_to_pole_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return qualifying_gap_to_pole(read_table(spark, base_dir, "qualifying"))


def race_results_once(results: DataFrame) -> DataFrame:
    """Cleaned race results, one whole row per driver and race.

    Of repeated rows that differ the best placed one is kept, then the one with
    most points.
    """
    rows = clean_results(results).where(F.col("driver_driverId").isNotNull())
    rest = [c for c in rows.columns if c not in RESULT_KEY]
    order = F.struct(F.col("position").isNull().alias("unplaced"), F.col("position").alias("place"),
                     (-F.coalesce("points", F.lit(0.0))).alias("fewer"), *rest)
    return rows.groupBy(*RESULT_KEY).agg(F.min(order).alias("r")).select(*RESULT_KEY, *[f"r.{c}" for c in rest])


def recent_form(rows: DataFrame, races: int = 3) -> DataFrame:
    """Form going into each race from the rows of :func:`race_results_once`.

    The window spans one driver's career, which is bounded by the number of races held.
    """
    w = Window.partitionBy("driver_driverId").orderBy("season", "round").rowsBetween(-races, -1)
    points = F.coalesce("points", F.lit(0.0))
    return rows.select(*RESULT_KEY, F.col("position").alias("finish_position"), points.alias("points"),
                       F.count(F.lit(1)).over(w).alias("form_races"),
                       F.avg("position").over(w).alias("form_mean_position"),
                       F.coalesce(F.sum(points).over(w), F.lit(0.0)).alias("form_points"))


def driver_recent_form(results: DataFrame, races: int = 3) -> DataFrame:
    """A driver's form going into each race: mean finish and points over their previous ``races`` races."""
    return recent_form(race_results_once(results), races)


def driver_recent_form_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_recent_form(read_table(spark, base_dir, "race_results"))


# ------------------------------------------------------------ expected-result SQL (DuckDB)

CLEAN_RESULTS_SQL = f"""
SELECT season, round, driver_driverId, constructor_constructorId,
       {Q.whole('position')} AS position, {Q.whole('grid')} AS grid, {Q.num('points')} AS points,
       {Q.whole('laps')} AS laps, {Q.whole('time_millis', 'BIGINT')} AS time_millis,
       {Q.whole('FastestLap_rank')} AS FastestLap_rank, {Q.whole('FastestLap_lap')} AS FastestLap_lap,
       {Q.iso_date('date')} AS race_date, {Q.duration('FastestLap_time_time')} AS fastest_lap_s,
       {Q.duration('time_time')} AS finish_time_s,
       CASE WHEN regexp_matches(positionText, '^[0-9]+$') THEN 1 ELSE 0 END AS is_classified,
       {Q.is_dnf('status')} AS is_dnf
FROM race_results WHERE result_kind = 'race'
"""

CLEAN_QUALIFYING_SQL = f"""
SELECT season, round, driver_driverId, {Q.whole('position')} AS quali_position,
       {Q.duration('Q1')} AS Q1_s, {Q.duration('Q2')} AS Q2_s, {Q.duration('Q3')} AS Q3_s
FROM qualifying
"""

DURATION_TEXT_SECONDS_SQL = f"""
WITH t AS (
  SELECT time_time AS text FROM race_results UNION ALL SELECT FastestLap_time_time FROM race_results
  UNION ALL SELECT Q1 FROM qualifying UNION ALL SELECT Q2 FROM qualifying UNION ALL SELECT Q3 FROM qualifying)
SELECT text, {Q.duration('text')} AS seconds, count(*) AS uses FROM t WHERE text IS NOT NULL GROUP BY text
"""

PIT_STOP_SUMMARY_SQL = f"""
SELECT season, round, driverId AS driver_driverId, count(stop) AS pitstop_count,
       coalesce(sum({Q.num('duration')}), 0.0) AS pit_duration_total_s, avg({Q.num('duration')}) AS pit_duration_mean_s,
       min({Q.num('lap')}) AS first_pit_lap
FROM pit_stops WHERE driverId IS NOT NULL GROUP BY ALL
"""

DRIVER_STANDINGS_PRE_SQL = f"""
SELECT season, round, entity_id AS driver_driverId,
  coalesce(lag({Q.num('points')}) OVER w, 0.0) AS driver_points_pre,
  coalesce(lag({Q.num('wins')}) OVER w, 0.0) AS driver_wins_pre,
  coalesce(lag({Q.num('position')}) OVER w, 99.0) AS driver_rank_pre
FROM standings WHERE kind = 'driver'
WINDOW w AS (PARTITION BY entity_id, season ORDER BY round)
"""

CONSTRUCTOR_STANDINGS_PRE_SQL = f"""
SELECT season, round, entity_id AS constructor_constructorId,
  coalesce(lag({Q.num('points')}) OVER w, 0.0) AS constructor_points_pre,
  coalesce(lag({Q.num('position')}) OVER w, 99.0) AS constructor_rank_pre
FROM standings WHERE kind = 'constructor'
WINDOW w AS (PARTITION BY entity_id, season ORDER BY round)
"""

DRIVER_CODE_MAP_SQL = """
SELECT code, max(driverId) AS driverId, count(*) AS sharing FROM drivers
WHERE code IS NOT NULL AND code <> '' GROUP BY code
"""

CLEAN_DRIVERS_SQL = f"""
SELECT driverId, {Q.trim_ws('givenName')} AS given_name, {Q.trim_ws('familyName')} AS family_name,
       {Q.iso_date('dateOfBirth')} AS date_of_birth, nationality, permanentNumber AS permanent_number,
       CASE WHEN {Q.trim_ws('code')} = '' THEN NULL ELSE {Q.trim_ws('code')} END AS code
FROM drivers
"""

DRIVER_SEASON_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM race_results WHERE result_kind = 'race' AND driver_driverId IS NOT NULL)
SELECT season, driver_driverId, count(*) AS starts,
  count(*) FILTER (WHERE {Q.num('position')} = 1) AS wins,
  count(*) FILTER (WHERE {Q.num('position')} BETWEEN 1 AND 3) AS podiums,
  CAST(sum({Q.is_dnf('status')}) AS BIGINT) AS dnfs,
  sum(coalesce({Q.num('points')}, 0.0)) AS points, min({Q.num('position')}) AS best_finish
FROM r GROUP BY ALL
"""

STANDINGS_RESULTS_CHECK_SQL = f"""
WITH res AS (SELECT season, round, driver_driverId, coalesce({Q.num('points')}, 0.0) AS p
             FROM (SELECT DISTINCT * FROM race_results WHERE driver_driverId IS NOT NULL)),
pub AS (SELECT season, round, entity_id AS driver_driverId, {Q.num('points')} AS published_points
        FROM standings WHERE kind = 'driver'),
chk AS (SELECT pub.*, (SELECT coalesce(sum(p), 0.0) FROM res WHERE res.season = pub.season
          AND res.driver_driverId = pub.driver_driverId AND res.round <= pub.round) AS expected_points FROM pub)
SELECT * FROM chk WHERE published_points IS NULL OR abs(published_points - expected_points) > 0.001
"""

QUALIFYING_GAP_TO_POLE_SQL = f"""
WITH q AS (SELECT season, round, driver_driverId, {Q.whole('position')} AS pos,
                  least({Q.duration('Q1')}, {Q.duration('Q2')}, {Q.duration('Q3')}) AS t FROM qualifying),
b AS (SELECT season, round, driver_driverId, min(pos) AS pos, min(t) AS best_s FROM q GROUP BY ALL),
p AS (SELECT season, round, min(best_s) AS pole_s FROM b WHERE pos = 1 GROUP BY ALL)
SELECT b.season, b.round, driver_driverId, best_s, pole_s, best_s - pole_s AS gap_s,
       100.0 * (best_s - pole_s) / pole_s AS gap_pct
FROM b LEFT JOIN p ON b.season = p.season AND b.round = p.round
"""

DRIVER_RECENT_FORM_SQL = f"""
WITH r AS (SELECT season, round, driver_driverId, {Q.whole('position')} AS finish_position,
                  coalesce({Q.num('points')}, 0.0) AS points
           FROM race_results WHERE result_kind = 'race' AND driver_driverId IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY season, round, driver_driverId
                                      ORDER BY {Q.whole('position')} NULLS LAST, coalesce({Q.num('points')}, 0.0) DESC) = 1)
SELECT *, count(*) OVER w AS form_races, avg(finish_position) OVER w AS form_mean_position,
       coalesce(sum(points) OVER w, 0.0) AS form_points
FROM r WINDOW w AS (PARTITION BY driver_driverId ORDER BY season, round ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""
