"""Hand-built cases for the lap and car-data operators."""

import math

from pyspark.sql import functions as F

from pitwall.plans import timing as T
from tests.builders import laps_df, samples_df


def test_lap_time_stats_three_clean_laps(spark):
    laps = laps_df(spark, [
        dict(LapNumber=1, LapTime=90_000), dict(LapNumber=2, LapTime=92_000),
        dict(LapNumber=3, LapTime=None, Sector1Time=None),
        dict(LapNumber=4, TrackStatus="12"),          # not green: left out
        dict(LapNumber=5, PitInTime=5_000),           # pit lap: left out
        dict(Driver="BBB", DriverNumber="2", LapNumber=1), dict(Driver="BBB", DriverNumber="2", LapNumber=2),
    ])
    rows = {r.driver_id: r for r in T.lap_time_stats(laps).collect()}
    assert set(rows) == {"AAA"}
    r = rows["AAA"]
    assert (r.best_lap_s, r.mean_lap_s, r.lap_count) == (90.0, 91.0, 3)
    assert math.isclose(r.lap_consistency, math.sqrt(2))
    assert r.mean_s1 == 30.0


def test_repeated_lap_ids_count_once(spark):
    laps = laps_df(spark, [dict(LapNumber=n) for n in (1, 2, 3)])
    doubled = laps.unionByName(laps)
    assert T.lap_time_stats(doubled).first().lap_count == 3
    assert T.clean_laps(doubled).count() == 3


def test_clean_lap_rule(spark):
    laps = laps_df(spark, [dict(TrackStatus="1"), dict(TrackStatus="12"), dict(TrackStatus=" 1"),
                           dict(TrackStatus=None), dict(PitOutTime=3), dict(LapTime=None)])
    assert sorted(r.lap_id for r in T.clean_laps(laps).collect()) == [1, 6]


def test_laps_weigh_equally_in_throttle(spark):
    laps = laps_df(spark, [dict(LapNumber=1, LapStartTime=0, Time=10_000),
                           dict(LapNumber=2, LapStartTime=10_000, Time=20_000),
                           dict(LapNumber=3, LapStartTime=20_000, Time=30_000)])
    samples = samples_df(spark, [dict(SessionTime=1_000, Throttle=100.0)]
                         + [dict(SessionTime=t, Throttle=0.0) for t in (11_000, 12_000, 13_000)])
    r = T.session_features(laps, samples).first()
    assert r.mean_throttle == 50.0
    assert r.lap_count == 3


def test_group_without_samples_keeps_row(spark):
    laps = laps_df(spark, [dict(LapNumber=n, LapStartTime=n * 100_000, Time=n * 100_000 + 90_000) for n in (1, 2, 3)])
    samples = samples_df(spark, [dict(SessionTime=5, DriverNumber="9")])
    r = T.session_features(laps, samples).first()
    assert r.mean_throttle is None and r.max_speed is None and r.lap_count == 3


def test_lap_distance_integrates_speed(spark):
    laps = laps_df(spark, [dict(LapStartTime=0, Time=10_000)])
    samples = samples_df(spark, [dict(SessionTime=500, Speed=36.0), dict(SessionTime=1_000, Speed=72.0),
                                 dict(SessionTime=1_500, Speed=float("nan"))])
    got = [(r.time_s, round(r.distance_m, 9)) for r in T.lap_distance(samples, laps).orderBy("SessionTime").collect()]
    assert got == [(0.5, 5.0), (1.0, 15.0), (1.5, 15.0)]


def test_samples_follow_half_open_lap_spans(spark):
    laps = laps_df(spark, [dict(LapNumber=1, LapStartTime=0, Time=1_000), dict(LapNumber=2, LapStartTime=1_000, Time=2_000)])
    samples = samples_df(spark, [dict(SessionTime=0), dict(SessionTime=999), dict(SessionTime=1_000),
                                 dict(SessionTime=2_000), dict(SessionTime=500, DriverNumber="7")])
    got = sorted((r.SessionTime, r.lap_number) for r in T.samples_to_laps(samples, laps).collect())
    assert got == [(0, 1), (999, 1), (1_000, 2)]


def test_long_lap_spanning_many_bins(spark):
    laps = laps_df(spark, [dict(LapStartTime=0, Time=10 * T.LAP_BIN_MS + 7)])
    samples = samples_df(spark, [dict(SessionTime=t) for t in (0, 3 * T.LAP_BIN_MS + 1, 10 * T.LAP_BIN_MS + 6,
                                                              10 * T.LAP_BIN_MS + 7)])
    assert T.samples_to_laps(samples, laps).count() == 3


def test_weather_asof_takes_whole_reading(spark):
    laps = laps_df(spark, [dict(LapStartTime=50), dict(LapStartTime=100), dict(LapStartTime=250),
                           dict(LapStartTime=10 ** 9)])
    weather = spark.createDataFrame(
        [(2024, 1, "FP2", 100, 20.0, None, 50.0, False, 1.0),
         (2024, 1, "FP2", 60, 19.0, 30.0, 40.0, True, 2.0),
         (2024, 1, "FP2", 200, 21.0, 31.0, None, False, 3.0),
         (2024, 1, "R", 10, 99.0, 99.0, 99.0, True, 9.0)],
        "season int, round int, session_type string, Time long, AirTemp double, TrackTemp double, "
        "Humidity double, Rainfall boolean, WindSpeed double")
    got = {r.lap_id: r for r in T.lap_weather_asof(laps, weather).collect()}
    assert got[1].weather_time is None and got[1].AirTemp is None
    assert got[2].weather_time == 0.1 and got[2].TrackTemp is None   # not filled from the older reading
    assert got[3].weather_time == 0.2 and got[3].Humidity is None
    assert got[4].weather_time == 0.2


def test_stints_and_compound_mode(spark):
    laps = laps_df(spark, [dict(LapNumber=1, PitOutTime=5, Compound="soft "), dict(LapNumber=2, Compound="SOFT"),
                           dict(LapNumber=3, Compound="MEDIUM"), dict(LapNumber=4, PitOutTime=9, Compound="HARD"),
                           dict(LapNumber=5, Compound="MEDIUM"), dict(LapNumber=6, Compound=None)])
    got = [(r.stint, r.first_lap, r.last_lap, r.laps, r.compound)
           for r in T.tyre_stints(laps).orderBy("stint").collect()]
    assert got == [(1, 1, 3, 3, "SOFT"), (2, 4, 6, 3, "HARD")]


def test_stint_slope(spark):
    laps = laps_df(spark, [dict(session_type="R", LapNumber=n, TyreLife=float(n), LapTime=90_000 + 100 * n)
                           for n in range(1, 6)])
    r = T.stint_degradation(laps).first()
    assert r.laps_used == 5 and math.isclose(r.slope_s_per_lap, 0.1) and math.isclose(r.mean_lap_s, 90.3)


def test_braking_runs(spark):
    pattern = [False, True, True, False, True, False, True, True, True]
    samples = samples_df(spark, [dict(SessionTime=i * 100, Brake=b) for i, b in enumerate(pattern)])
    r = T.braking_events(samples).first()
    assert (r.events, r.brake_samples, r.longest_ms) == (3, 6, 200)


def test_race_lap_chart_orders_by_lap_end(spark):
    laps = laps_df(spark, [dict(session_type="R", DriverNumber="1", Time=1_000), dict(session_type="R", DriverNumber="2", Time=900),
                           dict(session_type="R", DriverNumber="3", Time=900)])
    got = [(r.DriverNumber, r.running_position, r.gap_to_leader_s)
           for r in T.race_lap_chart(laps).orderBy("running_position").collect()]
    assert got == [("2", 1, 0.0), ("3", 2, 0.0), ("1", 3, 0.1)]


def test_speed_trap_top_three_with_ties(spark):
    laps = laps_df(spark, [dict(DriverNumber=str(n), SpeedST=float(300 + n % 3)) for n in range(1, 8)])
    got = [(r.rank, r.DriverNumber) for r in T.speed_trap_leaders(laps).orderBy("rank").collect()]
    assert got == [(1, "2"), (2, "5"), (3, "1")]


def test_track_status_digits(spark):
    laps = laps_df(spark, [dict(TrackStatus="1"), dict(TrackStatus="12"), dict(TrackStatus=None), dict(TrackStatus="4")])
    got = {r.status_digit: (r.laps, r.share) for r in T.track_status_summary(laps).collect()}
    assert got == {"1": (2, 0.5), "2": (1, 0.25), "4": (1, 0.25)}


def test_compound_median_even_count(spark):
    laps = laps_df(spark, [dict(LapTime=t) for t in (90_000, 91_000, 95_000, 99_000)])
    r = T.compound_pace(laps).first()
    assert (r.laps, r.median_lap_s) == (4, 93.0)


def test_results_unchanged_by_repartition(spark, sf001):
    from pitwall.sources.tables import read_table
    laps = read_table(spark, sf001, "timing_laps")
    samples = read_table(spark, sf001, "car_samples")
    def rounded(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
    a = rounded(T.session_features(laps, samples))
    b = rounded(T.session_features(laps.repartition(7, "lap_id"), samples.repartition(5)))
    assert a == b


def test_gear_shares_sum_to_one(spark, sf001):
    from pitwall.sources.tables import read_table
    g = T.gear_usage(read_table(spark, sf001, "car_samples"))
    sums = g.groupBy(*T.CAR_KEY).agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_bin_width_does_not_change_results(spark, sf001):
    from pitwall.sources.tables import read_table
    laps = read_table(spark, sf001, "timing_laps")
    samples = read_table(spark, sf001, "car_samples")
    a = sorted(T.samples_to_laps(samples, laps).collect())
    b = sorted(T.samples_to_laps(samples, laps, bin_size=7_000).collect())
    c = sorted(T.samples_to_laps(samples, laps, bin_size=3_600_000).collect())
    assert a == b == c


def test_telemetry_without_positions(spark, sf0001):
    samples, laps, calendar = (spark.read.parquet(f"{sf0001}/{t}.parquet")
                               for t in ("car_samples", "timing_laps", "race_calendar"))
    from pitwall.plans.timing import telemetry_table
    full, bare = telemetry_table(samples, laps, calendar), telemetry_table(samples.drop("X", "Y", "Z"), laps, calendar)
    assert bare.schema == full.schema and bare.count() == full.count() and bare.where("X IS NOT NULL").isEmpty()
