import os

import pytest

from pitwall.plans import identity
from tests.builders import laps_df
from tests.oracle_support import compare

JOBS = [(identity.lap_drivers_by_season_job, identity.LAP_DRIVERS_BY_SEASON_SQL),
        (identity.link_cars_by_lap_times_job, identity.LINK_CARS_BY_LAP_TIMES_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=["lap_drivers_by_season", "link_cars_by_lap_times"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, job, sql, folder):
    base = os.path.join(data_dir, folder)
    compare(job(spark, base), sql, base)


def test_drivers_who_share_a_code_are_told_apart_by_season_and_team(spark):
    laps = laps_df(spark, [dict(season=s, Driver=d, Team=t) for s, d, t in [
        (2023, "ALB", "Red"), (2024, "ALB", "Red"), (2024, "ALB", "Blue"), (2024, "ALB", "Nameless"), (2024, "", "Red"), (2024, "ZZZ", "Red")]])
    drivers = spark.createDataFrame([("albon", "ALB"), ("albers", "ALB"), ("none", ""), ("null", None)], "driverId string, code string")
    results = spark.createDataFrame([(2023, "albers", "blue"), (2024, "albon", "red"), (2024, "albon", "red"), (2024, "albers", "blue"),
                                     (2024, "none", "red")], "season int, driver_driverId string, constructor_constructorId string")
    teams = spark.createDataFrame([("red", "Red"), ("blue", "Blue"), ("x", "")], "constructorId string, name string")
    got = identity.lap_drivers_by_season(laps, drivers, results, teams).orderBy("lap_id").collect()
    assert [(r.driver_driverId, r.candidates) for r in got] == [
        (None, 1), ("albon", 2), ("albers", 2), (None, 2), (None, 0), (None, 0)]


def test_cars_are_recognised_by_their_times(spark):
    cars = {"1": [90_000, 91_000, 92_000], "2": [90_000, 95_000, None], "3": [80_000, None, None], "4": [80_000, None, None]}
    laps = laps_df(spark, [dict(session_type="R", DriverNumber=n, LapNumber=i, LapTime=t) for n, times in cars.items()
                           for i, t in enumerate(times, 1)] * 2)
    drivers = {"a": ["1:30.000", "1:31.000", "1:33"], "b": ["1:30.000", "1:35", "1:36"], "c": ["1:20.000", None, "x"]}
    timings = spark.createDataFrame([(2024, 1, d, str(i), t) for d, times in drivers.items() for i, t in enumerate(times, 1)],
                                    "season int, round int, driverId string, number string, time string")
    got = identity.link_cars_by_lap_times(laps, timings).orderBy("DriverNumber").collect()
    assert [tuple(r)[2:] for r in got] == [("1", "a", 3, 2, 2 / 3), ("2", "b", 2, 2, 1.0)]
