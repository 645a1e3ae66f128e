"""Queries whose exact output is open: checked against their stated bounds and laws."""

import math
import os

from pyspark.sql import functions as F

from pitwall.plans import results as R
from pitwall.plans import timing as T
from tests.oracle_support import duck_rows


def test_dedup_results_keeps_one_whole_input_row(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_dir, folder)
        raw = spark.read.parquet(os.path.join(base, "race_results.parquet"))
        out = R.dedup_results(raw)
        key = ["season", "round", "result_kind", "driver_driverId"]
        assert out.groupBy(*key).count().where("count > 1").count() == 0
        assert out.agg(F.sum("copies")).first()[0] == raw.where(F.col("driver_driverId").isNotNull()).count()
        cols = key + ["constructor_constructorId", "position", "positionText", "points", "status"]
        assert out.select(*cols).exceptAll(raw.select(*cols)).count() == 0


def test_approx_distinct_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    got = {r.season: r for r in T.approx_distinct_cars_job(spark, base).collect()}
    _, exact = duck_rows("SELECT season, count(DISTINCT DriverNumber), count(DISTINCT Driver), count(*) "
                         "FROM car_samples GROUP BY season", base)
    assert set(got) == {e[0] for e in exact}
    for season, cars, codes, n in exact:
        r = got[season]
        assert abs(r.cars - cars) <= 0.05 * cars and abs(r.codes - codes) <= 0.05 * codes and r.samples == n


def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    got = T.approx_lap_time_quantiles_job(spark, base).collect()
    _, vals = duck_rows("SELECT season, round, session_type, Driver, list(LapTime / 1000.0 ORDER BY LapTime) "
                        f"FROM {T.Q.DISTINCT_LAPS} WHERE {T.Q.CLEAN_LAP} AND LapTime IS NOT NULL GROUP BY ALL", base)
    lists = {tuple(v[:4]): v[4] for v in vals}
    assert len(got) == len(lists)
    for r in got:
        xs = lists[(r.season, r["round"], r.session_type, r.Driver)]
        n = len(xs)
        assert r.laps == n
        tol = math.ceil(0.01 * n)
        for q, value in ((0.5, r.p50_s), (0.9, r.p90_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
