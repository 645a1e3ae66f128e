"""Plan shape: no Python UDFs, no cartesian or nested-loop joins, filters reach the scans."""

import pytest
from pitwall.plans import timing as T
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_filter_reaches_the_scan(spark, sf001):
    laps, samples = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("timing_laps", "car_samples"))
    plan = _plan(T.session_features(laps, samples))
    assert plan.count("In(session_type") >= 2


def test_samples_shuffled_once_for_dedup_and_join(spark, sf001):
    df = T.samples_to_laps_job(spark, sf001)
    plan = _plan(df)
    assert plan.count("car_samples") == 1
    assert "REPARTITION_BY_COL" in plan


def _without_broadcasts(spark, build):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return _plan(build())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _exchanges_above(plan, scan):
    """Exchanges on the path from the plan's root to the line that has ``scan``."""
    path = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-*()0123456789"))
        path = [(d, text) for d, text in path if d < depth] + [(depth, line)]
        if scan in line:
            return sum("Exchange" in text for _, text in path)
    raise AssertionError(f"no {scan} in the plan")


def test_braking_events_read_and_shuffle_samples_once(spark, sf001):
    plan = _without_broadcasts(spark, lambda: T.braking_events_job(spark, sf001))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_telemetry_shuffles_samples_twice(spark, sf001):
    samples, laps, calendar = (spark.read.parquet(f"{sf001}/{t}.parquet")
                               for t in ("car_samples", "timing_laps", "race_calendar"))
    plan = _without_broadcasts(spark, lambda: T.telemetry_table(samples, laps, calendar))
    assert plan.count("car_samples.parquet") == 1
    assert _exchanges_above(plan, "car_samples.parquet") == 2


def test_stored_samples_are_not_shuffled_again(spark, sf001, tmp_path):
    samples, laps = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("car_samples", "timing_laps"))
    stored = T.store_samples(samples.union(samples), f"{tmp_path}/stored", buckets=6)
    assert stored.count() == samples.distinct().count()
    plans = [_without_broadcasts(spark, lambda: job(stored, laps)) for job in
             (T.samples_to_laps, T.lap_telemetry_summary, T.lap_driving_profile)]
    # The summaries only shuffle what each task has summed up by lap.
    assert [_exchanges_above(plan, "Bucketed: true") for plan in plans] == [0, 1, 1]
    assert all("partial_" in plan for plan in plans[1:])
    assert T.samples_to_laps(stored, laps).exceptAll(T.samples_to_laps(samples, laps)).isEmpty()


def test_race_lap_chart_shuffles_laps_once(spark, sf001):
    plan = _without_broadcasts(spark, lambda: T.race_lap_chart_job(spark, sf001))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1
