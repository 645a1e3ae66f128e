"""A task's share of the car data stays the same however large the table is."""

import tempfile

import pytest

from pitwall.plans import sessions, timing
from pitwall.streaming import jobs
from pitwall.streaming.io import table_stream
from tests.builders import plans_of


def refreshed(spark, tables):
    work = tempfile.mkdtemp()
    return jobs.refresh_features_on_arrival(spark, table_stream(spark, tables, "timing_laps"),
                                            table_stream(spark, tables, "car_samples"), f"{work}/out", f"{work}/checkpoint")


def added(spark, tables):
    laps, samples = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("timing_laps", "car_samples"))
    return sessions.incremental_session_features(spark, laps, samples, f"{tempfile.mkdtemp()}/out")


@pytest.mark.parametrize("job", [timing.session_features_job, timing.telemetry_table_job,
                                 added, refreshed])
def test_more_samples_make_more_tasks(spark, sf0001, monkeypatch, job):
    monkeypatch.setattr(timing, "SAMPLES_PER_TASK", 100)
    assert any("REPARTITION_BY_NUM" in plan for plan in plans_of(spark, lambda: job(spark, sf0001).collect()))


def test_new_sessions_are_picked_without_sorting_the_samples(spark, sf0001):
    """Also where Spark itself broadcasts nothing, as with many sessions."""
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = plans_of(spark, lambda: added(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert any("BroadcastHashJoin LeftSemi" in p for p in plans) and not any("SortMergeJoin LeftSemi" in p for p in plans)
