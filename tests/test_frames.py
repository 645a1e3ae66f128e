"""Generic frame operators."""

import datetime
import json

from pyspark.sql import functions as F

from pitwall.operators.frames import (drop_nulls, fill_nulls, head, interval_seconds, keep_first, scope_filter,
                                      select_present, sort_nulls_last, union_all_by_name)
from pitwall.sources import pages as P
from pitwall.sources.tables import read_sessions


def test_fill_leaves_text_and_drop_then_works(spark):
    df = spark.createDataFrame([(None, None), (1.0, "x")], "v double, s string")
    filled = fill_nulls(df, 0)
    assert sorted(filled.collect(), key=str) == sorted([(0.0, None), (1.0, "x")], key=str)
    assert drop_nulls(filled).collect() == [(1.0, "x")]
    assert drop_nulls(filled, ["v"]).count() == 2


def test_union_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([(1, "a")], "k int, x string")
    b = spark.createDataFrame([(1,), (1,)], "k int")
    assert sorted(union_all_by_name([a, b]).collect(), key=str) == sorted([(1, "a"), (1, None), (1, None)], key=str)


def test_keep_first_sort_and_head(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (2, None, "n"), (2, 5, "e")], "k int, o int, v string")
    assert sorted(keep_first(df, ["k"], [F.col("o").asc_nulls_last()]).collect()) == [(1, 1, "a"), (2, 5, "e")]
    assert [r.v for r in sort_nulls_last(df, ["o"]).collect()] == ["a", "c", "e", "n"]
    assert [r.v for r in head(df, [F.col("v")], 2).collect()] == ["a", "c"]


def test_scope_and_channels(spark):
    df = spark.createDataFrame([(2018, "FP1", 1.0), (2020, "Q", 2.0), (2024, "R", 3.0)],
                               "season int, session_type string, Speed double")
    assert [r.season for r in scope_filter(df, 2019, 2024, ["Q", "R"]).collect()] == [2020, 2024]
    assert select_present(df, ["Speed", "X", "season"]).columns == ["Speed", "season"]


def test_interval_seconds(spark):
    df = spark.createDataFrame([(datetime.timedelta(minutes=1, seconds=29, microseconds=374000),)], "d interval day to second")
    assert df.select(interval_seconds("d")).first()[0] == 89.374


def test_read_sessions_pushes_filters(spark, sf001):
    df = read_sessions(spark, sf001, "timing_laps", 2018, 2018, ["FP2"])
    assert df.select("season", "session_type").distinct().collect() == [(2018, "FP2")]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "session_type" in plan


def test_season_and_circuit_pages(spark):
    # Invented API responses for the test.
    body_s = json.dumps({"MRData": {"SeasonTable": {"Seasons": [{"season": "2023", "url": "u1"}, {"season": "2024"}]}}})
    body_c = json.dumps({"MRData": {"CircuitTable": {"Circuits": [{"circuitId": "ring", "circuitName": "Ring, North",
                                                                   "Location": {"lat": "50.3", "country": "Land"}}]}}})
    t = datetime.datetime(2025, 1, 1)
    pages = spark.createDataFrame([(1, "seasons", None, None, 0, t, body_s), (2, "circuits", None, None, 0, t, body_c)],
                                  "page_id long, endpoint string, season int, round int, page_offset int, "
                                  "fetched_at timestamp_ntz, body string")
    chosen = P.latest_usable(pages)
    assert [tuple(r) for r in P.season_records(chosen).orderBy("item_index").collect()] == [
        (1, 0, "2023", "u1"), (1, 1, "2024", None)]
    c = P.circuit_records(chosen).first()
    assert (c.circuitName, c.Location_lat, c.Location_long, c.Location_country) == ("Ring, North", "50.3", None, "Land")
    assert P.quarantine_bad_pages(pages).count() == 0
