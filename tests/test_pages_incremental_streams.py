"""Saved-page parsing, the resumable feature job and streaming restarts."""

import datetime
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.plans import sessions as S
from pitwall.plans import timing as T
from pitwall.sources import pages as P
from pitwall.sources.tables import read_table
from pitwall.streaming import jobs as J
from pitwall.streaming.io import table_stream

PAGE_SCHEMA = ("page_id long, endpoint string, season int, round int, page_offset int, fetched_at timestamp_ntz, "
               "body string")


def _race_page(results):
    # Invented API response for the test.
    return json.dumps({"MRData": {"RaceTable": {"Races": [{
        "season": "2024", "round": "1", "raceName": "Test GP", "date": "2024-03-01",
        "Circuit": {"circuitId": "c1", "circuitName": "Ring", "Location": {"locality": "Town", "country": "Land"}},
        "Results": results}]}}})


def _pages(spark):
    t = datetime.datetime(2025, 1, 1)
    r1 = [{"number": "1", "position": "1", "positionText": "1", "points": "25", "Driver": {"driverId": "a"},
           "Constructor": {"constructorId": "t"}, "grid": "2", "laps": "50", "status": "Finished",
           "Time": {"millis": "100", "time": "1:00:00.0"}}]
    r2 = [dict(r1[0], points="18")]
    rows = [
        (1, "results", 2024, 1, 0, t, _race_page(r1)),
        (2, "results", 2024, 1, 0, t + datetime.timedelta(days=1), _race_page(r2)),   # later fetch wins
        (3, "results", 2024, 1, 0, t + datetime.timedelta(days=2), _race_page(r2)[:40]),  # truncated
        (4, "results", 2024, 2, 0, t, "null"),
        (5, "results", 2024, 3, 0, t, "<html><body>429</body></html>"),
        (6, "results", 2024, 4, 0, t, ""),
        (7, "results", 2024, 5, 0, t, json.dumps({"MRData": {"RaceTable": {"Races": []}}})),
        (8, "pitstops", 2024, 1, 0, t, _race_page([])),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_latest_usable_page_and_records(spark):
    pages = _pages(spark)
    chosen = P.latest_usable(pages)
    recs = P.result_records(chosen).collect()
    assert [(r.page_id, r.item_index, r.points, r.circuit_location, r.time_time) for r in recs] == [
        (2, 0, "18", "Town", "1:00:00.0")]
    latest = {(r.season, r["round"]): (r.page_id, r.fetches) for r in P.latest_page_per_key(pages).collect()
              if r.endpoint == "results"}
    assert latest == {(2024, 1): (2, 2), (2024, 5): (7, 1)}


def test_an_odd_field_costs_only_itself(spark):
    # Invented API responses for the test.
    t = datetime.datetime(2025, 1, 1)
    good = {"number": 7, "position": "1", "points": "25", "Driver": {"driverId": "a"}, "Constructor": {"constructorId": "t"}}
    odd = {**good, "Driver": "just text", "Time": ["x"]}
    page = _race_page([good, odd, {**good, "position": None}])
    bodies = [page, page.replace('"', "'"), page + "<html></html>", page + "] junk", page + "} junk", page + "," + page,
              page + ',"b":{}', "[]", '"MRData"', '{"a": 1}', '{"MRData": null}', '{"MRData": "text"}', json.dumps({"MRData": {"RaceTable": {"Races": {"season": "1"}}}}),
              f"  {page}\n"]
    pages = spark.createDataFrame([(i, "results", 2024, i, 0, t, b) for i, b in enumerate(bodies)], PAGE_SCHEMA)
    rows = P.result_records(P.latest_usable(pages, "results")).where("page_id = 0").orderBy("item_index").collect()
    assert [(r.driver_driverId, r.number, r.position, r.points, r.time_time) for r in rows] == [
        ("a", "7", "1", "25", None), (None, "7", "1", "25", None), ("a", "7", None, "25", None)]
    reasons = {r.page_id: r.reason for r in P.quarantine_bad_pages(pages).collect()}
    assert reasons == {i: "unparsable" for i in range(1, 10)} | {i: "no_records" for i in range(10, 13)}


def test_a_page_may_repeat_keys(spark):
    # Invented API response for the test.
    page = _race_page([{"number": "1", "points": "25"}]).replace('"number"', '"grid": "3", "grid": "4", "number"')
    t = datetime.datetime(2025, 1, 1)
    pages = spark.createDataFrame([(1, "results", 2024, 1, 0, t, page.replace("25", "24")),
                                   (2, "results", 2024, 1, 0, t, page)], PAGE_SCHEMA)
    assert [(r.page_id, r.points) for r in P.result_records(P.latest_usable(pages)).collect()] == [(2, "25")]


def test_lap_and_circuit_pages(spark):
    # Invented API responses for the test.
    t = datetime.datetime(2025, 1, 1)
    timing = [{"driverId": "a", "position": "1", "time": "1:30.1"}, {"driverId": "b"}]
    laps = {"MRData": {"RaceTable": {"Races": [{"raceName": "GP", "Circuit": {"circuitId": "c", "Location": "a town"}, "Laps": [
        {"number": "1", "Timings": timing}, {"number": "2"}, {"number": "3", "Timings": timing[:1]}]}]}}}
    circuits = {"MRData": {"CircuitTable": {"Circuits": [{"circuitId": "x", "Location": {"lat": "1", "country": "É, b"}},
                                                         {"circuitId": "y", "Location": "text"}, {"url": "u"}]}}}
    pages = spark.createDataFrame([(1, "laps", 2024, 1, 0, t, json.dumps(laps)),
                                   (2, "circuits", None, None, 0, t, json.dumps(circuits))], PAGE_SCHEMA)
    rows = P.lap_records(P.latest_usable(pages, "laps")).orderBy("lap_index", "item_index").collect()
    assert [(r.lap_index, r.item_index, r.number, r.driverId, r.time, r.circuit_id, r.circuit_location) for r in rows] == [
        (0, 0, "1", "a", "1:30.1", "c", None), (0, 1, "1", "b", None, "c", None), (2, 0, "3", "a", "1:30.1", "c", None)]
    rows = P.circuit_records(P.latest_usable(pages, "circuits")).orderBy("item_index").collect()
    assert [(r.circuitId, r.Location_lat, r.Location_country) for r in rows] == [("x", "1", "É, b"), ("y", None, None),
                                                                                 (None, None, None)]


def test_quarantine_reasons(spark):
    got = {r.page_id: r.reason for r in P.quarantine_bad_pages(_pages(spark)).collect()}
    assert got == {3: "unparsable", 4: "unparsable", 5: "unparsable", 6: "unparsable", 7: "no_records",
                   8: "no_records"}


def test_ingest_all_counts_match_queries(spark, sf001):
    from pitwall.plans import ingest as I
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "api")
    pages = read_table(spark, sf001, "race_pages")
    first = {r.table_name: r.rows for r in I.ingest_all_pages(spark, pages, out).collect()}
    again = {r.table_name: r.rows for r in I.ingest_all_pages(spark, pages, out).collect()}
    assert first == again
    assert first["results"] == I.ingest_result_pages_job(spark, sf001).count()
    assert first["rejects"] == I.quarantine_bad_pages_job(spark, sf001).count()


def _rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_incremental_features_two_runs_equal_one(spark, sf001):
    laps = read_table(spark, sf001, "timing_laps")
    samples = read_table(spark, sf001, "car_samples")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "features")
    first_season = laps.agg(F.min("season")).first()[0]
    part1 = S.incremental_session_features(spark, laps.where(F.col("season") == first_season),
                                           samples.where(F.col("season") == first_season), out)
    n1 = part1.count()
    full = S.incremental_session_features(spark, laps, samples, out)
    want = _rounded(T.session_features(laps, samples).collect())
    assert 0 < n1 < len(want)
    assert _rounded(full.collect()) == want
    again = S.incremental_session_features(spark, laps, samples, out)
    assert _rounded(again.collect()) == want


def _split_table(spark, src, name, parts, dest):
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    chunks = df.randomSplit([1.0] * parts, seed=11)
    for i, c in enumerate(chunks):
        c.write.parquet(os.path.join(dest, f"{name}.parquet", f"part{i:02d}"))


def test_stream_restart_neither_loses_nor_double_counts(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-")
    inbox = os.path.join(work, "in")
    samples = spark.read.parquet(os.path.join(sf001, "car_samples.parquet"))
    chunks = samples.randomSplit([1.0, 1.0, 1.0], seed=3)
    target = os.path.join(inbox, "car_samples.parquet")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    laps = spark.read.parquet(os.path.join(sf001, "timing_laps.parquet"))
    chunks[0].write.parquet(os.path.join(target, "a"))
    J.stream_lap_telemetry(spark, table_stream(spark, inbox, "car_samples"), laps, out, ckpt)
    chunks[1].unionByName(chunks[0].limit(50)).write.parquet(os.path.join(target, "b"))   # late copies of old rows
    chunks[2].write.parquet(os.path.join(target, "c"))
    got = J.stream_lap_telemetry(spark, table_stream(spark, inbox, "car_samples", max_files_per_trigger=1), laps, out,
                                 ckpt)
    want = T.lap_telemetry_summary(samples, laps)
    assert _rounded(got.collect()) == _rounded(want.collect())
    assert not os.path.exists(f"{ckpt}/state")  # samples are kept in tables


def test_stream_dedup_and_rain_onsets_over_split_input(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-")
    for name in ("car_samples", "weather"):
        _split_table(spark, sf001, name, 3, work)
    dedup = J.stream_sample_dedup(spark, table_stream(spark, work, "car_samples", 1), os.path.join(work, "d"),
                                  os.path.join(work, "dc"))
    assert dedup.count() == spark.read.parquet(os.path.join(sf001, "car_samples.parquet")).distinct().count()
    onsets = J.stream_rain_onsets(spark, table_stream(spark, work, "weather", 1), os.path.join(work, "r"),
                                  os.path.join(work, "rc"))
    from tests.oracle_support import duck_rows
    _, want = duck_rows(J.STREAM_RAIN_ONSETS_SQL, sf001)
    assert sorted((r.season, r["round"], r.session_type, r.time_s) for r in onsets.collect()) == sorted(
        (w[0], w[1], w[2], w[3]) for w in want)


def test_late_older_page_never_overwrites_newer(spark):
    work = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(work, "race_pages.parquet")
    t = datetime.datetime(2025, 1, 1)
    # Invented result pages: the newer fetch arrives first, the older one later.
    newer = [{"position": "1", "points": "25", "Driver": {"driverId": "a"}, "Constructor": {"constructorId": "t"}}]
    older = [{"position": "2", "points": "18", "Driver": {"driverId": "a"}, "Constructor": {"constructorId": "t"}},
             {"position": "3", "points": "15", "Driver": {"driverId": "b"}, "Constructor": {"constructorId": "t"}}]
    spark.createDataFrame([(2, "results", 2024, 1, 0, t + datetime.timedelta(days=3), _race_page(newer))],
                          PAGE_SCHEMA).write.parquet(os.path.join(folder, "first"))
    out, rej, ckpt = (os.path.join(work, n) for n in ("out", "rej", "ckpt"))
    J.stream_results_upsert(spark, table_stream(spark, work, "race_pages"), out, rej, ckpt)
    spark.createDataFrame([(1, "results", 2024, 1, 0, t, _race_page(older)),
                           (3, "results", 2024, 2, 0, t, "<html>busy</html>")],
                          PAGE_SCHEMA).write.parquet(os.path.join(folder, "second"))
    got = J.stream_results_upsert(spark, table_stream(spark, work, "race_pages"), out, rej, ckpt)
    rows = {r.driver_driverId: (r.page_id, r.points) for r in got.collect()}
    assert rows == {"a": (2, "25"), "b": (1, "15")}
    assert [r.page_id for r in spark.read.parquet(rej).collect()] == [3]


def test_features_follow_laps_and_samples_in_any_order(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-")
    laps, samples = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("timing_laps", "car_samples"))
    out, ckpt = os.path.join(work, "features"), os.path.join(work, "ckpt")

    def arrive(table, name, rows):
        rows.coalesce(1).write.parquet(os.path.join(work, f"{table}.parquet", name))

    def refreshed():
        streams = [table_stream(spark, work, t, 1) for t in ("timing_laps", "car_samples")]
        return J.refresh_features_on_arrival(spark, *streams, out, ckpt)

    def files(season):
        root = os.path.join(out, "features", f"season={season}")
        return {f for _, _, names in os.walk(root) for f in names}

    arrive("timing_laps", "a", laps.where("lap_id % 3 > 0 AND season = 2018"))
    arrive("car_samples", "a", samples.where("SessionTime % 2 = 0"))
    early = refreshed()
    assert {r.season for r in early.collect()} == {2018}
    arrive("timing_laps", "b", laps.where("season = 2024"))  # after their samples, and after other features were written
    before = files(2018)
    refreshed()
    assert files(2018) == before
    arrive("car_samples", "b", samples.where("SessionTime % 2 = 1"))
    arrive("timing_laps", "c", laps.where("lap_id % 3 < 2 AND season = 2018"))  # a third of them for the second time
    want = _rounded(T.session_features(laps, samples).collect())
    assert _rounded(refreshed().collect()) == want and want
    assert _rounded(refreshed().collect()) == want


def test_upsert_table_is_compacted_and_survives_an_interrupted_run(spark):
    from pitwall.streaming.io import _current_side, compact, current_rows, table_stream, upsert_stream
    work = tempfile.mkdtemp(prefix="run-")
    folder, out, ckpt = (os.path.join(work, n) for n in ("t.parquet", "out", "ckpt"))
    schema = "k int, v int"

    def arrive(name, rows):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, name))

    def run():
        rows = table_stream(spark, work, "t", 1).groupBy("k").agg(F.max("v").alias("v"))
        return sorted(map(tuple, upsert_stream(rows, out, ["k"], schema, ckpt, "upsert_test").collect()))

    arrive("a", [(1, 1), (2, 1)])
    arrive("b", [(1, 5)])
    assert run() == [(1, 5), (2, 1)]
    side, other, versions = _current_side(spark, out)
    assert len(versions) == 1
    arrive("c", [(3, 1), (2, 9)])
    assert run() == [(1, 5), (2, 9), (3, 1)]
    side, other, versions = _current_side(spark, out)
    # A table that was being written when the run was lost has no success marker and doesn't count.
    os.rename(os.path.join(side, "_SUCCESS"), os.path.join(side, "_LOST"))
    assert _current_side(spark, out)[0] == other
    assert sorted(map(tuple, current_rows(spark, out, ["k"], schema).collect())) == [(1, 5), (2, 9), (3, 1)]
    compact(spark, out, ["k"], schema)
    assert _current_side(spark, out)[0] == side and run() == [(1, 5), (2, 9), (3, 1)]


def test_rain_alerts_are_appended_once(spark):
    work = tempfile.mkdtemp(prefix="run-")
    schema = ("season int, round int, session_type string, Time long, AirTemp double, Humidity double, Pressure double, "
              "TrackTemp double, Rainfall boolean, WindDirection int, WindSpeed double")

    def arrive(name, readings):
        rows = [(2024, 1, "R", t * 1000, 20.0, 50.0, 1000.0, None, wet, 0, 1.0) for t, wet in readings]
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(work, "weather.parquet", name))
        return J.stream_rain_onsets(spark, table_stream(spark, work, "weather"), os.path.join(work, "out"),
                                    os.path.join(work, "ckpt"))

    def alerts():
        return sorted((r._batch, r.time_s) for r in spark.read.parquet(os.path.join(work, "out", "alerts")).collect())

    assert [r.time_s for r in arrive("a", [(10, True), (20, False), (30, True), (30, True)]).collect()] == [10.0, 30.0]
    arrive("b", [(50, True), (40, False)])
    assert alerts() == [(0, 10.0), (0, 30.0), (1, 50.0)]
    # A late wet reading shows that it had been raining: the result loses an onset, the alerts keep it.
    late = arrive("c", [(25, True), (5, True)])
    assert sorted(r.time_s for r in late.collect()) == [5.0, 25.0, 50.0]
    assert alerts() == [(0, 10.0), (0, 30.0), (1, 50.0), (2, 5.0), (2, 25.0)]


def test_export_rerun_leaves_no_old_tables(spark, sf0001):
    t = {n: read_table(spark, sf0001, n) for n in ("race_calendar", "timing_laps", "car_samples", "weather")}
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "export")
    first = {r.table_name: r.rows for r in S.export_sessions(spark, *t.values(), out).collect()}
    assert first["laps"] > 0 and first["telemetry"] > 0
    again = {r.table_name: r.rows for r in S.export_sessions(spark, *t.values(), out, 1950, 1950).collect()}
    assert again == {"laps": 0, "telemetry": 0, "weather": 0}
    assert not [f for _, _, files in os.walk(out) for f in files if f.endswith(".parquet")]


@pytest.mark.parametrize("job", [J.stream_minute_speed, J.stream_session_top_speed, J.stream_sample_dedup])
def test_sample_streams_keep_rows_in_tables_not_in_state(spark, sf001, job):
    """Samples delivered again in a later batch count once, also with nulls, and no state is held for them."""
    work = tempfile.mkdtemp()
    samples = spark.read.parquet(f"{sf001}/car_samples.parquet").where("season = 2018").limit(3000).localCheckpoint()
    odd = samples.limit(50).withColumns({"season": F.lit(None).cast("int"), "Speed": F.lit(float("nan")), "X": F.lit(-0.0)})
    for part in (samples.limit(1000).union(odd), samples, odd):
        part.coalesce(1).write.mode("append").parquet(f"{work}/car_samples.parquet")
    got = job(spark, table_stream(spark, work, "car_samples", 1), f"{work}/out", f"{work}/checkpoint")
    once = samples.union(odd).distinct()
    if job is J.stream_sample_dedup:
        assert got.count() == once.count() and got.exceptAll(once).isEmpty()
        assert {str(r.X) for r in got.where("season IS NULL").collect()} == {"-0.0"}
    else:
        assert got.agg(F.sum("samples")).first()[0] == once.count()
        assert got.select(got.columns[:4]).distinct().count() == got.count()
    assert not os.path.exists(f"{work}/checkpoint/state")
