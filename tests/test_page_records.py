import datetime
import json
import os

import pyarrow as pa
import pytest

from pitwall.plans import ingest, records
from pitwall.sources import page_records
from pitwall.sources.page_records import mended, records_of

PAGE_SCHEMA = ("page_id long, endpoint string, season int, round int, page_offset int, fetched_at timestamp_ntz, body string")
FIRST = datetime.datetime(2025, 1, 1)


def race_page(array, items, **race):
    # Invented API response for the test.
    return json.dumps({"MRData": {"RaceTable": {"Races": [{"raceName": "GP", "Circuit": {"circuitId": "c"}, array: items, **race}]}}})


def rows_of(df):
    return {tuple(r)[:4]: tuple(r)[4:] for r in df.collect()}


def test_fields_that_only_some_pages_have_are_exported_unchanged(spark, tmp_path):
    # Invented API responses for the test.
    odd = ' two\nlines, "quoted" \\ and\r\nspaces '
    pages = [(1, "results", 2024, 1, 0, race_page("Results", [
                {"number": "01", "Driver": {"driverId": "a", "Names": {"given": odd}}, "Time": {"millis": "7"}, "season": "x", "none": None},
                {"AverageSpeed": {"units": "kph"}, "tags": [1.50, {"b": "c"}], "ok": True, "empty": ""}])),
             (2, "results", 2024, 2, 0, race_page("Results", [{"Driver": "text"}], raceName=None)),
             (3, "results", 2024, 2, 0, "<html>"),
             (4, "laps", 2024, 1, 0, race_page("Laps", [{"number": "9", "Timings": [{"driverId": "a"}, {"driverId": "b"}]}])),
             (5, "constructors", None, None, 0, json.dumps({"MRData": {"ConstructorTable": {"Constructors": [{"name": "É"}]}}}))]
    frame = spark.createDataFrame([(*p[:5], FIRST, p[5]) for p in pages], PAGE_SCHEMA)
    race = {"season": "2024", "raceName": "GP", "circuit_id": "c"}
    want = {("Results", 1, 0): {**race, "round": "1", "number": "01", "driver_driverId": "a", "driver_Names_given": odd, "time_millis": "7"},
            ("Results", 1, 1): {**race, "round": "1", "avgSpeed_units": "kph", "tags": '[1.5,{"b":"c"}]', "ok": "true"},
            ("Results", 2, 0): {"season": "2024", "round": "2", "circuit_id": "c", "Driver": "text"},
            ("Laps", 4, 0): {**race, "round": "1", "number": "9", "driverId": "a"},
            ("Laps", 4, 1): {**race, "round": "1", "number": "9", "driverId": "b"},
            ("Constructors", 5, 0): {"name": "É"}}
    out = f"{tmp_path}/export"
    for pages_now in (frame.limit(2), frame):
        columns = records.export_api_tables(spark, pages_now, out)
    got = rows_of(records.exported_fields(spark, out, columns))
    assert got == {(*key, c): (v,) for key, fields in want.items() for c, v in fields.items()}
    assert sorted(os.listdir(out)) == ["Constructors", "Laps", "Results", "records", "rejects"]
    assert [r.page_id for r in spark.read.parquet(f"{out}/rejects").collect()] == [3]


@pytest.mark.parametrize("job,table", [
    (ingest.ingest_result_pages_job, "Results"), (ingest.ingest_lap_pages_job, "Laps"),
    (ingest.ingest_circuit_pages_job, "Circuits"), (ingest.ingest_pitstop_pages_job, "PitStops")])
def test_export_holds_what_the_typed_tables_hold(spark, sf0001, job, table):
    exported = {}
    for _, page, index, column, value in records.record_fields(
            records.page_records(records.P.latest_bodies(records.all_pages(spark, sf0001)))).where(f"table_name = '{table}'").collect():
        exported.setdefault(page, {}).setdefault(index, {})[column] = value
    places = {"page_id", "race_index", "lap_index", "item_index"}
    typed = [r.asDict() for r in job(spark, sf0001).collect()]
    assert len(typed) == sum(map(len, exported.values())) > 0
    for row in typed:
        fields = {c: str(v) for c, v in row.items() if c not in places and v not in (None, "")}
        assert any(fields.items() <= record.items() for record in exported[row["page_id"]].values())


def test_changes_between_fetches(spark):
    # Invented API responses for the test.
    def stops(*durations):
        return race_page("PitStops", [{"driverId": "a", "stop": "1", "duration": d} for d in durations])
    bodies = [stops("20", "30"), stops("20", None), stops("20", None), "cut", stops("21", "", "40"), race_page("PitStops", [{"stop": "1"}])]
    pages = [(i, "pitstops", 2024, 1, 0, FIRST + datetime.timedelta(days=i // 2), b) for i, b in enumerate(bodies)]
    pages += [(9, "pitstops", 2024, 2, 0, FIRST, bodies[0])]
    log = records.change_log(spark.createDataFrame(pages, PAGE_SCHEMA)).collect()
    assert sorted((r.page_id, r.record_index, r.column_name, r.old_value, r.new_value) for r in log) == [
        (1, 1, "duration", "30", None), (4, 0, "duration", "20", "21")]
    assert {(r.table_name, r.season, r["round"], r.entity_id, r.part) for r in log} == {("PitStops", 2024, 1, "a", "1")}


def test_every_cut_keeps_a_beginning_of_the_records():
    # Invented API response, with brackets and quotes inside text to mislead the search for the end.
    items = [{"n": "1", "Driver": {"driverId": 'a"}]'}, "x": [1, {"y": []}]}, {"n": "2", "t": "\\é{"}, {}, {"n": 3.50, "z": None}]
    body = race_page("Results", items, date="2024-01-01")
    whole = list(records_of("results", 2024, 1, body))
    race = {"date"}  # follows the records, so it is known only when the page is cut behind it
    most = 0
    for end in range(len(body) + 1):
        for text in (body[:end], body[:end] + "\x01<html>"):
            kept = [r for r in records_of("results", 2024, 1, mended(text) or "{}") if r is not None]
            assert [{k: v for k, v in r.items() if k not in race} for r in kept] == [
                {k: v for k, v in r.items() if k not in race} for r in whole[:len(kept)]]
            closed = body[:end].count("}") >= body.count("}") - 3
            assert len(kept) == len(whole) or not closed
            most = max(most, len(kept))
    assert most == len(whole) == 4
    assert mended("") is mended("<html>") is mended("[1, 2") is mended("7") is None


def test_recovered_records_know_whether_they_are_needed(spark):
    good = race_page("Results", [{"n": "1"}, {"n": "2"}])
    cut = good[:good.index('"2"')]
    pages = [(1, "results", 2024, 1, 0, FIRST, cut), (2, "results", 2024, 1, 0, FIRST, good), (3, "results", None, 1, 0, FIRST, cut),
             (4, "results", 2024, 3, 0, FIRST, "<html>"), (5, "results", 2024, 4, 0, FIRST, good[:60])]
    rows = records.recover_cut_pages(spark.createDataFrame(pages, PAGE_SCHEMA)).where("column_name = 'n'").collect()
    assert sorted((r.page_id, r.record_index, r.value, r.superseded) for r in rows) == [(1, 0, "1", True), (3, 0, "1", False)]


def test_few_pages_are_parsed_at_a_time():
    """A batch of many pages gives its records in parts, so memory doesn't grow with the batch."""
    body = '{"MRData": {"SeasonTable": {"Seasons": [{"season": "2020"}, {"season": "2021"}]}}}'
    pages = 2 * page_records.PAGES_AT_ONCE + 1
    columns = {c: pa.array([None] * pages) for c in page_records.PAGE_COLS}
    columns |= {"page_id": pa.array(range(pages)), "endpoint": pa.array(["seasons"] * pages), "body": pa.array([body] * pages)}
    parts = list(page_records._parse(iter([pa.RecordBatch.from_pydict(columns)]), mend=False))
    assert [p.num_rows for p in parts] == [2 * page_records.PAGES_AT_ONCE] * 2 + [2]
    assert [i for p in parts for i in p["page_id"].to_pylist()] == [i for i in range(pages) for _ in "ab"]
