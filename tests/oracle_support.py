"""Run expected-result SQL in DuckDB over the Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("circuits", "race_calendar", "weather", "drivers", "race_results", "qualifying", "pit_stops",
          "standings", "timing_laps", "car_samples", "race_pages", "archive_pages")


def duck_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def compare(spark_df, sql: str, base_dir: str, rel_tol: float = 1e-6):
    """Assert equal multisets of rows (same column names), floats within ``rel_tol``."""
    cols, duck = duck_rows(sql, base_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = sorted([tuple(_norm(v) for v in r) for r in spark_df.collect()], key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in duck], key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, cols):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (c, g, w)
            else:
                assert a == b, (c, g, w)
