"""DuckDB spellings of the text rules in :mod:`pitwall.functions.text`.

They build the expected-result SQL that the tests run in DuckDB over the same
Parquet tables, as an independent statement of what each job returns.
"""

from __future__ import annotations

NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
UNSIGNED_RE = r"^[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
SIGNED_INT_RE = r"^[+-]?[0-9]+$"


def trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def num(x: str) -> str:
    t = trim_ws(x)
    return f"(CASE WHEN regexp_matches({t}, '{NUMBER_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def whole(x: str, dtype: str = "INTEGER") -> str:
    v = num(x)
    return f"(CASE WHEN {v} = floor({v}) THEN TRY_CAST({v} AS {dtype}) END)"


def _part(parts: str, i: int, pattern: str) -> str:
    p = trim_ws(f"{parts}[{i}]")
    return f"(CASE WHEN regexp_matches({p}, '{pattern}') THEN TRY_CAST({p} AS DOUBLE) END)"


def duration(x: str) -> str:
    t = f"regexp_replace({trim_ws(x)}, '^\\+', '')"
    parts = f"string_split({t}, ':')"
    return (f"(CASE WHEN {x} IS NULL THEN NULL "
            f"WHEN len({parts}) = 1 THEN {_part(parts, 1, NUMBER_RE)} "
            f"WHEN len({parts}) = 2 THEN {_part(parts, 1, SIGNED_INT_RE)} * 60 + {_part(parts, 2, UNSIGNED_RE)} "
            f"WHEN len({parts}) = 3 THEN {_part(parts, 1, SIGNED_INT_RE)} * 3600 + {_part(parts, 2, SIGNED_INT_RE)} * 60"
            f" + {_part(parts, 3, UNSIGNED_RE)} END)")


def iso_date(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({x} AS DATE) END)"


def is_dnf(x: str) -> str:
    return f"(CASE WHEN regexp_matches(lower({x}), 'retired|accident|disqualified|dnf') THEN 1 ELSE 0 END)"


CLEAN_LAP = "(TrackStatus = '1' AND PitInTime IS NULL AND PitOutTime IS NULL)"
DISTINCT_LAPS = "(SELECT * FROM timing_laps QUALIFY row_number() OVER (PARTITION BY lap_id ORDER BY lap_id) = 1)"
def nan_null(x: str) -> str:
    """NaN -> NULL.  The test reads the value as text: DuckDB folds numeric NaN
    tests away using Parquet column statistics, which leave NaN out."""
    return f"(CASE WHEN CAST({x} AS VARCHAR) ILIKE 'nan' THEN NULL ELSE {x} END)"


_SAMPLE_COLS = ["season", "round", "session_type", "Driver", "DriverNumber", "Date", "SessionTime", "Speed",
                "Throttle", "Brake", "nGear", "RPM", "DRS", "X", "Y", "Z"]
_FLOAT_SAMPLE_COLS = {"Speed", "Throttle", "RPM", "X", "Y", "Z"}
# Distinct car samples with NaN read as NULL, normalised before any join.
DISTINCT_SAMPLES = "(SELECT " + ", ".join(
    f"{nan_null(c)} AS {c}" if c in _FLOAT_SAMPLE_COLS else c
    for c in _SAMPLE_COLS) + " FROM (SELECT DISTINCT * FROM car_samples))"




# Saved pages: usable ones parse as a JSON object with the key MRData.
USABLE_PAGES = """(SELECT * FROM (SELECT *, json_valid(body) AS _ok FROM race_pages)
  WHERE _ok AND (CASE WHEN _ok THEN json_type(body) = 'OBJECT' AND json_type(body, '$.MRData') IS NOT NULL
                 END))"""
LATEST_PAGES = f"""(SELECT * FROM {USABLE_PAGES} QUALIFY row_number() OVER (
  PARTITION BY endpoint, season, round, page_offset ORDER BY fetched_at DESC, page_id DESC) = 1)"""


def json_items(source: str, endpoint: str, container: str, array: str, keep: str = "page_id, season, round") -> str:
    """One row per element of ``array`` inside each element of the ``container`` list of the pages."""
    races = f"CAST(json_extract(body, '$.MRData.{container}') AS JSON[])"
    return f"""(WITH c AS (SELECT {keep}, unnest({races}) AS parent, generate_subscripts({races}, 1) - 1 AS parent_index
                FROM {source} WHERE endpoint = '{endpoint}'),
      i AS (SELECT *, unnest(CAST(json_extract(parent, '$.{array}') AS JSON[])) AS item,
                   generate_subscripts(CAST(json_extract(parent, '$.{array}') AS JSON[]), 1) - 1 AS item_index FROM c)
      SELECT * FROM i)"""


def json_list(source: str, endpoint: str, path: str, keep: str = "page_id") -> str:
    arr = f"CAST(json_extract(body, '$.MRData.{path}') AS JSON[])"
    return f"""(SELECT {keep}, unnest({arr}) AS item, generate_subscripts({arr}, 1) - 1 AS item_index
      FROM {source} WHERE endpoint = '{endpoint}')"""


def jtext(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '$.{path}')"
