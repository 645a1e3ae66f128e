"""Every field of every record in saved API pages, whatever the pages hold.

The jobs of :mod:`pitwall.sources.pages` read declared fields.  Here nothing is declared: a record is found by its
endpoint's place in the page, and all its fields become a map of text, nested ones under their path.  Pages are parsed
in the tasks, a batch at a time; values keep the spelling that they have in the page.

A page that was saved cut off or damaged can be mended first: it is read as far as it is valid, and what is still open
there is closed and marked, so that records broken in the middle are told from whole ones.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.operators.frames import normalize_name
from pitwall.sources.pages import ENDPOINT_ARRAYS, PAGE_COLS

TABLES = {"seasons": "Seasons", "drivers": "Drivers", "constructors": "Constructors", "circuits": "Circuits",
          "results": "Results", "qualifying": "Qualifying", "sprint": "Sprint", "driverStandings": "DriverStandings",
          "constructorStandings": "ConstructorStandings", "pitstops": "PitStops", "laps": "Laps"}
#: Fields that a race gives each of its records, with their places in the race.
RACE_FIELDS = {"raceName": "raceName", "date": "date", "circuit_id": "Circuit.circuitId", "circuit_name": "Circuit.circuitName",
               "circuit_location": "Circuit.Location.locality", "circuit_country": "Circuit.Location.country"}
#: Pages whose records are held as Python objects at a time; these take many times the space of the text.
PAGES_AT_ONCE = 100
#: Key that marks objects which end only because their page does.
CUT = "\0cut"

_SPACE = re.compile(r"[ \t\n\r]*")
_STRING = re.compile(r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*"')
_SCALAR = re.compile(_STRING.pattern + r"|(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)(?=[ \t\n\r,\]}])")


class _Number(str):
    """A number as it is written in the page."""


def _as_json(value) -> str:
    """JSON text with keys in order, so equal values have equal texts."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_as_json(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_as_json, value)) + "]"
    return str(value) if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


def _text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return _as_json(value)


def _fields(record, path: str = "") -> Iterator[tuple[str, str | None]]:
    for key, value in record.items():
        if isinstance(value, dict):
            yield from _fields(value, f"{path}{key}.")
        else:
            yield normalize_name(path + key), _text(value)


def _get(node, path: str):
    for key in path.split("."):
        node = node.get(key) if isinstance(node, dict) else None
    return node


def _items(node, path: str) -> list:
    found = _get(node, path)
    return found if isinstance(found, list) else []


def records_of(endpoint: str, season: int | None, round_: int | None, body: str) -> Iterator[dict[str, str] | None]:
    """The fields of a page's records in order, without null and empty ones; None for a record that is cut off."""
    data = _get(json.loads(body, parse_int=_Number, parse_float=_Number), "MRData")
    container, array = ENDPOINT_ARRAYS[endpoint]
    if container.endswith(("Races", "StandingsLists")):
        parents = _items(data, container)
    else:
        parents = [_get(data, container)]
    for parent in parents:
        added = {}
        if "." in container:
            added = {"season": season, "round": round_}
        if container.endswith("Races"):
            added |= {name: _get(parent, path) for name, path in RACE_FIELDS.items()}
        for item in _items(parent, array):
            own = added | {"number": _get(item, "number")} if endpoint == "laps" else added
            for record in _items(item, "Timings") if endpoint == "laps" else [item]:
                if isinstance(record, dict) and CUT in record:
                    yield None
                    continue
                fields = dict(_fields(record)) if isinstance(record, dict) else {}
                fields |= {name: _text(value) for name, value in own.items()}
                yield {name: value for name, value in fields.items() if value}


def mended(body: str) -> str | None:
    """The valid beginning of a JSON text with everything closed that is open there; None if it has no object."""
    at, safe, open_, wanted = 0, 0, [], "value"
    while True:
        at = _SPACE.match(body, at).end()
        char = body[at:at + 1]
        if wanted in ("value", "first value") and char and char in "{[":
            open_.append(char)
            at += 1
            wanted, safe = ("first key" if char == "{" else "first value"), at
        elif open_ and char == "]}"[open_[-1] == "{"] and (wanted == "more" or wanted == ("first key" if char == "}" else "first value")):
            open_.pop()
            at += 1
            wanted, safe = "more", at
        elif wanted == "more" and open_ and char == ",":
            at += 1
            wanted = "key" if open_[-1] == "{" else "value"
        elif wanted == "colon" and char == ":":
            at += 1
            wanted = "value"
        elif wanted in ("key", "first key") and (key := _STRING.match(body, at)):
            at, wanted = key.end(), "colon"
        elif wanted in ("value", "first value") and open_ and (value := _SCALAR.match(body, at)):
            at = safe = value.end()
            wanted = "more"
        else:
            break
    text = body[:safe]
    for bracket in reversed(open_):
        text += "]" if bracket == "[" else ("" if text.endswith("{") else ",") + json.dumps(CUT) + ":true}"
    return text if text.lstrip(" \t\n\r").startswith("{") else None


def _parse(batches: Iterator[pa.RecordBatch], mend: bool) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(i, PAGES_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, PAGES_AT_ONCE)):
        pages, indexes, fields = [], [], []
        columns = [batch.column(c).to_pylist() for c in ("endpoint", "season", "round", "body")]
        for page, (endpoint, season, round_, body) in enumerate(zip(*columns)):
            body = mended(body) if mend else body
            for index, record in enumerate(records_of(endpoint, season, round_, body) if body else ()):
                if record is not None:
                    pages.append(page)
                    indexes.append(index)
                    fields.append(list(record.items()))
        places = pa.array(pages, pa.int64())
        tables = pa.array([TABLES[columns[0][page]] for page in pages], pa.string())
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c).take(places) for c in PAGE_COLS], tables, pa.array(indexes, pa.int32()),
             pa.array(fields, pa.map_(pa.string(), pa.string()))],
            [*PAGE_COLS, "table_name", "record_index", "fields"])


def page_records(pages: DataFrame, mend: bool = False) -> DataFrame:
    """The pages' own columns, ``table_name``, ``record_index`` (from 0 in a page) and ``fields`` of each record.

    With ``mend`` the pages may be cut off or damaged; only their whole records come.
    """
    known = pages.where(pages.endpoint.isin(*TABLES)).select(*PAGE_COLS, "body")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in known.schema.fields[:-1])
    return known.mapInArrow(partial(_parse, mend=mend), f"{kept}, table_name string, record_index int, fields map<string,string>")
