"""Saved results-API pages -> flat tables.

Each saved page is one row of ``race_pages`` with its JSON ``body``.  Whether
a body is a readable page is decided by its form alone: a JSON object with the key
``MRData``.  Only the latest readable page of each key is then parsed, with a
declared schema (no inference); a field of another form than declared is null
and costs nothing else.  Arrays are unnested with ``posexplode`` so each record
keeps its position.  Season and round come from the page row, as the page was
requested, not from the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import duckdb_sql as Q

S = T.StringType()


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


RESULT_ITEM = _struct(
    number=S, position=S, positionText=S, points=S,
    Driver=_struct(driverId=S), Constructor=_struct(constructorId=S),
    grid=S, laps=S, status=S, Time=_struct(millis=S, time=S),
    FastestLap=_struct(rank=S, lap=S, Time=_struct(time=S), AverageSpeed=_struct(speed=S)),
)
QUALIFYING_ITEM = _struct(number=S, position=S, Driver=_struct(driverId=S), Constructor=_struct(constructorId=S),
                          Q1=S, Q2=S, Q3=S)
PITSTOP_ITEM = _struct(driverId=S, stop=S, lap=S, time=S, duration=S)
LAP_ITEM = _struct(number=S, Timings=T.ArrayType(_struct(driverId=S, position=S, time=S)))
RACE = _struct(
    season=S, round=S, raceName=S, date=S,
    Circuit=_struct(circuitId=S, circuitName=S, Location=_struct(locality=S, country=S)),
    Results=T.ArrayType(RESULT_ITEM), QualifyingResults=T.ArrayType(QUALIFYING_ITEM),
    SprintResults=T.ArrayType(RESULT_ITEM), PitStops=T.ArrayType(PITSTOP_ITEM),
    Laps=T.ArrayType(LAP_ITEM),
)
STANDING_ITEM = _struct(position=S, positionText=S, points=S, wins=S,
                        Driver=_struct(driverId=S), Constructor=_struct(constructorId=S))
STANDINGS_LIST = _struct(season=S, round=S, DriverStandings=T.ArrayType(STANDING_ITEM),
                         ConstructorStandings=T.ArrayType(STANDING_ITEM))
DRIVER_ITEM = _struct(driverId=S, permanentNumber=S, code=S, url=S, givenName=S, familyName=S,
                      dateOfBirth=S, nationality=S)
CONSTRUCTOR_ITEM = _struct(constructorId=S, url=S, name=S, nationality=S)
SEASON_ITEM = _struct(season=S, url=S)
CIRCUIT_ITEM = _struct(circuitId=S, url=S, circuitName=S,
                       Location=_struct(lat=S, long=S, locality=S, country=S))

PAGE_SCHEMA = _struct(
    MRData=_struct(
        RaceTable=_struct(Races=T.ArrayType(RACE)),
        StandingsTable=_struct(StandingsLists=T.ArrayType(STANDINGS_LIST)),
        DriverTable=_struct(Drivers=T.ArrayType(DRIVER_ITEM)),
        ConstructorTable=_struct(Constructors=T.ArrayType(CONSTRUCTOR_ITEM)),
        SeasonTable=_struct(Seasons=T.ArrayType(SEASON_ITEM)),
        CircuitTable=_struct(Circuits=T.ArrayType(CIRCUIT_ITEM)),
    ),
)

PAGE_COLS = ["page_id", "endpoint", "season", "round", "page_offset", "fetched_at"]
PAGE_KEY = ["endpoint", "season", "round", "page_offset"]

# Endpoint -> (container path under MRData, record array inside each container element).
ENDPOINT_ARRAYS = {
    "results": ("RaceTable.Races", "Results"),
    "qualifying": ("RaceTable.Races", "QualifyingResults"),
    "sprint": ("RaceTable.Races", "SprintResults"),
    "pitstops": ("RaceTable.Races", "PitStops"),
    "laps": ("RaceTable.Races", "Laps"),
    "driverStandings": ("StandingsTable.StandingsLists", "DriverStandings"),
    "constructorStandings": ("StandingsTable.StandingsLists", "ConstructorStandings"),
    "drivers": ("DriverTable", "Drivers"),
    "constructors": ("ConstructorTable", "Constructors"),
    "seasons": ("SeasonTable", "Seasons"),
    "circuits": ("CircuitTable", "Circuits"),
}


def is_readable(body: Column) -> Column:
    """True when ``body`` is valid JSON, one object that has the key ``MRData``.

    The parser stops where its value ends, so the body is read twice, inside an array and inside an object: text
    after it breaks at least one of them.  Objects may repeat a key.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_corrupt_record"}
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<x:string>>", strict)
    inside = F.from_json(F.concat(F.lit('{"a":'), body, F.lit("}")), "a struct<x:string>, _corrupt_record string", strict)
    return F.coalesce((F.size(listed) == 1) & inside["a"].isNotNull() & inside["_corrupt_record"].isNull()
                      & F.array_contains(F.json_object_keys(body), "MRData"), F.lit(False))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Page columns plus ``doc`` (the parsed body) and ``usable`` (see :func:`is_readable`)."""
    return pages.select(*PAGE_COLS, F.from_json(F.col("body"), PAGE_SCHEMA).alias("doc"),
                        is_readable(F.col("body")).alias("usable"))


def _size_adder(array: str):
    def add(acc, el):
        return acc + F.greatest(F.coalesce(F.size(el[array]), F.lit(0)), F.lit(0))
    return add


def record_count(endpoint: Column | str = "endpoint") -> Column:
    """Number of records a parsed page holds for its endpoint (0 when absent)."""
    ep = F.col(endpoint) if isinstance(endpoint, str) else endpoint
    expr = None
    for name, (container, array) in ENDPOINT_ARRAYS.items():
        base = F.col(f"doc.MRData.{container}")
        if container.split(".")[-1] in ("Races", "StandingsLists"):
            n = F.aggregate(F.coalesce(base, F.array()), F.lit(0), _size_adder(array))
        else:
            n = F.coalesce(F.size(base[array]), F.lit(0))
        n = F.greatest(n, F.lit(0))
        expr = F.when(ep == name, n) if expr is None else expr.when(ep == name, n)
    return expr.otherwise(F.lit(0))


def latest_page_per_key(pages: DataFrame) -> DataFrame:
    """The most recent usable page per endpoint, season, round and offset, with the fetch count.

    The choice is an aggregate of (fetched_at, page_id), combined map-side; a key
    fetched very often never sorts its pages in one task.
    """
    return (pages.where(is_readable(F.col("body"))).groupBy(*PAGE_KEY)
            .agg(F.max(F.struct("fetched_at", "page_id")).alias("m"), F.count(F.lit(1)).alias("fetches"))
            .select(*PAGE_KEY, F.col("m.page_id").alias("page_id"), F.col("m.fetched_at").alias("fetched_at"), "fetches"))


def latest_usable(pages: DataFrame, *endpoints: str, latest: DataFrame | None = None) -> DataFrame:
    """The latest usable page of each key of the given endpoints (default: all), parsed.

    Only these endpoints' pages are read, and only the chosen ones are parsed.
    ``latest`` names the chosen pages when :func:`latest_page_per_key` has run already.
    """
    return latest_bodies(pages, *endpoints, latest=latest).select(*PAGE_COLS, F.from_json("body", PAGE_SCHEMA).alias("doc"))


def latest_bodies(pages: DataFrame, *endpoints: str, latest: DataFrame | None = None) -> DataFrame:
    """The pages that :func:`latest_usable` chooses, as they were saved."""
    wanted = F.col("endpoint").isin(*(endpoints or ENDPOINT_ARRAYS))
    own = pages.where(wanted)
    latest = latest_page_per_key(own) if latest is None else latest.where(wanted)
    return own.join(latest, ["endpoint", "page_id"], "left_semi").select(*PAGE_COLS, "body")


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    """Pages set aside, each with a reason: ``unparsable`` or ``no_records``."""
    reason = (F.when(~F.col("usable"), F.lit("unparsable"))
              .when(record_count() == 0, F.lit("no_records")))
    return (parse_pages(pages).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("page_id", "endpoint", "season", "round", "fetched_at", "reason"))


def _race_items(chosen: DataFrame, endpoint: str, array: str) -> DataFrame:
    races = chosen.where(F.col("endpoint") == endpoint).select(
        "page_id", "season", "round", F.explode("doc.MRData.RaceTable.Races").alias("race"))
    items = races.select("*", F.posexplode(F.col(f"race.{array}")).alias("item_index", "item"))
    return items.select(
        "page_id", F.col("item_index").cast("int"), "season", "round",
        F.col("race.raceName").alias("raceName"), F.col("race.date").alias("date"),
        F.col("race.Circuit.circuitId").alias("circuit_id"),
        F.col("race.Circuit.circuitName").alias("circuit_name"),
        F.col("race.Circuit.Location.locality").alias("circuit_location"),
        F.col("race.Circuit.Location.country").alias("circuit_country"),
        "item")


def _result_columns() -> list[Column]:
    i = "item."
    return [
        F.col(i + "Driver.driverId").alias("driver_driverId"),
        F.col(i + "Constructor.constructorId").alias("constructor_constructorId"),
        F.col(i + "number").alias("number"), F.col(i + "position").alias("position"),
        F.col(i + "positionText").alias("positionText"), F.col(i + "points").alias("points"),
        F.col(i + "grid").alias("grid"), F.col(i + "laps").alias("laps"), F.col(i + "status").alias("status"),
        F.col(i + "Time.millis").alias("time_millis"), F.col(i + "Time.time").alias("time_time"),
        F.col(i + "FastestLap.rank").alias("FastestLap_rank"), F.col(i + "FastestLap.lap").alias("FastestLap_lap"),
        F.col(i + "FastestLap.Time.time").alias("FastestLap_time_time"),
        F.col(i + "FastestLap.AverageSpeed.speed").alias("FastestLap_avgSpeed_speed"),
    ]


RACE_CONTEXT = ["page_id", "item_index", "season", "round", "raceName", "date", "circuit_id", "circuit_name",
                "circuit_location", "circuit_country"]


def result_records(chosen: DataFrame, endpoint: str = "results") -> DataFrame:
    """One row per race (or sprint) result record of the chosen pages."""
    array = "Results" if endpoint == "results" else "SprintResults"
    return _race_items(chosen, endpoint, array).select(*RACE_CONTEXT, *_result_columns())


def qualifying_records(chosen: DataFrame) -> DataFrame:
    i = "item."
    return _race_items(chosen, "qualifying", "QualifyingResults").select(
        *RACE_CONTEXT, F.col(i + "Driver.driverId").alias("driver_driverId"),
        F.col(i + "Constructor.constructorId").alias("constructor_constructorId"),
        F.col(i + "number").alias("number"), F.col(i + "position").alias("position"),
        F.col(i + "Q1").alias("Q1"), F.col(i + "Q2").alias("Q2"), F.col(i + "Q3").alias("Q3"))


def pitstop_records(chosen: DataFrame) -> DataFrame:
    i = "item."
    return _race_items(chosen, "pitstops", "PitStops").select(
        *RACE_CONTEXT, *[F.col(i + c).alias(c) for c in ("driverId", "stop", "lap", "time", "duration")])


def lap_records(chosen: DataFrame) -> DataFrame:
    """One row per driver and lap of the chosen lap pages."""
    races = chosen.where(F.col("endpoint") == "laps").select(
        "page_id", "season", "round", F.posexplode("doc.MRData.RaceTable.Races").alias("race_index", "race"))
    laps = races.select("*", F.posexplode("race.Laps").alias("lap_index", "lap"))
    timings = laps.select("*", F.posexplode("lap.Timings").alias("item_index", "item"))
    return timings.select(
        "page_id", "race_index", "lap_index", "item_index", "season", "round",
        F.col("race.raceName").alias("raceName"), F.col("race.date").alias("date"),
        F.col("race.Circuit.circuitId").alias("circuit_id"), F.col("race.Circuit.circuitName").alias("circuit_name"),
        F.col("race.Circuit.Location.locality").alias("circuit_location"),
        F.col("race.Circuit.Location.country").alias("circuit_country"), F.col("lap.number").alias("number"),
        *[F.col(f"item.{c}").alias(c) for c in ("driverId", "position", "time")])


def standings_records(chosen: DataFrame, kinds=("driver", "constructor")) -> DataFrame:
    """One row per standings entry, tagged ``driver`` or ``constructor``."""
    parts = []
    for kind, endpoint, array, id_path in (("driver", "driverStandings", "DriverStandings", "Driver.driverId"),
                                           ("constructor", "constructorStandings", "ConstructorStandings",
                                            "Constructor.constructorId")):
        if kind not in kinds:
            continue
        lists = chosen.where(F.col("endpoint") == endpoint).select(
            "page_id", "season", "round",
            F.posexplode("doc.MRData.StandingsTable.StandingsLists").alias("list_index", "lst"))
        items = lists.select("*", F.posexplode(F.col(f"lst.{array}")).alias("item_index", "item"))
        parts.append(items.select(
            "page_id", F.col("list_index").cast("int"), F.col("item_index").cast("int"), "season", "round",
            F.lit(kind).alias("kind"), F.col(f"item.{id_path}").alias("entity_id"),
            *[F.col(f"item.{c}").alias(c) for c in ("position", "positionText", "points", "wins")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def driver_records(chosen: DataFrame) -> DataFrame:
    items = chosen.where(F.col("endpoint") == "drivers").select(
        "page_id", F.posexplode("doc.MRData.DriverTable.Drivers").alias("item_index", "item"))
    return items.select("page_id", F.col("item_index").cast("int"),
                        *[F.col(f"item.{f.name}").alias(f.name) for f in DRIVER_ITEM.fields])


def constructor_records(chosen: DataFrame) -> DataFrame:
    items = chosen.where(F.col("endpoint") == "constructors").select(
        "page_id", F.posexplode("doc.MRData.ConstructorTable.Constructors").alias("item_index", "item"))
    return items.select("page_id", F.col("item_index").cast("int"),
                        *[F.col(f"item.{f.name}").alias(f.name) for f in CONSTRUCTOR_ITEM.fields])


def season_records(chosen: DataFrame) -> DataFrame:
    items = chosen.where(F.col("endpoint") == "seasons").select(
        "page_id", F.posexplode("doc.MRData.SeasonTable.Seasons").alias("item_index", "item"))
    return items.select("page_id", F.col("item_index").cast("int"), "item.season", "item.url")


def circuit_records(chosen: DataFrame) -> DataFrame:
    """Circuits with the location flattened to ``Location_lat`` .. ``Location_country``."""
    items = chosen.where(F.col("endpoint") == "circuits").select(
        "page_id", F.posexplode("doc.MRData.CircuitTable.Circuits").alias("item_index", "item"))
    return items.select("page_id", F.col("item_index").cast("int"), "item.circuitId", "item.url", "item.circuitName",
                        *[F.col(f"item.Location.{k}").alias(f"Location_{k}") for k in ("lat", "long", "locality",
                                                                                       "country")])


# ------------------------------------------------------------ expected-result SQL (DuckDB)

def _race_sql(endpoint: str, array: str, fields: list[tuple[str, str]], source: str = Q.LATEST_PAGES,
              extra: str = "") -> str:
    keep = "page_id, season, round" + (f", {extra}" if extra else "")
    items = Q.json_items(source, endpoint, "RaceTable.Races", array, keep)
    ctx = [("raceName", "raceName"), ("date", "date"), ("circuit_id", "Circuit.circuitId"),
           ("circuit_name", "Circuit.circuitName"), ("circuit_location", "Circuit.Location.locality"),
           ("circuit_country", "Circuit.Location.country")]
    cols = ", ".join([f"{Q.jtext('parent', p)} AS {n}" for n, p in ctx] + [f"{Q.jtext('item', p)} AS {n}" for n, p in fields])
    more = f"{extra}, " if extra else ""
    return f"SELECT page_id, {more}CAST(item_index AS INTEGER) AS item_index, season, round, {cols} FROM {items}"


_RESULT_FIELDS = [("driver_driverId", "Driver.driverId"), ("constructor_constructorId", "Constructor.constructorId"),
                  ("number", "number"), ("position", "position"), ("positionText", "positionText"),
                  ("points", "points"), ("grid", "grid"), ("laps", "laps"), ("status", "status"),
                  ("time_millis", "Time.millis"), ("time_time", "Time.time"), ("FastestLap_rank", "FastestLap.rank"),
                  ("FastestLap_lap", "FastestLap.lap"), ("FastestLap_time_time", "FastestLap.Time.time"),
                  ("FastestLap_avgSpeed_speed", "FastestLap.AverageSpeed.speed")]

INGEST_RESULT_PAGES_SQL = _race_sql("results", "Results", _RESULT_FIELDS)
INGEST_SPRINT_PAGES_SQL = _race_sql("sprint", "SprintResults", _RESULT_FIELDS)
INGEST_QUALIFYING_PAGES_SQL = _race_sql("qualifying", "QualifyingResults", [
    ("driver_driverId", "Driver.driverId"), ("constructor_constructorId", "Constructor.constructorId"),
    ("number", "number"), ("position", "position"), ("Q1", "Q1"), ("Q2", "Q2"), ("Q3", "Q3")])
INGEST_PITSTOP_PAGES_SQL = _race_sql("pitstops", "PitStops", [(c, c) for c in ("driverId", "stop", "lap", "time",
                                                                             "duration")])

INGEST_STANDINGS_PAGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT page_id, CAST(parent_index AS INTEGER) AS list_index, CAST(item_index AS INTEGER) AS item_index, season,
  round, '{kind}' AS kind, {Q.jtext('item', id_path)} AS entity_id, {Q.jtext('item', 'position')} AS position,
  {Q.jtext('item', 'positionText')} AS positionText, {Q.jtext('item', 'points')} AS points,
  {Q.jtext('item', 'wins')} AS wins
FROM {Q.json_items(Q.LATEST_PAGES, endpoint, 'StandingsTable.StandingsLists', array)}"""
    for kind, endpoint, array, id_path in (("driver", "driverStandings", "DriverStandings", "Driver.driverId"),
                                           ("constructor", "constructorStandings", "ConstructorStandings",
                                            "Constructor.constructorId")))

INGEST_DRIVER_PAGES_SQL = f"""
SELECT page_id, CAST(item_index AS INTEGER) AS item_index,
  {", ".join(f"{Q.jtext('item', f.name)} AS {f.name}" for f in DRIVER_ITEM.fields)}
FROM {Q.json_list(Q.LATEST_PAGES, 'drivers', 'DriverTable.Drivers')}
"""

INGEST_CONSTRUCTOR_PAGES_SQL = f"""
SELECT page_id, CAST(item_index AS INTEGER) AS item_index,
  {", ".join(f"{Q.jtext('item', f.name)} AS {f.name}" for f in CONSTRUCTOR_ITEM.fields)}
FROM {Q.json_list(Q.LATEST_PAGES, 'constructors', 'ConstructorTable.Constructors')}
"""

_LATEST_ARCHIVE = Q.LATEST_PAGES.replace("race_pages", "archive_pages")

INGEST_SEASON_PAGES_SQL = f"""
SELECT page_id, CAST(item_index AS INTEGER) AS item_index, {Q.jtext('item', 'season')} AS season,
       {Q.jtext('item', 'url')} AS url
FROM {Q.json_list(_LATEST_ARCHIVE, 'seasons', 'SeasonTable.Seasons')}
"""

INGEST_CIRCUIT_PAGES_SQL = f"""
SELECT page_id, CAST(item_index AS INTEGER) AS item_index,
  {", ".join(f"{Q.jtext('item', c)} AS {c}" for c in ("circuitId", "url", "circuitName"))},
  {", ".join(f"{Q.jtext('item', 'Location.' + c)} AS Location_{c}" for c in ("lat", "long", "locality", "country"))}
FROM {Q.json_list(_LATEST_ARCHIVE, 'circuits', 'CircuitTable.Circuits')}
"""

INGEST_LAP_PAGES_SQL = f"""
WITH l AS ({Q.json_items(_LATEST_ARCHIVE, 'laps', 'RaceTable.Races', 'Laps')}),
t AS (SELECT * RENAME (parent_index AS race_index, item_index AS lap_index),
             CAST(json_extract(item, '$.Timings') AS JSON[]) AS timings FROM l),
u AS (SELECT *, unnest(timings) AS timing, generate_subscripts(timings, 1) - 1 AS item_index FROM t)
SELECT page_id, CAST(race_index AS INTEGER) AS race_index, CAST(lap_index AS INTEGER) AS lap_index,
       CAST(item_index AS INTEGER) AS item_index, season, round, {Q.jtext('parent', 'raceName')} AS raceName,
       {Q.jtext('parent', 'date')} AS date, {Q.jtext('parent', 'Circuit.circuitId')} AS circuit_id,
       {Q.jtext('parent', 'Circuit.circuitName')} AS circuit_name,
       {Q.jtext('parent', 'Circuit.Location.locality')} AS circuit_location,
       {Q.jtext('parent', 'Circuit.Location.country')} AS circuit_country, {Q.jtext('item', 'number')} AS number,
       {Q.jtext('timing', 'driverId')} AS driverId, {Q.jtext('timing', 'position')} AS position,
       {Q.jtext('timing', 'time')} AS time
FROM u
"""

LATEST_PAGE_PER_KEY_SQL = f"""
SELECT endpoint, season, round, page_offset, max_by(page_id, (fetched_at, page_id)) AS page_id,
       max(fetched_at) AS fetched_at, count(*) AS fetches
FROM {Q.USABLE_PAGES} GROUP BY endpoint, season, round, page_offset
"""

_RECORD_COUNT = "\n".join(
    f"WHEN endpoint = '{ep}' THEN " + (
        f"(SELECT coalesce(sum(coalesce(json_array_length(x, '$.{arr}'), 0)), 0) FROM "
        f"(SELECT unnest(CAST(json_extract(body, '$.MRData.{cont}') AS JSON[])) AS x))"
        if cont.endswith(("Races", "StandingsLists")) else
        f"coalesce(json_array_length(body, '$.MRData.{cont}.{arr}'), 0)")
    for ep, (cont, arr) in ENDPOINT_ARRAYS.items())

QUARANTINE_BAD_PAGES_SQL = f"""
WITH u AS (SELECT page_id, endpoint, season, round, fetched_at,
  CASE {_RECORD_COUNT} ELSE 0 END AS n FROM {Q.USABLE_PAGES})
SELECT page_id, endpoint, season, round, fetched_at, 'unparsable' AS reason FROM race_pages
WHERE page_id NOT IN (SELECT page_id FROM u)
UNION ALL
SELECT page_id, endpoint, season, round, fetched_at, 'no_records' FROM u WHERE n = 0
"""

INGEST_ALL_PAGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})" for name, sql in (
        ("results", INGEST_RESULT_PAGES_SQL), ("qualifying", INGEST_QUALIFYING_PAGES_SQL),
        ("sprint", INGEST_SPRINT_PAGES_SQL), ("pitstops", INGEST_PITSTOP_PAGES_SQL),
        ("driver_standings", f"SELECT * FROM ({INGEST_STANDINGS_PAGES_SQL}) WHERE kind = 'driver'"),
        ("constructor_standings", f"SELECT * FROM ({INGEST_STANDINGS_PAGES_SQL}) WHERE kind = 'constructor'"),
        ("drivers", INGEST_DRIVER_PAGES_SQL), ("constructors", INGEST_CONSTRUCTOR_PAGES_SQL),
        ("rejects", QUARANTINE_BAD_PAGES_SQL)))

STREAM_RESULTS_UPSERT_SQL = f"""
WITH r AS ({_race_sql("results", "Results", _RESULT_FIELDS, Q.USABLE_PAGES, "fetched_at")})
SELECT season, round, driver_driverId, page_id, constructor_constructorId, position, positionText, points, status,
       time_millis
FROM r WHERE driver_driverId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, round, driver_driverId
                           ORDER BY fetched_at DESC, page_id DESC, item_index DESC) = 1
"""
