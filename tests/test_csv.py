"""CSV dimension import: byte-order mark, quoted commas, doubled quotes and empty nulls."""

import datetime
import os
import tempfile

from pitwall.sources.csv import read_dimension, write_csv


def _write(path, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_circuits_with_bom_quotes_and_nulls(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "circuits")
    # Invented circuit rows for the test.
    _write(folder, "﻿circuitId,url,circuitName,Location_lat,Location_long,Location_locality,Location_country\n"
                   'ring,http://x/r,"Ring, North Loop",50.3,6.9,Nurb,Land\n'
                   'quote,http://x/q,"The ""Q"" Track",1.5,,,Isle\n'
                   "bad,http://x/b,\\N,2.0,3.0,Town,Land\n")
    rows = {r.circuitId: r for r in read_dimension(spark, folder, "circuits").collect()}
    assert rows["ring"].circuitName == "Ring, North Loop" and rows["ring"].Location_lat == 50.3
    assert rows["quote"].circuitName == 'The "Q" Track'
    assert rows["quote"].Location_long is None and rows["quote"].Location_locality is None
    assert rows["bad"].circuitName is None


def test_drivers_types(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "drivers")
    # Invented driver rows for the test.
    _write(folder, "﻿driverId,url,givenName,familyName,dateOfBirth,nationality,permanentNumber,code\n"
                   "a,http://x/a,Ann,Éclair,1990-05-01,Land,7,ANN\n"
                   "b,http://x/b,Bo,Bee,,Isle,,\n")
    rows = {r.driverId: r for r in read_dimension(spark, folder, "drivers").collect()}
    assert rows["a"].dateOfBirth == datetime.date(1990, 5, 1) and rows["a"].permanentNumber == 7
    assert rows["a"].familyName == "Éclair"
    assert rows["b"].dateOfBirth is None and rows["b"].code is None


def test_sink_skips_empty_and_round_trips(spark):
    base = tempfile.mkdtemp(prefix="run-")
    empty = spark.createDataFrame([], "season int, url string")
    assert write_csv(empty, os.path.join(base, "empty")) is False
    assert not os.path.exists(os.path.join(base, "empty"))
    df = spark.createDataFrame([(2024, 'http://x/"2024",a')], "season int, url string")
    assert write_csv(df, os.path.join(base, "seasons")) is True
    assert read_dimension(spark, os.path.join(base, "seasons"), "seasons").collect() == df.collect()
