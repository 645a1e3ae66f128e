from pyspark.sql import functions as F

from pitwall.functions.text import (duration_seconds, is_classified, is_dnf, iso_date, number_text,
                                    whole_number)


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_duration_seconds_shapes(spark):
    got = _eval(spark, ["1:29.374", "32:04.660", "+22.457", "1:31:44.742", "+1:05.2", " 59.9 ",
                        "1:75", "-1:30"], duration_seconds)
    want = [89.374, 1924.66, 22.457, 5504.742, 65.2, 59.9, 135.0, -30.0]
    assert [round(g, 6) for g in got] == want


def test_duration_seconds_rejects(spark):
    got = _eval(spark, [None, "", "+1 Lap", "1:2:3:4", "1.5:30", ":30", "1:", "DNF", "nan", "1:-5"],
                duration_seconds)
    assert got == [None] * 10


def test_number_text(spark):
    got = _eval(spark, ["3.0", "1e3", "R", "32:04.660", "1d", "nan", " 25 ", "\\N", "", "inf", "-2"],
                number_text)
    assert got == [3.0, 1000.0, None, None, None, None, 25.0, None, None, None, -2.0]


def test_whole_number(spark):
    got = _eval(spark, ["3.0", "3.5", " 7", "x", None], whole_number)
    assert got == [3, None, 7, None, None]


def test_flags(spark):
    assert _eval(spark, ["1", "17", "R", None, " 1"], is_classified) == [1, 1, 0, 0, 0]
    assert _eval(spark, ["Retired", "accident", "Disqualified", "Engine", "Finished", None, "DNF"],
                 is_dnf) == [1, 1, 1, 0, 0, 0, 1]


def test_iso_date(spark):
    import datetime
    got = _eval(spark, ["2024-03-02", "02/03/2024", "TBC", "", "2023-02-30"], iso_date)
    assert got == [datetime.date(2024, 3, 2), None, None, None, None]
