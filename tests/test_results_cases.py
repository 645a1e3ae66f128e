"""Hand-built cases for results cleaning, standings and analysis operators."""

import math

from pyspark.sql import functions as F

from pitwall.operators.frames import normalize_name, struct_flatten
from pitwall.operators.quantiles import exact_quantiles
from pitwall.operators.stats import describe, histogram, kernel_density, segmented_running_sum
from pitwall.operators.topk import top_k_per_group
from pitwall.plans import analysis as A
from pitwall.plans import results as R


def test_pit_stop_summary_vectors(spark):
    stops = spark.createDataFrame(
        [(2024, 1, "a", "1", "12", "22.5"), (2024, 1, "a", "2", "30", "32:04.660"),
         (2024, 1, "b", "1", "5", None), (2024, 1, None, "1", "5", "20.0")],
        "season int, round int, driverId string, stop string, lap string, duration string")
    got = {r.driver_driverId: r for r in R.pit_stop_summary(stops).collect()}
    assert set(got) == {"a", "b"}
    a = got["a"]
    assert (a.pitstop_count, a.pit_duration_total_s, a.pit_duration_mean_s, a.first_pit_lap) == (2, 22.5, 22.5, 12.0)
    b = got["b"]
    assert (b.pitstop_count, b.pit_duration_total_s, b.pit_duration_mean_s) == (1, 0.0, None)


def test_previous_standing_row(spark):
    st = spark.createDataFrame(
        [(2024, 1, "driver", "x", "5", "5", "10", "1"), (2024, 2, "driver", "x", None, "-", "18.0", "1"),
         (2024, 10, "driver", "x", "4", "4", "30", "2"), (2025, 1, "driver", "x", "1", "1", "25", "1")],
        "season int, round int, kind string, entity_id string, position string, positionText string, "
        "points string, wins string")
    got = [(r.round, r.driver_points_pre, r.driver_wins_pre, r.driver_rank_pre)
           for r in R.driver_standings_pre(st).orderBy("season", "round").collect()]
    assert got == [(1, 0.0, 0.0, 99.0), (2, 10.0, 1.0, 5.0), (10, 18.0, 1.0, 99.0), (1, 0.0, 0.0, 99.0)]


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    r = describe(df, ["v"]).first()
    assert (r["count"], r.q25, r.q50, r.q75, r["min"], r["max"]) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)


def test_exact_quantiles_against_sorting(spark):
    import random
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(0, 40))) for g in range(5) for _ in range(rnd.randint(1, 60))]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.p10, r.p50, r.p90) for r in exact_quantiles(df, ["g"], "v", {"p10": .1, "p50": .5, "p90": .9}).collect()}
    for g in range(5):
        vals = sorted(v for gg, v in rows if gg == g)

        def q(p):
            h = p * (len(vals) - 1)
            lo = math.floor(h)
            return vals[lo] + (h - lo) * (vals[min(lo + 1, len(vals) - 1)] - vals[lo])
        assert all(math.isclose(a, b) for a, b in zip(got[g], (q(.1), q(.5), q(.9))))


def test_segmented_running_sum_matches_plain_cumsum(spark):
    import random
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(1, 4), i, float(rnd.randint(0, 9))) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, blk int, i int, v double")
    out = segmented_running_sum(df, ["k"], [F.col("blk")], [F.col("i")], "v", "run").collect()
    got = {(r.k, r.i): r.run for r in out}
    for k in ("a", "b", None):
        acc = 0.0
        for row in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            acc += row[3]
            assert got[(k, row[2])] == acc


def test_top_k_matches_sort(spark):
    rows = [(g, str(i), float((i * 7) % 11)) for g in range(3) for i in range(40)]
    df = spark.createDataFrame(rows, "g int, id string, v double")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3, salt_col="id", salt_buckets=4)
    for g in range(3):
        want = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        have = [(r.g, r.id, r.v) for r in got.where(F.col("g") == g).orderBy("rank").collect()]
        assert have == want


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 0, 1, 25, 12.5)], "v double")
    h = histogram(df, "v").orderBy("bin").collect()
    assert len(h) == 30 and sum(r["count"] for r in h) == 5
    assert h[-1]["count"] == 1 and h[-1].upper == 25.0 and h[0].lower == 0.0
    same = histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v").collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in same] == [(1, 3.0, 3.0, 2)]


def test_density_integrates_to_about_one(spark):
    import random
    rnd = random.Random(1)
    df = spark.createDataFrame([(rnd.gauss(0, 1),) for _ in range(400)], "v double")
    pts = sorted((r.x, r.density) for r in kernel_density(df, "v", 200).collect())
    area = sum((x2 - x1) * (d1 + d2) / 2 for (x1, d1), (x2, d2) in zip(pts, pts[1:]))
    assert 0.9 < area < 1.01
    assert kernel_density(spark.createDataFrame([(1.0,)], "v double"), "v").count() == 0


def test_flatten_names(spark):
    assert [normalize_name(n) for n in ["Driver.driverId", "Time.millis", "FastestLap.Time.time",
                                        "FastestLap.AverageSpeed.speed", "Location.lat"]] == [
        "driver_driverId", "time_millis", "FastestLap_time_time", "FastestLap_avgSpeed_speed", "Location_lat"]
    df = spark.createDataFrame([((("x",),), [1])], "Driver struct<Inner: struct<id: string>>, laps array<int>")
    assert struct_flatten(df).columns == ["driver_Inner_id", "laps"]


def test_teammate_duels_against_pairs(spark):
    q = spark.createDataFrame(
        [(2024, 1, "t", "a", "1"), (2024, 1, "t", "b", "2"), (2024, 1, "t", "c", "2"), (2024, 1, "u", "d", "3"),
         (2024, 2, "t", "a", "5"), (2024, 2, "t", "a", "4"), (2024, 2, "t", "b", "3"), (2024, 2, "t", "c", None)],
        "season int, round int, constructor_constructorId string, driver_driverId string, position string")
    got = {r.driver_driverId: (r.duels, r.wins) for r in A.teammate_qualifying_duel(q).collect()}
    assert got == {"a": (3, 2), "b": (3, 1), "c": (2, 0)}


def test_cumulative_points_never_reset(spark):
    res = spark.createDataFrame(
        [(2023, 1, "race", "d1", "c", "1", "50", "1"), (2023, 2, "race", "d1", "c", None, "50", "9"),
         (2024, 1, "race", "d1", "c", "2", "50", "2"), (2024, 1, "sprint", "d1", "c", "8", "20", "1")],
        "season int, round int, result_kind string, driver_driverId string, constructor_constructorId string, "
        "points string, laps string, position string")
    import datetime
    cal = spark.createDataFrame(
        [(2023, 1, "R", datetime.datetime(2023, 3, 1)), (2023, 2, "R", datetime.datetime(2023, 4, 1)),
         (2024, 1, "R", datetime.datetime(2024, 3, 1))],
        "season int, round int, session_type string, EventDate timestamp_ntz")
    drivers = spark.createDataFrame([("d1", "A", "B", "X")], "driverId string, givenName string, familyName string, "
                                    "nationality string")
    got = [(r.season, r.round, r.points, r.cumulative_points, r.is_winner)
           for r in A.constructor_performance(res, cal, drivers).orderBy("race_date").collect()]
    assert got == [(2023, 1, 1.0, 1.0, 1), (2023, 2, 0.0, 1.0, 0), (2024, 1, 2.0, 3.0, 0)]


def test_row_number_within_matches_window(spark):
    import random
    from pyspark.sql import Window
    from pitwall.operators.ranking import row_number_within
    rnd = random.Random(9)
    rows = [(g, str(i), rnd.choice([None] + [float(rnd.randint(0, 30))] * 5)) for g in range(3) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, id string, v double")
    got = row_number_within(df, ["g"], "v", ["id"], "rn", buckets=8)
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last(), "id")
    want = df.withColumn("rn", F.row_number().over(w))
    assert sorted(got.select("g", "id", "rn").collect()) == sorted(want.select("g", "id", "rn").collect())


def test_teammate_duels_match_brute_force_pairs(spark, sf001):
    import os
    from tests.oracle_support import duck_rows
    sql = """
    WITH q AS (SELECT season, round, constructor_constructorId, driver_driverId,
                      min(TRY_CAST(trim(position) AS INTEGER)) AS p
               FROM (SELECT DISTINCT * FROM qualifying) WHERE TRY_CAST(trim(position) AS INTEGER) IS NOT NULL
               GROUP BY ALL)
    SELECT a.season, a.constructor_constructorId, a.driver_driverId, count(*) AS duels,
           count(*) FILTER (WHERE a.p < b.p) AS wins
    FROM q a JOIN q b ON a.season = b.season AND a.round = b.round
      AND a.constructor_constructorId = b.constructor_constructorId AND a.driver_driverId <> b.driver_driverId
    GROUP BY ALL"""
    _, want = duck_rows(sql, sf001)
    got = A.teammate_qualifying_duel(spark.read.parquet(os.path.join(sf001, "qualifying.parquet"))).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_rows_are_numbered_across_partitions(spark):
    from pyspark.sql import functions as F
    from pitwall.operators.ranking import row_number_overall
    rows = spark.range(1000).select((F.col("id") % 7).alias("n"), "id")
    got = row_number_overall(rows, [F.desc("n"), F.asc("id")]).orderBy("rank").collect()
    assert [(r.n, r.id) for r in got] == sorted(((i % 7, i) for i in range(1000)), key=lambda x: (-x[0], x[1]))
    assert [r["rank"] for r in got] == list(range(1, 1001))


def test_drivers_without_a_constructor_have_no_team_mates(spark):
    from pitwall.plans.analysis import teammate_qualifying_duel
    rows = [(2024, 1, "a", None, "1"), (2024, 1, "b", None, "2"), (2024, 1, "c", "t", "3"), (2024, 1, "d", "t", "4")]
    q = spark.createDataFrame(rows, "season int, round int, driver_driverId string, constructor_constructorId string, "
                                    "position string")
    assert sorted((r.driver_driverId, r.duels, r.wins) for r in teammate_qualifying_duel(q).collect()) == [
        ("c", 1, 1), ("d", 1, 0)]
