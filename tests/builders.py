"""Small invented timing and results rows for unit tests."""

from __future__ import annotations

LAP_SCHEMA = ("lap_id long, season int, round int, session_type string, Driver string, DriverNumber string, "
              "Team string, LapNumber int, Time long, LapStartTime long, LapTime long, Sector1Time long, "
              "Sector2Time long, Sector3Time long, PitInTime long, PitOutTime long, Compound string, TyreLife double, "
              "FreshTyre boolean, TrackStatus string, IsPersonalBest boolean, Position double, SpeedI1 double, "
              "SpeedI2 double, SpeedFL double, SpeedST double")
SAMPLE_SCHEMA = ("season int, round int, session_type string, Driver string, DriverNumber string, Date timestamp_ntz, "
                 "SessionTime long, Speed double, Throttle double, Brake boolean, nGear int, RPM double, DRS int, "
                 "X double, Y double, Z double")

LAP_DEFAULTS = dict(season=2024, round=1, session_type="FP2", Driver="AAA", DriverNumber="1", Team="Team A",
                    LapNumber=1, Time=100_000, LapStartTime=0, LapTime=90_000, Sector1Time=30_000,
                    Sector2Time=30_000, Sector3Time=30_000, PitInTime=None, PitOutTime=None, Compound="SOFT",
                    TyreLife=1.0, FreshTyre=True, TrackStatus="1", IsPersonalBest=False, Position=None,
                    SpeedI1=None, SpeedI2=None, SpeedFL=None, SpeedST=300.0)


def laps_df(spark, rows: list[dict]):
    cols = [c.split()[0] for c in LAP_SCHEMA.split(", ")]
    data = []
    for i, r in enumerate(rows):
        d = dict(LAP_DEFAULTS, lap_id=i + 1)
        d.update(r)
        data.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(data, LAP_SCHEMA)


def samples_df(spark, rows: list[dict]):
    import datetime
    cols = [c.split()[0] for c in SAMPLE_SCHEMA.split(", ")]
    base = dict(season=2024, round=1, session_type="FP2", Driver="AAA", DriverNumber="1", Speed=200.0,
                Throttle=50.0, Brake=False, nGear=5, RPM=10000.0, DRS=0, X=None, Y=None, Z=None)
    data = []
    for r in rows:
        d = dict(base)
        d.update(r)
        d.setdefault("Date", datetime.datetime(2024, 3, 1, 12, 0) + datetime.timedelta(milliseconds=d["SessionTime"]))
        data.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(data, SAMPLE_SCHEMA)


def plans_of(spark, run) -> list[str]:
    """The physical plans, as they ended, of all that Spark executes while ``run()`` does."""
    store, bus = spark._jsparkSession.sharedState().statusStore(), spark.sparkContext._jsc.sc().listenerBus()
    marked = f"marker {id(run)}"
    spark.range(1).selectExpr(f"'{marked}' AS m").collect()
    run()
    bus.waitUntilEmpty()
    ran, plans = store.executionsList(), []
    for i in reversed(range(ran.size())):
        plans.append(ran.apply(i).physicalPlanDescription())
        if marked in plans[-1]:
            return plans[:-1]
    raise AssertionError("Spark no longer lists the first of these executions")
