"""Where on the track cars are fast, by their positions.

Distance summed up from speed drifts, so the same corner lies elsewhere in every lap.  Here a session's fastest lap draws
the track's line, and every sample is put at the nearest point of it: a corner keeps its place for all cars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.text import nan_to_null
from pitwall.plans.timing import CAR_KEY, LAP_BIN_MS, SESSION_KEY, assign_samples, clean_lap_condition, distinct_laps
from pitwall.sources.tables import read_table

SECTIONS = 25


def track_lines(located: DataFrame) -> DataFrame:
    """Each session's line as pieces between points: where a piece starts (``x``, ``y``, ``at`` along the line) and leads.

    It comes from the fastest lap with samples at three different points or more, and ends where it starts.
    ``located`` has ``lap_id``, ``lap_time``, ``SessionTime``, ``X`` and ``Y`` of samples; a lap has a bounded number.
    """
    point = F.struct("SessionTime", "X", "Y")
    laps = (located.where("lap_time IS NOT NULL").groupBy(*SESSION_KEY, "lap_id", "lap_time").agg(F.array_sort(F.collect_set(point)).alias("points"))
            .where(F.size(F.array_distinct(F.transform("points", lambda p: F.struct(p["X"], p["Y"])))) >= 3))
    best = laps.groupBy(*SESSION_KEY).agg(F.min(F.struct("lap_time", "lap_id", "points"))["points"].alias("points"))
    in_order = Window.partitionBy(*SESSION_KEY).orderBy("i")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    following = F.get("points", (F.col("i") + 1) % F.size("points"))
    pieces = (best.select(*SESSION_KEY, "points", F.posexplode("points").alias("i", "p"))
              .select(*SESSION_KEY, "i", F.col("p.X").alias("x"), F.col("p.Y").alias("y"),
                      (following["X"] - F.col("p.X")).alias("dx"), (following["Y"] - F.col("p.Y")).alias("dy"))
              .withColumn("length", F.sqrt(F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")))
              .withColumn("at", F.coalesce(F.sum("length").over(earlier), F.lit(0.0))))
    # A point's share of the way along a piece is a product with these, less the piece's own start.
    along = [F.coalesce(F.try_divide(d, F.col("length") * F.col("length")), F.lit(0.0)).alias(f"along_{d[1]}") for d in ("dx", "dy")]
    pieces = pieces.select("*", *along).withColumn("before", F.expr("x * along_x + y * along_y"))
    return pieces.groupBy(*SESSION_KEY).agg(F.sum("length").alias("line_length"), F.collect_list(
        F.struct("x", "y", "dx", "dy", "length", "at", "along_x", "along_y", "before")).alias("line"))


def place_on_line(x: Column, y: Column, line: Column) -> Column:
    """How far along the line its nearest point is; of equally near ones the earliest."""
    shares = F.transform(line, lambda p: F.greatest(F.lit(0.0), F.least(F.lit(1.0), x * p["along_x"] + y * p["along_y"] - p["before"])))

    def found(p: Column, share: Column) -> Column:
        dx, dy = x - p["x"] - share * p["dx"], y - p["y"] - share * p["dy"]
        return F.struct((dx * dx + dy * dy).alias("apart"), (p["at"] + share * p["length"]).alias("place"))

    return F.array_min(F.zip_with(line, shares, found))["place"]


def track_section_speeds(samples: DataFrame, laps: DataFrame, sections: int = SECTIONS, bin_size: int = LAP_BIN_MS) -> DataFrame:
    """Mean speed of each car in each of the track's equally long sections, and the car's rank there.

    Clean laps count.  Sessions without positions give no rows.
    """
    clean = distinct_laps(laps, *CAR_KEY, "LapNumber", "LapStartTime", "Time", "LapTime", "TrackStatus", "PitInTime",
                          "PitOutTime").where(clean_lap_condition())
    complete = [nan_to_null(c).isNotNull() for c in ("X", "Y", "Speed")]
    usable = samples.where(complete[0] & complete[1] & complete[2])
    located = (assign_samples(usable, clean, {"LapTime": "lap_time"}, bin_size=bin_size)
               .select(*CAR_KEY, "SessionTime", "X", "Y", "Speed", "lap_id", "lap_time", F.xxhash64(*samples.columns).alias("sample")).checkpoint())
    # A sample in two overlapping laps is still one sample.
    once = located.drop("lap_id", "lap_time").dropDuplicates([*CAR_KEY, "sample"])
    share = place_on_line(F.col("X"), F.col("Y"), F.col("line")) * sections / F.col("line_length")
    speeds = (once.join(track_lines(located), SESSION_KEY)
              .select(*CAR_KEY, "Speed", ((F.floor(share) % sections) + 1).cast("int").alias("section"))
              .groupBy(*SESSION_KEY, "section", "DriverNumber").agg(F.count(F.lit(1)).alias("samples"), F.avg("Speed").alias("mean_speed")))
    fastest_first = Window.partitionBy(*SESSION_KEY, "section").orderBy(F.col("mean_speed").desc())
    return speeds.withColumn("speed_rank", F.rank().over(fastest_first))


def track_section_speeds_job(spark, base_dir):
    return track_section_speeds(read_table(spark, base_dir, "car_samples"), read_table(spark, base_dir, "timing_laps"))
