import math
import os
from collections import defaultdict

from pitwall.plans import timing, track
from tests.builders import laps_df, samples_df


def plain_speeds(samples, laps, sections=25):
    """The same table from plain loops over every sample and every piece of the line."""
    clean = {tuple(r.asDict().items()): r for r in laps if r.TrackStatus == "1" and r.PitInTime is None and r.PitOutTime is None}
    of_car = defaultdict(list)
    for lap in clean.values():
        of_car[lap.season, lap["round"], lap.session_type, lap.DriverNumber].append(lap)
    sessions = defaultdict(lambda: defaultdict(list))
    used = defaultdict(list)
    for s in {str(r): r for r in samples}.values():
        if any(v is None or math.isnan(v) for v in (s.X, s.Y, s.Speed)):
            continue
        mine = [lap for lap in of_car[s.season, s["round"], s.session_type, s.DriverNumber] if lap.LapStartTime <= s.SessionTime < lap.Time]
        for lap in mine:
            sessions[s.season, s["round"], s.session_type][lap.LapTime if lap.LapTime is not None else math.inf, lap.lap_id].append((s.SessionTime, s.X, s.Y))
        if mine:
            used[s.season, s["round"], s.session_type].append(s)
    out = {}
    for session, found in sessions.items():
        lines = [sorted(set(p)) for (t, _), p in sorted(found.items()) if t < math.inf and len({q[1:] for q in p}) >= 3]
        if not lines:
            continue
        points = [p[1:] for p in lines[0]]
        ends = points[1:] + points[:1]
        total = sum(map(math.dist, points, ends))
        speeds = defaultdict(list)
        for s in used[session]:
            best, at = (math.inf, 0), 0
            for a, b in zip(points, ends):
                length = math.dist(a, b)
                t = min(1, max(0, ((s.X - a[0]) * (b[0] - a[0]) + (s.Y - a[1]) * (b[1] - a[1])) / length ** 2)) if length else 0
                dx, dy = s.X - a[0] - t * (b[0] - a[0]), s.Y - a[1] - t * (b[1] - a[1])
                best, at = min(best, (dx * dx + dy * dy, at + t * length)), at + length
            speeds[int(best[1] * sections / total) % sections + 1, s.DriverNumber].append(s.Speed)
        for (section, car), v in speeds.items():
            mean = sum(v) / len(v)
            rank = 1 + sum(sum(o) / len(o) > mean + 1e-9 for (x, _), o in speeds.items() if x == section)
            out[(*session, section, car)] = (len(v), round(mean, 6), rank)
    return out


def test_agrees_with_plain_loops(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    samples, laps = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("car_samples", "timing_laps"))
    got = {tuple(r)[:5]: (r.samples, round(r.mean_speed, 6), r.speed_rank) for r in track.track_section_speeds(samples, laps).collect()}
    assert got and got == plain_speeds(samples.collect(), laps.collect())


def test_a_corner_has_one_place_for_all_laps(spark):
    # Two cars round a square of 1,000 by 1,000, the second at half the speed and beside the line.
    square = [(0, 0), (500, 0), (1000, 0), (1000, 500), (1000, 1000), (500, 1000), (0, 1000), (0, 500)]
    laps = laps_df(spark, [dict(DriverNumber=n, LapTime=t, Time=100_000) for n, t in (("1", 80_000), ("2", 90_000))])
    rows = [dict(DriverNumber="1", SessionTime=1000 * i, X=float(x), Y=float(y), Speed=200.0) for i, (x, y) in enumerate(square)]
    rows += [dict(DriverNumber="2", SessionTime=2000 * i, X=x + 10.0, Y=y - 10.0, Speed=100.0) for i, (x, y) in enumerate(square[1:4])]
    rows += [dict(DriverNumber="2", SessionTime=50, X=float("nan"), Y=0.0), dict(DriverNumber="2", SessionTime=60, X=1.0, Y=None)]
    got = {(r.section, r.DriverNumber): (r.samples, r.speed_rank) for r in track.track_section_speeds(samples_df(spark, rows + rows[:2]), laps, 4).collect()}
    assert got == {(1, "1"): (2, 1), (2, "1"): (2, 1), (3, "1"): (2, 1), (4, "1"): (2, 1), (1, "2"): (1, 2), (2, "2"): (2, 2)}
    assert track.track_section_speeds(samples_df(spark, rows[:2]), laps).count() == 0
