import os

import pytest

from pitwall.plans import timing as T
from tests.oracle_support import compare

CASES = [
    ("clean_laps", T.clean_laps_job, T.CLEAN_LAPS_SQL),
    ("lap_time_stats", T.lap_time_stats_job, T.LAP_TIME_STATS_SQL),
    ("session_features", T.session_features_job, T.SESSION_FEATURES_SQL),
    ("samples_to_laps", T.samples_to_laps_job, T.SAMPLES_TO_LAPS_SQL),
    ("lap_telemetry_summary", T.lap_telemetry_summary_job, T.LAP_TELEMETRY_SUMMARY_SQL),
    ("lap_driving_profile", T.lap_driving_profile_job, T.LAP_DRIVING_PROFILE_SQL),
    ("lap_telemetry_profile", T.lap_telemetry_profile_job, T.LAP_TELEMETRY_PROFILE_SQL),
    ("lap_distance", T.lap_distance_job, T.LAP_DISTANCE_SQL),
    ("lap_delta_trace", T.lap_delta_trace_job, T.LAP_DELTA_TRACE_SQL),
    ("telemetry_table", T.telemetry_table_job, T.TELEMETRY_TABLE_SQL),
    ("lap_table", T.lap_table_job, T.LAP_TABLE_SQL),
    ("weather_table", T.weather_table_job, T.WEATHER_TABLE_SQL),
    ("lap_weather_asof", T.lap_weather_asof_job, T.LAP_WEATHER_ASOF_SQL),
    ("theoretical_best_lap", T.theoretical_best_lap_job, T.THEORETICAL_BEST_LAP_SQL),
    ("race_lap_chart", T.race_lap_chart_job, T.RACE_LAP_CHART_SQL),
    ("race_position_changes", T.race_position_changes_job, T.RACE_POSITION_CHANGES_SQL),
    ("track_status_summary", T.track_status_summary_job, T.TRACK_STATUS_SUMMARY_SQL),
    ("speed_trap_leaders", T.speed_trap_leaders_job, T.SPEED_TRAP_LEADERS_SQL),
    ("compound_pace", T.compound_pace_job, T.COMPOUND_PACE_SQL),
    ("tyre_stints", T.tyre_stints_job, T.TYRE_STINTS_SQL),
    ("stint_degradation", T.stint_degradation_job, T.STINT_DEGRADATION_SQL),
    ("gear_usage", T.gear_usage_job, T.GEAR_USAGE_SQL),
    ("braking_events", T.braking_events_job, T.BRAKING_EVENTS_SQL),
    ("weather_session_summary", T.weather_session_summary_job, T.WEATHER_SESSION_SUMMARY_SQL),
    ("heavy_hitter_codes", T.heavy_hitter_codes_job, T.HEAVY_HITTER_CODES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, name, job, sql, folder):
    base = os.path.join(data_dir, folder)
    compare(job(spark, base), sql, base)
