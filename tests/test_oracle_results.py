import pytest

from pitwall.plans import results as R
from tests.oracle_support import compare

CASES = [
    ("clean_results", R.clean_results_job, R.CLEAN_RESULTS_SQL),
    ("clean_qualifying", R.clean_qualifying_job, R.CLEAN_QUALIFYING_SQL),
    ("duration_text_seconds", R.duration_text_seconds_job, R.DURATION_TEXT_SECONDS_SQL),
    ("pit_stop_summary", R.pit_stop_summary_job, R.PIT_STOP_SUMMARY_SQL),
    ("driver_standings_pre", R.driver_standings_pre_job, R.DRIVER_STANDINGS_PRE_SQL),
    ("constructor_standings_pre", R.constructor_standings_pre_job, R.CONSTRUCTOR_STANDINGS_PRE_SQL),
    ("driver_code_map", R.driver_code_map_job, R.DRIVER_CODE_MAP_SQL),
    ("clean_drivers", R.clean_drivers_job, R.CLEAN_DRIVERS_SQL),
    ("driver_season_summary", R.driver_season_summary_job, R.DRIVER_SEASON_SUMMARY_SQL),
    ("standings_results_check", R.standings_results_check_job, R.STANDINGS_RESULTS_CHECK_SQL),
    ("qualifying_gap_to_pole", R.qualifying_gap_to_pole_job, R.QUALIFYING_GAP_TO_POLE_SQL),
    ("driver_recent_form", R.driver_recent_form_job, R.DRIVER_RECENT_FORM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, name, job, sql, folder):
    import os
    base = os.path.join(data_dir, folder)
    compare(job(spark, base), sql, base)
