import os

import pytest

from pitwall.plans import analysis as A
from pitwall.plans import sessions as S
from tests.oracle_support import compare

CASES = [
    ("constructor_points_by_season", A.constructor_points_by_season_job, A.CONSTRUCTOR_POINTS_BY_SEASON_SQL),
    ("top_constructors", A.top_constructors_job, A.TOP_CONSTRUCTORS_SQL),
    ("top_constructor_trend", A.top_constructor_trend_job, A.TOP_CONSTRUCTOR_TREND_SQL),
    ("constructor_result_counts", A.constructor_result_counts_job, A.CONSTRUCTOR_RESULT_COUNTS_SQL),
    ("results_describe", A.results_describe_job, A.RESULTS_DESCRIBE_SQL),
    ("points_histogram", A.points_histogram_job, A.POINTS_HISTOGRAM_SQL),
    ("points_density", A.points_density_job, A.POINTS_DENSITY_SQL),
    ("constructor_performance", A.constructor_performance_job, A.CONSTRUCTOR_PERFORMANCE_SQL),
    ("teammate_qualifying_duel", A.teammate_qualifying_duel_job, A.TEAMMATE_QUALIFYING_DUEL_SQL),
    ("season_schedule", S.season_schedule_job, S.SEASON_SCHEDULE_SQL),
    ("session_grid", S.session_grid_job, S.SESSION_GRID_SQL),
    ("pending_sessions", S.pending_sessions_job, S.PENDING_SESSIONS_SQL),
    ("null_profile", A.null_profile_job, A.NULL_PROFILE_SQL),
    ("export_sessions", S.export_sessions_job, S.EXPORT_SESSIONS_SQL),
    ("incremental_session_features", S.incremental_session_features_job, S.INCREMENTAL_SESSION_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, name, job, sql, folder):
    base = os.path.join(data_dir, folder)
    compare(job(spark, base), sql, base)
