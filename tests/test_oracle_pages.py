import os

import pytest

from pitwall.plans import ingest as I
from pitwall.sources import pages as P
from pitwall.streaming import jobs as J
from tests.oracle_support import compare

CASES = [
    ("ingest_result_pages", I.ingest_result_pages_job, P.INGEST_RESULT_PAGES_SQL),
    ("ingest_sprint_pages", I.ingest_sprint_pages_job, P.INGEST_SPRINT_PAGES_SQL),
    ("ingest_qualifying_pages", I.ingest_qualifying_pages_job, P.INGEST_QUALIFYING_PAGES_SQL),
    ("ingest_pitstop_pages", I.ingest_pitstop_pages_job, P.INGEST_PITSTOP_PAGES_SQL),
    ("ingest_standings_pages", I.ingest_standings_pages_job, P.INGEST_STANDINGS_PAGES_SQL),
    ("ingest_driver_pages", I.ingest_driver_pages_job, P.INGEST_DRIVER_PAGES_SQL),
    ("ingest_constructor_pages", I.ingest_constructor_pages_job, P.INGEST_CONSTRUCTOR_PAGES_SQL),
    ("ingest_season_pages", I.ingest_season_pages_job, P.INGEST_SEASON_PAGES_SQL),
    ("ingest_circuit_pages", I.ingest_circuit_pages_job, P.INGEST_CIRCUIT_PAGES_SQL),
    ("ingest_lap_pages", I.ingest_lap_pages_job, P.INGEST_LAP_PAGES_SQL),
    ("latest_page_per_key", I.latest_page_per_key_job, P.LATEST_PAGE_PER_KEY_SQL),
    ("quarantine_bad_pages", I.quarantine_bad_pages_job, P.QUARANTINE_BAD_PAGES_SQL),
    ("ingest_all_pages", I.ingest_all_pages_job, P.INGEST_ALL_PAGES_SQL),
    ("stream_results_upsert", J.stream_results_upsert_job, P.STREAM_RESULTS_UPSERT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_expected_sql(spark, data_dir, name, job, sql, folder):
    base = os.path.join(data_dir, folder)
    compare(job(spark, base), sql, base)
