"""Event-store jobs against their reference SQL, on the regular and the odd data set."""

from __future__ import annotations

import pytest

from logwarden.plans import event_jobs as EJ
from tests.compare import assert_same

CASES = [
    (EJ.normalize_event_time, EJ.NORMALIZE_EVENT_TIME_SQL),
    (EJ.arrival_delay_report, EJ.ARRIVAL_DELAY_REPORT_SQL),
    (EJ.rehydrate_event_metadata, EJ.REHYDRATE_EVENT_METADATA_SQL),
    (EJ.rolling_detection_window, EJ.ROLLING_DETECTION_WINDOW_SQL),
    (EJ.event_search, EJ.EVENT_SEARCH_SQL),
    (EJ.attack_sessions, EJ.ATTACK_SESSIONS_SQL),
    (EJ.sliding_window_counts, EJ.SLIDING_WINDOW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_event_job_matches_sql(spark, dataset, job, sql):
    path, con = dataset
    assert_same(job(spark, path), con, sql)
