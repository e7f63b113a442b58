"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import tempfile

from logwarden.plans import detections
from logwarden.streaming.recent_rows import RecentRows
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_evidence_uses_partial_group_limit_and_pushdown(spark):
    plan = _plan(detections.detect_ssh_brute_force(spark, data_dir("sf0.01")))
    # The first-five step is limited per partition before the shuffle.
    assert plan.count("WindowGroupLimit") >= 2
    assert "PushedFilters: [IsNotNull(log_source), EqualTo(log_source,ssh)]" in plan


def test_trailing_windows_read_only_the_days_they_reach(spark):
    root = tempfile.mkdtemp(prefix="lw-days-")
    recent = RecentRows(spark, root, "source_ip", 300)
    # Made-up rows of one address: two days apart, then just after midnight.
    for batch, time in enumerate(("2026-03-01 12:00:00", "2026-03-03 23:58:00", "2026-03-04 00:01:00")):
        rows = recent.add(spark.sql(f"SELECT '10.0.0.1' AS source_ip, timestamp'{time}' AS created_at"), batch)
    assert rows.count() == 2
    assert {path.split("day=")[1][:10] for path in rows.inputFiles()} == {"2026-03-03", "2026-03-04"}
