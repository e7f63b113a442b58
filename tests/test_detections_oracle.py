"""Each detection job against its reference SQL, on the regular and the odd data set."""

from __future__ import annotations

import pytest

from logwarden.plans import detections as P
from tests.compare import assert_same

CASES = [
    (P.detect_ssh_brute_force, P.SSH_BRUTE_FORCE_SQL),
    (P.detect_password_spraying, P.PASSWORD_SPRAYING_SQL),
    (P.detect_suspicious_sudo, P.SUSPICIOUS_SUDO_SQL),
    (P.detect_account_creation_sudo, P.ACCOUNT_CREATION_SUDO_SQL),
    (P.detect_login_after_failures, P.LOGIN_AFTER_FAILURES_SQL),
    (P.detect_login_after_failures_ordered, P.LOGIN_AFTER_FAILURES_ORDERED_SQL),
    (P.detect_web_attack_payload, P.WEB_ATTACK_PAYLOAD_SQL),
    (P.detect_web_recon_scan, P.WEB_RECON_SCAN_SQL),
    (P.detect_critical_file_change, P.CRITICAL_FILE_CHANGE_SQL),
    (P.detect_firewall_denials, P.FIREWALL_DENIALS_SQL),
    (P.detect_ids_technique_alerts, P.IDS_TECHNIQUE_ALERTS_SQL),
    (P.detect_windows_brute_force, P.WINDOWS_BRUTE_FORCE_SQL),
    (P.detect_windows_login_after_failures, P.WINDOWS_LOGIN_AFTER_FAILURES_SQL),
    (P.detect_windows_account_events, P.WINDOWS_ACCOUNT_EVENTS_SQL),
    (P.run_all_detections, P.RUN_ALL_DETECTIONS_SQL),
    (P.severity_counts, P.SEVERITY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_detection_matches_sql(spark, dataset, job, sql):
    path, con = dataset
    assert_same(job(spark, path), con, sql)


def test_alert_keys_are_unique(spark, dataset):
    path, _ = dataset
    alerts = P.run_all_detections(spark, path)
    assert alerts.groupBy("rule_name", "group_key").count().where("count > 1").isEmpty()
