"""Rule thresholds and edge cases on hand-built event rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from logwarden.operators import detect as D

SCHEMA = ("event_id long, created_at timestamp, log_time_text string, hostname string, agent_id string, "
          "log_source string, service string, event_type string, username string, source_ip string, "
          "source_port int, command string, metadata string, raw_line string, parsed_at timestamp, "
          "environment string")
T0 = dt.datetime(2026, 3, 1)


def events(spark, rows):
    full = []
    for i, r in enumerate(rows):
        t = T0 + dt.timedelta(seconds=r.get("t", i))
        full.append((r.get("id", i + 1), t, None, r.get("host", "h1"), "a1", r["src"], None, r["type"],
                     r.get("user"), r.get("ip"), None, r.get("cmd"), json.dumps(r.get("meta", {})),
                     r.get("raw", f"line {i}"), t, "real_vm"))
    return D.prepare_events(spark.createDataFrame(full, SCHEMA))


def ssh_failures(n, ip="45.33.1.9", users=("root",)):
    return [{"src": "ssh", "type": "failed_password", "ip": ip, "user": users[i % len(users)]} for i in range(n)]


def test_brute_force_thresholds(spark):
    ev = events(spark, ssh_failures(4, "45.33.0.4") + ssh_failures(5, "45.33.0.5")
                + ssh_failures(19, "45.33.0.19") + ssh_failures(20, "45.33.0.20"))
    got = {r.source_ip: (r.severity, r.n_events, len(r.evidence))
           for r in D.ssh_brute_force(D.grouped_stats(ev)).collect()}
    assert got == {"45.33.0.5": ("HIGH", 5, 5), "45.33.0.19": ("HIGH", 19, 5), "45.33.0.20": ("CRITICAL", 20, 5)}


def test_spraying_counts_distinct_exact_names(spark):
    ev = events(spark, ssh_failures(10, "45.33.1.1", ("root",))
                + ssh_failures(5, "45.33.1.2", ("root", "Root", "admin", "a b", "é"))
                + ssh_failures(6, "45.33.1.3", ("a", "b", "c", "d", "", None)))
    got = {r.source_ip: r.n_distinct for r in D.password_spraying(D.grouped_stats(ev)).collect()}
    assert got == {"45.33.1.2": 5}


def test_web_recon_boundaries(spark):
    def web(ip, paths, status=200):
        return [{"src": "web", "type": "http_request", "ip": ip, "meta": {"path": p, "status_code": status}}
                for p in paths]
    rows = (web("45.33.2.9", [f"/p{i}" for i in range(9)]) + web("45.33.2.14", [f"/p{i}" for i in range(14)])
            + web("45.33.2.15", [f"/p{i}" for i in range(15)]) + web("45.33.2.8", ["/x"] * 8, 404))
    got = {r.source_ip: r.severity for r in D.web_recon_scan(D.grouped_stats(events(spark, rows))).collect()}
    assert got == {"45.33.2.14": "MEDIUM", "45.33.2.15": "HIGH", "45.33.2.8": "MEDIUM"}


def test_login_after_failures_any_order(spark):
    rows = [{"src": "ssh", "type": "accepted_password", "ip": "45.33.3.1", "user": "ana", "t": 0},
            {"src": "ssh", "type": "failed_password", "ip": "45.33.3.1", "user": "ana", "t": 10},
            {"src": "ssh", "type": "accepted_publickey", "ip": "45.33.3.1", "user": "ana", "t": 20},
            {"src": "ssh", "type": "accepted_password", "ip": "45.33.3.2", "user": "bo", "t": 30}]
    ev = events(spark, rows)
    assert [r.event_id for r in D.login_after_failures(ev, D.grouped_stats(ev)).collect()] == [1]
    assert D.login_after_failures_ordered(ev).count() == 0


def test_critical_files_and_null_path(spark):
    rows = [{"src": "fim", "type": "fim_modified", "meta": {"file_path": p}} for p in
            ["/etc/passwd", "/usr/bin/x", "/home/a/.ssh/authorized_keys", "/var/log/x", None, "/ETC/PASSWD"]]
    got = {r.file_path: r.mitre_technique for r in D.critical_file_change(events(spark, rows)).collect()}
    assert got == {"/etc/passwd": D.T_STORED_DATA, "/usr/bin/x": D.T_CLIENT_BINARY,
                   "/home/a/.ssh/authorized_keys": D.T_ACCOUNT_MANIPULATION}


def test_ids_levels_and_missing_mitre(spark):
    def ids(level, mitre):
        meta = {"rule_id": "1", "rule_level": level}
        if mitre is not None:
            meta["mitre"] = mitre
        return {"src": "wazuh", "type": "wazuh_alert", "meta": meta}
    rows = [ids(5, {"id": ["T1110"], "technique": [""]}), ids(8, {"id": ["T1003"], "technique": ["Dump"]}),
            ids(None, {"id": ["T1"], "tactic": ["A", "B"]}), ids(12, {"id": []}), ids(15, None)]
    got = sorted((r.severity, r.mitre_technique, r.tactics) for r in D.ids_technique_alerts(events(spark, rows)).collect())
    assert got == [("HIGH", "T1003 - Dump", ""), ("MEDIUM", "T1 - T1", "A, B"), ("MEDIUM", "T1110 - T1110", "")]


def test_windows_keys_and_local_flag(spark):
    rows = ([{"src": "windows", "type": "logon_failed", "user": "adm", "ip": None}] * 5
            + [{"src": "windows", "type": "logon_failed", "user": "u1", "ip": "45.33.4.1"}] * 4
            + [{"src": "windows", "type": "logon_success", "user": "adm", "ip": ""}]
            + [{"src": "windows", "type": "logon_success", "user": "zz", "ip": "45.33.4.1"}])
    ev = events(spark, rows)
    bf = {r.group_key: (r.is_local, r.username) for r in
          D.windows_brute_force(D.grouped_stats(ev), D.windows_target_users(ev)).collect()}
    assert bf == {"adm": (True, "adm")}
    assert sorted(r.group_key for r in D.windows_login_after_failures(ev).collect()) == ["45.33.4.1", "adm"]
