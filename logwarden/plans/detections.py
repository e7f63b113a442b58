"""Detection jobs over the stored event table.

Each ``detect_*`` job runs one rule over all of ``sec_events`` as one batch;
``run_all_detections`` runs every rule and lists the alerts in a common layout. The ``*_SQL`` constants state the same results
in DuckDB SQL over the stored tables; the test-suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import detect as D
from logwarden.operators.alert_records import described_alerts
from logwarden.operators.judge import judge
from logwarden.sources.tables import alert_log, sec_events

# Sources read by at least one rule (the scan is filtered to these).
RULE_SOURCES = ("ssh", "web", "fim", "sonicwall", "wazuh", "windows")


def prepared_events(spark: SparkSession, data_dir: str, sources=RULE_SOURCES) -> DataFrame:
    events = sec_events(spark, data_dir).where(F.col("log_source").isin(*sources))
    return D.prepare_events(events)


def detect_ssh_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = prepared_events(spark, data_dir, ("ssh",))
    return D.ssh_brute_force(D.grouped_stats(ev, (D.SSH_FAIL,)))


def detect_password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = prepared_events(spark, data_dir, ("ssh",))
    return D.password_spraying(D.grouped_stats(ev, (D.SSH_FAIL,)))


def detect_suspicious_sudo(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.suspicious_sudo(prepared_events(spark, data_dir, ("ssh",)))


def detect_account_creation_sudo(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.account_creation_sudo(prepared_events(spark, data_dir, ("ssh",)))


def detect_login_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = prepared_events(spark, data_dir, ("ssh",))
    return D.login_after_failures(ev, D.grouped_stats(ev, (D.SSH_FAIL,)))


def detect_login_after_failures_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.login_after_failures_ordered(prepared_events(spark, data_dir, ("ssh",)))


def detect_web_attack_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.web_attack_payload(prepared_events(spark, data_dir, ("web",)))


def detect_web_recon_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = prepared_events(spark, data_dir, ("web",))
    return D.web_recon_scan(D.grouped_stats(ev, (D.WEB,)))


def detect_critical_file_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.critical_file_change(prepared_events(spark, data_dir, ("fim",)))


def detect_firewall_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = prepared_events(spark, data_dir, ("sonicwall",))
    return D.firewall_denials(D.grouped_stats(ev, (D.FW_DENY,)))


def detect_ids_technique_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.ids_technique_alerts(prepared_events(spark, data_dir, ("wazuh",)))


def detect_windows_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = prepared_events(spark, data_dir, ("windows",))
    return D.windows_brute_force(D.grouped_stats(ev, (D.WIN_FAIL,)), D.windows_target_users(ev))


def detect_windows_login_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.windows_login_after_failures(prepared_events(spark, data_dir, ("windows",)))


def detect_windows_account_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.windows_account_events(prepared_events(spark, data_dir, ("windows",)))


# What the single rules list per alert; the other columns of an alert are null in a run's overview.
_NO_ADDRESS = ("SUSPICIOUS_SUDO_COMMAND", "ACCOUNT_CREATION_VIA_SUDO", "WINDOWS_BRUTE_FORCE")
_NO_USER = ("SSH_BRUTE_FORCE", *[name for name, *_ in D.WINDOWS_PROMOTIONS.values()])


def all_detections(events: DataFrame, params: dict | None = None) -> DataFrame:
    """Every rule over one prepared event frame, in the common alert layout."""
    rule = F.col("rule_name")
    return judge(events, params=params).select(
        "rule_order", "rule_name", "group_key", "severity", "severity_rank", "mitre_technique",
        F.when(~rule.isin(*_NO_ADDRESS), F.col("source_ip")).alias("source_ip"),
        F.when(~rule.isin(*_NO_USER), F.col("username")).alias("username"), "hostname", "n_events")


def run_all_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_detections(prepared_events(spark, data_dir))


def store_detection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts of a full run as they would be stored: numbered, described, with their evidence."""
    known = alert_log(spark, data_dir).select("alert_id")
    return described_alerts(spark, judge(prepared_events(spark, data_dir)), known).select(
        "alert_id", "rule_name", "group_key", "severity", "description", "source_ip", "username", "hostname",
        "evidence", "recommendation", "mitre_technique", "status", "environment")


def severity_counts_of(alerts: DataFrame) -> DataFrame:
    """One row: total and per-severity alert counts (0 when none)."""
    sev = F.col("severity")
    return alerts.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(sev == "CRITICAL").alias("critical"),
                      F.count_if(sev == "HIGH").alias("high"),
                      F.count_if(sev == "MEDIUM").alias("medium"),
                      F.count_if(sev == "LOW").alias("low"))


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return severity_counts_of(run_all_detections(spark, data_dir))


# --------------------------------------------------------------------------- reference SQL

_FAILED_SSH = """
    SELECT * FROM sec_events
    WHERE log_source = 'ssh' AND event_type IN ('failed_password', 'invalid_user')
      AND source_ip IS NOT NULL AND source_ip <> ''"""

SSH_FAILURE_GROUPS_SQL = f"""
WITH base AS ({_FAILED_SSH})
SELECT source_ip, count(*) AS n_events,
       count(DISTINCT NULLIF(username, '')) AS n_distinct,
       list(hostname ORDER BY event_id)[1] AS hostname,
       list(environment ORDER BY event_id)[1] AS environment,
       list(raw_line ORDER BY event_id)[1:5] AS evidence
FROM base GROUP BY source_ip"""

SSH_BRUTE_FORCE_SQL = f"""
SELECT source_ip, 'SSH_BRUTE_FORCE' AS rule_name,
       CASE WHEN n_events >= 20 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
       'T1110 - Brute Force' AS mitre_technique, n_events, n_distinct, hostname, environment, evidence
FROM ({SSH_FAILURE_GROUPS_SQL}) WHERE n_events >= 5"""

PASSWORD_SPRAYING_SQL = f"""
SELECT source_ip, 'PASSWORD_SPRAYING' AS rule_name, 'HIGH' AS severity,
       'T1110.003 - Password Spraying' AS mitre_technique, NULL::VARCHAR AS username,
       n_events, n_distinct, hostname, environment, evidence
FROM ({SSH_FAILURE_GROUPS_SQL}) WHERE n_distinct >= 5"""


def _pattern_sql(text: str, patterns) -> str:
    items = ", ".join("'" + p.replace("'", "''") + "'" for p in patterns)
    return f"list_filter([{items}], lambda p: contains(lower({text}), lower(p)))"


def _sudo_sql(patterns, rule: str, technique: str) -> str:
    return f"""
SELECT * FROM (
  SELECT event_id, '{rule}' AS rule_name, 'HIGH' AS severity, '{technique}' AS mitre_technique,
         username, hostname, environment, command, {_pattern_sql('command', patterns)} AS matches
  FROM sec_events
  WHERE log_source = 'ssh' AND event_type = 'sudo_command' AND command IS NOT NULL)
WHERE len(matches) > 0"""


def _params():
    from logwarden.operators.rule_params import DEFAULT_RULE_PARAMS
    return DEFAULT_RULE_PARAMS


SUSPICIOUS_SUDO_SQL = _sudo_sql(_params()["suspicious_sudo"]["patterns"], "SUSPICIOUS_SUDO_COMMAND",
                                D.T_ABUSE_ELEVATION)
ACCOUNT_CREATION_SUDO_SQL = _sudo_sql(_params()["account_creation_sudo"]["patterns"],
                                      "ACCOUNT_CREATION_VIA_SUDO", D.T_CREATE_ACCOUNT)

LOGIN_AFTER_FAILURES_SQL = f"""
WITH failed AS (SELECT source_ip, count(*) AS n_failed FROM ({_FAILED_SSH}) GROUP BY source_ip)
SELECT e.event_id, 'LOGIN_AFTER_FAILURES' AS rule_name, 'CRITICAL' AS severity,
       'T1078 - Valid Accounts' AS mitre_technique, e.source_ip, e.username, e.hostname,
       e.environment, f.n_failed
FROM sec_events e JOIN failed f ON e.source_ip = f.source_ip
WHERE e.log_source = 'ssh' AND e.event_type = 'accepted_password'"""

LOGIN_AFTER_FAILURES_ORDERED_SQL = f"""
SELECT e.event_id, 'LOGIN_AFTER_FAILURES' AS rule_name, 'CRITICAL' AS severity,
       'T1078 - Valid Accounts' AS mitre_technique, e.source_ip, e.username, e.hostname,
       count(*) AS n_failed_before
FROM sec_events e JOIN ({_FAILED_SSH}) f ON e.source_ip = f.source_ip AND f.created_at < e.created_at
WHERE e.log_source = 'ssh' AND e.event_type = 'accepted_password'
GROUP BY ALL"""

# Percent-decoding of DuckDB's url_decode keeps '+', like the Spark side.
WEB_ATTACK_PAYLOAD_SQL = f"""
SELECT * FROM (
  SELECT event_id, 'WEB_ATTACK_PAYLOAD' AS rule_name, 'HIGH' AS severity,
         'T1190 - Exploit Public-Facing Application' AS mitre_technique, source_ip,
         NULL::VARCHAR AS username, hostname, path,
         {_pattern_sql('url_decode(path)', _params()['web_attack']['patterns'])} AS matches
  FROM (SELECT *, coalesce(json_extract_string(metadata, '$.path'), '') AS path
        FROM sec_events WHERE log_source = 'web'))
WHERE len(matches) > 0"""

WEB_RECON_SCAN_SQL = """
WITH w AS (
  SELECT *, json_extract_string(metadata, '$.path') AS path,
         TRY_CAST(json_extract_string(metadata, '$.status_code') AS INTEGER) AS status_code
  FROM sec_events WHERE log_source = 'web'),
g AS (
  SELECT source_ip, count(*) AS n_events,
         count(DISTINCT path) + max(CASE WHEN path IS NULL THEN 1 ELSE 0 END) AS n_distinct,
         count(*) FILTER (WHERE status_code = 404) AS n_not_found,
         list(hostname ORDER BY event_id)[1] AS hostname,
         list(raw_line ORDER BY event_id)[1:5] AS evidence
  FROM w GROUP BY source_ip)
SELECT source_ip, 'WEB_RECON_SCAN' AS rule_name,
       CASE WHEN n_distinct >= 15 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
       'T1595 - Active Scanning' AS mitre_technique, n_events, n_distinct, n_not_found, hostname, evidence
FROM g WHERE n_distinct >= 10 OR n_not_found >= 8"""

CRITICAL_FILE_CHANGE_SQL = """
SELECT event_id, 'FIM_CRITICAL_FILE_CHANGE' AS rule_name, 'CRITICAL' AS severity,
       CASE WHEN contains(file_path, 'authorized_keys') THEN 'T1098 - Account Manipulation'
            WHEN starts_with(file_path, '/usr/bin/') OR starts_with(file_path, '/bin/')
              OR starts_with(file_path, '/usr/sbin/') OR starts_with(file_path, '/sbin/')
            THEN 'T1554 - Compromise Client Software Binary'
            ELSE 'T1565.001 - Stored Data Manipulation' END AS mitre_technique,
       file_path, action, username, hostname
FROM (SELECT *, json_extract_string(metadata, '$.file_path') AS file_path,
             json_extract_string(metadata, '$.action') AS action
      FROM sec_events WHERE log_source = 'fim')
WHERE file_path IN ('/etc/passwd', '/etc/shadow', '/etc/ssh/sshd_config', '/root/.ssh/authorized_keys')
   OR regexp_full_match(file_path, '(?s)/home/.*/\\.ssh/authorized_keys')
   OR regexp_full_match(file_path, '(?s)/usr/bin/.*')"""

FIREWALL_DENIALS_SQL = """
WITH base AS (
  SELECT * FROM sec_events
  WHERE log_source = 'sonicwall' AND event_type IN ('login_denied', 'connection_denied')
    AND source_ip IS NOT NULL AND source_ip <> ''),
g AS (
  SELECT source_ip, count(*) AS n_events,
         count(*) FILTER (WHERE event_type = 'login_denied') AS n_login_denied,
         list(hostname ORDER BY event_id)[1] AS hostname,
         list(environment ORDER BY event_id)[1] AS environment,
         list(raw_line ORDER BY event_id)[1:5] AS evidence
  FROM base GROUP BY source_ip)
SELECT source_ip, 'SONICWALL_REPEATED_DENIALS' AS rule_name,
       CASE WHEN n_events >= 20 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
       'T1110 - Brute Force' AS mitre_technique, n_events, n_login_denied, hostname, environment, evidence
FROM g WHERE n_events >= 5"""

IDS_TECHNIQUE_ALERTS_SQL = """
WITH w AS (
  SELECT *, json_extract_string(metadata, '$.mitre.id[*]') AS ids,
         json_extract_string(metadata, '$.mitre.technique[*]') AS names,
         json_extract_string(metadata, '$.mitre.tactic[*]') AS tactic_list,
         json_extract(metadata, '$.mitre.tactic') AS tactic_json,
         coalesce(TRY_CAST(json_extract_string(metadata, '$.rule_level') AS INTEGER), 0) AS level,
         json_extract_string(metadata, '$.rule_id') AS rule_id
  FROM sec_events WHERE log_source = 'wazuh')
SELECT event_id, 'WAZUH_MITRE_ALERT' AS rule_name,
       CASE WHEN level >= 12 THEN 'CRITICAL' WHEN level >= 8 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
       ids[1] || ' - ' || coalesce(NULLIF(names[1], ''), ids[1]) AS mitre_technique,
       level, CASE WHEN tactic_json IS NULL OR json_type(tactic_json) <> 'ARRAY' THEN ''
                   ELSE coalesce(array_to_string(tactic_list, ', '), '') END AS tactics,
       rule_id, hostname
FROM w WHERE len(ids) > 0"""

WINDOWS_BRUTE_FORCE_SQL = """
WITH base AS (
  SELECT *, coalesce(NULLIF(source_ip, ''), NULLIF(username, ''), 'unknown') AS group_key
  FROM sec_events WHERE log_source = 'windows' AND event_type = 'logon_failed'),
g AS (
  SELECT group_key, count(*) AS n_events,
         list_sort(list(DISTINCT NULLIF(username, '')) FILTER (WHERE NULLIF(username, '') IS NOT NULL))[1:5]
           AS target_users,
         list(source_ip ORDER BY event_id)[1] AS first_ip,
         list(hostname ORDER BY event_id)[1] AS hostname,
         list(raw_line ORDER BY event_id)[1:5] AS evidence
  FROM base GROUP BY group_key)
SELECT group_key, 'WINDOWS_BRUTE_FORCE' AS rule_name,
       CASE WHEN n_events >= 20 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
       'T1110 - Brute Force' AS mitre_technique, n_events, coalesce(target_users, []) AS target_users,
       target_users[1] AS username, coalesce(first_ip, '') = '' AS is_local, hostname, evidence
FROM g WHERE n_events >= 5"""

WINDOWS_LOGIN_AFTER_FAILURES_SQL = """
WITH w AS (SELECT *, coalesce(NULLIF(source_ip, ''), NULLIF(username, '')) AS group_key
           FROM sec_events WHERE log_source = 'windows')
SELECT event_id, group_key, 'WINDOWS_LOGIN_AFTER_FAILURES' AS rule_name, 'CRITICAL' AS severity,
       'T1078 - Valid Accounts' AS mitre_technique, username, source_ip, hostname
FROM w WHERE event_type = 'logon_success' AND group_key IN
  (SELECT group_key FROM w WHERE event_type = 'logon_failed' AND group_key IS NOT NULL)"""

WINDOWS_ACCOUNT_EVENTS_SQL = """
SELECT event_id,
       CASE event_type WHEN 'user_created' THEN 'WINDOWS_ACCOUNT_CREATED'
            WHEN 'user_added_to_privileged_group' THEN 'WINDOWS_PRIVILEGED_GROUP_CHANGE'
            WHEN 'service_created' THEN 'WINDOWS_SUSPICIOUS_SERVICE'
            ELSE 'WINDOWS_SCHEDULED_TASK_CREATED' END AS rule_name,
       CASE event_type WHEN 'user_created' THEN 'HIGH'
            WHEN 'user_added_to_privileged_group' THEN 'CRITICAL' ELSE 'MEDIUM' END AS severity,
       CASE event_type WHEN 'user_created' THEN 'T1136 - Create Account'
            WHEN 'user_added_to_privileged_group' THEN 'T1098 - Account Manipulation'
            WHEN 'service_created' THEN 'T1543.003 - Windows Service'
            ELSE 'T1053.005 - Scheduled Task' END AS mitre_technique,
       coalesce(NULLIF(username, ''), NULLIF(json_extract_string(metadata, '$.subject_user_name'), ''), 'N/D')
         AS actor, hostname, source_ip
FROM sec_events
WHERE log_source = 'windows'
  AND event_type IN ('user_created', 'user_added_to_privileged_group', 'service_created',
                     'scheduled_task_created')"""

_RUN_ALL_PARTS = [
    (1, "source_ip", "source_ip", "NULL", "hostname", "n_events", SSH_BRUTE_FORCE_SQL),
    (2, "source_ip", "source_ip", "username", "hostname", "n_events", PASSWORD_SPRAYING_SQL),
    (3, "CAST(event_id AS VARCHAR)", "NULL", "username", "hostname", "NULL", SUSPICIOUS_SUDO_SQL),
    (4, "CAST(event_id AS VARCHAR)", "NULL", "username", "hostname", "NULL", ACCOUNT_CREATION_SUDO_SQL),
    (5, "CAST(event_id AS VARCHAR)", "source_ip", "username", "hostname", "NULL", LOGIN_AFTER_FAILURES_SQL),
    (6, "CAST(event_id AS VARCHAR)", "source_ip", "username", "hostname", "NULL", WEB_ATTACK_PAYLOAD_SQL),
    (7, "source_ip", "source_ip", "NULL", "hostname", "n_events", WEB_RECON_SCAN_SQL),
    (8, "CAST(event_id AS VARCHAR)", "NULL", "username", "hostname", "NULL", CRITICAL_FILE_CHANGE_SQL),
    (9, "source_ip", "source_ip", "NULL", "hostname", "n_events", FIREWALL_DENIALS_SQL),
    (10, "CAST(event_id AS VARCHAR)", "NULL", "NULL", "hostname", "NULL", IDS_TECHNIQUE_ALERTS_SQL),
    (11, "group_key", "NULL", "username", "hostname", "n_events", WINDOWS_BRUTE_FORCE_SQL),
    (12, "CAST(event_id AS VARCHAR)", "source_ip", "username", "hostname", "NULL", WINDOWS_LOGIN_AFTER_FAILURES_SQL),
    (13, "CAST(event_id AS VARCHAR)", "source_ip", "NULL", "hostname", "NULL", WINDOWS_ACCOUNT_EVENTS_SQL),
]

RUN_ALL_DETECTIONS_SQL = "SELECT rule_order, rule_name, group_key, severity, " \
    "CASE severity WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END " \
    "AS severity_rank, mitre_technique, source_ip, username, hostname, n_events FROM (\n" + "\nUNION ALL\n".join(
        f"SELECT {o}::INTEGER AS rule_order, rule_name, {k} AS group_key, severity, mitre_technique, "
        f"{ip}::VARCHAR AS source_ip, {u}::VARCHAR AS username, {h}::VARCHAR AS hostname, "
        f"{n}::BIGINT AS n_events FROM ({sql})"
        for o, k, ip, u, h, n, sql in _RUN_ALL_PARTS) + "\n)"

SEVERITY_COUNTS_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE severity = 'HIGH') AS high,
       count(*) FILTER (WHERE severity = 'MEDIUM') AS medium,
       count(*) FILTER (WHERE severity = 'LOW') AS low
FROM ({RUN_ALL_DETECTIONS_SQL})"""
