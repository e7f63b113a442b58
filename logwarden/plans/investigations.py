"""Jobs for incident response and tuning: what happened around alerts, accounts and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.functions.metadata import parse_metadata
from logwarden.functions.text import blank_to_null, contains_any
from logwarden.operators import detect as D
from logwarden.operators.rule_params import merged_params
from logwarden.operators.store import alert_store
from logwarden.operators.timeline import trailing_counts, with_previous
from logwarden.plans.detections import (ACCOUNT_CREATION_SUDO_SQL, LOGIN_AFTER_FAILURES_ORDERED_SQL, SUSPICIOUS_SUDO_SQL,
                                        prepared_events)
from logwarden.plans.event_jobs import ATTACK_SESSIONS_SQL, attack_sessions
from logwarden.plans.reports import ALERT_STORE_SQL
from logwarden.sources import tables

FAILED_LOGIN_TYPES = ("failed_password", "invalid_user", "logon_failed", "login_denied")


def file_integrity_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last state of every monitored file, and how often its hash changed between two reports."""
    meta = parse_metadata(F.col("metadata"))
    changes = (tables.sec_events(spark, data_dir).where("log_source = 'fim'")
               .select("agent_id", "event_id", "created_at", meta["file_path"].alias("file_path"), meta["action"].alias("action"),
                       meta["hash_before"].alias("hash_before"), meta["hash_after"].alias("hash_after"))
               .where(D.present(F.col("file_path"))))
    facts = ("action", "hash_before", "hash_after")
    chained = with_previous(changes, ["agent_id", "file_path"], "created_at", "event_id", {f: F.col(f) for f in facts})
    repeat = F.col("previous").isNotNull()
    for fact in facts:
        repeat = repeat & F.col(fact).eqNullSafe(F.col("previous")[fact])
    # A repeat equals the change before it, so the row before also shows the last change that counts.
    breaks = F.col("previous").isNotNull() & ~F.col("hash_before").eqNullSafe(F.col("previous.hash_after"))
    return (chained.where(~repeat).groupBy("agent_id", "file_path").agg(
                F.count("*").alias("n_changes"), F.count_if(breaks).alias("n_breaks"),
                F.max_by(F.struct("action", "hash_after", "created_at"), F.struct("created_at", "event_id")).alias("last"))
            .select("agent_id", "file_path", "n_changes", "n_breaks", F.col("last.action").alias("last_action"),
                    F.col("last.hash_after").alias("current_hash"),
                    (~F.col("last.action").eqNullSafe(F.lit("deleted"))).alias("file_exists"),
                    F.col("last.created_at").alias("last_change_at")))


def compromised_account_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account did from its first login after failed attempts on."""
    events = prepared_events(spark, data_dir, ("ssh",))
    suspects = (D.login_after_failures_ordered(events).where(D.present(F.col("username"))).select("event_id", "username")
                .join(events.select("event_id", "created_at"), "event_id")
                .groupBy("username").agg(F.min("created_at").alias("first_login_at")))
    patterns = merged_params(None)
    sudo = F.col("event_type") == "sudo_command"
    dangerous = F.size(contains_any(F.col("command"), [*patterns["suspicious_sudo"]["patterns"],
                                                       *patterns["account_creation_sudo"]["patterns"]])) > 0
    activity = events.where(F.col("event_type").isin("accepted_password", "accepted_publickey", "sudo_command"))
    return (activity.join(suspects, "username").where("created_at >= first_login_at")
            .groupBy("username", "first_login_at").agg(
                F.max("created_at").alias("last_activity_at"), F.count_distinct(blank_to_null(F.col("hostname"))).alias("n_hosts"),
                F.count_if(~sudo).alias("n_logins"), F.count_if(sudo).alias("n_sudo"),
                F.count_if(sudo & dangerous).alias("n_suspicious_sudo")))


def rule_threshold_tuning(spark: SparkSession, data_dir: str, *, seconds: int = 300) -> DataFrame:
    """How many sources each threshold rule flags live, for every threshold up to the largest peak."""
    rows = D.tag_grouped(prepared_events(spark, data_dir, ("ssh", "sonicwall", "windows")).withColumn("at", F.col("created_at")),
                         (D.SSH_FAIL, D.FW_DENY, D.WIN_FAIL), ("at",))
    rows = rows.select(F.struct("family", "gkey").alias("key"), "at", "dval")
    peaks = (trailing_counts(rows, "key", "at", seconds, "dval").groupBy("key")
             .agg(F.max("n_window").alias("rows"), F.max("n_distinct_window").alias("users")))
    measures = [("SSH_BRUTE_FORCE", D.SSH_FAIL, "rows"), ("PASSWORD_SPRAYING", D.SSH_FAIL, "users"),
                ("SONICWALL_REPEATED_DENIALS", D.FW_DENY, "rows"), ("WINDOWS_BRUTE_FORCE", D.WIN_FAIL, "rows")]
    per_rule = F.array(*[F.struct(F.lit(rule).alias("rule_name"), F.when(F.col("key.family") == family, F.col(measure)).alias("peak"))
                         for rule, family, measure in measures])
    # One row per rule and peak: from here on the size depends on the largest peak, not on the keys.
    histogram = (peaks.select(F.inline(per_rule)).where("peak > 0").groupBy("rule_name", "peak").agg(F.count("*").alias("n")))
    downwards = Window.partitionBy("rule_name").orderBy(F.desc("peak"))
    at_least = histogram.select("rule_name", "peak", F.sum("n").over(downwards).alias("n_keys"),
                                F.coalesce(F.lead("peak").over(downwards), F.lit(0)).alias("below"))
    return at_least.select("rule_name", F.explode(F.sequence(F.col("below") + 1, F.col("peak"))).alias("threshold"), "n_keys")


def alert_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many alerts of each rule and severity were handled and closed, and the median time it took."""
    alerts = alert_store(tables.alert_log(spark, data_dir)).select("alert_id", "rule_name", "severity", "detected_at", "resolved_at")
    changes = tables.alert_status_changes(spark, data_dir).select("alert_id", "status", "changed_at")
    stored = alerts.where("resolved_at is not null").select("alert_id", F.lit("CLOSED").alias("status"),
                                                            F.col("resolved_at").alias("changed_at"))
    seconds = (F.unix_micros("changed_at") - F.unix_micros("detected_at")) / F.lit(1e6)
    first = (changes.unionByName(stored).join(alerts.select("alert_id", "detected_at"), "alert_id")
             .where("changed_at >= detected_at").groupBy("alert_id").agg(
                 F.min(F.when(F.col("status").isin("ACKNOWLEDGED", "CLOSED"), seconds)).alias("handled"),
                 F.min(F.when(F.col("status") == "CLOSED", seconds)).alias("closed")))
    return (alerts.join(first, "alert_id", "left").groupBy("rule_name", "severity").agg(
        F.count("*").alias("n_alerts"), F.count("handled").alias("n_handled"), F.count("closed").alias("n_closed"),
        F.median("handled").alias("median_handle_seconds"), F.median("closed").alias("median_close_seconds")))


def attack_session_alerts(spark: SparkSession, data_dir: str, *, sources: int = 2, users: int | None = None) -> DataFrame:
    """Sessions of one address that reach several log sources or as many users as password spraying does."""
    users = users or merged_params(None)["password_spraying"]["distinct_users"]
    return (attack_sessions(spark, data_dir)
            .withColumns({"several_sources": F.col("n_sources") >= sources, "many_users": F.col("n_users") >= users})
            .where("several_sources or many_users"))


def top_targeted_users(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """The user names with the most failed logins in all log sources."""
    failed = tables.sec_events(spark, data_dir).where(F.col("event_type").isin(*FAILED_LOGIN_TYPES) & D.present(F.col("username")))
    top = (failed.groupBy("username").agg(F.count("*").alias("failed_logins"),
                                          F.count_distinct(blank_to_null(F.col("source_ip"))).alias("source_addresses"))
           .orderBy(F.desc("failed_logins"), "username").limit(n))
    # Only the listed rows are numbered in one task.
    return top.select(F.row_number().over(Window.orderBy(F.desc("failed_logins"), "username")).alias("rank"), "username",
                      "failed_logins", "source_addresses")


# --------------------------------------------------------------------------- reference SQL

FILE_INTEGRITY_STATE_SQL = """
WITH c AS (
  SELECT agent_id, metadata ->> '$.file_path' AS file_path, metadata ->> '$.action' AS action, created_at, event_id,
         metadata ->> '$.hash_before' AS hb, metadata ->> '$.hash_after' AS ha
  FROM sec_events WHERE log_source = 'fim' AND metadata ->> '$.file_path' <> ''),
p AS (SELECT *, lag(event_id) OVER w AS pe, lag(action) OVER w AS pa, lag(hb) OVER w AS pb, lag(ha) OVER w AS ph
      FROM c WINDOW w AS (PARTITION BY agent_id, file_path ORDER BY created_at, event_id)),
k AS (SELECT * FROM p WHERE pe IS NULL OR action IS DISTINCT FROM pa OR hb IS DISTINCT FROM pb OR ha IS DISTINCT FROM ph),
b AS (SELECT *, lag(event_id) OVER w AS ke, lag(ha) OVER w AS kh,
             row_number() OVER (PARTITION BY agent_id, file_path ORDER BY created_at DESC, event_id DESC) AS back
      FROM k WINDOW w AS (PARTITION BY agent_id, file_path ORDER BY created_at, event_id))
SELECT agent_id, file_path, count(*) AS n_changes,
       count(*) FILTER (WHERE ke IS NOT NULL AND hb IS DISTINCT FROM kh) AS n_breaks,
       max(action) FILTER (WHERE back = 1) AS last_action, max(ha) FILTER (WHERE back = 1) AS current_hash,
       coalesce(max(action) FILTER (WHERE back = 1), '') <> 'deleted' AS file_exists,
       max(created_at) FILTER (WHERE back = 1) AS last_change_at
FROM b GROUP BY agent_id, file_path"""

COMPROMISED_ACCOUNT_SCOPE_SQL = f"""
WITH s AS (SELECT l.username, min(e.created_at) AS first_login_at
           FROM ({LOGIN_AFTER_FAILURES_ORDERED_SQL}) l JOIN sec_events e ON e.event_id = l.event_id
           WHERE l.username <> '' GROUP BY l.username),
d AS (SELECT event_id FROM ({SUSPICIOUS_SUDO_SQL}) UNION SELECT event_id FROM ({ACCOUNT_CREATION_SUDO_SQL}))
SELECT s.username, s.first_login_at, max(e.created_at) AS last_activity_at,
       count(DISTINCT NULLIF(e.hostname, '')) AS n_hosts,
       count(*) FILTER (WHERE e.event_type <> 'sudo_command') AS n_logins,
       count(*) FILTER (WHERE e.event_type = 'sudo_command') AS n_sudo,
       count(*) FILTER (WHERE e.event_type = 'sudo_command' AND e.event_id IN (SELECT event_id FROM d)) AS n_suspicious_sudo
FROM s JOIN sec_events e ON e.username = s.username AND e.created_at >= s.first_login_at
WHERE e.log_source = 'ssh' AND e.event_type IN ('accepted_password', 'accepted_publickey', 'sudo_command')
GROUP BY ALL"""

RULE_THRESHOLD_TUNING_SQL = """
WITH base AS (
  SELECT CASE log_source WHEN 'ssh' THEN 'SSH_BRUTE_FORCE' WHEN 'windows' THEN 'WINDOWS_BRUTE_FORCE'
              ELSE 'SONICWALL_REPEATED_DENIALS' END AS rule_name,
         CASE WHEN log_source = 'windows' THEN coalesce(NULLIF(source_ip, ''), NULLIF(username, ''), 'unknown')
              ELSE source_ip END AS k, created_at, NULLIF(username, '') AS u
  FROM sec_events
  WHERE (log_source = 'ssh' AND event_type IN ('failed_password', 'invalid_user') AND source_ip <> '')
     OR (log_source = 'sonicwall' AND event_type IN ('login_denied', 'connection_denied') AND source_ip <> '')
     OR (log_source = 'windows' AND event_type = 'logon_failed')),
f AS (SELECT a.rule_name, a.k, a.created_at, a.n, count(*) AS rows, count(DISTINCT b.u) AS users
      FROM (SELECT rule_name, k, created_at, count(*) AS n FROM base GROUP BY ALL) a
      JOIN base b ON b.rule_name = a.rule_name AND b.k = a.k
                 AND b.created_at BETWEEN a.created_at - INTERVAL 300 SECOND AND a.created_at GROUP BY ALL),
peaks AS (SELECT rule_name, k, max(rows) AS peak FROM f GROUP BY ALL
          UNION ALL SELECT 'PASSWORD_SPRAYING', k, max(users) FROM f WHERE rule_name = 'SSH_BRUTE_FORCE' GROUP BY ALL),
t AS (SELECT rule_name, unnest(range(1, max(peak) + 1)) AS threshold FROM peaks GROUP BY rule_name)
SELECT t.rule_name, t.threshold, count(*) AS n_keys
FROM t JOIN peaks p ON p.rule_name = t.rule_name AND p.peak >= t.threshold GROUP BY ALL"""

ALERT_RESPONSE_TIMES_SQL = f"""
WITH a AS ({ALERT_STORE_SQL}),
c AS (SELECT alert_id, status, changed_at FROM alert_status_changes
      UNION ALL SELECT alert_id, 'CLOSED', resolved_at FROM a WHERE resolved_at IS NOT NULL),
f AS (SELECT a.alert_id,
             min(epoch_us(c.changed_at) - epoch_us(a.detected_at)) FILTER (WHERE c.status IN ('ACKNOWLEDGED', 'CLOSED')) / 1e6 AS h,
             min(epoch_us(c.changed_at) - epoch_us(a.detected_at)) FILTER (WHERE c.status = 'CLOSED') / 1e6 AS z
      FROM a JOIN c ON c.alert_id = a.alert_id AND c.changed_at >= a.detected_at GROUP BY a.alert_id)
SELECT rule_name, severity, count(*) AS n_alerts, count(h) AS n_handled, count(z) AS n_closed,
       median(h) AS median_handle_seconds, median(z) AS median_close_seconds
FROM a LEFT JOIN f ON f.alert_id = a.alert_id GROUP BY rule_name, severity"""

ATTACK_SESSION_ALERTS_SQL = f"""
SELECT *, n_sources >= 2 AS several_sources, n_users >= 5 AS many_users
FROM ({ATTACK_SESSIONS_SQL}) WHERE n_sources >= 2 OR n_users >= 5"""

TOP_TARGETED_USERS_SQL = """
SELECT row_number() OVER (ORDER BY failed_logins DESC, username)::INTEGER AS rank, username, failed_logins, source_addresses
FROM (SELECT username, count(*) AS failed_logins, count(DISTINCT NULLIF(source_ip, '')) AS source_addresses
      FROM sec_events WHERE event_type IN ('failed_password', 'invalid_user', 'logon_failed', 'login_denied')
        AND username <> '' GROUP BY username)
QUALIFY rank <= 10"""
