"""Jobs over the alert store: lifecycle, search, feed, export, ids, cooldown, layout upgrade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import alerts as A
from logwarden.operators.alert_records import run_order
from logwarden.operators.search import alert_search_condition
from logwarden.operators.store import alert_store, merge_alerts
from logwarden.plans.detections import RUN_ALL_DETECTIONS_SQL, run_all_detections
from logwarden.plans.reports import ALERT_STORE_SQL
from logwarden.sources import tables


def _store(spark, data_dir) -> DataFrame:
    return alert_store(tables.alert_log(spark, data_dir))


def alert_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.apply_status_changes(_store(spark, data_dir), tables.alert_status_changes(spark, data_dir))


def write_alert_state(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the alert store with its current lifecycle state to ``out_path``."""
    state = alert_lifecycle(spark, data_dir)
    updated = (_store(spark, data_dir).drop("status", "note", "resolved_at")
               .join(state.drop("n_changes"), "alert_id"))
    updated.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def unknown_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unknown_changes(tables.alert_log(spark, data_dir), tables.alert_status_changes(spark, data_dir))


DEFAULT_ALERT_SEARCH = "severity:high OR severity:critical NOT ip:91.214.38.77"


def alert_search(spark: SparkSession, data_dir: str, *, query: str = DEFAULT_ALERT_SEARCH,
                 severity="ALL", status="ALL", hostname=None, limit: int = 100) -> DataFrame:
    alerts = A.with_status_default(_store(spark, data_dir))
    cond = alert_search_condition(query)
    if severity.upper() != "ALL":
        cond = cond & (F.col("severity") == severity)
    if status.upper() != "ALL":
        cond = cond & (F.col("status") == status)
    if hostname:
        cond = cond & (F.col("hostname") == hostname)
    return (alerts.where(cond).orderBy(F.desc("detected_at"), F.desc("alert_id")).limit(limit)
            .select("alert_id", "rule_name", "severity", "status", "source_ip", "hostname", "detected_at"))


def alert_feed(spark: SparkSession, data_dir: str, *, severity="ALL", source="SSH") -> DataFrame:
    return A.threat_feed(_store(spark, data_dir), severity, source)


def alert_source_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).select("alert_id", "rule_name",
                                          A.source_label(F.col("rule_name")).alias("source"))


def export_alerts_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.flat_export(_store(spark, data_dir))


def alert_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).select("alert_id", "id", "rule_name", "severity", "source_ip",
                                          "hostname", "mitre_technique", "detected_at", "created_at")


def merge_deliveries(spark: SparkSession, data_dir: str, store_path: str) -> int:
    """Insert-or-ignore every delivery of ``alert_log`` into the store at ``store_path``."""
    return merge_alerts(spark, tables.alert_log(spark, data_dir), store_path)


def allocate_alert_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    new_alerts = run_all_detections(spark, data_dir).select(
        "rule_name", "group_key", "severity_rank", "rule_order")
    return (A.allocate_ids(spark, new_alerts, tables.alert_log(spark, data_dir), run_order())
            .select("alert_id", "rule_name", "group_key"))


def alert_cooldown(spark: SparkSession, data_dir: str, *, seconds: int = A.COOLDOWN_SECONDS) -> DataFrame:
    candidates = _store(spark, data_dir).select(
        "alert_id", "id", "detected_at",
        A.cooldown_key(F.col("rule_name"), F.col("source_ip"), F.col("username"), F.col("hostname"))
        .alias("cooldown_key"))
    return A.apply_cooldown(candidates, seconds).select("alert_id", "cooldown_key", "detected_at", "emitted")


def schema_backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    real_hosts = (tables.agents(spark, data_dir).where(F.col("environment") == "real_vm")
                  .select(F.col("hostname").alias("_h")).distinct().withColumn("_real", F.lit(True)))
    alerts = _store(spark, data_dir)
    return (alerts.join(real_hosts, alerts.hostname == real_hosts._h, "left")
            .select("alert_id", F.coalesce("status", F.lit("OPEN")).alias("status"),
                    F.coalesce(F.col("environment"),
                               F.when(F.col("_real"), F.lit("real_vm")).otherwise(F.lit("simulated")))
                    .alias("environment"),
                    "note", "resolved_at"))


# --------------------------------------------------------------------------- reference SQL

ALERT_LIFECYCLE_SQL = f"""
WITH a AS ({ALERT_STORE_SQL}),
c AS (SELECT alert_id,
             arg_max(status, (changed_at, change_id)) AS c_status,
             arg_max(note, (changed_at, change_id)) FILTER (WHERE note IS NOT NULL) AS c_note,
             max(changed_at) FILTER (WHERE status = 'CLOSED') AS c_resolved,
             count(*) AS n_changes
      FROM alert_status_changes GROUP BY alert_id)
SELECT a.alert_id, coalesce(c.c_status, a.status, 'OPEN') AS status,
       CASE WHEN c.c_note IS NOT NULL THEN c.c_note ELSE a.note END AS note,
       coalesce(c.c_resolved, a.resolved_at) AS resolved_at, coalesce(c.n_changes, 0) AS n_changes
FROM a LEFT JOIN c ON c.alert_id = a.alert_id"""

UNKNOWN_ALERT_CHANGES_SQL = """
SELECT change_id, alert_id, status, changed_at FROM alert_status_changes
WHERE alert_id NOT IN (SELECT alert_id FROM alert_log)"""

ALERT_SEARCH_SQL = f"""
SELECT alert_id, rule_name, severity, status, source_ip, hostname, detected_at
FROM (SELECT * REPLACE (coalesce(status, 'OPEN') AS status) FROM ({ALERT_STORE_SQL}))
WHERE ((lower(severity) LIKE '%high%' OR lower(severity) LIKE '%critical%')
       AND NOT (lower(source_ip) LIKE '%91.214.38.77%'))
ORDER BY detected_at DESC, alert_id DESC LIMIT 100"""

_SOURCE_CASE = """CASE rule_name WHEN 'WEB_ATTACK_PAYLOAD' THEN 'web' WHEN 'WEB_RECON_SCAN' THEN 'web'
  WHEN 'FIM_CRITICAL_FILE_CHANGE' THEN 'fim' WHEN 'SONICWALL_REPEATED_DENIALS' THEN 'sonicwall'
  ELSE 'ssh' END"""

ALERT_SOURCE_LABELS_SQL = f"SELECT alert_id, rule_name, {_SOURCE_CASE} AS source FROM ({ALERT_STORE_SQL})"

ALERT_FEED_SQL = f"""
SELECT alert_id, rule_name, severity, coalesce(status, 'OPEN') AS status, {_SOURCE_CASE} AS source,
       detected_at
FROM ({ALERT_STORE_SQL})
WHERE coalesce(status, 'OPEN') <> 'CLOSED' AND {_SOURCE_CASE} = 'ssh'
ORDER BY detected_at DESC, alert_id DESC LIMIT 8"""

EXPORT_ALERTS_FLAT_SQL = f"""
SELECT alert_id,
       CASE severity WHEN 'CRITICAL' THEN 15 WHEN 'HIGH' THEN 10 WHEN 'MEDIUM' THEN 7 WHEN 'LOW' THEN 3
            ELSE 5 END AS level,
       description, coalesce(NULLIF(hostname, ''), 'unknown') AS agent_name,
       coalesce(NULLIF(source_ip, ''), '-') AS srcip, 'syslog, ' || src AS groups,
       CASE src WHEN 'ssh' THEN 'sshd' WHEN 'web' THEN 'web-accesslog' WHEN 'fim' THEN 'syscheck'
            WHEN 'sonicwall' THEN 'sonicwall' ELSE src END AS decoder,
       CASE WHEN json_valid(evidence) AND json_type(evidence) = 'ARRAY'
            THEN CASE WHEN json_array_length(evidence) = 0 THEN '' ELSE evidence ->> '$[0]' END
            ELSE evidence END AS full_log
FROM (SELECT *, {_SOURCE_CASE} AS src FROM ({ALERT_STORE_SQL}))"""

ALERT_STORE_MERGE_SQL = f"""
SELECT alert_id, id, rule_name, severity, source_ip, hostname, mitre_technique, detected_at, created_at
FROM ({ALERT_STORE_SQL})"""

ALERT_COOLDOWN_SQL = f"""
WITH RECURSIVE c AS (
  SELECT alert_id, detected_at,
         rule_name || '|' || coalesce(NULLIF(source_ip, ''), NULLIF(username, ''), NULLIF(hostname, ''), '')
           AS cooldown_key,
         row_number() OVER (PARTITION BY rule_name || '|' || coalesce(NULLIF(source_ip, ''),
             NULLIF(username, ''), NULLIF(hostname, ''), '') ORDER BY detected_at, id) AS rn
  FROM ({ALERT_STORE_SQL})),
walk AS (
  SELECT cooldown_key, rn, alert_id, detected_at, true AS emitted, detected_at AS last_t FROM c WHERE rn = 1
  UNION ALL
  SELECT c.cooldown_key, c.rn, c.alert_id, c.detected_at,
         c.detected_at >= w.last_t + INTERVAL 120 SECOND,
         CASE WHEN c.detected_at >= w.last_t + INTERVAL 120 SECOND THEN c.detected_at ELSE w.last_t END
  FROM walk w JOIN c ON c.cooldown_key = w.cooldown_key AND c.rn = w.rn + 1)
SELECT alert_id, cooldown_key, detected_at, emitted FROM walk"""

SCHEMA_BACKFILL_ALERTS_SQL = f"""
SELECT alert_id, coalesce(status, 'OPEN') AS status,
       coalesce(environment, CASE WHEN hostname IN (SELECT hostname FROM agents WHERE environment = 'real_vm')
                                  THEN 'real_vm' ELSE 'simulated' END) AS environment,
       note, resolved_at
FROM ({ALERT_STORE_SQL})"""

ALLOCATE_ALERT_IDS_SQL = f"""
WITH s AS (SELECT coalesce(max(CAST(regexp_extract(alert_id, '^ALERT-([0-9]+)$', 1) AS HUGEINT))
                             FILTER (WHERE regexp_full_match(alert_id, 'ALERT-[0-9]+')), 0) AS start
           FROM alert_log),
r AS (SELECT rule_name, group_key,
             row_number() OVER (ORDER BY severity_rank, rule_order, group_key NULLS FIRST) AS i
      FROM ({RUN_ALL_DETECTIONS_SQL}))
SELECT 'ALERT-' || CASE WHEN length(CAST(start + i AS VARCHAR)) < 4 THEN lpad(CAST(start + i AS VARCHAR), 4, '0')
                        ELSE CAST(start + i AS VARCHAR) END AS alert_id, rule_name, group_key
FROM r, s"""
