"""Ingest jobs: shipped-line batches, ingest accounting, file-name facts, packet attribution."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import ingest as I
from logwarden.operators.alert_records import described_alerts, store_rows
from logwarden.operators.detect import prepare_events
from logwarden.operators.judge import judge
from logwarden.operators.sequence import sequential_index
from logwarden.operators.store import agent_registry, merge_agents
from logwarden.plans import parsing as PS
from logwarden.plans.reports import AGENT_REGISTRY_SQL
from logwarden.sources import tables
from logwarden.session import run_dir
from logwarden.sources.paths import path_exists

INGEST_COLUMNS = ["file_name", "line_no", "agent_id", "log_source", "event_type", "hostname", "username",
                  "source_ip", "environment", "raw_line"]


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.classify_lines(tables.log_lines(spark, data_dir), agent_registry(tables.agents(spark, data_dir)))


def ingest_shipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.shipped_events(classified_lines(spark, data_dir)).select(*INGEST_COLUMNS)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.ingest_counts(classified_lines(spark, data_dir)).select(
        "agent_id", "log_source", "lines", "rejected", "parsed", "unparsed", "parse_rate")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rejected_lines(classified_lines(spark, data_dir))


#: Columns that tell one shipped upload from another.
UPLOAD = ("agent_id", "claimed_source", "file_name", "shipped_at")


def judge_uploads(spark: SparkSession, events: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Alerts of all rules for every upload on its own, numbered on from ``known_ids(alert_id)``.

    ``events`` have the columns of the event table and ``UPLOAD``. Events of different uploads never add up.
    """
    return described_alerts(spark, judge(prepare_events(events, UPLOAD), UPLOAD), known_ids, UPLOAD)


def ingest_upload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = I.shipped_events(classified_lines(spark, data_dir))
    # The events are parsed once and written: several steps of the judgement read them.
    path = os.path.join(run_dir(spark, "uploads"), "events")
    (I.event_rows(parsed, event_id=F.col("line_no"), created_at=F.col("shipped_at"), agent_id=F.col("agent_id"),
                  extra=UPLOAD[1:]).write.parquet(path))
    alerts = judge_uploads(spark, spark.read.parquet(path), tables.alert_log(spark, data_dir).select("alert_id"))
    return alerts.select("alert_id", "agent_id", "file_name", "shipped_at", "rule_name", "group_key", "severity",
                         "mitre_technique", "n_events")


def _batch_key(lines: DataFrame) -> str:
    """Identifies a shipped batch by its rows, in whatever order they come."""
    row = F.xxhash64("file_name", "line_no", "shipped_at", "value")
    count, total = lines.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first()
    return f"{count}-{total}"


def stored_rows(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """A table below ``store_root`` without the rows of batches that were never finished."""
    finished = spark.read.parquet(os.path.join(store_root, "batches")).select("attempt")
    return spark.read.parquet(os.path.join(store_root, name)).join(finished, "attempt", "left_semi")


def ingest_batch(spark: SparkSession, lines: DataFrame, agents: DataFrame, store_root: str) -> dict:
    """Run one shipped batch end to end and write under ``store_root``.

    Appends the events (metadata as JSON), the lines that became none with the reason, the line
    counts per agent and source, and the alerts of every upload; updates the agents' last_seen.
    Returns the batch counters. The batch is entered in ``batches`` last. A batch found there is not
    ingested again; rows that a lost run left behind don't count, see ``stored_rows``.
    """
    table = lambda name: os.path.join(store_root, name)
    batch_key, attempt = _batch_key(lines), uuid.uuid4().hex
    if path_exists(spark, table("batches")):
        done = spark.read.parquet(table("batches")).where(F.col("batch_key") == batch_key).first()
        if done:
            return {name: done[name] for name in ("lines", "rejected", "parsed")}

    def append(rows: DataFrame, name: str) -> None:
        rows.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(table(name))

    registry = agent_registry(agents)
    classified = I.classify_lines(lines, registry).cache()
    append(I.rejected_lines(classified), "rejects")
    per_source = I.ingest_counts(classified).checkpoint()
    append(per_source, "line_counts")
    # Event ids continue after the stored high-water mark, like an autoincrement key.
    marks = table("event_id_marks")
    start = spark.read.parquet(marks).agg(F.max("max_id")).first()[0] if path_exists(spark, marks) else None
    parsed = sequential_index(spark, I.shipped_events(classified),
                              [F.col("file_name"), F.col("line_no"), F.col("shipped_at")])
    append(I.event_rows(parsed, event_id=F.col("seq") + F.lit(start or 0), created_at=F.col("shipped_at"),
                        agent_id=F.col("agent_id"), extra=UPLOAD[1:]), "events")
    events = spark.read.parquet(table("events")).where(F.col("attempt") == attempt)
    events.agg(F.max("event_id").alias("max_id")).where(F.col("max_id").isNotNull()).write.mode("append").parquet(marks)
    known = spark.createDataFrame([], "id long, alert_id string")
    if path_exists(spark, table("alerts")):
        known = spark.read.parquet(table("alerts")).select("id", "alert_id")
    last_id = known.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    append(store_rows(judge_uploads(spark, events, known.select("alert_id")), last_id, F.col("shipped_at")), "alerts")
    seen = classified.where("accepted").groupBy("agent_id").agg(F.max("shipped_at").alias("_seen"))
    updated = (registry.join(seen, "agent_id", "left")
               .withColumn("last_seen", F.greatest("last_seen", "_seen")).drop("_seen"))
    updated.write.mode("overwrite").parquet(table("agents"))
    totals = per_source.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "rejected", "parsed")])
    append(totals.withColumn("batch_key", F.lit(batch_key)), "batches")
    classified.unpersist()
    return totals.first().asDict()


def fleet_ingest_by_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.log_lines(spark, data_dir)
    agent, source, stamp = I.file_name_facts(F.col("file_name"))
    claim = F.when(agent.isNotNull(), (agent == F.col("agent_id")) & (source == F.col("log_source")))
    return lines.select("file_name", "line_no", agent.alias("file_agent_id"), source.alias("file_source"),
                        stamp.alias("file_stamp"), claim.alias("claim_matches"))


def resolve_packet_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = PS.parsed_packets(tables.syslog_packets(spark, data_dir))
    return I.resolve_agents(parsed, tables.agent_identities(spark, data_dir))


def register_packet_agents(spark: SparkSession, data_dir: str, store_path: str) -> int:
    """Add agents first seen in the packets to the registry store (first write wins)."""
    resolved = resolve_packet_agents(spark, data_dir)
    rows = resolved.select("agent_id", "hostname", F.lit(None).cast("string").alias("ip_address"), "os",
                           F.array(F.lit("syslog")).alias("log_sources"), "environment",
                           F.lit(None).cast("timestamp").alias("registered_at"),
                           F.lit(None).cast("timestamp").alias("last_seen"))
    return merge_agents(spark, rows, store_path)


# --------------------------------------------------------------------------- reference SQL

def _with_agent(sql: str) -> str:
    return sql.replace("SELECT file_name, line_no,", "SELECT file_name, line_no, agent_id,", 1)


_PARSED_UNION_SQL = f"""
SELECT file_name, line_no, agent_id, 'ssh' AS claimed, 'ssh' AS log_source, event_type, hostname, username,
       source_ip, raw_line FROM ({PS.PARSE_SSH_LINES_SQL})
UNION ALL SELECT file_name, line_no, agent_id, 'web', 'web', event_type, NULL, NULL, source_ip, raw_line
  FROM ({PS.PARSE_WEB_LINES_SQL})
UNION ALL SELECT file_name, line_no, agent_id, 'fim', 'fim', event_type, hostname, username, NULL, raw_line
  FROM ({PS.PARSE_FIM_LINES_SQL})
UNION ALL SELECT file_name, line_no, agent_id, 'sonicwall', 'sonicwall', event_type, NULL, NULL, source_ip,
  raw_line FROM ({PS.PARSE_FIREWALL_LINES_SQL})
UNION ALL SELECT file_name, line_no, agent_id, 'wazuh', log_source, event_type, hostname, NULL, NULL, raw_line
  FROM ({_with_agent(PS.PARSE_IDS_LINES_SQL)})
UNION ALL SELECT file_name, line_no, agent_id, 'windows', 'windows', event_type, hostname, username, source_ip,
  raw_line FROM ({_with_agent(PS.PARSE_WINDOWS_LINES_SQL)})
UNION ALL SELECT file_name, line_no, agent_id, 'syslog', 'syslog', event_type, hostname, NULL, NULL, raw_line
  FROM ({PS.PARSE_GENERIC_SYSLOG_LINES_SQL})"""

INGEST_SHIPPED_LINES_SQL = f"""
SELECT p.file_name, p.line_no, p.agent_id, p.log_source, p.event_type,
       coalesce(NULLIF(p.hostname, ''), NULLIF(r.hostname, '')) AS hostname, p.username, p.source_ip,
       r.environment, p.raw_line
FROM ({_PARSED_UNION_SQL}) p JOIN ({AGENT_REGISTRY_SQL}) r ON r.agent_id = p.agent_id"""

INGEST_REJECTS_SQL = f"""
WITH parsed AS (SELECT file_name, line_no, agent_id, claimed, count(*) AS n FROM ({_PARSED_UNION_SQL}) GROUP BY ALL)
SELECT l.file_name, l.line_no, l.agent_id, l.log_source, l.shipped_at, l.value,
       CASE WHEN l.log_source NOT IN ('ssh', 'web', 'fim', 'sonicwall', 'wazuh', 'windows', 'syslog') THEN 'unknown_source'
            WHEN l.agent_id NOT IN (SELECT agent_id FROM agents) THEN 'unknown_agent' ELSE 'unparsed' END AS reason
FROM log_lines l LEFT JOIN parsed p
  ON p.file_name = l.file_name AND p.line_no = l.line_no AND p.agent_id = l.agent_id AND p.claimed = l.log_source
WHERE p.n IS NULL OR l.agent_id NOT IN (SELECT agent_id FROM agents)"""

INGEST_REPORT_SQL = f"""
WITH l AS (
  SELECT agent_id, log_source, count(*) AS lines,
         count(*) FILTER (WHERE NOT (log_source IN ('ssh', 'web', 'fim', 'sonicwall', 'wazuh', 'windows',
                                                     'syslog')
                                     AND agent_id IN (SELECT agent_id FROM agents))) AS rejected
  FROM log_lines GROUP BY agent_id, log_source),
p AS (SELECT agent_id, claimed AS log_source, count(*) AS parsed FROM ({_PARSED_UNION_SQL})
      WHERE agent_id IN (SELECT agent_id FROM agents) GROUP BY ALL)
SELECT l.agent_id, l.log_source, l.lines, l.rejected, coalesce(p.parsed, 0) AS parsed,
       l.lines - l.rejected - coalesce(p.parsed, 0) AS unparsed,
       CASE WHEN l.lines - l.rejected > 0
            THEN round(100.0 * coalesce(p.parsed, 0) / (l.lines - l.rejected), 1) END AS parse_rate
FROM l LEFT JOIN p ON p.agent_id = l.agent_id AND p.log_source = l.log_source"""

FLEET_INGEST_BY_FILENAME_SQL = """
SELECT file_name, line_no,
       CASE WHEN ok THEN regexp_extract(file_name, '^(.+)_([a-z]+)_([0-9]{14})\\.log$', 1) END AS file_agent_id,
       CASE WHEN ok THEN regexp_extract(file_name, '^(.+)_([a-z]+)_([0-9]{14})\\.log$', 2) END AS file_source,
       CASE WHEN ok THEN stamp END AS file_stamp,
       CASE WHEN ok THEN regexp_extract(file_name, '^(.+)_([a-z]+)_([0-9]{14})\\.log$', 1) = agent_id
                     AND regexp_extract(file_name, '^(.+)_([a-z]+)_([0-9]{14})\\.log$', 2) = log_source
       END AS claim_matches
FROM (SELECT *, stamp IS NOT NULL AS ok FROM (
  SELECT *, CASE WHEN regexp_matches(file_name, '^(.+)_([a-z]+)_([0-9]{14})\\.log$')
                 THEN timezone('UTC', try_strptime(regexp_extract(file_name,
                        '^(.+)_([a-z]+)_([0-9]{14})\\.log$', 3), '%Y%m%d%H%M%S')) END AS stamp
  FROM log_lines))"""

_IDS_WITH_AGENT = PS.PARSE_IDS_LINES_SQL.replace(
    "json_extract_string(body, '$.agent.id') AS ids_agent_id,",
    "json_extract_string(body, '$.agent.id') AS ids_agent_id, "
    "json_extract_string(body, '$.agent.name') AS ids_agent_name,")

_CHAIN_WITH_IDS_SQL = """
WITH m AS (
""" + "\nUNION ALL\n".join(
    f"SELECT line_no AS seq, {prio} AS prio, {src} AS log_source, {host}::VARCHAR AS hostname, "
    f"{ids}::VARCHAR AS ids, {ids_name}::VARCHAR AS ids_name FROM ({PS._over_packets(sql, name, pri)})"
    for prio, src, host, ids, ids_name, sql, name, pri in [
        (1, "log_source", "hostname", "ids_agent_id", "ids_agent_name", _IDS_WITH_AGENT, "wazuh", False),
        (2, "'windows'", "hostname", "NULL", "NULL", PS.PARSE_WINDOWS_LINES_SQL, "windows", False),
        (3, "'ssh'", "hostname", "NULL", "NULL", PS.PARSE_SSH_LINES_SQL, "ssh", True),
        (4, "'web'", "NULL", "NULL", "NULL", PS.PARSE_WEB_LINES_SQL, "web", True),
        (5, "'sonicwall'", "NULL", "NULL", "NULL", PS.PARSE_FIREWALL_LINES_SQL, "sonicwall", True),
        (6, "'syslog'", "hostname", "NULL", "NULL", PS.PARSE_GENERIC_SYSLOG_LINES_SQL, "syslog", False),
    ]) + """)
SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY seq ORDER BY prio) = 1"""

RESOLVE_PACKET_AGENTS_SQL = f"""
WITH c AS ({_CHAIN_WITH_IDS_SQL}),
k AS (SELECT c.*, p.sender_ip,
             CASE WHEN c.ids IS NOT NULL AND c.ids <> '' AND c.ids <> '000' THEN 'wazuh:' || c.ids
                  ELSE p.sender_ip END AS resolution_key
      FROM c JOIN syslog_packets p ON p.seq = c.seq),
f AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY resolution_key ORDER BY seq) = 1),
ident AS (SELECT DISTINCT ON (kind, match_key) * FROM agent_identities)
SELECT f.resolution_key,
       CASE WHEN starts_with(f.resolution_key, 'wazuh:')
            THEN coalesce(NULLIF(ci.agent_id, ''), 'agent-wazuh-' || f.ids)
            ELSE coalesce(NULLIF(cs.agent_id, ''), 'agent-syslog-' || replace(f.sender_ip, '.', '-')) END
         AS agent_id,
       CASE WHEN starts_with(f.resolution_key, 'wazuh:')
            THEN coalesce(NULLIF(ci.hostname, ''), NULLIF(f.ids_name, ''), 'wazuh-agent-' || f.ids)
            ELSE coalesce(NULLIF(cs.hostname, ''), NULLIF(f.hostname, ''), f.sender_ip) END AS hostname,
       coalesce(NULLIF(CASE WHEN starts_with(f.resolution_key, 'wazuh:') THEN ci.os ELSE cs.os END, ''),
                'Unknown') AS os,
       'real_vm' AS environment, f.seq AS first_seq
FROM f
LEFT JOIN ident ci ON ci.kind = 'ids_agent' AND starts_with(f.resolution_key, 'wazuh:') AND ci.match_key = f.ids
LEFT JOIN ident cs ON cs.kind = 'syslog_client' AND NOT starts_with(f.resolution_key, 'wazuh:')
                   AND cs.match_key = f.sender_ip"""
