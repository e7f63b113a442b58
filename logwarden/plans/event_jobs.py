"""Jobs over stored events: time normalisation, arrival delay, typed metadata,
rolling detection window, analyst search, activity sessions, trailing-window counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.functions.logtime import lag_seconds, parse_log_time
from logwarden.functions.metadata import as_int, parse_metadata
from logwarden.functions.text import blank_to_null
from logwarden.operators.detect import SSH_FAILED_TYPES
from logwarden.operators.search import event_search_condition
from logwarden.operators.timeline import sessions, trailing_counts
from logwarden.sources import tables

AS_OF = "2026-03-29 00:00:00"
STATEFUL_RULE_SOURCES = ("ssh", "web", "sonicwall", "windows")


def with_event_time(events: DataFrame, year: int = 2026, as_of=AS_OF) -> DataFrame:
    et = parse_log_time(F.col("log_time_text"), year, as_of)
    return (events.withColumn("event_time", et)
            .withColumn("lag_seconds", lag_seconds(F.col("created_at"), F.col("event_time"))))


def normalize_event_time(spark: SparkSession, data_dir: str, *, year: int = 2026, as_of=AS_OF) -> DataFrame:
    return with_event_time(tables.sec_events(spark, data_dir), year, as_of).select(
        "event_id", "event_time", "lag_seconds")


def arrival_delay_report(spark: SparkSession, data_dir: str, *, late_seconds: int = 3600,
                         year: int = 2026, as_of=AS_OF) -> DataFrame:
    """Per source: rows, timed rows, late rows, max and lower-median lag.

    The median is exact: lags are counted per (source, lag) first (a shuffle of
    distinct values, not rows), then a running count over each source's
    distinct lags finds the first lag reaching half of the timed rows.
    """
    ev = with_event_time(tables.sec_events(spark, data_dir), year, as_of)
    summary = ev.groupBy("log_source").agg(
        F.count(F.lit(1)).alias("n"), F.count("event_time").alias("n_timed"),
        F.count_if(F.col("lag_seconds") > late_seconds).alias("n_late"),
        F.max("lag_seconds").alias("max_lag_seconds"))
    per_lag = (ev.where(F.col("lag_seconds").isNotNull()).groupBy("log_source", "lag_seconds")
               .agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("log_source").orderBy("lag_seconds")
    cum = (per_lag.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("total", F.sum("c").over(Window.partitionBy("log_source"))))
    median = (cum.where(F.col("cum") * 2 >= F.col("total")).groupBy("log_source")
              .agg(F.min("lag_seconds").alias("median_lag_seconds")))
    return (summary.join(median, "log_source", "left")
            .select("log_source", "n", "n_timed", "n_late", "max_lag_seconds", "median_lag_seconds"))


def rehydrate_event_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    m = parse_metadata(F.col("metadata"))
    return tables.sec_events(spark, data_dir).select(
        "event_id", "log_source", m["path"].alias("path"), m["method"].alias("method"),
        as_int(m["status_code"]).alias("status_code"), m["file_path"].alias("file_path"),
        m["action"].alias("action"), m["rule_id"].alias("rule_id"),
        as_int(m["rule_level"]).alias("rule_level"), m["mitre"]["id"].alias("mitre_ids"),
        as_int(m["event_id"]).alias("win_event_id"), m["subject_user_name"].alias("subject_user_name"),
        m["sender_ip"].alias("sender_ip"))


def rolling_detection_window(spark: SparkSession, data_dir: str, *, seconds: int = 300,
                             environment: str = "real_vm") -> DataFrame:
    events = tables.sec_events(spark, data_dir)
    # The bound is known before the scan starts, so files and row groups before it are skipped.
    latest = events.agg(F.unix_micros(F.max("created_at"))).first()[0]
    since = F.timestamp_micros(F.lit(latest).cast("bigint") - F.lit(seconds * 1_000_000))
    kept = events.where(F.col("log_source").isin(*STATEFUL_RULE_SOURCES) & (F.col("environment") == environment)
                        & (F.col("created_at") >= since))
    return kept.select("event_id", "created_at", "log_source", "event_type", "source_ip", "username",
                       "raw_line")


DEFAULT_EVENT_SEARCH = 'type:failed_password or TYPE:invalid_user NOT user:root ip:91.214 "from 91"'


def event_search(spark: SparkSession, data_dir: str, *, query: str = DEFAULT_EVENT_SEARCH,
                 limit: int = 50) -> DataFrame:
    return (tables.sec_events(spark, data_dir).where(event_search_condition(query))
            .orderBy(F.desc("created_at"), F.desc("event_id")).limit(limit)
            .select("event_id", "created_at", "log_source", "event_type", "username", "source_ip",
                    "source_port", "hostname", "raw_line"))


def attack_sessions(spark: SparkSession, data_dir: str, *, gap_seconds: int = 600) -> DataFrame:
    ev = tables.sec_events(spark, data_dir).where(F.col("source_ip").isNotNull() & (F.col("source_ip") != ""))
    out = sessions(ev, "source_ip", "created_at", gap_seconds,
                   distinct_cols={"n_sources": F.col("log_source"),
                                  "n_users": blank_to_null(F.col("username"))})
    return out.select("source_ip", "session_start", "session_end", "n_events", "n_sources", "n_users")


def sliding_window_counts(spark: SparkSession, data_dir: str, *, seconds: int = 300,
                          threshold: int = 5) -> DataFrame:
    ev = tables.sec_events(spark, data_dir)
    base = ev.where((F.col("log_source") == "ssh") & F.col("event_type").isin(*SSH_FAILED_TYPES)
                    & F.col("source_ip").isNotNull() & (F.col("source_ip") != "")).select(
        "event_id", "source_ip", "created_at", blank_to_null(F.col("username")).alias("user"))
    counted = trailing_counts(base, "source_ip", "created_at", seconds, "user")
    return counted.select("event_id", "source_ip", "created_at", "n_window",
                          F.col("n_distinct_window").alias("n_users_window"),
                          (F.col("n_window") >= threshold).alias("alerting"))


# --------------------------------------------------------------------------- reference SQL

NORMALIZE_EVENT_TIME_SQL = r"""
WITH t AS (SELECT event_id, created_at, regexp_replace(trim(log_time_text), '\s+', ' ', 'g') AS x FROM sec_events),
p AS (
  SELECT event_id, created_at,
    CASE
      WHEN regexp_full_match(x, '[A-Za-z]{3} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN
        CASE WHEN try_strptime('2026 ' || x || ' +0000', '%Y %b %-d %H:%M:%S %z')
                  > TIMESTAMPTZ '2026-03-29 00:00:00+00'
             THEN try_strptime('2025 ' || x || ' +0000', '%Y %b %-d %H:%M:%S %z')
             ELSE try_strptime('2026 ' || x || ' +0000', '%Y %b %-d %H:%M:%S %z') END
      WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2})?')
        THEN TRY_CAST(CASE WHEN regexp_matches(x, '[+-][0-9]{2}:[0-9]{2}$') THEN x ELSE x || '+00:00' END
                      AS TIMESTAMPTZ)
      WHEN regexp_full_match(x, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
        THEN try_strptime(x, '%d/%b/%Y:%H:%M:%S %z')
      WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
        THEN try_strptime(replace(x, ' UTC', ' +0000'), '%Y-%m-%d %H:%M:%S %z')
    END AS event_time
  FROM t)
SELECT event_id, event_time,
       CAST(floor((epoch_us(created_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM p"""

ARRIVAL_DELAY_REPORT_SQL = f"""
WITH n AS ({NORMALIZE_EVENT_TIME_SQL}),
j AS (SELECT e.log_source, n.event_time, n.lag_seconds FROM sec_events e JOIN n ON n.event_id = e.event_id)
SELECT log_source, count(*) AS n, count(event_time) AS n_timed,
       count(*) FILTER (WHERE lag_seconds > 3600) AS n_late, max(lag_seconds) AS max_lag_seconds,
       quantile_disc(lag_seconds, 0.5) AS median_lag_seconds
FROM j GROUP BY log_source"""

REHYDRATE_EVENT_METADATA_SQL = """
SELECT event_id, log_source,
       json_extract_string(m, '$.path') AS path, json_extract_string(m, '$.method') AS method,
       TRY_CAST(json_extract_string(m, '$.status_code') AS INTEGER) AS status_code,
       json_extract_string(m, '$.file_path') AS file_path, json_extract_string(m, '$.action') AS action,
       json_extract_string(m, '$.rule_id') AS rule_id,
       TRY_CAST(json_extract_string(m, '$.rule_level') AS INTEGER) AS rule_level,
       CASE WHEN json_type(json_extract(m, '$.mitre.id')) = 'ARRAY'
            THEN json_extract_string(m, '$.mitre.id[*]') END AS mitre_ids,
       TRY_CAST(json_extract_string(m, '$.event_id') AS INTEGER) AS win_event_id,
       json_extract_string(m, '$.subject_user_name') AS subject_user_name,
       json_extract_string(m, '$.sender_ip') AS sender_ip
FROM (SELECT *, CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN metadata END AS m
      FROM sec_events)"""

ROLLING_DETECTION_WINDOW_SQL = """
SELECT event_id, created_at, log_source, event_type, source_ip, username, raw_line FROM sec_events
WHERE log_source IN ('ssh', 'web', 'sonicwall', 'windows') AND environment = 'real_vm'
  AND created_at >= (SELECT max(created_at) FROM sec_events) - INTERVAL 300 SECOND"""

EVENT_SEARCH_SQL = """
SELECT event_id, created_at, log_source, event_type, username, source_ip, source_port, hostname, raw_line
FROM sec_events
WHERE ((((lower(event_type) LIKE '%failed_password%' OR lower(event_type) LIKE '%invalid_user%')
        AND NOT (lower(username) LIKE '%root%'))
       AND lower(source_ip) LIKE '%91.214%')
       AND lower(raw_line) LIKE '%from 91%')
ORDER BY created_at DESC, event_id DESC LIMIT 50"""

ATTACK_SESSIONS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                   OR epoch_us(created_at) - epoch_us(lag(created_at) OVER w) > 600000000 THEN 1 ELSE 0 END AS nw
  FROM sec_events WHERE source_ip IS NOT NULL AND source_ip <> ''
  WINDOW w AS (PARTITION BY source_ip ORDER BY created_at)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY source_ip ORDER BY created_at
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM r)
SELECT source_ip, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_events,
       count(DISTINCT log_source) AS n_sources, count(DISTINCT NULLIF(username, '')) AS n_users
FROM s GROUP BY source_ip, sid"""

SLIDING_WINDOW_COUNTS_SQL = """
WITH b AS (SELECT event_id, source_ip, created_at, NULLIF(username, '') AS u FROM sec_events
           WHERE log_source = 'ssh' AND event_type IN ('failed_password', 'invalid_user')
             AND source_ip IS NOT NULL AND source_ip <> '')
SELECT x.event_id, x.source_ip, x.created_at, count(*) AS n_window, count(DISTINCT y.u) AS n_users_window,
       count(*) >= 5 AS alerting
FROM b x JOIN b y ON y.source_ip = x.source_ip
  AND y.created_at BETWEEN x.created_at - INTERVAL 300 SECOND AND x.created_at
GROUP BY x.event_id, x.source_ip, x.created_at"""
