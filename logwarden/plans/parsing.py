"""Parse jobs: shipped log lines and syslog packets -> typed events.

Each per-source job keeps the rows of ``log_lines`` claimed for that source,
strips the line and applies the source grammar inside one projection; lines
that do not parse are counted per file (``unparsed_per_file``) rather than
dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.text import strip_line
from logwarden.operators import parse as G
from logwarden.sources import tables


def _lines(spark, data_dir, source: str) -> DataFrame:
    return tables.log_lines(spark, data_dir).where(F.col("log_source") == source)


def _parsed(lines: DataFrame, source: str) -> tuple[DataFrame, G.Parsed]:
    """Lines with ``line`` (stripped), ``matched`` and the grammar's fields."""
    with_line = lines.withColumn("line", strip_line(F.col("value")))
    parsed = G.PARSERS_BY_SOURCE[source](F.col("line"))
    return G.with_stages(with_line, parsed), parsed


def unparsed_per_file(lines: DataFrame, source: str) -> DataFrame:
    """Per file: lines seen and lines that did not parse (blank lines included)."""
    df, p = _parsed(lines, source)
    return (df.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(~p.matched).alias("unparsed")))


def parse_ssh_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df, p = _parsed(_lines(spark, data_dir, "ssh"), "ssh")
    return df.where(p.matched).select(
        "file_name", "line_no", "agent_id", *[p.get(k).alias(k) for k in (
            "log_time_text", "hostname", "service", "pid", "event_type", "username", "source_ip",
            "source_port", "command")], F.col("line").alias("raw_line"))


def parse_web_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df, p = _parsed(_lines(spark, data_dir, "web"), "web")
    return df.where(p.matched).select(
        "file_name", "line_no", "agent_id", *[p.get(k).alias(k) for k in (
            "log_time_text", "source_ip", "method", "path", "status_code", "referrer", "user_agent",
            "service", "event_type")], F.col("line").alias("raw_line"))


def parse_fim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df, p = _parsed(_lines(spark, data_dir, "fim"), "fim")
    return df.where(p.matched).select(
        "file_name", "line_no", "agent_id", *[p.get(k).alias(k) for k in (
            "log_time_text", "hostname", "file_path", "action", "username", "hash_before", "hash_after",
            "event_type")], F.col("line").alias("raw_line"))


def parse_firewall_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df, p = _parsed(_lines(spark, data_dir, "sonicwall"), "sonicwall")
    return df.where(p.matched).select(
        "file_name", "line_no", "agent_id", *[p.get(k).alias(k) for k in (
            "log_time_text", "event_type", "source_ip", "source_port", "dst_ip", "dst_port", "dst_zone",
            "dst_hostname", "sn", "fw", "msg", "proto", "action", "note", "pri")],
        F.col("line").alias("raw_line"))


def parse_ids_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df, p = _parsed(_lines(spark, data_dir, "wazuh"), "wazuh")
    return df.where(p.matched).select(
        "file_name", "line_no", *[p.get(k).alias(k) for k in (
            "log_source", "event_type", "hostname", "log_time_text")],
        p.get("wazuh_agent_id").alias("ids_agent_id"),
        *[p.get(k).alias(k) for k in ("action", "file_path", "hash_before", "hash_after", "rule_id",
                                      "rule_level", "rule_description")],
        p.get("mitre")["id"].alias("mitre_ids"), F.col("value").alias("raw_line"))


def parse_windows_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df, p = _parsed(_lines(spark, data_dir, "windows"), "windows")
    return df.where(p.matched).select(
        "file_name", "line_no", p.get("event_type").alias("event_type"),
        p.get("event_id").alias("win_event_id"),
        *[p.get(k).alias(k) for k in ("username", "source_ip", "hostname", "log_time_text", "channel",
                                      "subject_user_name", "service_name", "task_name")],
        F.col("value").alias("raw_line"))


def parse_generic_syslog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df, p = _parsed(_lines(spark, data_dir, "syslog"), "syslog")
    return df.where(p.matched).select(
        "file_name", "line_no", "agent_id", *[p.get(k).alias(k) for k in (
            "log_time_text", "hostname", "service", "pid", "message", "event_type")],
        F.col("value").alias("raw_line"))


def parsed_packets(packets: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Every packet with ``parsed`` and its chain fields.

    ``fields`` restricts the output to some event fields (and skips the
    metadata struct), which keeps the plan small for jobs that need only a few.
    """
    p = G.chain(F.col("value"))
    staged = G.with_stages(packets, p)
    keep = ["seq", "received_at", "sender_ip", "listener_port", p.matched.alias("parsed")]
    if fields is None:
        return staged.select(*keep, *G.event_columns(p), F.col("value").alias("raw_line"))
    return staged.select(*keep, *[F.when(p.matched, p.get(k)).alias(k) for k in fields])


def parse_mixed_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    df = parsed_packets(tables.syslog_packets(spark, data_dir))
    return df.select("seq", "parsed", "log_source", "event_type", "hostname", "username", "source_ip",
                     "sender_ip", "raw_line")


# --------------------------------------------------------------------------- reference SQL
# DuckDB's RE2 has no (?d) flag; its '.' already stops only at '\n'.

def _re(pattern: str) -> str:
    return pattern.replace("(?d)", "").replace("'", "''")


_TRIM = "trim(value, ' ' || chr(9) || chr(13) || chr(10))"


def _g(pattern: str, i: int) -> str:
    return f"NULLIF(regexp_extract(line, '{_re(pattern)}', {i}), '')"


def _m(pattern: str) -> str:
    return f"regexp_matches(line, '{_re(pattern)}')"


def _lines_sql(source: str) -> str:
    return f"SELECT *, {_TRIM} AS line FROM log_lines WHERE log_source = '{source}'"


_A, _B, _C = G.SSH_AUTH_RE, G.SSH_PREAUTH_RE, G.SUDO_RE


def _ssh_pick(a, b, c) -> str:
    parts = []
    for flag, pat, idx in (("ma", _A, a), ("mb", _B, b), ("mc", _C, c)):
        parts.append(f"WHEN {flag} THEN {_g(pat, idx) if idx else 'NULL'}")
    return "CASE " + " ".join(parts) + " END"


PARSE_SSH_LINES_SQL = f"""
SELECT file_name, line_no, agent_id, {_ssh_pick(1, 1, 1)} AS log_time_text,
       {_ssh_pick(2, 2, 2)} AS hostname, {_ssh_pick(3, 3, 3)} AS service,
       TRY_CAST({_ssh_pick(4, 4, 4)} AS INTEGER) AS pid,
       CASE WHEN ma THEN CASE {_g(_A, 5)} WHEN 'Accepted password for' THEN 'accepted_password'
                          WHEN 'Accepted publickey for' THEN 'accepted_publickey'
                          WHEN 'Invalid user' THEN 'invalid_user' ELSE 'failed_password' END
            WHEN mb THEN 'ssh_preauth_disconnect' ELSE 'sudo_command' END AS event_type,
       {_ssh_pick(6, 5, 5)} AS username, {_ssh_pick(7, 6, None)} AS source_ip,
       TRY_CAST({_ssh_pick(8, 7, None)} AS INTEGER) AS source_port, {_ssh_pick(None, None, 6)} AS command,
       line AS raw_line
FROM (SELECT *, {_m(_A)} AS ma, NOT {_m(_A)} AND {_m(_B)} AS mb,
             NOT {_m(_A)} AND NOT {_m(_B)} AND {_m(_C)} AS mc
      FROM ({_lines_sql('ssh')}))
WHERE ma OR mb OR mc"""

_W = G.WEB_RE
PARSE_WEB_LINES_SQL = f"""
SELECT file_name, line_no, agent_id, regexp_extract(line, '{_re(_W)}', 2) AS log_time_text,
       regexp_extract(line, '{_re(_W)}', 1) AS source_ip, regexp_extract(line, '{_re(_W)}', 3) AS method,
       regexp_extract(line, '{_re(_W)}', 4) AS path,
       TRY_CAST(regexp_extract(line, '{_re(_W)}', 5) AS INTEGER) AS status_code,
       regexp_extract(line, '{_re(_W)}', 7) AS referrer, regexp_extract(line, '{_re(_W)}', 8) AS user_agent,
       'nginx' AS service, 'http_request' AS event_type, line AS raw_line
FROM ({_lines_sql('web')}) WHERE {_m(_W)}"""

_F = G.FIM_RE
PARSE_FIM_LINES_SQL = f"""
SELECT file_name, line_no, agent_id,
       {", ".join(f"regexp_extract(line, '{_re(_F)}', {i}) AS {n}" for i, n in (
           (1, 'log_time_text'), (2, 'hostname'), (3, 'file_path'), (4, 'action'), (5, 'username'),
           (6, 'hash_before'), (7, 'hash_after')))},
       'fim_' || regexp_extract(line, '{_re(_F)}', 4) AS event_type, line AS raw_line
FROM ({_lines_sql('fim')}) WHERE {_m(_F)}"""

_PAIR = r"""(\w+)=("[^"]*"|\S+)"""


def _kv(name: str) -> str:
    return (f"regexp_replace(list_filter(pairs, lambda p: p.k = '{name}')[-1].v, '^\"+|\"+$', '', 'g')")


def _ep(name: str, i: int) -> str:
    v = _kv(name)
    return f"CASE WHEN coalesce({v}, '') <> '' THEN string_split({v}, ':')[{i}] END"


PARSE_FIREWALL_LINES_SQL = f"""
WITH l AS (
  SELECT *, list_transform(list_zip(regexp_extract_all(line, '{_PAIR}', 1),
                                    regexp_extract_all(line, '{_PAIR}', 2)),
                           lambda z: {{'k': z[1], 'v': z[2]}}) AS pairs
  FROM ({_lines_sql('sonicwall')})),
f AS (
  SELECT *, NULLIF({_ep('src', 1)}, '') AS src_ip, {_ep('src', 2)} AS src_port_t,
         NULLIF({_ep('dst', 1)}, '') AS dst_ip, {_ep('dst', 2)} AS dst_port_t,
         {_ep('dst', 3)} AS dst_zone, {_ep('dst', 4)} AS dst_hostname, {_kv('msg')} AS msg
  FROM l WHERE {_kv('id')} = 'firewall')
SELECT file_name, line_no, agent_id, {_kv('time')} AS log_time_text,
       CASE WHEN contains(lower(msg), 'login denied') THEN 'login_denied'
            WHEN contains(lower(msg), 'denied') THEN 'connection_denied' ELSE 'firewall_event' END AS event_type,
       coalesce(src_ip, {_kv('fw')}) AS source_ip,
       CASE WHEN regexp_full_match(src_port_t, '[0-9]+') THEN TRY_CAST(src_port_t AS INTEGER) END AS source_port,
       dst_ip, CASE WHEN regexp_full_match(dst_port_t, '[0-9]+') THEN TRY_CAST(dst_port_t AS INTEGER) END
         AS dst_port,
       dst_zone, dst_hostname, {_kv('sn')} AS sn, {_kv('fw')} AS fw, msg, {_kv('proto')} AS proto,
       {_kv('fw_action')} AS action, {_kv('note')} AS note, {_kv('pri')} AS pri, line AS raw_line
FROM f"""


def _envelope_sql(source: str, pattern: str) -> str:
    return f"""
  SELECT *, regexp_extract(line, '{_re(pattern)}', 1) AS env_ts, regexp_extract(line, '{_re(pattern)}', 2)
            AS env_host, regexp_extract(line, '{_re(pattern)}', 3) AS body
  FROM ({_lines_sql(source)})
  WHERE {_m(pattern)} AND json_valid(regexp_extract(line, '{_re(pattern)}', 3))"""


PARSE_IDS_LINES_SQL = f"""
WITH e AS ({_envelope_sql('wazuh', G.IDS_RE)}),
j AS (
  SELECT *, (json_extract(body, '$.syscheck') IS NOT NULL
             AND CAST(json_extract(body, '$.syscheck') AS VARCHAR) NOT IN ('null', '""', '{{}}', '[]'))
            OR coalesce(list_contains(json_extract_string(body, '$.rule.groups[*]'), 'syscheck'), false)
            AS is_fim,
         CASE json_extract_string(body, '$.syscheck.event') WHEN 'added' THEN 'created'
              WHEN 'modified' THEN 'modified' WHEN 'deleted' THEN 'deleted' ELSE 'modified' END AS fim_action
  FROM e)
SELECT file_name, line_no, CASE WHEN is_fim THEN 'fim' ELSE 'wazuh' END AS log_source,
       CASE WHEN is_fim THEN 'fim_' || fim_action ELSE 'wazuh_alert' END AS event_type,
       coalesce(NULLIF(json_extract_string(body, '$.agent.name'), ''), env_host) AS hostname,
       coalesce(NULLIF(json_extract_string(body, '$.timestamp'), ''), env_ts) AS log_time_text,
       json_extract_string(body, '$.agent.id') AS ids_agent_id,
       CASE WHEN is_fim THEN fim_action END AS action,
       CASE WHEN is_fim THEN json_extract_string(body, '$.syscheck.path') END AS file_path,
       CASE WHEN is_fim THEN json_extract_string(body, '$.syscheck.md5_before') END AS hash_before,
       CASE WHEN is_fim THEN json_extract_string(body, '$.syscheck.md5_after') END AS hash_after,
       json_extract_string(body, '$.rule.id') AS rule_id,
       TRY_CAST(json_extract_string(body, '$.rule.level') AS INTEGER) AS rule_level,
       CASE WHEN NOT is_fim THEN json_extract_string(body, '$.rule.description') END AS rule_description,
       CASE WHEN NOT is_fim AND json_type(json_extract(body, '$.rule.mitre.id')) = 'ARRAY'
            THEN json_extract_string(body, '$.rule.mitre.id[*]') END AS mitre_ids,
       value AS raw_line
FROM j"""

_WIN_RE = G.envelope_re(G.WINDOWS_TAG)
PARSE_WINDOWS_LINES_SQL = f"""
WITH e AS ({_envelope_sql('windows', _WIN_RE)}),
j AS (SELECT *, TRY_CAST(json_extract_string(body, '$.EventID') AS INTEGER) AS eid,
             json_extract_string(body, '$.IpAddress') AS ip,
             json_extract_string(body, '$.TargetUserName') AS target FROM e)
SELECT file_name, line_no,
       CASE eid WHEN 4624 THEN 'logon_success' WHEN 4625 THEN 'logon_failed' WHEN 4720 THEN 'user_created'
                WHEN 4726 THEN 'user_deleted' WHEN 4728 THEN 'user_added_to_privileged_group'
                WHEN 4732 THEN 'user_added_to_privileged_group' WHEN 4698 THEN 'scheduled_task_created'
                WHEN 7045 THEN 'service_created' ELSE 'windows_event' END AS event_type,
       eid AS win_event_id,
       CASE WHEN coalesce(target, '') <> '' THEN target ELSE json_extract_string(body, '$.MemberName') END
         AS username,
       CASE WHEN ip NOT IN ('-', '', '::1', '127.0.0.1', 'localhost') THEN ip END AS source_ip,
       coalesce(NULLIF(json_extract_string(body, '$.Hostname'), ''), env_host) AS hostname,
       coalesce(NULLIF(json_extract_string(body, '$.EventTime'), ''), env_ts) AS log_time_text,
       json_extract_string(body, '$.Channel') AS channel,
       json_extract_string(body, '$.SubjectUserName') AS subject_user_name,
       json_extract_string(body, '$.ServiceName') AS service_name,
       json_extract_string(body, '$.TaskName') AS task_name, value AS raw_line
FROM j"""

_S = G.SYSLOG_RE
PARSE_GENERIC_SYSLOG_LINES_SQL = f"""
SELECT file_name, line_no, agent_id, regexp_extract(line, '{_re(_S)}', 1) AS log_time_text,
       regexp_extract(line, '{_re(_S)}', 2) AS hostname, {_g(_S, 3)} AS service,
       TRY_CAST({_g(_S, 4)} AS INTEGER) AS pid, regexp_extract(line, '{_re(_S)}', 5) AS message,
       'syslog_message' AS event_type, value AS raw_line
FROM ({_lines_sql('syslog')}) WHERE line <> '' AND {_m(_S)}"""


def _over_packets(sql: str, source: str, strip_pri: bool) -> str:
    value = "regexp_replace(value, '^<[0-9]{1,3}>', '')" if strip_pri else "value"
    packets = (f"(SELECT 'packet' AS file_name, seq AS line_no, sender_ip AS agent_id, '{source}' AS log_source,"
               f" {value} AS value, value AS original FROM syslog_packets)")
    return sql.replace("FROM log_lines WHERE", f"FROM {packets} WHERE")


_CHAIN_PARTS = [
    (1, "log_source", "hostname", "NULL", "NULL", PARSE_IDS_LINES_SQL, "wazuh", False),
    (2, "'windows'", "hostname", "username", "source_ip", PARSE_WINDOWS_LINES_SQL, "windows", False),
    (3, "'ssh'", "hostname", "username", "source_ip", PARSE_SSH_LINES_SQL, "ssh", True),
    (4, "'web'", "NULL", "NULL", "source_ip", PARSE_WEB_LINES_SQL, "web", True),
    (5, "'sonicwall'", "NULL", "NULL", "source_ip", PARSE_FIREWALL_LINES_SQL, "sonicwall", True),
    (6, "'syslog'", "hostname", "NULL", "NULL", PARSE_GENERIC_SYSLOG_LINES_SQL, "syslog", False),
]

PARSE_MIXED_CHAIN_SQL = """
WITH m AS (
""" + "\nUNION ALL\n".join(
    f"SELECT line_no AS seq, {prio} AS prio, {src} AS log_source, event_type, {host}::VARCHAR AS hostname, "
    f"{user}::VARCHAR AS username, {ip}::VARCHAR AS source_ip FROM ({_over_packets(sql, name, pri)})"
    for prio, src, host, user, ip, sql, name, pri in _CHAIN_PARTS) + """),
first AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY seq ORDER BY prio) = 1)
SELECT p.seq, f.seq IS NOT NULL AS parsed, f.log_source, f.event_type, f.hostname, f.username, f.source_ip,
       p.sender_ip, p.value AS raw_line
FROM syslog_packets p LEFT JOIN first f ON f.seq = p.seq"""
