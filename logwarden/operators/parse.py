"""Log-line grammars as Spark column expressions.

Each grammar turns a text column into (``matched``, field expressions) with
``regexp_extract``/``rlike``, ``from_json`` and literal maps only, so parsing
runs inside whole-stage code generation with no Python per row. A cheap
``contains`` pre-check guards each regex. Patterns use ASCII ``\\w \\d \\s``
and the ``(?d)`` flag so only ``\\n`` ends a line, as in the shipped formats.

Grammars produce the fields of one normalized event:
``log_source, event_type, log_time_text, hostname, service, pid, username,
source_ip, source_port, command`` plus a ``meta`` dict of source-specific
fields (stored as the JSON ``metadata`` column).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions.text import blank_to_null, strip_line

# --------------------------------------------------------------------------- patterns

_TS = r"(\w+\s+\d+\s[\d:]+|\d{4}-\d{2}-\d{2}T[\d:.]+(?:[+-]\d{2}:\d{2})?)"
SSH_AUTH_RE = (r"(?d)^" + _TS + r"\s(\S+)\s(sshd)\[(\d+)\]:\s(Accepted password for|Accepted publickey for"
               r"|Failed password for(?: invalid user)?|Invalid user) (\S+)\sfrom ([\d.]+)\sport (\d+)")
SSH_PREAUTH_RE = (r"(?d)^" + _TS + r"\s(\S+)\s(sshd)\[(\d+)\]:\s(?:Connection closed by|Disconnected from)"
                  r" authenticating user (\S+)\s([\d.]+)\sport (\d+)\s\[preauth\]")
SUDO_RE = r"(?d)^" + _TS + r"\s(\S+)\s(sudo)(?:\[(\d+)\])?:\s+(\S+)\s*:.*COMMAND=(.+)"
WEB_RE = (r'(?d)^([\d.]+)\s-\s-\s\[([^\]]+)\]\s"([A-Z]+)\s(\S+)\sHTTP/\d\.\d"\s(\d{3})\s(\d+)\s"([^"]*)"'
          r'\s"([^"]*)"')
FIM_RE = (r"(?d)^(\w+\s+\d+\s[\d:]+)\s(\S+)\ssyscheck:\sFile\s'([^']+)'\s(\w+)\s\(user=(\S+),"
          r"\shash_before=(\w+),\shash_after=(\w+)\)")
_ENVELOPE = r"(?d)^(?:<\d{1,3}>)?(\w{3}\s+\d{1,2}\s\d{2}:\d{2}:\d{2})\s(\S+)\sTAG:\s*(\{.*\})\s*$"


def envelope_re(tag: str) -> str:
    """Syslog envelope whose message is ``TAG: {json}``."""
    return _ENVELOPE.replace("TAG", tag)


IDS_RE = envelope_re("ossec")
SYSLOG_RE = r"(?d)^(?:<\d{1,3}>)?(\w{3}\s+\d{1,2}\s\d{2}:\d{2}:\d{2})\s(\S+)\s(?:([^:\[\s]+)(?:\[(\d+)\])?:\s*)?(.*)$"
# key=value pairs. A key can only begin where a word begins, so the lookbehind and
# possessive key keep the scan linear on long runs of word characters; the
# matches are those of the plain form (\w+)=("[^"]*"|\S+).
FIREWALL_PAIR_RE = r'(?<![A-Za-z0-9_])([A-Za-z0-9_]++)=("[^"]*"|\S+)'
PRI_RE = r"^<\d{1,3}>"

WINDOWS_TAG = "WinEvt"

# SSH phrase -> event type.
SSH_PHRASE_TYPE = {
    "Accepted password for": "accepted_password",
    "Accepted publickey for": "accepted_publickey",
    "Failed password for": "failed_password",
    "Failed password for invalid user": "failed_password",
    "Invalid user": "invalid_user",
}
# Host-IDS file event vocabulary (anything else -> modified).
IDS_FILE_ACTION = {"added": "created", "modified": "modified", "deleted": "deleted"}
# Windows EventID -> event type (anything else -> windows_event).
WINDOWS_EVENT_TYPE = {
    4624: "logon_success", 4625: "logon_failed", 4720: "user_created", 4726: "user_deleted",
    4728: "user_added_to_privileged_group", 4732: "user_added_to_privileged_group",
    4698: "scheduled_task_created", 7045: "service_created",
}
# Windows IpAddress values that are not routable addresses.
WINDOWS_NON_ROUTABLE = ["-", "", "::1", "127.0.0.1", "localhost"]

EVENT_FIELDS = {
    "log_source": "string", "event_type": "string", "log_time_text": "string", "hostname": "string",
    "service": "string", "pid": "int", "username": "string", "source_ip": "string",
    "source_port": "int", "command": "string",
}
# Source-specific fields; all grammars share this layout (absent ones are null).
META_FIELDS = {
    "method": "string", "path": "string", "status_code": "int", "referrer": "string",
    "user_agent": "string", "file_path": "string", "action": "string", "hash_before": "string",
    "hash_after": "string", "sn": "string", "fw": "string", "msg": "string", "dst_ip": "string",
    "dst_port": "int", "dst_zone": "string", "dst_hostname": "string", "proto": "string",
    "note": "string", "pri": "string", "rule_id": "string", "rule_level": "int",
    "rule_description": "string", "rule_groups": "array<string>",
    "mitre": "struct<id:array<string>,tactic:array<string>,technique:array<string>>",
    "full_log": "string", "wazuh_agent_id": "string", "wazuh_agent_name": "string",
    "wazuh_agent_ip": "string", "event_id": "int", "channel": "string", "message": "string",
    "logon_type": "string", "workstation_name": "string", "service_name": "string",
    "image_path": "string", "task_name": "string", "subject_user_name": "string",
}


@dataclass
class Parsed:
    """A grammar applied to one column: match flag plus event and metadata fields.

    ``stages`` are helper columns to add (in order, with ``with_stages``)
    before the fields are selected: an expensive intermediate such as the
    firewall key/value list is then computed once per row and shared by all
    fields reading it.
    """
    matched: Column
    fields: dict = field(default_factory=dict)
    meta: dict = field(default_factory=dict)
    stages: list = field(default_factory=list)

    def get(self, name: str) -> Column:
        if name in EVENT_FIELDS:
            return self.fields.get(name, F.lit(None)).cast(EVENT_FIELDS[name])
        return self.meta.get(name, F.lit(None)).cast(META_FIELDS[name])


def _int(col: Column) -> Column:
    return col.try_cast("int")


def _map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


# --------------------------------------------------------------------------- grammars

def _groups(line: Column, pattern: str, n: int) -> Column:
    """All ``n`` groups of ``pattern`` as one array (each group extracted once)."""
    return F.array(*[F.regexp_extract(line, pattern, i) for i in range(1, n + 1)])


def _g(col: str, i: int) -> Column:
    """Group ``i`` (1-based) of a staged group array; null when the group was empty."""
    return blank_to_null(F.get(F.col(col), i - 1))


def ssh(line: Column) -> Parsed:
    """SSH logins and pre-auth disconnects (sshd) and sudo commands, first match wins.

    Each pattern runs once per line; its groups are staged as an array that
    the fields read.
    """
    has_sshd = F.contains(line, F.lit("sshd["))
    stages = [
        {"_ssh_a": F.when(has_sshd & line.rlike(SSH_AUTH_RE), _groups(line, SSH_AUTH_RE, 8))},
        {"_ssh_b": F.when(F.col("_ssh_a").isNull() & has_sshd & line.rlike(SSH_PREAUTH_RE),
                          _groups(line, SSH_PREAUTH_RE, 7))},
        {"_ssh_c": F.when(F.col("_ssh_a").isNull() & F.col("_ssh_b").isNull()
                          & F.contains(line, F.lit("COMMAND=")) & line.rlike(SUDO_RE),
                          _groups(line, SUDO_RE, 6))},
    ]
    m_auth, m_pre, m_sudo = (F.col(c).isNotNull() for c in ("_ssh_a", "_ssh_b", "_ssh_c"))

    def pick(auth_idx, pre_idx, sudo_idx):
        out = F.when(m_auth, _g("_ssh_a", auth_idx) if auth_idx else F.lit(None))
        out = out.when(m_pre, _g("_ssh_b", pre_idx)) if pre_idx else out
        return out.when(m_sudo, _g("_ssh_c", sudo_idx)) if sudo_idx else out

    etype = (F.when(m_auth, _map(SSH_PHRASE_TYPE)[F.get(F.col("_ssh_a"), 4)])
             .when(m_pre, F.lit("ssh_preauth_disconnect"))
             .when(m_sudo, F.lit("sudo_command")))
    return Parsed(m_auth | m_pre | m_sudo, {
        "log_source": F.lit("ssh"), "event_type": etype,
        "log_time_text": pick(1, 1, 1), "hostname": pick(2, 2, 2), "service": pick(3, 3, 3),
        "pid": _int(pick(4, 4, 4)), "username": pick(6, 5, 5), "source_ip": pick(7, 6, None),
        "source_port": _int(pick(8, 7, None)), "command": pick(None, None, 6),
    }, {}, stages)


def web(line: Column) -> Parsed:
    """Combined access-log format."""
    stages = [{"_web_g": F.when(F.contains(line, F.lit("HTTP/")) & line.rlike(WEB_RE), _groups(line, WEB_RE, 8))}]
    m = F.col("_web_g").isNotNull()

    def g(i):
        return F.get(F.col("_web_g"), i - 1)

    return Parsed(m, {
        "log_source": F.lit("web"), "event_type": F.lit("http_request"), "service": F.lit("nginx"),
        "source_ip": g(1), "log_time_text": g(2),
    }, {
        "method": g(3), "path": g(4), "status_code": _int(g(5)), "referrer": g(7), "user_agent": g(8),
    }, stages)


def fim(line: Column) -> Parsed:
    """File-integrity monitor text lines."""
    stages = [{"_fim_g": F.when(F.contains(line, F.lit("syscheck:")) & line.rlike(FIM_RE), _groups(line, FIM_RE, 7))}]
    m = F.col("_fim_g").isNotNull()

    def g(i):
        return F.get(F.col("_fim_g"), i - 1)

    return Parsed(m, {
        "log_source": F.lit("fim"), "event_type": F.concat(F.lit("fim_"), g(4)),
        "service": F.lit("syscheck"), "log_time_text": g(1), "hostname": g(2), "username": g(5),
    }, {"file_path": g(3), "action": g(4), "hash_before": g(6), "hash_after": g(7)}, stages)


def _strip_quotes(col: Column) -> Column:
    return F.regexp_replace(col, r'^"+|"+$', "")


def _endpoint(value: Column) -> tuple[Column, Column, Column, Column]:
    """'ip:port[:zone[:host]]' -> (ip, port if all digits, zone, host); empty value -> nulls."""
    present = value.isNotNull() & (value != "")
    parts = F.split(value, ":")
    port_text = F.get(parts, 1)
    return (F.when(present, blank_to_null(F.get(parts, 0))),
            F.when(present & port_text.rlike(r"^[0-9]+$"), _int(port_text)),
            F.when(present, F.get(parts, 2)),
            F.when(present, F.get(parts, 3)))


FIREWALL_KEYS = ("id", "time", "src", "dst", "msg", "fw", "sn", "proto", "fw_action", "note", "pri")


def firewall(line: Column, guard: Column | None = None) -> Parsed:
    """Firewall key=value lines: last repeated key wins; quoted values are not rescanned.

    The pairs are scanned once per line (stage ``_fw_pairs``) and the keys the
    events use are picked from them once (stage ``_fw``); ``guard`` limits the
    scan to rows that may be firewall lines.
    """
    keys = F.regexp_extract_all(line, F.lit(FIREWALL_PAIR_RE), 1)
    vals = F.regexp_extract_all(line, F.lit(FIREWALL_PAIR_RE), 2)
    pairs = F.zip_with(keys, vals, lambda k, v: F.struct(k.alias("k"), v.alias("v")))
    cond = F.contains(line, F.lit("id="))
    if guard is not None:
        cond = guard & cond

    def pick(name: str) -> Column:
        hit = F.try_element_at(F.filter(F.col("_fw_pairs"), lambda p: p["k"] == F.lit(name)), F.lit(-1))
        return _strip_quotes(hit["v"]).alias(name)

    stages = [{"_fw_pairs": F.when(cond, pairs)}, {"_fw": F.struct(*[pick(k) for k in FIREWALL_KEYS])}]

    def kv(name: str) -> Column:
        return F.col("_fw")[name]

    m = F.coalesce(kv("id") == "firewall", F.lit(False))
    src_ip, src_port, _, _ = _endpoint(kv("src"))
    dst_ip, dst_port, dst_zone, dst_host = _endpoint(kv("dst"))
    msg = F.lower(kv("msg"))
    etype = (F.when(F.contains(msg, F.lit("login denied")), F.lit("login_denied"))
             .when(F.contains(msg, F.lit("denied")), F.lit("connection_denied"))
             .otherwise(F.lit("firewall_event")))
    w = lambda c: F.when(m, c)
    return Parsed(m, {
        "log_source": F.lit("sonicwall"), "event_type": w(etype), "service": F.lit("sonicwall"),
        "log_time_text": w(kv("time")), "source_ip": w(F.coalesce(src_ip, kv("fw"))),
        "source_port": w(src_port),
    }, {
        "sn": w(kv("sn")), "fw": w(kv("fw")), "msg": w(kv("msg")), "dst_ip": w(dst_ip),
        "dst_port": w(dst_port), "dst_zone": w(dst_zone), "dst_hostname": w(dst_host),
        "proto": w(kv("proto")), "action": w(kv("fw_action")), "note": w(kv("note")),
        "pri": w(kv("pri")),
    }, stages)


_S = T.StringType()
IDS_ALERT_SCHEMA = T.StructType([
    T.StructField("timestamp", _S),
    T.StructField("rule", T.StructType([
        T.StructField("level", _S), T.StructField("description", _S), T.StructField("id", _S),
        T.StructField("groups", T.ArrayType(_S)),
        T.StructField("mitre", T.StructType([T.StructField("id", T.ArrayType(_S)),
                                             T.StructField("tactic", T.ArrayType(_S)),
                                             T.StructField("technique", T.ArrayType(_S))]))])),
    T.StructField("agent", T.StructType([T.StructField("id", _S), T.StructField("name", _S),
                                         T.StructField("ip", _S)])),
    T.StructField("full_log", _S),
    T.StructField("syscheck", _S),  # as JSON text: it can be anything, and only what is empty doesn't count
])
FILE_CHANGE_SCHEMA = T.StructType([T.StructField(n, _S) for n in ("path", "event", "md5_before", "md5_after")])
EMPTY_JSON = ("", "{}", "[]")


def _envelope_stages(name: str, line: Column, pattern: str, marker: str, schema) -> list[dict]:
    """Stages ``_<name>_env`` (time, host, body) and ``_<name>_doc`` (parsed JSON).

    The envelope regex and the JSON parse run once per line; ``_<name>_ok``
    marks lines whose body is a valid JSON object.
    """
    env = F.col(f"_{name}_env")
    return [
        {f"_{name}_env": F.when(F.contains(line, F.lit(marker)) & line.rlike(pattern),
                                F.struct(F.regexp_extract(line, pattern, 1).alias("ts"),
                                         F.regexp_extract(line, pattern, 2).alias("host"),
                                         F.regexp_extract(line, pattern, 3).alias("body")))},
        # As the only element of an array, the body must be one object with nothing behind it.
        {f"_{name}_list": F.from_json(F.concat(F.lit("["), env["body"], F.lit("]")), T.ArrayType(schema),
                                      {"allowSingleQuotes": "false"})},
        {f"_{name}_doc": F.when(F.size(F.col(f"_{name}_list")) == 1, F.get(F.col(f"_{name}_list"), F.lit(0)))},
        {f"_{name}_ok": F.col(f"_{name}_doc").isNotNull()},
    ]


def ids(line: Column) -> Parsed:
    """Host-IDS JSON alerts; file-change alerts are routed to the 'fim' source."""
    stages = _envelope_stages("ids", line, IDS_RE, "ossec:", IDS_ALERT_SCHEMA)
    text = F.col("_ids_doc")["syscheck"]
    stages.append({"_ids_file": F.when(text.startswith("{"), F.from_json(text, FILE_CHANGE_SCHEMA))})
    m = F.col("_ids_ok")
    ts, host = F.col("_ids_env")["ts"], F.col("_ids_env")["host"]
    doc = F.col("_ids_doc")
    rule, sys = doc["rule"], F.col("_ids_file")
    is_fim = F.coalesce(~doc["syscheck"].isin(*EMPTY_JSON), F.lit(False)) | F.coalesce(F.array_contains(rule["groups"], "syscheck"), F.lit(False))
    action = F.coalesce(_map(IDS_FILE_ACTION)[sys["event"]], F.lit("modified"))

    def w(c):
        return F.when(m, c)

    def fim_w(c):
        return F.when(m & is_fim, c)

    def alert_w(c):
        return F.when(m & ~is_fim, c)

    return Parsed(m, {
        "log_source": w(F.when(is_fim, F.lit("fim")).otherwise(F.lit("wazuh"))),
        "event_type": w(F.when(is_fim, F.concat(F.lit("fim_"), action)).otherwise(F.lit("wazuh_alert"))),
        "service": F.lit("ossec"),
        "hostname": w(F.coalesce(blank_to_null(doc["agent"]["name"]), host)),
        "log_time_text": w(F.coalesce(blank_to_null(doc["timestamp"]), ts)),
    }, {
        "file_path": fim_w(sys["path"]), "action": fim_w(action), "hash_before": fim_w(sys["md5_before"]),
        "hash_after": fim_w(sys["md5_after"]),
        "rule_id": w(rule["id"]), "rule_level": w(_int(rule["level"])),
        "rule_description": alert_w(rule["description"]), "rule_groups": alert_w(rule["groups"]),
        "mitre": alert_w(rule["mitre"]), "full_log": alert_w(doc["full_log"]),
        "wazuh_agent_id": w(doc["agent"]["id"]), "wazuh_agent_name": w(doc["agent"]["name"]),
        "wazuh_agent_ip": w(doc["agent"]["ip"]),
    }, stages)


WINDOWS_KEYS = ("EventID", "Channel", "Hostname", "EventTime", "TargetUserName", "MemberName",
                "IpAddress", "Message", "LogonType", "WorkstationName", "ServiceName", "ImagePath",
                "TaskName", "SubjectUserName")
WINDOWS_SCHEMA = T.StructType([T.StructField(k, _S) for k in WINDOWS_KEYS])


def windows(line: Column, tag: str = WINDOWS_TAG) -> Parsed:
    """Forwarded Windows event-log records (JSON after ``TAG:``)."""
    stages = _envelope_stages("win", line, envelope_re(tag), f"{tag}:", WINDOWS_SCHEMA)
    m = F.col("_win_ok")
    ts, host = F.col("_win_env")["ts"], F.col("_win_env")["host"]
    rec = F.col("_win_doc")
    event_id = _int(rec["EventID"])
    etype = F.coalesce(_map(WINDOWS_EVENT_TYPE)[event_id], F.lit("windows_event"))
    target = rec["TargetUserName"]
    ip = rec["IpAddress"]

    def w(c):
        return F.when(m, c)

    return Parsed(m, {
        "log_source": F.lit("windows"), "event_type": w(etype), "service": F.lit("eventlog"),
        "username": w(F.when(blank_to_null(target).isNotNull(), target).otherwise(rec["MemberName"])),
        "source_ip": w(F.when(~ip.isin(*WINDOWS_NON_ROUTABLE), ip)),
        "hostname": w(F.coalesce(blank_to_null(rec["Hostname"]), host)),
        "log_time_text": w(F.coalesce(blank_to_null(rec["EventTime"]), ts)),
    }, {
        "event_id": w(event_id), "channel": w(rec["Channel"]), "message": w(rec["Message"]),
        "logon_type": w(rec["LogonType"]), "workstation_name": w(rec["WorkstationName"]),
        "service_name": w(rec["ServiceName"]), "image_path": w(rec["ImagePath"]),
        "task_name": w(rec["TaskName"]), "subject_user_name": w(rec["SubjectUserName"]),
    }, stages)


def generic_syslog(line: Column) -> Parsed:
    """RFC3164-style catch-all: optional PRI, time, host, optional tag[pid]:, message."""
    stages = [{"_sys_g": F.when((line != "") & line.rlike(SYSLOG_RE), _groups(line, SYSLOG_RE, 5))}]
    m = F.col("_sys_g").isNotNull()

    def g(i):
        return F.get(F.col("_sys_g"), i - 1)

    return Parsed(m, {
        "log_source": F.lit("syslog"), "event_type": F.lit("syslog_message"),
        "log_time_text": g(1), "hostname": g(2), "service": blank_to_null(g(3)),
        "pid": _int(blank_to_null(g(4))),
    }, {"message": g(5)}, stages)


# --------------------------------------------------------------------------- line-level helpers

PARSERS_BY_SOURCE = {
    "ssh": ssh, "web": web, "fim": fim, "sonicwall": firewall, "wazuh": ids,
    "windows": windows, "syslog": generic_syslog,
}
# Sources whose stored raw line is the original text rather than the stripped one.
RAW_LINE_UNSTRIPPED = frozenset({"wazuh", "windows", "syslog"})


def strip_pri(line: Column) -> Column:
    return F.regexp_replace(line, PRI_RE, "")


def chain(value: Column, tag: str = WINDOWS_TAG) -> Parsed:
    """Syslog packet chain, first match wins: IDS, Windows, SSH, web, firewall, generic.

    The IDS, Windows and generic grammars accept a ``<PRI>`` prefix themselves;
    SSH, web and firewall see the line without it.
    """
    line, bare = F.col("_line"), F.col("_bare")
    order = [ids(line), windows(line, tag), ssh(bare), web(bare), firewall(bare), generic_syslog(line)]
    stages = [{"_line": strip_line(value), "_bare": strip_line(strip_pri(value))}]
    stages += merge_stages(order)
    matched = F.lit(False)
    for p in order:
        matched = matched | p.matched

    def first(name: str) -> Column:
        expr = None
        for p in order:
            expr = F.when(p.matched, p.get(name)) if expr is None else expr.when(p.matched, p.get(name))
        return expr

    return Parsed(matched, {k: first(k) for k in EVENT_FIELDS}, {k: first(k) for k in META_FIELDS}, stages)


def meta_struct(p: Parsed) -> Column:
    return F.struct(*[p.get(k).alias(k) for k in META_FIELDS])


def event_columns(p: Parsed) -> list[Column]:
    """Event fields plus ``meta`` struct, each null when the grammar did not match."""
    return ([F.when(p.matched, p.get(k)).alias(k) for k in EVENT_FIELDS]
            + [F.when(p.matched, meta_struct(p)).alias("meta")])


def merge_stages(grammars) -> list[dict]:
    """Combine the stages of independent grammars level by level.

    A grammar's k-th stage depends only on its own earlier stages, so the k-th
    stages of all grammars can be added in one projection.
    """
    levels: list[dict] = []
    for p in grammars:
        for k, stage in enumerate(p.stages):
            if k == len(levels):
                levels.append({})
            levels[k].update(stage)
    return levels


def with_stages(df, parsed: Parsed):
    """Add the grammar's helper columns to ``df`` (no-op for single-pass grammars)."""
    for stage in parsed.stages:
        df = df.withColumns(stage)
    return df


