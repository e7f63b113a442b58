"""Detection rules: events DataFrame -> alert rows.

Grouped rules (brute force, spraying, web recon, firewall denials, Windows
brute force) share one plan: every event row is tagged with the rule family it
feeds and its group key, then a single aggregate computes all counters and a
bounded first-five-rows step gives evidence and first-row attributes. Counts
are partial-aggregated before the shuffle, so a hot source address never moves
its full history to one task; the first-five step is a ``row_number() <= 5``
filter, which Spark turns into a per-partition group limit ahead of the
shuffle.

Per-event rules are plain filters on the same scan. Login-after-failure rules
join logins to the already aggregated failure counts (one row per key).

Input columns are those of the event table (``event_id, created_at,
log_source, event_type, hostname, username, source_ip, command, raw_line,
environment, metadata``); ``prepare_events`` adds the metadata fields rules
read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.metadata import as_int, parse_metadata
from logwarden.functions.text import (blank_to_null, contains_any, first_present,
                                      matches_any_glob, percent_decode)
from logwarden.operators.rule_params import merged_params

# ATT&CK technique labels used by the rules ("ID - Name").
T_BRUTE_FORCE = "T1110 - Brute Force"
T_SPRAYING = "T1110.003 - Password Spraying"
T_ABUSE_ELEVATION = "T1548 - Abuse Elevation Control Mechanism"
T_CREATE_ACCOUNT = "T1136 - Create Account"
T_VALID_ACCOUNTS = "T1078 - Valid Accounts"
T_PUBLIC_APP = "T1190 - Exploit Public-Facing Application"
T_ACTIVE_SCANNING = "T1595 - Active Scanning"
T_ACCOUNT_MANIPULATION = "T1098 - Account Manipulation"
T_CLIENT_BINARY = "T1554 - Compromise Client Software Binary"
T_STORED_DATA = "T1565.001 - Stored Data Manipulation"
T_WINDOWS_SERVICE = "T1543.003 - Windows Service"
T_SCHEDULED_TASK = "T1053.005 - Scheduled Task"

# Rule names, in the order a full run lists them (rule_order 1..13).
RULE_ORDER = (
    "SSH_BRUTE_FORCE", "PASSWORD_SPRAYING", "SUSPICIOUS_SUDO_COMMAND",
    "ACCOUNT_CREATION_VIA_SUDO", "LOGIN_AFTER_FAILURES", "WEB_ATTACK_PAYLOAD",
    "WEB_RECON_SCAN", "FIM_CRITICAL_FILE_CHANGE", "SONICWALL_REPEATED_DENIALS",
    "WAZUH_MITRE_ALERT", "WINDOWS_BRUTE_FORCE", "WINDOWS_LOGIN_AFTER_FAILURES",
    "WINDOWS_ACCOUNT_EVENTS",
)

# Promoted single Windows event types: event_type -> (rule_name, severity, technique).
WINDOWS_PROMOTIONS = {
    "user_created": ("WINDOWS_ACCOUNT_CREATED", "HIGH", T_CREATE_ACCOUNT),
    "user_added_to_privileged_group": ("WINDOWS_PRIVILEGED_GROUP_CHANGE", "CRITICAL",
                                       T_ACCOUNT_MANIPULATION),
    "service_created": ("WINDOWS_SUSPICIOUS_SERVICE", "MEDIUM", T_WINDOWS_SERVICE),
    "scheduled_task_created": ("WINDOWS_SCHEDULED_TASK_CREATED", "MEDIUM", T_SCHEDULED_TASK),
}

SSH_FAILED_TYPES = ("failed_password", "invalid_user")
FIREWALL_DENIAL_TYPES = ("login_denied", "connection_denied")

# Grouped rule families.
SSH_FAIL, WEB, FW_DENY, WIN_FAIL = "ssh_fail", "web", "fw_deny", "win_fail"
ALL_FAMILIES = (SSH_FAIL, WEB, FW_DENY, WIN_FAIL)

EVIDENCE_ROWS = 5


def present(col: Column) -> Column:
    return col.isNotNull() & (col != "")


# Sources whose rules read metadata fields; other rows skip the JSON parse.
METADATA_SOURCES = ("web", "fim", "wazuh", "windows")


def prepare_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the metadata fields the rules read; ``keep`` names further columns to carry along.

    The JSON is parsed once per row and only for sources whose rules use it;
    Catalyst prunes the parse schema to the fields selected downstream.
    """
    meta = F.when(F.col("log_source").isin(*METADATA_SOURCES), parse_metadata(F.col("metadata")))
    return events.select(
        *keep, "event_id", "created_at", "log_source", "event_type", "hostname", "username",
        "source_ip", "command", "raw_line", "environment",
        meta["path"].alias("m_path"),
        as_int(meta["status_code"]).alias("m_status_code"),
        meta["file_path"].alias("m_file_path"),
        meta["action"].alias("m_action"),
        meta["rule_id"].alias("m_rule_id"),
        as_int(meta["rule_level"]).alias("m_rule_level"),
        meta["mitre"].alias("m_mitre"),
        meta["subject_user_name"].alias("m_subject_user_name"),
    )


def family_and_key() -> tuple[Column, Column, Column]:
    src, etype, ip = F.col("log_source"), F.col("event_type"), F.col("source_ip")
    family = (F.when((src == "ssh") & etype.isin(*SSH_FAILED_TYPES) & present(ip), F.lit(SSH_FAIL))
              .when(src == "web", F.lit(WEB))
              .when((src == "sonicwall") & etype.isin(*FIREWALL_DENIAL_TYPES) & present(ip),
                    F.lit(FW_DENY))
              .when((src == "windows") & (etype == "logon_failed"), F.lit(WIN_FAIL)))
    key = F.when(family == WIN_FAIL, first_present(ip, F.col("username"), F.lit("unknown"))) \
        .otherwise(ip)
    # The value whose distinct count a family needs: user names, or web paths.
    dval = F.when(family == WEB, F.col("m_path")).otherwise(blank_to_null(F.col("username")))
    return family, key, dval


def tag_grouped(events: DataFrame, families=ALL_FAMILIES, scope: tuple[str, ...] = ()) -> DataFrame:
    """Rows that feed grouped rules, with ``family``, ``gkey`` and ``dval``, and the ``scope`` columns."""
    family, key, dval = family_and_key()
    return (events
            .withColumn("family", family)
            .where(F.col("family").isin(*families))
            .select(*scope, "family", key.alias("gkey"), dval.alias("dval"), "event_id",
                    "event_type", "hostname", "environment", "source_ip", "raw_line",
                    (F.col("m_path").isNull() & (F.col("family") == WEB)).alias("path_missing"),
                    (F.col("m_status_code") == 404).alias("not_found")))


def grouped_stats(events: DataFrame, families=ALL_FAMILIES, scope: tuple[str, ...] = ()) -> DataFrame:
    """One row per (family, gkey) with all counters, first-row facts and evidence.

    ``events`` must come from ``prepare_events``. With ``scope`` columns, rows that differ in them
    never count together.
    """
    tagged = tag_grouped(events, families, scope)
    keys = [*scope, "family", "gkey"]
    counters = tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("dval").alias("n_dval"),
        F.max(F.when(F.col("family") == WEB, F.col("path_missing").cast("int"))).alias("null_path"),
        F.count_if(F.col("not_found")).alias("n_not_found"),
        F.count_if(F.col("event_type") == "login_denied").alias("n_login_denied"),
        F.min("dval").alias("first_dval"),
        F.count_if(present(F.col("source_ip")) | F.col("dval").isNotNull()).alias("n_keyed"),
    )
    firsts = first_rows(tagged, keys, "event_id", EVIDENCE_ROWS).groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("event_id", "raw_line"))),
                    lambda r: r["raw_line"]).alias("evidence"),
        F.min_by(F.struct("hostname", "environment", "source_ip"), F.col("event_id")).alias("first"),
    )
    # The web family keeps a null address as its own group: join null-safe.
    firsts = firsts.withColumnsRenamed({k: f"f_{k}" for k in keys})
    same = F.col("family") == F.col("f_family")
    for k in (*scope, "gkey"):
        same = same & F.col(k).eqNullSafe(F.col(f"f_{k}"))
    stats = counters.join(firsts, same, "left")
    return stats.select(
        *keys, "n_events", "first_dval", "n_keyed",
        (F.col("n_dval") + F.coalesce(F.col("null_path"), F.lit(0))).alias("n_distinct"),
        "n_not_found", "n_login_denied", "evidence",
        F.col("first.hostname").alias("hostname"),
        F.col("first.environment").alias("environment"),
        F.col("first.source_ip").alias("first_source_ip"),
    )


def first_rows(df: DataFrame, keys: list[str], order_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` per key (bounded, skew-safe)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def _grade(n: Column, threshold_critical: int) -> Column:
    return F.when(n >= threshold_critical, F.lit("CRITICAL")).otherwise(F.lit("HIGH"))


# --------------------------------------------------------------------------- grouped rules

def ssh_brute_force(stats: DataFrame, params: dict | None = None) -> DataFrame:
    p = merged_params(params)["ssh_brute_force"]
    return (stats.where((F.col("family") == SSH_FAIL) & (F.col("n_events") >= p["threshold"]))
            .select(F.col("gkey").alias("source_ip"),
                    F.lit("SSH_BRUTE_FORCE").alias("rule_name"),
                    _grade(F.col("n_events"), p["critical"]).alias("severity"),
                    F.lit(T_BRUTE_FORCE).alias("mitre_technique"),
                    "n_events", "n_distinct", "hostname", "environment", "evidence"))


def password_spraying(stats: DataFrame, params: dict | None = None) -> DataFrame:
    p = merged_params(params)["password_spraying"]
    return (stats.where((F.col("family") == SSH_FAIL) & (F.col("n_distinct") >= p["distinct_users"]))
            .select(F.col("gkey").alias("source_ip"),
                    F.lit("PASSWORD_SPRAYING").alias("rule_name"),
                    F.lit("HIGH").alias("severity"),
                    F.lit(T_SPRAYING).alias("mitre_technique"),
                    F.lit(None).cast("string").alias("username"),
                    "n_events", "n_distinct", "hostname", "environment", "evidence"))


def web_recon_scan(stats: DataFrame, params: dict | None = None) -> DataFrame:
    p = merged_params(params)["web_recon"]
    high_from = p["distinct_paths"] * p["high_factor"]
    return (stats.where((F.col("family") == WEB)
                        & ((F.col("n_distinct") >= p["distinct_paths"])
                           | (F.col("n_not_found") >= p["not_found"])))
            .select(F.col("gkey").alias("source_ip"),
                    F.lit("WEB_RECON_SCAN").alias("rule_name"),
                    F.when(F.col("n_distinct") >= F.lit(high_from), F.lit("HIGH"))
                    .otherwise(F.lit("MEDIUM")).alias("severity"),
                    F.lit(T_ACTIVE_SCANNING).alias("mitre_technique"),
                    "n_events", "n_distinct", "n_not_found", "hostname", "evidence"))


def firewall_denials(stats: DataFrame, params: dict | None = None) -> DataFrame:
    p = merged_params(params)["firewall_denials"]
    return (stats.where((F.col("family") == FW_DENY) & (F.col("n_events") >= p["threshold"]))
            .select(F.col("gkey").alias("source_ip"),
                    F.lit("SONICWALL_REPEATED_DENIALS").alias("rule_name"),
                    _grade(F.col("n_events"), p["critical"]).alias("severity"),
                    F.lit(T_BRUTE_FORCE).alias("mitre_technique"),
                    "n_events", "n_login_denied", "hostname", "environment", "evidence"))


def windows_target_users(events: DataFrame, n: int = EVIDENCE_ROWS) -> DataFrame:
    """Per Windows failure key: the ``n`` smallest distinct non-empty user names."""
    tagged = tag_grouped(events, (WIN_FAIL,)).where(F.col("dval").isNotNull())
    pairs = tagged.select("gkey", "dval").distinct()
    return (first_rows(pairs, ["gkey"], "dval", n)
            .groupBy("gkey").agg(F.sort_array(F.collect_list("dval")).alias("target_users")))


def windows_brute_force(stats: DataFrame, target_users: DataFrame,
                        params: dict | None = None) -> DataFrame:
    p = merged_params(params)["windows_brute_force"]
    hits = stats.where((F.col("family") == WIN_FAIL) & (F.col("n_events") >= p["threshold"]))
    return (hits.join(target_users, "gkey", "left")
            .select(F.col("gkey").alias("group_key"),
                    F.lit("WINDOWS_BRUTE_FORCE").alias("rule_name"),
                    _grade(F.col("n_events"), p["critical"]).alias("severity"),
                    F.lit(T_BRUTE_FORCE).alias("mitre_technique"),
                    "n_events",
                    F.coalesce(F.col("target_users"), F.array().cast("array<string>"))
                    .alias("target_users"),
                    F.get(F.col("target_users"), 0).alias("username"),
                    (~present(F.col("first_source_ip"))).alias("is_local"),
                    "hostname", "evidence"))


# --------------------------------------------------------------------------- joins to failures

def login_after_failures(events: DataFrame, stats: DataFrame) -> DataFrame:
    """SSH password logins from an address that also failed in the batch (any order)."""
    failed = (stats.where(F.col("family") == SSH_FAIL)
              .select(F.col("gkey").alias("source_ip"), F.col("n_events").alias("n_failed")))
    logins = events.where((F.col("log_source") == "ssh") & (F.col("event_type") == "accepted_password")
                          & present(F.col("source_ip")))
    return (logins.join(failed, "source_ip", "inner")
            .select("event_id", F.lit("LOGIN_AFTER_FAILURES").alias("rule_name"),
                    F.lit("CRITICAL").alias("severity"),
                    F.lit(T_VALID_ACCOUNTS).alias("mitre_technique"),
                    "source_ip", "username", "hostname", "environment", "n_failed"))


def login_after_failures_ordered(events: DataFrame) -> DataFrame:
    """SSH password logins preceded (strictly earlier created_at) by failures of the address.

    Failures and logins are first collapsed to one row per (address, second);
    the running failure count then runs over distinct instants, so its size is
    bounded by time resolution rather than by how many rows a hot address has.
    """
    ip = F.col("source_ip")
    base = events.where((F.col("log_source") == "ssh") & present(ip))
    failures = base.where(F.col("event_type").isin(*SSH_FAILED_TYPES))
    logins = base.where(F.col("event_type") == "accepted_password")
    fail_at = failures.groupBy("source_ip", "created_at").agg(F.count(F.lit(1)).alias("n_at"))
    login_at = logins.select("source_ip", "created_at").distinct().withColumn("n_at", F.lit(0).cast("bigint"))
    instants = fail_at.unionByName(login_at).groupBy("source_ip", "created_at").agg(
        F.sum("n_at").alias("n_at"))
    w = (Window.partitionBy("source_ip").orderBy("created_at")
         .rowsBetween(Window.unboundedPreceding, -1))
    before = instants.select("source_ip", "created_at",
                             F.coalesce(F.sum("n_at").over(w), F.lit(0)).alias("n_failed_before"))
    return (logins.join(before, ["source_ip", "created_at"], "inner")
            .where(F.col("n_failed_before") > 0)
            .select("event_id", F.lit("LOGIN_AFTER_FAILURES").alias("rule_name"),
                    F.lit("CRITICAL").alias("severity"),
                    F.lit(T_VALID_ACCOUNTS).alias("mitre_technique"),
                    "source_ip", "username", "hostname", "n_failed_before"))


def windows_key(ip: Column, user: Column) -> Column:
    """Windows correlation key: address, else user name, else null."""
    return first_present(ip, user)


def windows_login_after_failures(events: DataFrame) -> DataFrame:
    key = windows_key(F.col("source_ip"), F.col("username"))
    win = events.where(F.col("log_source") == "windows").withColumn("group_key", key)
    failed_keys = (win.where((F.col("event_type") == "logon_failed") & F.col("group_key").isNotNull())
                   .select("group_key").distinct())
    ok = win.where((F.col("event_type") == "logon_success") & F.col("group_key").isNotNull())
    return (ok.join(failed_keys, "group_key", "left_semi")
            .select("event_id", "group_key", F.lit("WINDOWS_LOGIN_AFTER_FAILURES").alias("rule_name"),
                    F.lit("CRITICAL").alias("severity"), F.lit(T_VALID_ACCOUNTS).alias("mitre_technique"),
                    "username", "source_ip", "hostname"))


# --------------------------------------------------------------------------- per-event rules

def _sudo_rule(events: DataFrame, patterns, rule_name: str, technique: str) -> DataFrame:
    sudo = events.where((F.col("log_source") == "ssh") & (F.col("event_type") == "sudo_command")
                        & F.col("command").isNotNull())
    return (sudo.withColumn("matches", contains_any(F.col("command"), patterns))
            .where(F.size("matches") > 0)
            .select("event_id", F.lit(rule_name).alias("rule_name"), F.lit("HIGH").alias("severity"),
                    F.lit(technique).alias("mitre_technique"), "username", "hostname",
                    "environment", "command", "matches"))


def suspicious_sudo(events: DataFrame, params: dict | None = None) -> DataFrame:
    p = merged_params(params)["suspicious_sudo"]
    return _sudo_rule(events, p["patterns"], "SUSPICIOUS_SUDO_COMMAND", T_ABUSE_ELEVATION)


def account_creation_sudo(events: DataFrame, params: dict | None = None) -> DataFrame:
    p = merged_params(params)["account_creation_sudo"]
    return _sudo_rule(events, p["patterns"], "ACCOUNT_CREATION_VIA_SUDO", T_CREATE_ACCOUNT)


def web_attack_payload(events: DataFrame, params: dict | None = None) -> DataFrame:
    p = merged_params(params)["web_attack"]
    web = events.where(F.col("log_source") == "web").withColumn(
        "path", F.coalesce(F.col("m_path"), F.lit("")))
    return (web.withColumn("matches", contains_any(percent_decode(F.col("path")), p["patterns"]))
            .where(F.size("matches") > 0)
            .select("event_id", F.lit("WEB_ATTACK_PAYLOAD").alias("rule_name"),
                    F.lit("HIGH").alias("severity"), F.lit(T_PUBLIC_APP).alias("mitre_technique"),
                    "source_ip", F.lit(None).cast("string").alias("username"), "hostname",
                    "path", "matches"))


def file_technique(path: Column) -> Column:
    """The technique that a change of this file implies."""
    return (F.when(F.contains(path, F.lit("authorized_keys")), F.lit(T_ACCOUNT_MANIPULATION))
            .when(path.startswith("/usr/bin/") | path.startswith("/bin/")
                  | path.startswith("/usr/sbin/") | path.startswith("/sbin/"),
                  F.lit(T_CLIENT_BINARY))
            .otherwise(F.lit(T_STORED_DATA)))


def critical_file_change(events: DataFrame, params: dict | None = None) -> DataFrame:
    p = merged_params(params)["critical_files"]
    path = F.col("m_file_path")
    return (events.where((F.col("log_source") == "fim") & matches_any_glob(path, p["globs"]))
            .select("event_id", F.lit("FIM_CRITICAL_FILE_CHANGE").alias("rule_name"),
                    F.lit("CRITICAL").alias("severity"), file_technique(path).alias("mitre_technique"),
                    path.alias("file_path"), F.col("m_action").alias("action"),
                    "username", "hostname"))


def ids_severity(level: Column, params: dict) -> Column:
    return (F.when(level >= params["critical_level"], F.lit("CRITICAL"))
            .when(level >= params["high_level"], F.lit("HIGH")).otherwise(F.lit("MEDIUM")))


def ids_technique(mitre: Column) -> Column:
    """'ID - Name' of the first technique; the id stands in for a missing name."""
    first_id = F.get(mitre["id"], 0)
    return F.concat(first_id, F.lit(" - "), F.coalesce(blank_to_null(F.get(mitre["technique"], 0)), first_id))


def ids_technique_alerts(events: DataFrame, params: dict | None = None) -> DataFrame:
    p = merged_params(params)["ids_promotion"]
    ids = F.col("m_mitre")["id"]
    level = F.coalesce(F.col("m_rule_level"), F.lit(0))
    return (events.where((F.col("log_source") == "wazuh") & (F.coalesce(F.size(ids), F.lit(0)) > 0))
            .select("event_id", F.lit("WAZUH_MITRE_ALERT").alias("rule_name"),
                    ids_severity(level, p).alias("severity"), ids_technique(F.col("m_mitre")).alias("mitre_technique"),
                    level.alias("level"),
                    F.coalesce(F.array_join(F.col("m_mitre")["tactic"], ", "), F.lit("")).alias("tactics"),
                    F.col("m_rule_id").alias("rule_id"), "hostname"))


def windows_account_events(events: DataFrame) -> DataFrame:
    rule = F.create_map(*[x for t, v in WINDOWS_PROMOTIONS.items()
                          for x in (F.lit(t), F.struct(F.lit(v[0]).alias("rule_name"),
                                                       F.lit(v[1]).alias("severity"),
                                                       F.lit(v[2]).alias("mitre_technique")))])
    promoted = events.where((F.col("log_source") == "windows")
                            & F.col("event_type").isin(*WINDOWS_PROMOTIONS))
    return (promoted.withColumn("r", rule[F.col("event_type")])
            .select("event_id", "r.rule_name", "r.severity", "r.mitre_technique",
                    first_present(F.col("username"), F.col("m_subject_user_name"), F.lit("N/D"))
                    .alias("actor"), "hostname", "source_ip"))
