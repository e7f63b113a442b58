"""All detection rules at once, with everything that a stored alert needs.

One expression lists the rules that a single event fires, so all per-event rules share one scan.
The grouped rules read one row per group of events. ``scope`` columns keep batches apart: many
uploads are judged in one plan, each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.text import contains_any, matches_any_glob, percent_decode
from logwarden.operators import detect as D
from logwarden.operators.rule_params import merged_params
from logwarden.session import ensure_checkpoint_dir

SEVERITY_RANK = {"CRITICAL": 0, "HIGH": 1, "MEDIUM": 2, "LOW": 3}

#: Place of each rule in a full run; promoted Windows events share the last one.
ORDER = {name: place for place, name in enumerate(D.RULE_ORDER, 1)}
WINDOWS_EVENT_ORDER = ORDER["WINDOWS_ACCOUNT_EVENTS"]


def _rule(name: str, severity, technique, order: int | None = None, **more: Column) -> Column:
    as_column = lambda v: v if isinstance(v, Column) else F.lit(v)
    return F.struct(F.lit(order or ORDER[name]).alias("rule_order"), F.lit(name).alias("rule_name"),
                    as_column(severity).alias("severity"), as_column(technique).alias("mitre_technique"),
                    *[column.alias(field) for field, column in more.items()])


def _fired(rules: list[tuple[Column, Column]]) -> Column:
    """The rules whose condition holds, as an array."""
    return F.filter(F.array(*[F.when(condition, rule) for condition, rule in rules]), lambda r: r.isNotNull())


def event_rules(params: dict | None = None, logins: bool = True) -> Column:
    """Rules that an event of ``prepare_events`` fires by itself.

    With ``logins``, successful logins are listed too; ``family`` and ``failed_key`` name the failures
    that make them an alert. Both are null for the other rules.
    """
    p, source, kind = merged_params(params), F.col("log_source"), F.col("event_type")

    def rule(name, severity, technique, order=None, family=None, key=None):
        return _rule(name, severity, technique, order, family=F.lit(family).cast("string"),
                     failed_key=(F.lit(None) if key is None else key).cast("string"))

    sudo = (source == "ssh") & (kind == "sudo_command") & F.col("command").isNotNull()
    finds = lambda text, name: F.size(contains_any(text, p[name]["patterns"])) > 0
    path, file_path, mitre = F.coalesce("m_path", F.lit("")), F.col("m_file_path"), F.col("m_mitre")
    rules = [
        (sudo & finds(F.col("command"), "suspicious_sudo"), rule("SUSPICIOUS_SUDO_COMMAND", "HIGH", D.T_ABUSE_ELEVATION)),
        (sudo & finds(F.col("command"), "account_creation_sudo"),
         rule("ACCOUNT_CREATION_VIA_SUDO", "HIGH", D.T_CREATE_ACCOUNT)),
        ((source == "web") & finds(percent_decode(path), "web_attack"), rule("WEB_ATTACK_PAYLOAD", "HIGH", D.T_PUBLIC_APP)),
        ((source == "fim") & matches_any_glob(file_path, p["critical_files"]["globs"]),
         rule("FIM_CRITICAL_FILE_CHANGE", "CRITICAL", D.file_technique(file_path))),
        ((source == "wazuh") & (F.coalesce(F.size(mitre["id"]), F.lit(0)) > 0),
         rule("WAZUH_MITRE_ALERT", D.ids_severity(F.coalesce("m_rule_level", F.lit(0)), p["ids_promotion"]),
              D.ids_technique(mitre))),
        *[((source == "windows") & (kind == event), rule(name, severity, technique, WINDOWS_EVENT_ORDER))
          for event, (name, severity, technique) in D.WINDOWS_PROMOTIONS.items()],
    ]
    if logins:
        windows_key = D.windows_key(F.col("source_ip"), F.col("username"))
        rules += [
            ((source == "ssh") & (kind == "accepted_password") & D.present(F.col("source_ip")),
             rule("LOGIN_AFTER_FAILURES", "CRITICAL", D.T_VALID_ACCOUNTS, family=D.SSH_FAIL, key=F.col("source_ip"))),
            ((source == "windows") & (kind == "logon_success") & windows_key.isNotNull(),
             rule("WINDOWS_LOGIN_AFTER_FAILURES", "CRITICAL", D.T_VALID_ACCOUNTS, family=D.WIN_FAIL, key=windows_key)),
        ]
    return _fired(rules)


def group_rules(params: dict | None = None) -> Column:
    """Rules that a group of ``grouped_stats`` fires, with the ``username`` that the alert names."""
    p, n, family = merged_params(params), F.col("n_events"), F.col("family")
    nobody, smallest = F.lit(None).cast("string"), F.col("first_dval")
    grade = lambda name: F.when(n >= p[name]["critical"], "CRITICAL").otherwise("HIGH")
    recon = p["web_recon"]
    return _fired([
        ((family == D.SSH_FAIL) & (n >= p["ssh_brute_force"]["threshold"]),
         _rule("SSH_BRUTE_FORCE", grade("ssh_brute_force"), D.T_BRUTE_FORCE, username=smallest)),
        ((family == D.SSH_FAIL) & (F.col("n_distinct") >= p["password_spraying"]["distinct_users"]),
         _rule("PASSWORD_SPRAYING", "HIGH", D.T_SPRAYING, username=nobody)),
        ((family == D.WEB) & ((F.col("n_distinct") >= recon["distinct_paths"]) | (F.col("n_not_found") >= recon["not_found"])),
         _rule("WEB_RECON_SCAN", F.when(F.col("n_distinct") >= recon["distinct_paths"] * recon["high_factor"], "HIGH")
               .otherwise("MEDIUM"), D.T_ACTIVE_SCANNING, username=nobody)),
        ((family == D.FW_DENY) & (n >= p["firewall_denials"]["threshold"]),
         _rule("SONICWALL_REPEATED_DENIALS", grade("firewall_denials"), D.T_BRUTE_FORCE, username=nobody)),
        ((family == D.WIN_FAIL) & (n >= p["windows_brute_force"]["threshold"]),
         _rule("WINDOWS_BRUTE_FORCE", grade("windows_brute_force"), D.T_BRUTE_FORCE, username=smallest)),
    ])


def judge(events: DataFrame, scope: tuple[str, ...] = (), params: dict | None = None) -> DataFrame:
    """One row per alert of any rule over ``events``, which come from ``prepare_events``.

    ``group_key`` is the address or key of a grouped rule, else the event_id as text. ``hostname``,
    ``environment`` and ``source_ip`` are those of the first event, ``evidence`` holds the original
    lines of the first five. Events that differ in the ``scope`` columns are never judged together.
    """
    ensure_checkpoint_dir(events.sparkSession)
    # Groups are few compared with events. Grouped rules and logins both read them.
    groups = D.grouped_stats(events, scope=scope).checkpoint()
    facts = ["rule_order", "rule_name", "group_key", "severity", "mitre_technique", "source_ip", "username",
             "hostname", "environment", "n_events", "evidence"]
    grouped = (groups.select(*scope, F.col("gkey").alias("group_key"), F.col("first_source_ip").alias("source_ip"),
                             "hostname", "environment", "n_events", "evidence", F.inline(group_rules(params)))
               .select(*scope, *facts))

    fired = events.select(*scope, "event_id", "source_ip", F.col("username").alias("user"), "hostname", "environment",
                          "raw_line", F.inline(event_rules(params)))
    failed = groups.where("n_keyed > 0").select(
        *[F.col(c).alias(f"f_{c}") for c in scope], F.col("family").alias("f_family"), F.col("gkey").alias("f_key"))
    same = (F.col("family") == F.col("f_family")) & (F.col("failed_key") == F.col("f_key"))
    for column in scope:
        same = same & F.col(column).eqNullSafe(F.col(f"f_{column}"))
    no_address = F.col("rule_name").isin("FIM_CRITICAL_FILE_CHANGE", "WAZUH_MITRE_ALERT")
    no_user = F.col("rule_name").isin("WEB_ATTACK_PAYLOAD", "WAZUH_MITRE_ALERT")
    single = (fired.join(failed, same, "left").where(F.col("family").isNull() | F.col("f_family").isNotNull())
              .withColumn("group_key", F.col("event_id").cast("string"))
              .withColumn("source_ip", F.when(~no_address, F.col("source_ip")))
              .withColumn("username", F.when(~no_user, F.col("user")))
              .withColumn("n_events", F.lit(None).cast("long")).withColumn("evidence", F.array("raw_line"))
              .select(*scope, *facts))
    rank = F.create_map(*[F.lit(x) for pair in SEVERITY_RANK.items() for x in pair])
    return grouped.unionByName(single).withColumn("severity_rank", rank[F.col("severity")])
