"""The grouped detection rules, evaluated at every event over the seconds before it.

Logins that follow failures are judged at the login: a failure of the same address (on Windows:
address, else user) must lie within the window before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.operators import detect as D
from logwarden.operators.rule_params import merged_params
from logwarden.operators.timeline import trailing_counts

WINDOW_SECONDS = 300


def rule_rows(events: DataFrame) -> DataFrame:
    """The events that grouped rules count, and the logins they judge, reduced to what the rules need.

    ``events`` must come from ``prepare_events``. ``entity`` names what is counted together: the
    rule family and its key. Events without a time take no part.
    """
    source, kind = F.col("log_source"), F.col("event_type")
    ip, user = F.col("source_ip"), F.col("username")
    login = (F.when((source == "ssh") & (kind == "accepted_password") & D.present(ip), D.SSH_FAIL)
             .when((source == "windows") & (kind == "logon_success") & D.windows_key(ip, user).isNotNull(),
                   D.WIN_FAIL))
    counted, _, value = D.family_and_key()
    family = F.coalesce(counted, login)
    key = F.when(family == D.WIN_FAIL, D.windows_key(ip, user)).otherwise(ip)
    # A web request without a path counts as one more path, so values are wrapped to tell it from "no value".
    wrapped = F.when(counted.isNotNull() & ((counted == D.WEB) | value.isNotNull()), F.struct(value.alias("value")))
    return (events.where(family.isNotNull() & F.col("created_at").isNotNull())
            .select("event_id", "created_at", family.alias("family"), key.alias("key"),
                    F.concat_ws("|", family, key).alias("entity"), counted.isNull().alias("is_login"),
                    wrapped.alias("value"), F.coalesce(F.col("m_status_code") == 404, F.lit(False)).alias("not_found"),
                    "source_ip", "username", "hostname"))


def trailing_rule_counts(rows: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """``rule_rows`` with the counts of their entity over the ``seconds`` up to each row."""
    return trailing_counts(rows, "entity", "created_at", seconds, distinct_col="value", sums={
        "n_events": F.when(F.col("is_login"), 0).otherwise(1),
        "n_not_found": F.when(F.col("not_found") & (F.col("family") == D.WEB), 1).otherwise(0)})


def trailing_rule_alerts(counted: DataFrame, params: dict | None = None) -> DataFrame:
    """One row per event and grouped rule that holds at it."""
    p = merged_params(params)
    family, login = F.col("family"), F.col("is_login")
    n, distinct = F.col("n_events"), F.col("n_distinct_window")
    event = F.col("event_id").cast("string")
    key = F.when(family == D.WIN_FAIL, F.coalesce("key", F.lit("unknown"))).otherwise(F.col("key"))

    def alert(holds: Column, rule: str, severity: Column, technique: str, group_key: Column) -> Column:
        return F.when(holds, F.struct(F.lit(rule).alias("rule_name"), severity.alias("severity"),
                                      F.lit(technique).alias("mitre_technique"), group_key.alias("group_key")))

    def repeated(name: str, rule: str, of: str) -> Column:
        return alert((family == of) & ~login & (n >= p[name]["threshold"]), rule,
                     F.when(n >= p[name]["critical"], "CRITICAL").otherwise("HIGH"), D.T_BRUTE_FORCE, key)

    def login_after(rule: str, of: str) -> Column:
        return alert((family == of) & login & (n > 0), rule, F.lit("CRITICAL"), D.T_VALID_ACCOUNTS, event)

    web = p["web_recon"]
    alerts = F.array_compact(F.array(
        repeated("ssh_brute_force", "SSH_BRUTE_FORCE", D.SSH_FAIL),
        repeated("firewall_denials", "SONICWALL_REPEATED_DENIALS", D.FW_DENY),
        repeated("windows_brute_force", "WINDOWS_BRUTE_FORCE", D.WIN_FAIL),
        alert((family == D.SSH_FAIL) & ~login & (distinct >= p["password_spraying"]["distinct_users"]),
              "PASSWORD_SPRAYING", F.lit("HIGH"), D.T_SPRAYING, key),
        alert((family == D.WEB) & ((distinct >= web["distinct_paths"]) | (F.col("n_not_found") >= web["not_found"])),
              "WEB_RECON_SCAN", F.when(distinct >= web["distinct_paths"] * web["high_factor"], "HIGH")
              .otherwise("MEDIUM"), D.T_ACTIVE_SCANNING, key),
        login_after("LOGIN_AFTER_FAILURES", D.SSH_FAIL),
        login_after("WINDOWS_LOGIN_AFTER_FAILURES", D.WIN_FAIL)))
    return (counted.withColumn("alert", F.explode(alerts))
            .select("alert.*", "source_ip", "username", "hostname", n.alias("n_events"), "event_id",
                    F.col("created_at").alias("detected_at")))
