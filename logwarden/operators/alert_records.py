"""Alerts as the alert store keeps them: numbered, described, with advice and evidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators.alerts import allocate_ids

# Per rule: what happened, as a format of address, user, host and number of events, and what to do about it.
ALERT_TEXTS = {
    "SSH_BRUTE_FORCE": ("%1$s failed to log in by SSH %4$s times on %3$s",
                        "Block the address and check whether one of its logins succeeded."),
    "PASSWORD_SPRAYING": ("%1$s tried many user names by SSH on %3$s (%4$s failed logins)",
                          "Block the address and have the users it tried change weak passwords."),
    "SUSPICIOUS_SUDO_COMMAND": ("%2$s ran a dangerous command with sudo on %3$s",
                                "Ask the user about the command; isolate the host if nobody can explain it."),
    "ACCOUNT_CREATION_VIA_SUDO": ("%2$s created or promoted an account with sudo on %3$s",
                                  "Confirm that the account was ordered, otherwise remove it."),
    "LOGIN_AFTER_FAILURES": ("%1$s logged in as %2$s on %3$s after failed attempts",
                             "Treat the account as compromised: end its sessions and change its password."),
    "WEB_ATTACK_PAYLOAD": ("%1$s sent an attack in a web request to %3$s",
                           "Check how the application answered and block the address."),
    "WEB_RECON_SCAN": ("%1$s scanned the web server %3$s (%4$s requests)",
                       "Limit or block the address and check which pages it found."),
    "FIM_CRITICAL_FILE_CHANGE": ("A critical file changed on %3$s",
                                 "Compare the file with its backup and find out who changed it."),
    "SONICWALL_REPEATED_DENIALS": ("The firewall turned away %1$s %4$s times",
                                   "Keep the address blocked and look for it in other logs."),
    "WAZUH_MITRE_ALERT": ("The intrusion detection on %3$s recognised an attack technique",
                          "Follow up the original alert on the host."),
    "WINDOWS_BRUTE_FORCE": ("%1$s failed to log on to Windows %4$s times, last seen on %3$s",
                            "Block the source and lock the accounts it tried until their owners are reached."),
    "WINDOWS_LOGIN_AFTER_FAILURES": ("%2$s logged on to %3$s from %1$s after failed attempts",
                                     "Treat the account as compromised: end its sessions and change its password."),
    "WINDOWS_ACCOUNT_CREATED": ("An account was created on %3$s", "Confirm that the account was ordered."),
    "WINDOWS_PRIVILEGED_GROUP_CHANGE": ("A privileged group got a new member on %3$s",
                                        "Confirm the change with the administrators, otherwise undo it."),
    "WINDOWS_SUSPICIOUS_SERVICE": ("A service was installed on %3$s", "Check the program that the service starts."),
    "WINDOWS_SCHEDULED_TASK_CREATED": ("A scheduled task was created on %3$s", "Check what the task runs and for whom."),
}
OTHER_TEXT = ("A detection rule fired on %3$s", "Look at the evidence.")


def alert_texts() -> tuple[Column, Column]:
    """Description and recommendation of an alert with ``rule_name``, ``source_ip``, ``username``, ``hostname``, ``n_events``."""
    named = lambda column, other: F.coalesce(F.nullif(F.col(column), F.lit("")), F.lit(other))
    facts = (named("source_ip", "An unknown address"), named("username", "an unknown user"),
             named("hostname", "an unknown host"), F.coalesce(F.col("n_events").cast("string"), F.lit("")))
    description = advice = None
    for rule, (text, recommendation) in ALERT_TEXTS.items():
        fits = F.col("rule_name") == rule
        description = (F if description is None else description).when(fits, F.format_string(text, *facts))
        advice = (F if advice is None else advice).when(fits, recommendation)
    return description.otherwise(F.format_string(OTHER_TEXT[0], *facts)), advice.otherwise(OTHER_TEXT[1])


def run_order(*more: str) -> list[Column]:
    """Numbering order of a run's alerts: severity, rule, then group key, and ``more`` columns."""
    return [F.col("severity_rank"), F.col("rule_order"), F.col("group_key").asc_nulls_first(), *map(F.col, more)]


def described_alerts(spark: SparkSession, judged: DataFrame, known_ids: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Number the alerts of ``judge`` on from ``known_ids(alert_id)`` and add their texts and status."""
    description, recommendation = alert_texts()
    return (allocate_ids(spark, judged, known_ids, run_order(*scope))
            .withColumns({"description": description, "recommendation": recommendation, "status": F.lit("OPEN")}))


def store_rows(alerts: DataFrame, first_id: int, detected_at: Column | None = None) -> DataFrame:
    """``described_alerts`` in the columns of the alert store, row ids counting on from ``first_id``."""
    now = F.current_timestamp()
    return alerts.select(
        (F.col("seq") + F.lit(first_id)).cast("long").alias("id"), "alert_id", "rule_name", "severity", "description",
        "source_ip", "username", "hostname", F.to_json("evidence").alias("evidence"), "recommendation", "mitre_technique",
        (now if detected_at is None else detected_at).alias("detected_at"), "status", F.lit(None).cast("string").alias("note"),
        F.lit(None).cast("timestamp").alias("resolved_at"), "environment", now.alias("created_at"))
