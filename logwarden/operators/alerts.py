"""Alert-store operators: lifecycle, source labels, flat export, feed, ids, cooldown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.operators.sequence import sequential_index
from logwarden.operators.timeline import MICROS, with_previous
from logwarden.session import ensure_checkpoint_dir


# Rule -> log source label; every other rule name is labelled 'ssh'.
RULE_SOURCE = {
    "SSH_BRUTE_FORCE": "ssh", "SUSPICIOUS_SUDO_COMMAND": "ssh", "LOGIN_AFTER_FAILURES": "ssh",
    "WEB_ATTACK_PAYLOAD": "web", "WEB_RECON_SCAN": "web",
    "FIM_CRITICAL_FILE_CHANGE": "fim", "SONICWALL_REPEATED_DENIALS": "sonicwall",
}
DEFAULT_SOURCE = "ssh"
# IDS-style export: severity -> rule level (others 5) and source -> decoder name.
SEVERITY_LEVEL = {"CRITICAL": 15, "HIGH": 10, "MEDIUM": 7, "LOW": 3}
DEFAULT_LEVEL = 5
DECODER_NAME = {"ssh": "sshd", "web": "web-accesslog", "fim": "syscheck", "sonicwall": "sonicwall"}

COOLDOWN_SECONDS = 120


def _map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def source_label(rule_name: Column) -> Column:
    return F.coalesce(_map(RULE_SOURCE)[rule_name], F.lit(DEFAULT_SOURCE))


def with_status_default(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn("status", F.coalesce(F.col("status"), F.lit("OPEN")))


def apply_status_changes(alerts: DataFrame, changes: DataFrame) -> DataFrame:
    """Current status, note and resolved_at of each alert after its changes in time order.

    Changes are reduced to one row per alert with ordered ``max_by`` picks
    before the join, so an alert with many changes never forms a large group.
    """
    order = F.struct("changed_at", "change_id")
    per_alert = changes.groupBy("alert_id").agg(
        F.max_by("status", order).alias("c_status"),
        F.max_by("note", F.when(F.col("note").isNotNull(), order)).alias("c_note"),
        F.max(F.when(F.col("status") == "CLOSED", F.col("changed_at"))).alias("c_resolved"),
        F.count(F.lit(1)).alias("n_changes"))
    return (alerts.join(per_alert, "alert_id", "left")
            .select("alert_id",
                    F.coalesce("c_status", "status", F.lit("OPEN")).alias("status"),
                    F.when(F.col("c_note").isNotNull(), F.col("c_note")).otherwise(F.col("note"))
                    .alias("note"),
                    F.coalesce("c_resolved", "resolved_at").alias("resolved_at"),
                    F.coalesce("n_changes", F.lit(0)).alias("n_changes")))


def unknown_changes(alert_log: DataFrame, changes: DataFrame) -> DataFrame:
    return (changes.join(alert_log.select("alert_id").distinct(), "alert_id", "left_anti")
            .select("change_id", "alert_id", "status", "changed_at"))


def flat_export(alerts: DataFrame) -> DataFrame:
    src = source_label(F.col("rule_name"))
    evidence = F.from_json(F.col("evidence"), T.ArrayType(T.StringType()))
    full_log = (F.when(evidence.isNull(), F.col("evidence"))
                .when(F.size(evidence) == 0, F.lit(""))
                .otherwise(F.get(evidence, 0)))
    return alerts.select(
        "alert_id",
        F.coalesce(_map(SEVERITY_LEVEL)[F.col("severity")], F.lit(DEFAULT_LEVEL)).alias("level"),
        "description",
        F.coalesce(F.nullif("hostname", F.lit("")), F.lit("unknown")).alias("agent_name"),
        F.coalesce(F.nullif("source_ip", F.lit("")), F.lit("-")).alias("srcip"),
        F.concat(F.lit("syslog, "), src).alias("groups"),
        F.coalesce(_map(DECODER_NAME)[src], src).alias("decoder"),
        full_log.alias("full_log"))


def threat_feed(alerts: DataFrame, severity: str = "ALL", source: str = "ALL", n: int = 8) -> DataFrame:
    feed = with_status_default(alerts).withColumn("source", source_label(F.col("rule_name")))
    cond = F.col("status") != "CLOSED"
    if severity.upper() != "ALL":
        cond = cond & (F.col("severity") == severity)
    if source.upper() != "ALL":
        cond = cond & (F.col("source") == source.lower())
    return (feed.where(cond).orderBy(F.desc("detected_at"), F.desc("alert_id")).limit(n)
            .select("alert_id", "rule_name", "severity", "status", "source", "detected_at"))


# --------------------------------------------------------------------------- sequential ids

ALERT_ID_RE = r"^ALERT-([0-9]+)$"


def max_alert_number(alert_log: DataFrame) -> Column:
    """Largest N over ids 'ALERT-<digits>' (0 if none), as a one-row aggregate column."""
    num = F.regexp_extract("alert_id", ALERT_ID_RE, 1)
    return F.coalesce(F.max(F.when(num != "", num.cast("decimal(38,0)"))), F.lit(0).cast("decimal(38,0)"))


def format_alert_id(number: Column) -> Column:
    """'ALERT-' + number, zero-padded to at least 4 digits, never truncated."""
    digits = number.cast("string")
    return F.concat(F.lit("ALERT-"),
                    F.when(F.length(digits) < 4, F.lpad(digits, 4, "0")).otherwise(digits))


def allocate_ids(spark: SparkSession, new_alerts: DataFrame, alert_log: DataFrame,
                 order: list[Column]) -> DataFrame:
    start = alert_log.agg(max_alert_number(alert_log).alias("_start"))
    indexed = sequential_index(spark, new_alerts, order)
    return (indexed.crossJoin(F.broadcast(start))
            .withColumn("alert_id", format_alert_id(F.col("_start") + F.col("seq")))
            .drop("_start"))


# --------------------------------------------------------------------------- cooldown

def cooldown_key(rule_name: Column, *candidates: Column) -> Column:
    first = F.coalesce(*[F.nullif(c, F.lit("")) for c in candidates], F.lit(""))
    return F.concat(rule_name, F.lit("|"), first)


def _pointers(points: DataFrame, gap: int) -> DataFrame:
    """For each time of a key the first one at least ``gap`` later, null if a quiet time comes before it.

    Runs per (key, hour). Times shortly after an hour also count for the hour before, so a busy key
    is spread over many tasks.
    """
    hour = 3600 * MICROS
    chunk = lambda t: F.floor(t / F.lit(max(hour, gap))).cast("bigint")
    t = F.col("t_us")
    own = points.select("cooldown_key", t, t.alias("point"), F.lit(None).cast("bigint").alias("asks"),
                        F.explode(F.array_distinct(F.array(chunk(t), chunk(t - gap)))).alias("_chunk"))
    asking = points.select("cooldown_key", (t + gap).alias("t_us"), F.lit(None).cast("bigint").alias("point"),
                           t.alias("asks"), chunk(t + gap).alias("_chunk"))
    backwards = Window.partitionBy("cooldown_key", "_chunk").orderBy(F.desc("t_us"))
    return (own.unionByName(asking).withColumn("next_us", F.min("point").over(backwards))
            .where("asks is not null and next_us is not null").select("cooldown_key", F.col("asks").alias("t_us"), "next_us"))


def _emitted_times(points: DataFrame, gap: int) -> DataFrame:
    """Times ``(cooldown_key, t_us)`` at which an alert is emitted, from the distinct times of all candidates.

    After a quiet time of ``gap`` the next candidate is always emitted. From there on each emitted one
    points to the next. All pointers double their reach in every round, so the number of rounds grows
    with the logarithm of the longest stretch without a quiet time.
    """
    ensure_checkpoint_dir(points.sparkSession)
    timed = with_previous(points.withColumn("at", F.timestamp_micros("t_us")), ["cooldown_key"], "at", "t_us",
                          {"t": F.col("t_us")}).drop("at").checkpoint()
    quiet = F.col("previous").isNull() | (F.col("t_us") - F.col("previous.t") >= gap)
    emitted = timed.where(quiet).select("cooldown_key", "t_us")
    jumps = (_pointers(timed.select("cooldown_key", "t_us"), gap)
             .join(emitted.withColumnRenamed("t_us", "next_us"), ["cooldown_key", "next_us"], "left_anti").checkpoint())
    while True:
        reached = (emitted.join(jumps, ["cooldown_key", "t_us"]).select("cooldown_key", F.col("next_us").alias("t_us"))
                   .join(emitted, ["cooldown_key", "t_us"], "left_anti").distinct().checkpoint())
        if reached.isEmpty():
            return emitted
        emitted = emitted.unionByName(reached).checkpoint()
        further = jumps.select("cooldown_key", F.col("t_us").alias("next_us"), F.col("next_us").alias("further"))
        jumps = (jumps.join(further, ["cooldown_key", "next_us"])
                 .select("cooldown_key", "t_us", F.col("further").alias("next_us")).checkpoint())


def apply_cooldown(candidates: DataFrame, seconds: int = COOLDOWN_SECONDS) -> DataFrame:
    """Mark each candidate emitted or suppressed by the per-key cooldown.

    Input columns: alert_id, id (tie-break), cooldown_key, detected_at. A candidate is emitted if the
    last emitted one of its key lies at least ``seconds`` before it; of several at one instant only
    the first can be.
    """
    t = F.unix_micros("detected_at")
    firsts = candidates.groupBy("cooldown_key", t.alias("t_us")).agg(F.min_by("alert_id", "id").alias("alert_id")).checkpoint()
    times = _emitted_times(firsts.select("cooldown_key", "t_us"), int(seconds * MICROS))
    emitted = firsts.join(times, ["cooldown_key", "t_us"]).select("alert_id", F.lit(True).alias("emitted"))
    return candidates.join(emitted, "alert_id", "left").withColumn("emitted", F.coalesce("emitted", F.lit(False)))


def apply_cooldown_after(candidates: DataFrame, emitted: DataFrame, seconds: int = COOLDOWN_SECONDS) -> DataFrame:
    """As ``apply_cooldown``, for candidates that come after others have been judged.

    ``emitted(cooldown_key, emitted_at)`` holds the alerts emitted so far around the candidates' times.
    A candidate less than ``seconds`` from one of them, before or after it, is suppressed, so an event
    that arrives late repeats no alert. Ties in detected_at are broken by alert_id.
    """
    ensure_checkpoint_dir(candidates.sparkSession)
    gap = int(seconds * MICROS)
    t, stored = F.unix_micros("detected_at"), F.unix_micros("emitted_at")
    slot = lambda at: F.floor(at / F.lit(gap)).cast("bigint")
    around = emitted.select("cooldown_key", stored.alias("_emitted"),
                            F.explode(F.array(*[slot(stored) + i for i in (-1, 0, 1)])).alias("_slot"))
    held = (candidates.select("alert_id", "cooldown_key", t.alias("_t"), slot(t).alias("_slot"))
            .join(around, ["cooldown_key", "_slot"]).where(F.abs(F.col("_t") - F.col("_emitted")) < gap)
            .select("alert_id", F.lit(True).alias("_held")).distinct())
    judged = candidates.join(held, "alert_id", "left").checkpoint()
    free = judged.where("_held is null").drop("_held").withColumn("id", F.col("alert_id"))
    return (apply_cooldown(free, seconds).drop("id")
            .unionByName(judged.where("_held").drop("_held").withColumn("emitted", F.lit(False))))
