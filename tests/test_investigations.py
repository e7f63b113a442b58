"""Investigation jobs against their reference SQL, and the cooldown against a plain walk."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logwarden.operators.alerts import apply_cooldown, apply_cooldown_after
from logwarden.operators.timeline import with_previous
from logwarden.plans import ingest_jobs
from logwarden.plans import investigations as P
from tests.compare import assert_same

CASES = [
    (P.file_integrity_state, P.FILE_INTEGRITY_STATE_SQL),
    (P.compromised_account_scope, P.COMPROMISED_ACCOUNT_SCOPE_SQL),
    (P.rule_threshold_tuning, P.RULE_THRESHOLD_TUNING_SQL),
    (P.alert_response_times, P.ALERT_RESPONSE_TIMES_SQL),
    (P.attack_session_alerts, P.ATTACK_SESSION_ALERTS_SQL),
    (P.top_targeted_users, P.TOP_TARGETED_USERS_SQL),
    (ingest_jobs.ingest_rejects, ingest_jobs.INGEST_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, dataset, job, sql):
    path, con = dataset
    assert_same(job(spark, path), con, sql)


def _walk(rows, gap, clocks=()):
    last, emitted = dict(clocks), set()
    for t, i, key in sorted(rows):
        if key not in last or t - last[key] >= gap:
            last[key] = t
            emitted.add(i)
    return emitted


def test_cooldown_equals_a_plain_walk(spark):
    """Random times, one key without a quiet time for hours, and ties."""
    rng = random.Random(2)
    rows = [(rng.randrange(0, 20_000), f"a{i:05}", "busy") for i in range(1500)]
    rows += [(rng.randrange(0, 50_000), f"b{i:05}", f"k{i % 20}") for i in range(600)]
    rows += [(t, f"c{t:05}", "exact") for t in (0, 60, 119, 121, 240, 241)] + [(5, "d1", "tie"), (5, "d2", "tie"), (125, "d3", "tie")]
    table = (spark.createDataFrame(rows, "t long, alert_id string, cooldown_key string")
             .withColumns({"id": F.col("alert_id"), "detected_at": F.timestamp_seconds("t")}))
    found = {r["alert_id"] for r in apply_cooldown(table).where("emitted").collect()}
    assert found == _walk(rows, 120)
    assert {i for i in found if i < "a" or "c" <= i < "d"} == {"c00000", "c00121", "c00241"}
    clocks = {"busy": 700, "k3": -30, "other": 9}
    stored = spark.createDataFrame(list(clocks.items()), "cooldown_key string, t long").select(
        "cooldown_key", F.timestamp_seconds("t").alias("emitted_at"))
    late = [r for r in rows if r[2] != "busy" or r[0] >= 700]
    kept = table.where("cooldown_key <> 'busy' or t >= 700").drop("id")
    flagged = apply_cooldown_after(kept, stored).collect()
    assert len(flagged) == len(late)
    assert {r["alert_id"] for r in flagged if r["emitted"]} == _walk(late, 120, clocks.items())


def test_late_candidates_repeat_no_alert(spark):
    """Candidates shortly before or after any emitted alert are suppressed, others are judged as usual."""
    emitted = spark.createDataFrame([("k", 1000), ("k", 5000)], "cooldown_key string, t long").select(
        "cooldown_key", F.timestamp_seconds("t").alias("emitted_at"))
    times = [879, 880, 881, 1000, 1119, 1120, 3000, 3060, 4881, 9000]
    late = spark.createDataFrame([(f"a{t}", "k", t) for t in times] + [("b", "other", 1000)], "alert_id string, cooldown_key string, t long")
    flagged = apply_cooldown_after(late.select("alert_id", "cooldown_key", F.timestamp_seconds("t").alias("detected_at")), emitted)
    assert {r.alert_id for r in flagged.where("emitted").collect()} == {"a879", "a1120", "a3000", "a9000", "b"}


def test_previous_row_is_found_across_hours(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(0, 90_000), i) for i in range(400)]
    table = spark.createDataFrame(rows, "k string, t long, i long").withColumn("at", F.timestamp_seconds("t"))
    found = {r["i"]: r["previous"] and r["previous"]["i"] for r in with_previous(table, ["k"], "at", "i", {"i": F.col("i")}).collect()}
    last, expected = {}, {}
    for _, i, k in sorted((t, i, k) for k, t, i in rows):
        expected[i], last[k] = last.get(k), i
    assert found == expected
