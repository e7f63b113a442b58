"""Operator checks on small hand-built rows, including boundary and odd cases."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from logwarden.functions.text import glob_to_regex, percent_decode
from logwarden.operators import alerts as A
from logwarden.operators import parse as G
from logwarden.operators.timeline import sessions, trailing_counts

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_trailing_counts_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = rng.choice(["a", "b", "c"])
        # Clustered times with ties and exact 300 s distances.
        t = rng.choice([0, 0, 300, 301, 600, 599.999999]) + rng.randint(0, 40) * 15
        user = rng.choice(["root", "Root", "admin", None, "x"])
        rows.append((i, key, _ts(t), user))
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp, u string")
    got = {r["id"]: (r["n_window"], r["n_distinct_window"])
           for r in trailing_counts(df, "k", "ts", 300, "u").collect()}
    for i, key, t, _ in rows:
        frame = [r for r in rows if r[1] == key and t - dt.timedelta(seconds=300) <= r[2] <= t]
        users = {r[3] for r in frame if r[3] is not None}
        assert got[i] == (len(frame), len(users)), (i, key, t)


def test_sessions_split_only_after_more_than_gap(spark):
    times = [0, 600, 1200, 1801, 1801, 5000]
    df = spark.createDataFrame([("ip", _ts(t), "u") for t in times], "ip string, ts timestamp, u string")
    out = sorted((r["session_start"], r["n_events"]) for r in
                 sessions(df, "ip", "ts", 600, chunk_seconds=900, distinct_cols={"n_users": F.col("u")}).collect())
    assert out == [(_ts(0), 3), (_ts(1801), 2), (_ts(5000), 1)]


def test_cooldown_walk_emits_expected(spark):
    times = [0, 60, 119, 121, 240, 241]
    rows = [(f"a{i}", i, "R|1.2.3.4", _ts(t)) for i, t in enumerate(times)]
    rows.append(("b0", 99, "R|other", _ts(60)))
    df = spark.createDataFrame(rows, "alert_id string, id long, cooldown_key string, detected_at timestamp")
    emitted = {r["alert_id"] for r in A.apply_cooldown(df).collect() if r["emitted"]}
    assert emitted == {"a0", "a3", "a5", "b0"}


def test_alert_ids_pad_to_four_digits_and_never_truncate(spark):
    df = spark.createDataFrame([(7,), (123,), (9999,), (12345,)], "n long")
    got = [r[0] for r in df.select(A.format_alert_id(F.col("n"))).collect()]
    assert got == ["ALERT-0007", "ALERT-0123", "ALERT-9999", "ALERT-12345"]


def test_json_bodies_must_be_one_object(spark):
    # Made-up host-IDS and Windows lines, valid but for what follows or repeats in their JSON.
    head = {"ossec": "<132>Jan  5 08:00:10 mgr ossec: ", "WinEvt": "<134>Jan  5 08:00:10 win-1 WinEvt: "}
    bodies = {"ossec": '{"rule":{"id":"1","level":3}}', "WinEvt": '{"EventID":4625}'}
    for tag, grammar in (("ossec", G.ids), ("WinEvt", G.windows)):
        body = bodies[tag]
        cases = [body, body + " junk}", body + "," + body, "{" + body[1:-1] + "," + body[1:-1] + "}", body[:-1], "[]"]
        df = spark.createDataFrame([(i, head[tag] + b) for i, b in enumerate(cases)], "n int, value string")
        parsed = grammar(F.col("value"))
        found = G.with_stages(df, parsed).select("n", parsed.matched.alias("ok")).orderBy("n").collect()
        assert [bool(r.ok) for r in found] == [True, False, False, True, False, False]


def test_glob_translation(spark):
    pattern = glob_to_regex("/home/*/.ssh/authorized_keys")
    df = spark.createDataFrame([("/home/a/.ssh/authorized_keys",), ("/home/a/b/.ssh/authorized_keys",),
                                ("/home/a/.ssh/authorized_keys.bak",), (None,)], "p string")
    assert [r[0] for r in df.select(F.col("p").rlike(pattern)).collect()] == [True, True, False, None]


def test_percent_decode_keeps_plus_and_stray_percent(spark):
    df = spark.createDataFrame([("%20b+c",), ("%zz",), ("a%",), ("%27%20or%20%271%27=%271",)], "p string")
    assert [r[0] for r in df.select(percent_decode(F.col("p"))).collect()] == [
        " b+c", "%zz", "a%", "' or '1'='1"]


def test_grammars_on_sample_lines(spark):
    # Made-up log lines in the shipped formats, using documentation-style addresses.
    lines = [
        "Jan 05 08:00:01 host-1 sshd[700]: Accepted password for ana from 45.33.1.2 port 50001 ssh2",
        "Jan 05 08:00:02 host-1 sshd[702]: Failed password for invalid user bob from 45.33.1.3 port 50003 ssh2",
        "Jan 05 08:00:05 host-1 sudo:     ana : PWD=/ ; USER=root ; COMMAND=/usr/sbin/useradd tmp",
        'id=firewall sn=AB13 fw=45.33.9.9 msg="Site access denied" app=\'Gen eral',
        '<134>Jan  5 08:00:10 win-1 WinEvt: {"EventID":4625,"Channel":"Security","TargetUserName":"adm",'
        '"IpAddress":"-"}',
        "<86>Jan  5 08:00:11 host-2 CRON[9]: (root) CMD (x)",
        "not a log line",
        "",
    ]
    df = spark.createDataFrame([(i, v, "10.0.0.1") for i, v in enumerate(lines)], "seq long, value string, sender_ip string")
    p = G.chain(F.col("value"))
    rows = G.with_stages(df, p).select("seq", p.matched.alias("ok"), p.get("log_source").alias("src"),
                                       p.get("event_type").alias("et"), p.get("username").alias("u"),
                                       p.get("source_ip").alias("ip")).orderBy("seq").collect()
    assert [(r.ok, r.src, r.et) for r in rows] == [
        (True, "ssh", "accepted_password"), (True, "ssh", "failed_password"), (True, "ssh", "sudo_command"),
        (True, "sonicwall", "connection_denied"), (True, "windows", "logon_failed"),
        (True, "syslog", "syslog_message"), (False, None, None), (False, None, None)]
    assert rows[1].u == "bob" and rows[3].ip == "45.33.9.9" and rows[4].ip is None
