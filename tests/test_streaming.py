"""Streaming jobs: results equal the batch definition, for one or many micro-batches and after restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from logwarden.streaming import window_alerts as WA
from tests.compare import assert_same
from tests.conftest import duck_for


def stage_files(spark, data_dir, table, order_col, n_files, folder):
    """Copy a table into ``n_files`` Parquet files written one after another in ``order_col`` order."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    bounds = df.approxQuantile(order_col, [i / n_files for i in range(1, n_files)], 0.0)
    edges = [None, *bounds, None]
    for i in range(n_files):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_window_brute_force_single_batch(spark, dataset):
    path, con = dataset
    root = tempfile.mkdtemp(prefix="lw-bf-")
    assert_same(WA.stream_window_brute_force(spark, path, root=root), con, WA.STREAM_WINDOW_BRUTE_FORCE_SQL)


def test_window_firewall_single_batch(spark, dataset):
    path, con = dataset
    root = tempfile.mkdtemp(prefix="lw-fw-")
    assert_same(WA.stream_window_firewall_denials(spark, path, root=root), con,
                WA.STREAM_WINDOW_FIREWALL_DENIALS_SQL)


def test_window_brute_force_many_batches_and_restart(spark, dataset):
    path, con = dataset
    staged = tempfile.mkdtemp(prefix="lw-stage-")
    stage_files(spark, path, "sec_events", "event_id", 6, staged)
    root = tempfile.mkdtemp(prefix="lw-bf-many-")
    # Two runs over the same checkpoint: the second resumes with nothing left to read.
    WA.stream_window_brute_force(spark, staged, root=root, max_files_per_trigger=2)
    result = WA.stream_window_brute_force(spark, staged, root=root, max_files_per_trigger=2)
    assert_same(result, duck_for(staged), WA.STREAM_WINDOW_BRUTE_FORCE_SQL)


def test_hourly_counts_equal_batch(spark, dataset):
    from logwarden.streaming import window_counts as WC
    path, con = dataset
    staged = tempfile.mkdtemp(prefix="lw-stage-")
    stage_files(spark, path, "sec_events", "event_id", 4, staged)
    root = tempfile.mkdtemp(prefix="lw-hourly-")
    result = WC.stream_hourly_counts(spark, staged, root=root, max_files_per_trigger=1)
    assert_same(result, duck_for(staged), WC.STREAM_HOURLY_COUNTS_SQL)


def test_spraying_estimate_within_tolerance(spark, dataset):
    from logwarden.streaming import window_counts as WC
    path, con = dataset
    root = tempfile.mkdtemp(prefix="lw-spray-")
    got = {(r["source_ip"], r["window_start"]): r for r in
           WC.stream_password_spraying_approx(spark, path, root=root).collect()}
    exact = con.execute("""
        SELECT source_ip, time_bucket(INTERVAL 300 SECOND, created_at) AS w, count(*),
               count(DISTINCT NULLIF(username, ''))
        FROM sec_events WHERE log_source = 'ssh' AND event_type IN ('failed_password', 'invalid_user')
          AND source_ip IS NOT NULL AND source_ip <> '' GROUP BY ALL""").fetchall()
    assert len(got) == len(exact) and exact
    for ip, w, n, d in exact:
        row = got[(ip, w.replace(tzinfo=None))]
        assert row["n_events"] == n
        assert abs(row["users_estimate"] - d) <= max(0.05 * d, 1)
        if d not in (4, 5, 6):
            assert row["spraying"] == (d >= 5)


def test_syslog_ingest_many_batches(spark, dataset):
    from logwarden.streaming import syslog as SY
    path, con = dataset
    staged = tempfile.mkdtemp(prefix="lw-pk-")
    stage_files(spark, path, "syslog_packets", "seq", 4, staged)
    root = tempfile.mkdtemp(prefix="lw-syslog-")
    result = SY.syslog_stream_ingest(spark, path, root=root, max_files_per_trigger=1, packets_dir=staged)
    assert_same(result, con, SY.SYSLOG_STREAM_INGEST_SQL)


def test_stateless_alerts_equal_batch_rules(spark, dataset):
    """The stream applies all rules in one expression; here each rule runs by itself."""
    from logwarden.operators import detect as D
    from logwarden.streaming import syslog as SY
    path, _ = dataset
    root = tempfile.mkdtemp(prefix="lw-stateless-")
    streamed = SY.stream_stateless_alerts(spark, path, root=root)
    events = spark.read.parquet(os.path.join(root, "events")).drop("batch")
    prepared, alone = D.prepare_events(events), None
    for rule in (D.critical_file_change, D.web_attack_payload, D.suspicious_sudo, D.account_creation_sudo,
                 D.ids_technique_alerts, D.windows_account_events):
        found = rule(prepared).select("event_id", "rule_name", "severity", "mitre_technique")
        alone = found if alone is None else alone.unionByName(found)
    brute = alone.join(events.select("event_id", "agent_id", "hostname"), "event_id").withColumnRenamed("event_id", "seq")
    got = sorted(tuple(r) for r in streamed.collect())
    want = sorted(tuple(r) for r in brute.select(*streamed.columns).collect())
    assert got == want and got


def test_syslog_alerts_respect_cooldown(spark, dataset):
    from logwarden.streaming import syslog as SY
    path, _ = dataset
    root = tempfile.mkdtemp(prefix="lw-salerts-")
    staged = tempfile.mkdtemp(prefix="lw-pk-")
    stage_files(spark, path, "syslog_packets", "seq", 3, staged)
    alerts = SY.syslog_stream_alerts(spark, path, root=root, max_files_per_trigger=1, packets_dir=staged).collect()
    assert alerts and len({a["alert_id"] for a in alerts}) == len(alerts)
    by_key = {}
    for a in alerts:
        by_key.setdefault(a["cooldown_key"], []).append(a["detected_at"])
    for times in by_key.values():
        times.sort()
        for a, b in zip(times, times[1:]):
            assert (b - a).total_seconds() >= 120


def test_late_data_windows(spark, dataset):
    from logwarden.streaming import syslog as SY
    path, _ = dataset
    root = tempfile.mkdtemp(prefix="lw-late-")
    rows = SY.stream_late_data_drop(spark, path, root=root).collect()
    assert rows
    assert all((r["window_end"] - r["window_start"]).total_seconds() == 300 for r in rows)


def test_incremental_tail_across_restarts(spark, dataset):
    from logwarden.streaming import tail as TL
    path, con = dataset
    lines = spark.read.parquet(os.path.join(path, "log_lines.parquet"))
    mid = lines.selectExpr("percentile_approx(unix_micros(shipped_at), 0.5) AS m").first()["m"]
    staged = tempfile.mkdtemp(prefix="lw-lines-")
    target = os.path.join(staged, "log_lines.parquet")
    root = tempfile.mkdtemp(prefix="lw-tail-")
    lines.where(F.unix_micros("shipped_at") <= mid).write.mode("append").parquet(target)
    TL.incremental_log_tail(spark, path, root=root, lines_dir=staged, max_files_per_trigger=1)
    lines.where(F.unix_micros("shipped_at") > mid).write.mode("append").parquet(target)
    # Second run resumes from the checkpoint and only reads the new files.
    result = TL.incremental_log_tail(spark, path, root=root, lines_dir=staged, max_files_per_trigger=1)
    assert_same(result, con, TL.INCREMENTAL_LOG_TAIL_SQL)


def test_trailing_rules_see_every_event_in_any_batches(spark, dataset):
    from logwarden.streaming import tail as TL
    path, con = dataset
    staged = tempfile.mkdtemp(prefix="lw-stage-")
    stage_files(spark, path, "sec_events", "event_id", 4, staged)
    once = TL.trailing_window_detections(spark, path, root=tempfile.mkdtemp(prefix="lw-trail-")).collect()
    often = TL.trailing_window_detections(spark, staged, root=tempfile.mkdtemp(prefix="lw-trail-"),
                                          max_files_per_trigger=1).collect()

    def hits(rows):
        return {(r["rule_name"], r["group_key"], r["window_end"], r["severity"], r["n_events"]) for r in rows}

    assert len(once) == len(often) and hits(once) == hits(often)
    for rule, sql in (("SSH_BRUTE_FORCE", WA.STREAM_WINDOW_BRUTE_FORCE_SQL),
                      ("SONICWALL_REPEATED_DENIALS", WA.STREAM_WINDOW_FIREWALL_DENIALS_SQL)):
        found = {}
        for r in once:
            if r["rule_name"] == rule:
                first, most = found.get(r["group_key"], (r["window_end"], 0))
                found[r["group_key"]] = min(first, r["window_end"]), max(most, r["n_events"])
        want = {ip: (first.replace(tzinfo=None), most) for ip, first, most, _ in con.execute(sql).fetchall()}
        assert found == want


def made_up_events(spark, rows):
    """Stored events made up for the test: (event_id, seconds, source, type, address, user, metadata)."""
    start = dt.datetime(2026, 3, 5, 10, 0)
    return spark.createDataFrame(
        [(i, start + dt.timedelta(seconds=s), source, kind, "host", user, ip, None, "line", "lab", meta)
         for i, s, source, kind, ip, user, meta in rows],
        "event_id long, created_at timestamp, log_source string, event_type string, hostname string, username string, "
        "source_ip string, command string, raw_line string, environment string, metadata string")


def test_trailing_rules_hold_only_within_the_window(spark):
    from logwarden.operators import trailing_rules as R
    from logwarden.operators.detect import prepare_events
    rows = [(i, 60 * i, "ssh", "failed_password", "10.0.0.1", f"user{i}", None) for i in range(1, 6)]
    rows += [(6, 600, "ssh", "accepted_password", "10.0.0.1", "root", None),      # 300 s after the last failure
             (7, 601, "ssh", "accepted_password", "10.0.0.1", "root", None),      # one second too late
             (8, 0, "windows", "logon_failed", None, None, None),                 # no key: joined with nothing
             (9, 1, "windows", "logon_success", None, "unknown", None)]
    rows += [(20 + i, 2 * i, "web", "request", None, None, '{"path": "/same", "status_code": 404}') for i in range(8)]
    counted = R.trailing_rule_counts(R.rule_rows(prepare_events(made_up_events(spark, rows))))
    found = {(r["rule_name"], r["group_key"], r["event_id"]) for r in R.trailing_rule_alerts(counted).collect()}
    assert found == {("SSH_BRUTE_FORCE", "10.0.0.1", 5), ("PASSWORD_SPRAYING", "10.0.0.1", 5),
                     ("LOGIN_AFTER_FAILURES", "6", 6), ("WEB_RECON_SCAN", None, 27)}


def test_late_events_are_counted(spark):
    from logwarden.streaming import window_counts as WC
    data = tempfile.mkdtemp(prefix="lw-late-events-")
    # Made-up failures; the second and third file arrive hours after the time of their events.
    for first, seconds in ((1, 86400), (10, 0), (20, 7200)):
        rows = [(first + i, seconds + i, "ssh", "failed_password", "10.0.0.1", f"user{i}", None) for i in range(3)]
        made_up_events(spark, rows).coalesce(1).write.mode("append").parquet(os.path.join(data, "sec_events.parquet"))
    root = tempfile.mkdtemp(prefix="lw-late-counts-")
    counts = WC.stream_hourly_counts(spark, data, root=root, max_files_per_trigger=1)
    assert sorted(r["n"] for r in counts.collect()) == [3, 3, 3]
    closed = WC.stream_hourly_counts(spark, data, root=root, only_closed=True)
    assert closed.count() == 2
    tries = WC.stream_password_spraying_approx(spark, data, root=tempfile.mkdtemp(prefix="lw-late-users-"),
                                               max_files_per_trigger=1)
    assert [(r["n_events"], round(r["users_estimate"])) for r in tries.collect()] == [(3, 3)] * 3


def test_hours_are_written_before_the_stream_ends(spark):
    from logwarden.streaming import window_counts as WC
    root = tempfile.mkdtemp(prefix="lw-hours-")
    job = WC.HourlyCounts(spark, root, "1 hour")
    # Made-up failures: two hours apart, then a late one for the first hour.
    batches = [[0, 1], [3600 * 2 - 1], [3600 * 2], [2, 3600 * 5]]
    written = []
    for number, seconds in enumerate(batches):
        rows = [(10 * number + i, t, "ssh", "failed_password", f"10.0.0.{i}", "u", None) for i, t in enumerate(seconds)]
        job(made_up_events(spark, rows), number)
        written.append([(r.n, r.n_ips) for r in job.closed().orderBy("window_start").collect()])
    assert written == [[], [], [(2, 2)], [(3, 2), (1, 1), (1, 1)]]
    assert [(r.n, r.n_ips) for r in job.open().collect()] == [(1, 1)]
    job(made_up_events(spark, rows), number)  # a repeated micro-batch changes nothing
    assert [(r.n, r.n_ips) for r in job.closed().orderBy("window_start").collect()] == written[-1]


def test_late_packets_are_dropped(spark):
    from logwarden.streaming import syslog as SY
    # Made-up generic syslog packets. In the last file one packet was logged an hour before the latest
    # time of the files before it (dropped), and one 8 minutes before (kept, inside the delay).
    files = [["10:00:00", "10:02:00", "10:04:00"], ["10:04:30"], ["09:00:00", "09:56:30", "10:06:00"]]
    data = tempfile.mkdtemp(prefix="lw-late-data-")
    for number, times in enumerate(files):
        rows = [(10 * number + i, dt.datetime(2026, 3, 5, 10, number), "10.0.0.9", 514,
                 f"<13>Mar  5 {t} host-9 app[1]: message {i}") for i, t in enumerate(times)]
        (spark.createDataFrame(rows, "seq long, received_at timestamp, sender_ip string, listener_port int, value string")
         .coalesce(1).write.mode("append").parquet(os.path.join(data, "syslog_packets.parquet")))
    out = SY.stream_late_data_drop(spark, data, root=tempfile.mkdtemp(prefix="lw-late-run-"), max_files_per_trigger=1)
    assert out.groupBy().sum("n").first()[0] == 6
    assert out.where(F.hour("window_start") == 9).count() == 1


def test_watching_syslog_picks_up_new_packets(spark, dataset):
    from logwarden.streaming import syslog as SY
    path, con = dataset
    root = tempfile.mkdtemp(prefix="lw-watch-")
    query = SY.watch_syslog(spark, path, root)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    parsed = con.execute(f"SELECT count(*) FROM ({SY.SYSLOG_STREAM_INGEST_SQL})").fetchone()[0]
    assert spark.read.parquet(os.path.join(root, "events")).count() == parsed
