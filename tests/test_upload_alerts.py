"""Alerts of full runs and of single uploads in the stored layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from logwarden.plans import alert_jobs, detections, ingest_jobs
from logwarden.sources import tables


def test_stored_layout_agrees_with_the_run(spark, dataset):
    path, con = dataset
    stored = detections.store_detection_alerts(spark, path).checkpoint()
    key = ["rule_name", "group_key", "severity", "mitre_technique"]
    run = detections.run_all_detections(spark, path).select(*key)
    assert run.exceptAll(stored.select(*key)).isEmpty() and stored.select(*key).exceptAll(run).isEmpty()
    ids = alert_jobs.allocate_alert_ids(spark, path)
    assert ids.exceptAll(stored.select(ids.columns)).isEmpty()
    lines = {r[0]: r[1:] for r in con.execute("SELECT event_id, raw_line, hostname, environment, username FROM sec_events").fetchall()}
    groups = {r[0]: r[1:] for r in con.execute("""
        SELECT source_ip, list(event_id ORDER BY event_id)[1:5], min(NULLIF(username, '')) FROM sec_events
        WHERE log_source = 'ssh' AND event_type IN ('failed_password', 'invalid_user') AND source_ip <> '' GROUP BY 1""").fetchall()}
    checked = set()
    for row in stored.collect():
        assert row["description"] and row["recommendation"] and row["status"] == "OPEN"
        if row["rule_name"] in ("SSH_BRUTE_FORCE", "PASSWORD_SPRAYING"):
            events, user = groups[row["group_key"]]
            assert row["group_key"] in row["description"]
            assert row["username"] == (user if row["rule_name"] == "SSH_BRUTE_FORCE" else None)
        elif row["evidence"] and len(row["evidence"]) == 1 and row["group_key"].isdigit():
            events = [int(row["group_key"])]
        else:
            continue
        checked.add(row["rule_name"])
        assert row["evidence"] == [lines[e][0] for e in events]
        assert (row["hostname"], row["environment"]) == lines[events[0]][1:3]
    assert {"SSH_BRUTE_FORCE", "SUSPICIOUS_SUDO_COMMAND"} <= checked


def test_uploads_are_judged_apart(spark, dataset):
    """Made-up failed logins: four each in two uploads don't add up, five do, and again when shipped anew."""
    path, _ = dataset
    agent = tables.agents(spark, path).where("agent_id is not null").first()["agent_id"]
    rows = [(name, i, agent, "ssh", f"Mar  5 08:00:{i:02} h sshd[1]: Failed password for root from {ip} port 1 ssh2", day)
            for name, n, ip, day in (("a.log", 4, "203.0.113.9", 5), ("b.log", 4, "203.0.113.9", 5),
                                     ("c.log", 5, "203.0.113.7", 5), ("c.log", 5, "203.0.113.7", 6))
            for i in range(n)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, agent_id string, log_source string, value string, day int")
    lines = lines.withColumn("shipped_at", F.make_timestamp(F.lit(2026), F.lit(3), "day", F.lit(9), F.lit(0), F.lit(0)))
    classified = ingest_jobs.I.classify_lines(lines, ingest_jobs.agent_registry(tables.agents(spark, path)))
    events = ingest_jobs.I.event_rows(ingest_jobs.I.shipped_events(classified), event_id=F.col("line_no"),
                                      created_at=F.col("shipped_at"), agent_id=F.col("agent_id"), extra=ingest_jobs.UPLOAD[1:])
    known = spark.createDataFrame([("ALERT-0041",), ("OTHER-99",)], "alert_id string")
    found = ingest_jobs.judge_uploads(spark, events, known).collect()
    assert sorted((r["alert_id"], r["file_name"], r["shipped_at"].day, r["rule_name"], r["n_events"]) for r in found) == [
        ("ALERT-0042", "c.log", 5, "SSH_BRUTE_FORCE", 5), ("ALERT-0043", "c.log", 6, "SSH_BRUTE_FORCE", 5)]


def test_stored_uploads(spark, dataset):
    path, con = dataset
    alerts = ingest_jobs.ingest_upload_alerts(spark, path).collect()
    numbers = sorted(int(r["alert_id"][6:]) for r in alerts)
    assert numbers == list(range(numbers[0], numbers[0] + len(alerts)))
    uploads = set(con.execute("SELECT DISTINCT agent_id, file_name, epoch_us(shipped_at) FROM log_lines").fetchall())
    assert {(r["agent_id"], r["file_name"]) for r in alerts} <= {u[:2] for u in uploads}
