"""Jobs that write stores: counts, idempotent replays, first-write-wins and rewrites keeping all rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from logwarden.plans import alert_jobs, ingest_jobs, store_jobs
from logwarden.sources import tables


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="lw-store-"), name)


def test_detection_job_numbers_and_appends(spark, dataset):
    path, con = dataset
    store = _fresh("alerts")
    counts = store_jobs.run_detection_job(spark, path, store)
    stored = spark.read.parquet(store)
    assert stored.count() == counts["total"] > 0
    assert stored.select("alert_id").distinct().count() == counts["total"]
    start = con.execute("SELECT coalesce(max(CAST(regexp_extract(alert_id, '^ALERT-([0-9]+)$', 1) AS BIGINT)) "
                        "FILTER (WHERE regexp_full_match(alert_id, 'ALERT-[0-9]+')), 0) FROM alert_log").fetchone()[0]
    numbers = sorted(int(r[0][6:]) for r in stored.select("alert_id").collect())
    assert numbers == list(range(start + 1, start + 1 + counts["total"]))


def test_alert_merge_is_idempotent(spark, dataset):
    path, con = dataset
    store = _fresh("alerts")
    first = alert_jobs.merge_deliveries(spark, path, store)
    again = alert_jobs.merge_deliveries(spark, path, store)
    assert first == con.execute("SELECT count(DISTINCT alert_id) FROM alert_log").fetchone()[0]
    assert again == 0


def test_register_agents_first_write_wins(spark, dataset):
    path, con = dataset
    store = _fresh("agents")
    added = store_jobs.register_agents_job(spark, path, store)
    assert added == con.execute("SELECT count(DISTINCT agent_id) FROM agents").fetchone()[0]
    assert store_jobs.register_agents_job(spark, path, store) == 0


def test_heartbeats_raise_last_seen(spark, dataset):
    path, _ = dataset
    log = _fresh("beats")
    assert store_jobs.record_heartbeats(spark, path, log) > 0
    view = store_jobs.agents_with_heartbeats(spark, path, log)
    beats = spark.read.parquet(log).withColumnRenamed("last_seen", "beat")
    bad = view.join(beats, "agent_id").where(F.col("last_seen") < F.col("beat")).count()
    assert bad == 0


def test_geo_upsert_last_write_wins(spark, dataset):
    path, _ = dataset
    log = _fresh("geo")
    lookups = tables.ip_geo(spark, path)
    store_jobs.upsert_geo(spark, lookups, log)
    ip = lookups.select("source_ip").first()[0]
    later = lookups.where(F.col("source_ip") == ip).limit(1).withColumn("country", F.lit("Newland")).withColumn(
        "looked_up_at", F.col("looked_up_at") + F.expr("INTERVAL 3650 DAYS"))
    store_jobs.upsert_geo(spark, later, log)
    row = store_jobs.geo_cache(spark, log).where(F.col("source_ip") == ip).first()
    assert row["country"] == "Newland"


def test_rewrites_keep_all_rows(spark, dataset):
    path, con = dataset
    n_events = store_jobs.rewrite_events_environment(spark, path, _fresh("events"))
    assert n_events == con.execute("SELECT count(*) FROM sec_events").fetchone()[0]
    n_alerts = store_jobs.rewrite_alerts_layout(spark, path, _fresh("alerts"))
    assert n_alerts == con.execute("SELECT count(DISTINCT alert_id) FROM alert_log").fetchone()[0]
    state = alert_jobs.write_alert_state(spark, path, _fresh("state"))
    assert state.count() == n_alerts


def test_ingest_batch_writes_every_output(spark, dataset):
    path, con = dataset
    root = tempfile.mkdtemp(prefix="lw-ingest-")
    counts = ingest_jobs.ingest_batch(spark, tables.log_lines(spark, path), tables.agents(spark, path), root)
    assert counts["lines"] == con.execute("SELECT count(*) FROM log_lines").fetchone()[0]
    for sub in ("rejects", "events", "alerts", "agents"):
        assert os.path.isdir(os.path.join(root, sub))
    events = spark.read.parquet(os.path.join(root, "events"))
    assert events.count() == counts["parsed"]
    assert events.where(F.col("metadata").isNull()).count() == 0


def test_ingest_batches_number_events_uniquely(spark, dataset):
    path, _ = dataset
    root = tempfile.mkdtemp(prefix="lw-ingest-ids-")
    lines = tables.log_lines(spark, path)
    first = ingest_jobs.ingest_batch(spark, lines, tables.agents(spark, path), root)
    later = lines.withColumn("shipped_at", F.col("shipped_at") + F.expr("INTERVAL 1 DAY"))
    second = ingest_jobs.ingest_batch(spark, later, tables.agents(spark, path), root)
    ids = spark.read.parquet(os.path.join(root, "events")).select("event_id")
    total = first["parsed"] + second["parsed"]
    assert ids.distinct().count() == ids.count() == total
    assert ids.agg(F.min("event_id"), F.max("event_id")).first() == (1, total)


def test_later_attack_gives_a_new_alert_and_a_replay_none(spark, dataset):
    path, _ = dataset
    agents = tables.agents(spark, path)
    agent = agents.where("agent_id is not null").first()["agent_id"]
    root = tempfile.mkdtemp(prefix="lw-ingest-repeat-")

    def attack(day: int, n: int):
        # Made-up failed logins from a documentation address.
        rows = [(f"{agent}_ssh_202603{day:02}080000.log", i, agent, "ssh",
                 f"Mar {day:2} 08:00:{i:02} h sshd[1]: Failed password for root from 203.0.113.9 port 1 ssh2")
                for i in range(n)]
        return (spark.createDataFrame(rows, "file_name string, line_no long, agent_id string, log_source string, value string")
                .withColumn("shipped_at", F.lit(f"2026-03-{day:02} 08:01:00").cast("timestamp")))

    def brute_force_alerts() -> int:
        return spark.read.parquet(os.path.join(root, "alerts")).where("rule_name = 'SSH_BRUTE_FORCE'").count()

    seen = []
    for lines in (attack(5, 6), attack(15, 30), attack(15, 30)):
        ingest_jobs.ingest_batch(spark, lines, agents, root)
        seen.append(brute_force_alerts())
    assert seen == [1, 2, 2]


def test_rejected_lines_keep_their_text(spark):
    root = tempfile.mkdtemp(prefix="lw-ingest-rejects-")
    # A made-up line of a host that is not registered.
    lines = spark.createDataFrame([("f.log", 1, "nobody", "ssh", "some text")],
                                  "file_name string, line_no long, agent_id string, log_source string, value string")
    agents = spark.createDataFrame([], ("agent_id string, hostname string, ip_address string, os string, log_sources "
                                        "array<string>, environment string, registered_at timestamp, last_seen timestamp"))
    ingest_jobs.ingest_batch(spark, lines.withColumn("shipped_at", F.current_timestamp()), agents, root)
    assert [(r.value, r.reason) for r in ingest_jobs.stored_rows(spark, root, "rejects").collect()] == [
        ("some text", "unknown_agent")]


def test_repeated_batch_adds_nothing(spark, dataset):
    path, _ = dataset
    root = tempfile.mkdtemp(prefix="lw-ingest-again-")
    lines, agents = tables.log_lines(spark, path), tables.agents(spark, path)
    counts = [ingest_jobs.ingest_batch(spark, part, agents, root) for part in (lines, lines.repartition(3))]
    assert counts[0] == counts[1]
    assert spark.read.parquet(os.path.join(root, "events")).count() == counts[0]["parsed"]
    per_source = ingest_jobs.stored_rows(spark, root, "line_counts").agg(F.sum("unparsed")).first()[0]
    assert per_source == counts[0]["lines"] - counts[0]["rejected"] - counts[0]["parsed"]
    alerts = ingest_jobs.stored_rows(spark, root, "alerts")
    numbers = sorted(int(r[0][6:]) for r in alerts.select("alert_id").collect())
    assert numbers == list(range(1, len(numbers) + 1))


def test_stored_alerts_can_be_searched_changed_and_exported(spark, dataset):
    path, _ = dataset
    folder = tempfile.mkdtemp(prefix="lw-alerts-")
    counts = store_jobs.run_detection_job(spark, path, os.path.join(folder, "alert_log.parquet"))
    stored = tables.alert_log(spark, folder)
    assert stored.columns == tables.alert_log(spark, path).columns
    alert = stored.where("rule_name = 'SSH_BRUTE_FORCE'").first()
    (spark.createDataFrame([(1, alert["alert_id"], "CLOSED", "checked")], "change_id long, alert_id string, status string, note string")
     .withColumn("changed_at", F.current_timestamp()).write.parquet(os.path.join(folder, "alert_status_changes.parquet")))
    state = alert_jobs.alert_lifecycle(spark, folder).where(F.col("alert_id") == alert["alert_id"]).first()
    assert (state["status"], state["note"]) == ("CLOSED", "checked")
    found = alert_jobs.alert_search(spark, folder, query=f"ip:{alert['source_ip']}").collect()
    assert alert["alert_id"] in {r["alert_id"] for r in found}
    exported = alert_jobs.export_alerts_flat(spark, folder)
    assert exported.count() == counts["total"]
    assert exported.where("full_log = '' or description is null or description = ''").count() == 0
