"""Jobs that write stores: detection runs, registrations, heartbeats, geolocation, layout upgrades.

Stores are Parquet folders given as arguments. Logs (alert deliveries,
registrations, heartbeats, geolocation lookups) are append-only; the current
view is derived with one aggregate per key, so an upsert is an append and a
replay never changes the view. Rewrites of a table go to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators.alert_records import described_alerts, store_rows
from logwarden.operators.enrich import heartbeat, latest_geo
from logwarden.operators.judge import judge
from logwarden.operators.store import agent_registry, alert_store, merge_agents
from logwarden.plans.alert_jobs import schema_backfill_alerts
from logwarden.plans.detections import prepared_events, severity_counts_of
from logwarden.plans.fleet import schema_backfill_events
from logwarden.sources import tables
from logwarden.sources.paths import path_exists


def run_detection_job(spark: SparkSession, data_dir: str, alert_store: str) -> dict:
    """Run every rule over the event store and append its alerts to the store at ``alert_store``.

    Alerts are numbered after the largest id already delivered or stored. They have all columns of
    ``alert_log``, so search, status changes and export work on them. Returns counts by severity.
    """
    known = tables.alert_log(spark, data_dir).select("id", "alert_id")
    if path_exists(spark, alert_store):
        known = known.unionByName(spark.read.parquet(alert_store).select("id", "alert_id"))
    last_id = known.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    alerts = described_alerts(spark, judge(prepared_events(spark, data_dir)), known.select("alert_id")).checkpoint()
    (store_rows(alerts, last_id).join(known.select("alert_id"), "alert_id", "left_anti")
     .select(*tables.alert_log(spark, data_dir).columns).write.mode("append").parquet(alert_store))
    return severity_counts_of(alerts).first().asDict()


def register_agents_job(spark: SparkSession, data_dir: str, store_path: str) -> int:
    """Add agents not yet in the registry store (first registration wins); returns how many."""
    return merge_agents(spark, tables.agents(spark, data_dir), store_path)


def record_heartbeats(spark: SparkSession, data_dir: str, heartbeat_log: str) -> int:
    """Append the last activity of registered agents seen in the event store."""
    beats = (heartbeat(tables.sec_events(spark, data_dir), tables.agents(spark, data_dir))
             .where("registered").select("agent_id", F.col("last_event_at").alias("last_seen")))
    beats = beats.persist()
    n = beats.count()
    beats.write.mode("append").parquet(heartbeat_log)
    beats.unpersist()
    return n


def agents_with_heartbeats(spark: SparkSession, data_dir: str, heartbeat_log: str) -> DataFrame:
    """Registry view whose last_seen includes recorded heartbeats."""
    registry = agent_registry(tables.agents(spark, data_dir))
    if not path_exists(spark, heartbeat_log):
        return registry
    beats = spark.read.parquet(heartbeat_log).groupBy("agent_id").agg(F.max("last_seen").alias("_beat"))
    return (registry.join(beats, "agent_id", "left")
            .withColumn("last_seen", F.greatest("last_seen", "_beat")).drop("_beat"))


def upsert_geo(spark: SparkSession, lookups: DataFrame, geo_log: str) -> None:
    """Record geolocation lookups; the cache view keeps the latest per address."""
    lookups.write.mode("append").parquet(geo_log)


def geo_cache(spark: SparkSession, geo_log: str) -> DataFrame:
    return latest_geo(spark.read.parquet(geo_log))


def rewrite_events_environment(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Write the event table with environments backfilled from the agent registry."""
    env = schema_backfill_events(spark, data_dir).select("event_id", F.col("environment").alias("_env"))
    events = tables.sec_events(spark, data_dir)
    out = events.join(env, "event_id").withColumn("environment", F.col("_env")).drop("_env")
    out.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path).count()


def rewrite_alerts_layout(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Write the alert store (first delivery per id) with status and environment filled in."""
    fixed = schema_backfill_alerts(spark, data_dir).select("alert_id", F.col("status").alias("_s"),
                                                           F.col("environment").alias("_e"))
    store = alert_store(tables.alert_log(spark, data_dir))
    out = (store.join(fixed, "alert_id").withColumn("status", F.col("_s"))
           .withColumn("environment", F.col("_e")).drop("_s", "_e"))
    out.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path).count()
