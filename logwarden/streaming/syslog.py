"""Streaming syslog ingest and detection.

``SyslogIngest`` is the ``foreachBatch`` body of the packet stream: parse
every packet with the format chain, attribute it to an agent (identities
are fixed by the first packet of each resolution key and registered first
write wins), write the events, record unparsed counts and last-seen times.
Every output goes to a per-micro-batch folder, and reads of earlier state
only look at strictly earlier batches, so a replayed batch reproduces exactly
what it wrote before.

``SyslogDetect`` consumes the stored events as a second stream: per-event
rules on arriving rows, the grouped rules at every event over the 300 s before
it, and a per-(rule, key) cooldown against all alerts emitted around the same time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions.logtime import parse_log_time
from logwarden.operators import alerts as A
from logwarden.operators import detect as D
from logwarden.operators.judge import event_rules
from logwarden.operators.ingest import attribute_packets, event_rows, resolve_agents
from logwarden.operators.trailing_rules import WINDOW_SECONDS
from logwarden.plans.parsing import parsed_packets
from logwarden.session import ensure_checkpoint_dir, run_dir
from logwarden.sources import tables
from logwarden.streaming.common import (batch_folder, folder_stream, path_exists, read_batches, run_available,
                                        run_continuously, table_stream, write_batch)
from logwarden.streaming.recent_rows import add_by_day, read_days
from logwarden.streaming.tail import TrailingDetect

REGISTRY_SCHEMA = "resolution_key string, agent_id string, hostname string, os string, environment string, " \
                  "first_seq bigint"


def _earlier(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """Rows written by micro-batches before ``batch_id`` (empty when none)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).where(F.col("batch") < batch_id).drop("batch")


class SyslogIngest:
    def __init__(self, spark: SparkSession, root: str, identities: DataFrame):
        self.spark = spark
        self.root = root
        self.identities = identities
        self.events_root = os.path.join(root, "events")
        self.registry_root = os.path.join(root, "registry")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_packets(batch).persist()
        write_batch(parsed.agg(F.count_if(~F.col("parsed")).alias("unparsed"),
                               F.count(F.lit(1)).alias("packets")),
                    os.path.join(self.root, "unparsed"), batch_id)
        known = _earlier(self.spark, self.registry_root, batch_id, REGISTRY_SCHEMA)
        fresh = resolve_agents(parsed, self.identities).join(known.select("resolution_key"), "resolution_key",
                                                             "left_anti")
        write_batch(fresh, self.registry_root, batch_id)
        registry = known.unionByName(self.spark.read.parquet(batch_folder(self.registry_root, batch_id)))
        events = attribute_packets(parsed, registry)
        rows = event_rows(events, event_id=F.col("seq"), created_at=F.col("received_at"),
                          agent_id=F.col("agent_id"), parsed_at=F.col("received_at"), extra=("seq", "sender_ip"))
        write_batch(rows, self.events_root, batch_id)
        write_batch(events.groupBy("agent_id").agg(F.max("received_at").alias("last_seen")),
                    os.path.join(self.root, "last_seen"), batch_id)
        parsed.unpersist()

    def events(self) -> DataFrame:
        return self.spark.read.parquet(self.events_root).drop("batch")


def run_syslog_ingest(spark: SparkSession, data_dir: str, root: str,
                      max_files_per_trigger: int | None = None, packets_dir: str | None = None) -> SyslogIngest:
    job = SyslogIngest(spark, root, tables.agent_identities(spark, data_dir))
    packets = table_stream(spark, packets_dir or data_dir, "syslog_packets", max_files_per_trigger)
    run_available(packets.writeStream.foreachBatch(job), os.path.join(root, "checkpoint_ingest"))
    return job


def watch_syslog(spark: SparkSession, data_dir: str, root: str, every: str = "2 seconds") -> StreamingQuery:
    """Ingest packets as they arrive, in micro-batches started ``every`` so often, until the query is stopped."""
    job = SyslogIngest(spark, root, tables.agent_identities(spark, data_dir))
    packets = table_stream(spark, data_dir, "syslog_packets")
    return run_continuously(packets.writeStream.foreachBatch(job), os.path.join(root, "checkpoint_ingest"), every)


def syslog_stream_ingest(spark: SparkSession, data_dir: str, *, root: str | None = None,
                         max_files_per_trigger: int | None = None, packets_dir: str | None = None) -> DataFrame:
    root = root or run_dir(spark, "syslog_stream_ingest")
    job = run_syslog_ingest(spark, data_dir, root, max_files_per_trigger, packets_dir)
    return job.events().select("seq", "agent_id", "hostname", "environment", "log_source", "event_type",
                               "username", "source_ip", "sender_ip", "created_at", "raw_line")


# --------------------------------------------------------------------------- detection on the stream

def stateless_alerts(events: DataFrame) -> DataFrame:
    """Per-event rules on stored-event rows: one row per (event_id, rule_name) that fires, with the event's facts."""
    return (D.prepare_events(events, ("agent_id",))
            .select("event_id", "created_at", "agent_id", "source_ip", "username", "hostname", F.inline(event_rules(logins=False)))
            .drop("rule_order", "family", "failed_key"))


class StatelessAlerts:
    def __init__(self, root: str):
        self.out = os.path.join(root, "stateless_alerts")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fired = stateless_alerts(batch).withColumnRenamed("event_id", "seq")
        write_batch(fired.select("seq", "rule_name", "severity", "mitre_technique", "agent_id", "hostname"), self.out, batch_id)


def stream_stateless_alerts(spark: SparkSession, data_dir: str, *, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    root = root or run_dir(spark, "stream_stateless_alerts")
    ingest = run_syslog_ingest(spark, data_dir, root, max_files_per_trigger)
    schema = spark.read.parquet(ingest.events_root).drop("batch").schema
    events = folder_stream(spark, ingest.events_root, schema, max_files_per_trigger)
    job = StatelessAlerts(root)
    run_available(events.writeStream.foreachBatch(job), os.path.join(root, "checkpoint_stateless"))
    return (spark.read.parquet(job.out).drop("batch")
            .select("seq", "rule_name", "severity", "mitre_technique", "agent_id", "hostname"))


ALERT_SCHEMA = T.StructType([
    T.StructField(n, t) for n, t in [
        ("alert_id", T.StringType()), ("rule_name", T.StringType()), ("severity", T.StringType()),
        ("mitre_technique", T.StringType()), ("group_key", T.StringType()), ("source_ip", T.StringType()),
        ("username", T.StringType()), ("hostname", T.StringType()), ("detected_at", T.TimestampType()),
        ("cooldown_key", T.StringType()), ("emitted", T.BooleanType())]])


EMITTED_SCHEMA = T.StructType([T.StructField("cooldown_key", T.StringType()), T.StructField("emitted_at", T.TimestampType())])


class SyslogDetect:
    """Per-event rules and trailing-window rules on the stored-event stream, then the cooldown.

    Emitted alerts are remembered by day. A micro-batch compares its candidates with those of the days
    around them, however late its events arrive.
    """

    def __init__(self, spark: SparkSession, root: str, window_seconds: int = WINDOW_SECONDS,
                 cooldown_seconds: int = A.COOLDOWN_SECONDS):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.alerts_root = os.path.join(root, "alerts")
        self.emitted_root = os.path.join(root, "emitted")
        self.windows = TrailingDetect(spark, os.path.join(root, "windows"), window_seconds)
        self.cooldown = cooldown_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        candidates = (stateless_alerts(batch).drop("agent_id").withColumn("group_key", F.col("event_id").cast("string"))
                      .withColumnRenamed("created_at", "detected_at"))
        windowed = self.windows.alerts(batch, batch_id)
        if windowed is not None:
            candidates = candidates.unionByName(windowed.drop("n_events"))
        candidates = (candidates
                      .withColumn("cooldown_key", A.cooldown_key(F.col("rule_name"), F.col("source_ip"),
                                                                 F.col("username"), F.col("hostname")))
                      .withColumn("alert_id", F.sha2(F.concat_ws("|", "rule_name", "group_key", "event_id"), 256))
                      .dropDuplicates(["alert_id"]))
        candidates = candidates.checkpoint()
        flagged = A.apply_cooldown_after(candidates, self._emitted_around(candidates, batch_id), self.cooldown)
        write_batch(flagged.select(*ALERT_SCHEMA.fieldNames()), self.alerts_root, batch_id)
        emitted = (self.spark.read.schema(ALERT_SCHEMA).parquet(batch_folder(self.alerts_root, batch_id))
                   .where("emitted").select("cooldown_key", F.col("detected_at").alias("emitted_at")))
        add_by_day(emitted, self.emitted_root, "emitted_at", batch_id)

    def _emitted_around(self, candidates: DataFrame, batch_id: int) -> DataFrame:
        """What earlier micro-batches emitted on the days that the candidates' cooldowns touch."""
        width = F.make_interval(secs=F.lit(self.cooldown))
        days = candidates.select(F.explode(F.array(F.to_date(F.col("detected_at") - width),
                                                   F.to_date(F.col("detected_at") + width))).alias("day"))
        days = [row.day for row in days.where("day is not null").distinct().collect()]
        return (read_days(self.spark, self.emitted_root, EMITTED_SCHEMA, days)
                .where(F.col("batch") < batch_id).drop("day", "batch"))


def syslog_stream_alerts(spark: SparkSession, data_dir: str, *, root: str | None = None,
                         max_files_per_trigger: int | None = None, packets_dir: str | None = None) -> DataFrame:
    """Emitted alerts (after cooldown) of the syslog stream."""
    root = root or run_dir(spark, "syslog_stream_alerts")
    ingest = run_syslog_ingest(spark, data_dir, root, max_files_per_trigger, packets_dir)
    schema = spark.read.parquet(ingest.events_root).drop("batch").schema
    events = folder_stream(spark, ingest.events_root, schema, max_files_per_trigger)
    job = SyslogDetect(spark, root)
    run_available(events.writeStream.foreachBatch(job), os.path.join(root, "checkpoint_detect"))
    return read_batches(spark, job.alerts_root, ALERT_SCHEMA).where("emitted").drop("emitted", "batch")


# --------------------------------------------------------------------------- late data

def stream_late_data_drop(spark: SparkSession, data_dir: str, *, root: str | None = None,
                          delay: str = "10 minutes", window: str = "5 minutes", year: int = 2026,
                          as_of="2026-03-29 00:00:00", max_files_per_trigger: int | None = None) -> DataFrame:
    """Event-time counts per source from the packet stream, without packets that come too late.

    A packet is dropped once the watermark (latest logged time seen, minus ``delay``) has passed the
    end of its window. Windows still open when the input ends are part of the result.
    """
    root = root or run_dir(spark, "stream_late_data_drop")
    packets = table_stream(spark, data_dir, "syslog_packets", max_files_per_trigger)
    counts = (parsed_packets(packets, ("log_source", "log_time_text")).where("parsed")
              .withColumn("event_time", parse_log_time(F.col("log_time_text"), year, as_of))
              .withWatermark("event_time", delay)
              .groupBy(F.window("event_time", window), "log_source").agg(F.count(F.lit(1)).alias("n")))
    out = os.path.join(root, "windows")
    run_available(counts.writeStream.outputMode("update").foreachBatch(lambda rows, i: write_batch(rows, out, i)),
                  os.path.join(root, "checkpoint"))
    # A window's counts only grow, so the largest is its last.
    return (read_batches(spark, out, "window struct<start:timestamp,end:timestamp>, log_source string, n bigint")
            .groupBy(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "log_source")
            .agg(F.max("n").alias("n")))


# --------------------------------------------------------------------------- reference SQL

def _syslog_ingest_sql() -> str:
    from logwarden.plans.ingest_jobs import RESOLVE_PACKET_AGENTS_SQL, _CHAIN_WITH_IDS_SQL
    from logwarden.plans.parsing import PARSE_MIXED_CHAIN_SQL
    return f"""
WITH c AS ({_CHAIN_WITH_IDS_SQL}),
k AS (SELECT c.seq, CASE WHEN c.ids IS NOT NULL AND c.ids <> '' AND c.ids <> '000' THEN 'wazuh:' || c.ids
                         ELSE p.sender_ip END AS resolution_key
      FROM c JOIN syslog_packets p ON p.seq = c.seq),
r AS ({RESOLVE_PACKET_AGENTS_SQL}),
m AS ({PARSE_MIXED_CHAIN_SQL})
SELECT m.seq, r.agent_id, coalesce(NULLIF(m.hostname, ''), NULLIF(r.hostname, '')) AS hostname,
       'real_vm' AS environment, m.log_source, m.event_type, m.username, m.source_ip, m.sender_ip,
       p.received_at AS created_at, m.raw_line
FROM m JOIN k ON k.seq = m.seq JOIN r ON r.resolution_key = k.resolution_key
JOIN syslog_packets p ON p.seq = m.seq
WHERE m.parsed"""


SYSLOG_STREAM_INGEST_SQL = _syslog_ingest_sql()
