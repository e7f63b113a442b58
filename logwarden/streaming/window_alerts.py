"""Streaming trailing-window detections (brute force, firewall denials).

The stream of stored events is reduced to the rule's base rows, which are
kept as the window state in a Parquet folder partitioned by day. For each
micro-batch only the frames that can change are recomputed: for every source
address in the batch, rows of that address with created_at between the
batch's earliest row and 300 s after its latest row. Frame sizes only grow
as rows arrive, so the per-batch partial results (largest frame, first
instant a frame reached the threshold) combine with max/min into a result
that does not depend on where micro-batches start and end, even when rows
arrive out of time order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.operators.detect import FIREWALL_DENIAL_TYPES, SSH_FAILED_TYPES
from logwarden.operators.timeline import trailing_counts
from logwarden.session import run_dir
from logwarden.streaming.common import path_exists, run_available, table_stream, write_batch
from logwarden.streaming.recent_rows import RecentRows, changed

PARTIAL_SCHEMA = T.StructType([
    T.StructField("source_ip", T.StringType()),
    T.StructField("max_window_count", T.LongType()),
    T.StructField("first_reached_at", T.TimestampType()),
])


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def ssh_failure_base() -> Column:
    return ((F.col("log_source") == "ssh") & F.col("event_type").isin(*SSH_FAILED_TYPES)
            & _present(F.col("source_ip")))


def firewall_denial_base() -> Column:
    return ((F.col("log_source") == "sonicwall") & F.col("event_type").isin(*FIREWALL_DENIAL_TYPES)
            & _present(F.col("source_ip")))


class TrailingWindowJob:
    """foreachBatch body keeping base rows and per-batch partial results under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: Column, window_seconds: int = 300,
                 threshold: int = 5):
        self.spark = spark
        self.recent = RecentRows(spark, os.path.join(root, "rows"), "source_ip", window_seconds)
        self.partials_root = os.path.join(root, "partials")
        self.base = base
        self.threshold = threshold

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.recent.add(batch.where(self.base & F.col("created_at").isNotNull())
                               .select("event_id", "source_ip", "created_at"), batch_id)
        if rows is None:
            write_batch(self.spark.createDataFrame([], PARTIAL_SCHEMA), self.partials_root, batch_id)
            return
        counted = trailing_counts(rows, "source_ip", "created_at", self.recent.seconds)
        partial = changed(counted).groupBy("source_ip").agg(
            F.max("n_window").alias("max_window_count"),
            F.min(F.when(F.col("n_window") >= self.threshold, F.col("created_at"))).alias("first_reached_at"))
        write_batch(partial, self.partials_root, batch_id)

    def result(self, critical: int = 20) -> DataFrame:
        if not path_exists(self.spark, self.partials_root):
            partials = self.spark.createDataFrame([], PARTIAL_SCHEMA)
        else:
            partials = self.spark.read.schema(PARTIAL_SCHEMA).parquet(self.partials_root)
        final = partials.groupBy("source_ip").agg(F.min("first_reached_at").alias("first_reached_at"),
                                                   F.max("max_window_count").alias("max_window_count"))
        return (final.where(F.col("first_reached_at").isNotNull())
                .withColumn("severity", F.when(F.col("max_window_count") >= critical, F.lit("CRITICAL"))
                            .otherwise(F.lit("HIGH")))
                .select("source_ip", "first_reached_at", "max_window_count", "severity"))


def run_trailing_window(spark: SparkSession, events: DataFrame, base: Column, root: str,
                        window_seconds: int = 300, threshold: int = 5) -> TrailingWindowJob:
    job = TrailingWindowJob(spark, root, base, window_seconds, threshold)
    run_available(events.writeStream.foreachBatch(job), os.path.join(root, "checkpoint"))
    return job


def stream_window_brute_force(spark: SparkSession, data_dir: str, *, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    root = root or run_dir(spark, "stream_window_brute_force")
    events = table_stream(spark, data_dir, "sec_events", max_files_per_trigger)
    return run_trailing_window(spark, events, ssh_failure_base(), root).result()


def stream_window_firewall_denials(spark: SparkSession, data_dir: str, *, root: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    root = root or run_dir(spark, "stream_window_firewall_denials")
    events = table_stream(spark, data_dir, "sec_events", max_files_per_trigger)
    return run_trailing_window(spark, events, firewall_denial_base(), root).result()


# --------------------------------------------------------------------------- reference SQL

def _window_sql(base_where: str) -> str:
    return f"""
WITH b AS (SELECT source_ip, created_at, event_id AS rowid_ FROM sec_events WHERE {base_where}),
f AS (SELECT x.source_ip, x.created_at, count(*) AS n FROM b x JOIN b y ON y.source_ip = x.source_ip
        AND y.created_at BETWEEN x.created_at - INTERVAL 300 SECOND AND x.created_at
      GROUP BY x.source_ip, x.created_at, x.rowid_)
SELECT source_ip, min(created_at) FILTER (WHERE n >= 5) AS first_reached_at, max(n) AS max_window_count,
       CASE WHEN max(n) >= 20 THEN 'CRITICAL' ELSE 'HIGH' END AS severity
FROM f GROUP BY source_ip HAVING max(n) >= 5"""


STREAM_WINDOW_BRUTE_FORCE_SQL = _window_sql(
    "log_source = 'ssh' AND event_type IN ('failed_password', 'invalid_user') "
    "AND source_ip IS NOT NULL AND source_ip <> ''")
STREAM_WINDOW_FIREWALL_DENIALS_SQL = _window_sql(
    "log_source = 'sonicwall' AND event_type IN ('login_denied', 'connection_denied') "
    "AND source_ip IS NOT NULL AND source_ip <> ''")
