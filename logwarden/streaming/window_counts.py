"""Streaming tumbling-window counts: hourly timeline and spraying indicator.

Each micro-batch writes partial counts that can be added up, so every event counts, however late it
arrives. An hour's counts are written as soon as events have been seen that are later than its end by
the allowed delay. Should a late event still reach it, the hour is counted and written once more.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions.text import blank_to_null
from logwarden.session import run_dir
from logwarden.streaming.common import batch_folder, path_exists, read_batches, run_available, table_stream, write_batch
from logwarden.streaming.recent_rows import add_by_day, read_days
from logwarden.streaming.window_alerts import ssh_failure_base

# 2^12 registers: a standard error of about 1.6 %. Sketches of few values stay small.
SKETCH_LG_K = 12


def _partial_counts(spark: SparkSession, events: DataFrame, partial, root: str) -> DataFrame:
    """Apply ``partial`` to each micro-batch of ``events``; all its results so far."""
    out = os.path.join(root, "partials")
    run_available(events.writeStream.foreachBatch(lambda batch, i: write_batch(partial(batch), out, i)),
                  os.path.join(root, "checkpoint"))
    return spark.read.parquet(out)


PARTIAL_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("log_source", T.StringType()),
    T.StructField("source_ip", T.StringType()), T.StructField("n", T.LongType())])
# Hours that changed or were open, and the latest event time seen so far.
HOUR_SCHEMA = "window_start timestamp, closed boolean, latest timestamp"
COUNT_SCHEMA = "window_start timestamp, window_end timestamp, log_source string, n bigint, n_ips bigint"


class HourlyCounts:
    """Counts events and distinct addresses per hour and source, and writes each hour when it is over.

    The hour of the latest event is always open, so the rows of a micro-batch's hours also carry the
    latest event time to the next one.
    """

    def __init__(self, spark: SparkSession, root: str, delay: str):
        self.spark = spark
        self.partials_root = os.path.join(root, "partials")
        self.hours_root = os.path.join(root, "hours")
        self.closed_root = os.path.join(root, "closed")
        self.delay = F.expr(f"INTERVAL 1 HOUR + INTERVAL {delay}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        partial = (batch.observe(seen, F.max("created_at").alias("latest"), F.collect_set(F.to_date("created_at")).alias("days"))
                   .groupBy(F.window("created_at", "1 hour"), "log_source", "source_ip").agg(F.count(F.lit(1)).alias("n"))
                   .select(F.col("window.start").alias("window_start"), "log_source", "source_ip", "n"))
        add_by_day(partial, self.partials_root, "window_start", batch_id)
        before = self._hours(batch_id - 1)
        latest = max((t for t in (seen.get["latest"], before.agg(F.max("latest")).first()[0]) if t), default=None)
        changed = (read_days(self.spark, self.partials_root, PARTIAL_SCHEMA, seen.get["days"])
                   .where(F.col("batch") == batch_id).select("window_start"))
        hours = before.where("not closed").select("window_start").unionByName(changed).distinct()
        latest = F.lit(latest).cast("timestamp")
        write_batch(hours.select("window_start", (F.col("window_start") + self.delay <= latest).alias("closed"),
                                 latest.alias("latest")), self.hours_root, batch_id)
        write_batch(self._counts(self._hours(batch_id).where("closed"), batch_id), self.closed_root, batch_id)

    def _hours(self, batch_id: int) -> DataFrame:
        folder = batch_folder(self.hours_root, batch_id)
        if not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], HOUR_SCHEMA)
        return self.spark.read.schema(HOUR_SCHEMA).parquet(folder)

    def _counts(self, hours: DataFrame, batch_id: int) -> DataFrame:
        """Whole counts of ``hours`` from all partial counts up to a micro-batch."""
        days = [row.day for row in hours.select(F.to_date("window_start").alias("day")).distinct().collect()]
        return (read_days(self.spark, self.partials_root, PARTIAL_SCHEMA, days).where(F.col("batch") <= batch_id)
                .join(hours.select("window_start"), "window_start", "left_semi")
                .groupBy("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "log_source")
                .agg(F.sum("n").alias("n"), F.count_distinct("source_ip").alias("n_ips")))

    def closed(self) -> DataFrame:
        """The hours written so far, each as it was written last."""
        return (read_batches(self.spark, self.closed_root, f"{COUNT_SCHEMA}, batch int")
                .groupBy("window_start", "window_end", "log_source")
                .agg(F.max_by(F.struct("n", "n_ips"), "batch").alias("last")).select("window_start", "window_end", "log_source", "last.*"))

    def open(self) -> DataFrame:
        """Counts so far of the hours that can still change."""
        last = read_batches(self.spark, self.hours_root, f"{HOUR_SCHEMA}, batch int").agg(F.max("batch")).first()[0]
        if last is None:
            return self.spark.createDataFrame([], COUNT_SCHEMA)
        return self._counts(self._hours(last).where("not closed"), last)


def stream_hourly_counts(spark: SparkSession, data_dir: str, *, root: str | None = None, delay: str = "1 hour",
                         only_closed: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Events and distinct addresses per hour and source.

    An hour is written below ``root`` once an event is later than its end by ``delay``. The hours still
    open when the input ends are part of the result unless ``only_closed`` is set. Keep ``delay`` when
    resuming under the same ``root``.
    """
    job = HourlyCounts(spark, root := root or run_dir(spark, "stream_hourly_counts"), delay)
    events = table_stream(spark, data_dir, "sec_events", max_files_per_trigger)
    run_available(events.writeStream.foreachBatch(job), os.path.join(root, "checkpoint"))
    return job.closed() if only_closed else job.closed().unionByName(job.open())


def stream_password_spraying_approx(spark: SparkSession, data_dir: str, *, root: str | None = None,
                                    threshold: int = 5, max_files_per_trigger: int | None = None) -> DataFrame:
    """Failed SSH logins and estimated distinct user names per address and five minutes."""
    root = root or run_dir(spark, "stream_password_spraying_approx")
    partials = _partial_counts(
        spark, table_stream(spark, data_dir, "sec_events", max_files_per_trigger).where(ssh_failure_base()),
        lambda batch: (batch.groupBy("source_ip", F.window("created_at", "300 seconds"))
                       .agg(F.count(F.lit(1)).alias("n_events"),
                            F.hll_sketch_agg(blank_to_null(F.col("username")), SKETCH_LG_K).alias("users"))), root)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return (partials.groupBy("source_ip", F.col("window.start").alias("window_start"))
            .agg(F.sum("n_events").alias("n_events"), estimate.cast("double").alias("users_estimate"))
            .withColumn("spraying", F.col("users_estimate") >= threshold))


# --------------------------------------------------------------------------- reference SQL

STREAM_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', created_at)) AS window_start,
       date_trunc('hour', timezone('UTC', created_at)) + INTERVAL 1 HOUR AS window_end,
       log_source, count(*) AS n, count(DISTINCT source_ip) AS n_ips
FROM sec_events GROUP BY ALL"""
