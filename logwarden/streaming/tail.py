"""Incremental ingest of shipped lines and continuous trailing-window detection.

``LogTail`` ingests each file position exactly once: within a micro-batch the
earliest shipped copy of a (file_name, line_no) wins, positions that earlier
micro-batches judged are skipped, and the events are written before Spark
commits the source offsets. Re-running after a stop
resumes from the checkpoint; a replayed micro-batch rewrites its own folder.

``TrailingDetect`` evaluates the seven grouped rules at every event, over the
seconds before it. Late events change the windows that hold them, so these are
judged again; the result doesn't depend on where micro-batches start and end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.operators.detect import prepare_events
from logwarden.operators.ingest import KNOWN_SOURCES, classify_lines, shipped_events
from logwarden.operators.store import agent_registry
from logwarden.operators.trailing_rules import (WINDOW_SECONDS, rule_rows, trailing_rule_alerts,
                                                trailing_rule_counts)
from logwarden.plans.ingest_jobs import INGEST_COLUMNS
from logwarden.session import ensure_checkpoint_dir, run_dir
from logwarden.sources import tables
from logwarden.streaming.common import batch_folder, read_batches, run_available, table_stream, write_batch
from logwarden.streaming.recent_rows import RecentRows, changed


#: Folders that the ingested positions are spread over by file name; a micro-batch opens those of its files.
POSITION_BUCKETS = 64


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges ``(file_name, first_line, last_line)`` of a file that touch or overlap."""
    ordered = Window.partitionBy("file_name").orderBy("first_line", "last_line")
    reached = F.max("last_line").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reached.isNull() | (F.col("first_line") > reached + 1)).cast("int")
    return (ranges.withColumn("begins", begins).withColumn("part", F.sum("begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("file_name", "part").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
            .drop("part"))


class LogTail:
    """Ingests micro-batches of shipped lines; remembers judged lines as ranges of line numbers per file."""

    def __init__(self, spark: SparkSession, root: str, registry: DataFrame):
        self.spark = spark
        self.events_root = os.path.join(root, "events")
        self.positions_root = os.path.join(root, "positions")
        self.registry = registry
        ensure_checkpoint_dir(spark)

    def _known_ranges(self, files: DataFrame, batch_id: int) -> DataFrame:
        """Ranges of these files before this micro-batch: those that the latest micro-batch with the file left."""
        schema = "file_name string, first_line long, last_line long, batch int, bucket int"
        buckets = [r[0] for r in files.select("bucket").distinct().collect()]
        stored = (read_batches(self.spark, self.positions_root, schema)
                  .where((F.col("batch") < batch_id) & F.col("bucket").isin(buckets)).join(files, ["bucket", "file_name"], "left_semi"))
        latest = stored.groupBy("file_name").agg(F.max("batch").alias("batch"))
        return stored.join(latest, ["file_name", "batch"]).select("file_name", "first_line", "last_line")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.hash("file_name"), F.lit(POSITION_BUCKETS)).alias("bucket")
        known = self._known_ranges(batch.select("file_name", bucket).distinct(), batch_id).checkpoint()
        cols = [c for c in INGEST_COLUMNS if c not in ("file_name", "line_no")] + ["shipped_at"]
        first = (shipped_events(classify_lines(batch, self.registry)).groupBy("file_name", "line_no")
                 .agg(F.min_by(F.struct(*cols), F.col("shipped_at")).alias("r"))
                 .select("file_name", "line_no", *[F.col("r")[c].alias(c) for c in cols]))
        ranges = known.withColumnRenamed("file_name", "known_file")
        first = first.join(ranges, (F.col("file_name") == F.col("known_file"))
                           & F.col("line_no").between(F.col("first_line"), F.col("last_line")), "left_anti")
        write_batch(first, self.events_root, batch_id)
        # Rejected lines aren't remembered: their agent may be registered when they are shipped again.
        lines = (batch.where(F.col("log_source").isin(*KNOWN_SOURCES)).join(self.registry.select("agent_id"), "agent_id", "left_semi")
                 .select("file_name", F.col("line_no").alias("first_line"), F.col("line_no").alias("last_line")).distinct())
        merged = merged_ranges(known.unionByName(lines)).withColumn("bucket", bucket)
        merged.write.mode("overwrite").partitionBy("bucket").parquet(batch_folder(self.positions_root, batch_id))

    def events(self) -> DataFrame:
        return self.spark.read.parquet(self.events_root).select(*INGEST_COLUMNS)


def incremental_log_tail(spark: SparkSession, data_dir: str, *, root: str | None = None,
                         lines_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest shipped lines from a growing folder; positions seen before are skipped.

    ``lines_dir`` is the data folder whose ``log_lines`` grows, by default ``data_dir``.
    """
    root = root or run_dir(spark, "incremental_log_tail")
    stream = table_stream(spark, lines_dir or data_dir, "log_lines", max_files_per_trigger)
    job = LogTail(spark, root, agent_registry(tables.agents(spark, data_dir)))
    run_available(stream.writeStream.foreachBatch(job), os.path.join(root, "checkpoint"))
    return job.events()


ALERT_FIELDS = ("severity", "mitre_technique", "source_ip", "username", "hostname")


class TrailingDetect:
    """foreachBatch body writing the grouped-rule alerts of every event below ``root``."""

    def __init__(self, spark: SparkSession, root: str, window_seconds: int = WINDOW_SECONDS):
        self.spark = spark
        self.recent = RecentRows(spark, os.path.join(root, "rows"), "entity", window_seconds)
        self.alerts_root = os.path.join(root, "alerts")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        found = self.alerts(batch, batch_id)
        if found is not None:
            write_batch(found, self.alerts_root, batch_id)

    def alerts(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Alerts of all windows that the micro-batch changes; None if it holds no event of a grouped rule."""
        rows = self.recent.add(rule_rows(prepare_events(batch)), batch_id)
        if rows is None:
            return None
        return trailing_rule_alerts(changed(trailing_rule_counts(rows, self.recent.seconds)))


def trailing_window_detections(spark: SparkSession, data_dir: str, *, root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per grouped rule, key and instant (``window_end``) at which the rule held for the 300 s before."""
    root = root or run_dir(spark, "trailing_window_detections")
    job = TrailingDetect(spark, root)
    events = table_stream(spark, data_dir, "sec_events", max_files_per_trigger)
    run_available(events.writeStream.foreachBatch(job), os.path.join(root, "checkpoint"))
    schema = ("rule_name string, severity string, mitre_technique string, group_key string, source_ip string, "
              "username string, hostname string, n_events bigint, event_id bigint, detected_at timestamp")
    # A window judged again holds at least the events it held before, so the fullest version is the last.
    return (read_batches(spark, job.alerts_root, schema)
            .groupBy("rule_name", "group_key", F.col("detected_at").alias("window_end"))
            .agg(F.max_by(F.struct("n_events", *ALERT_FIELDS), F.struct("n_events", "event_id")).alias("last"))
            .select("rule_name", "group_key", "window_end", "last.*"))


# --------------------------------------------------------------------------- reference SQL

def _tail_sql() -> str:
    from logwarden.plans.ingest_jobs import INGEST_SHIPPED_LINES_SQL
    # Copies of a file position carry the same line, so one row per position remains.
    return f"SELECT DISTINCT * FROM ({INGEST_SHIPPED_LINES_SQL})"


INCREMENTAL_LOG_TAIL_SQL = _tail_sql()
