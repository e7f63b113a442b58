"""Shared pieces of the streaming jobs: table streams, batch sinks, run helper.

Sinks written from ``foreachBatch`` go to one folder per micro-batch id
(``.../batch=<id>``) and overwrite it, so a micro-batch replayed after a
failure rewrites the same rows instead of adding them twice; Spark commits the
source offsets only after the function returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logwarden.sources.paths import is_dir, path_exists
from logwarden.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a stored table (a folder of Parquet files, or one file)."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as a single file: watch its folder, restricted to that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent per-micro-batch write (a replay overwrites its own folder)."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All micro-batch outputs under ``root`` (empty frame with ``schema`` if none yet)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def run_available(query_builder, checkpoint: str) -> None:
    """Start a query over all currently available input and wait for it to finish.

    ``query_builder`` is a ``DataStreamWriter``; the checkpoint keeps source
    offsets and state so a later run resumes where this one stopped.
    """
    query: StreamingQuery = (query_builder.option("checkpointLocation", checkpoint)
                             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_continuously(query_builder, checkpoint: str, every: str = "2 seconds") -> StreamingQuery:
    """Start a query that looks for new input ``every`` so often, until it is stopped."""
    return query_builder.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
