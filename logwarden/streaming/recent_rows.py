"""Rows of a stream that later trailing windows still need."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.streaming.common import path_exists


def add_by_day(rows: DataFrame, root: str, at: str, batch_id: int) -> None:
    """Store a micro-batch's ``rows`` by the day of column ``at``; a repeated micro-batch overwrites its own."""
    (rows.withColumn("day", F.to_date(at)).withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(root))


def read_days(spark: SparkSession, root: str, schema: T.StructType, days: list[dt.date]) -> DataFrame:
    """Rows of ``schema`` that ``add_by_day`` stored for ``days``, with their ``day`` and ``batch``."""
    schema = T.StructType([*schema, T.StructField("day", T.DateType()), T.StructField("batch", T.IntegerType())])
    folders = [os.path.join(root, f"day={day}") for day in days]
    folders = [folder for folder in folders if path_exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders)


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


class RecentRows:
    """Stores rows by day and micro-batch; a micro-batch reads only the days its windows touch.

    A repeated micro-batch overwrites its own rows and never sees those of later ones.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, seconds: int):
        self.spark = spark
        self.root = root
        self.key = key
        self.seconds = seconds

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """Store ``rows`` and return all rows whose windows they change, with the rows those windows hold.

        Per key, windows change from its first new row (``changed_from``) until ``seconds`` after its
        last one (``changed_to``); only rows between them are to be judged. None if ``rows`` is empty.
        """
        width = F.make_interval(secs=F.lit(self.seconds))
        at = F.col("created_at")
        seen = Observation()
        add_by_day(rows.observe(seen, F.min(F.to_date(at - width)).alias("first"), F.max(F.to_date(at + width)).alias("last")),
                   self.root, "created_at", batch_id)
        first, last = seen.get["first"], seen.get["last"]
        if first is None:
            return None
        stored = (read_days(self.spark, self.root, rows.schema, days_between(first, last))
                  .where(F.col("batch") <= batch_id))
        spans = (stored.where(F.col("batch") == batch_id).groupBy(self.key)
                 .agg(F.min("created_at").alias("changed_from"), (F.max("created_at") + width).alias("changed_to")))
        return (stored.drop("day", "batch").join(spans, self.key)
                .where(at.between(F.col("changed_from") - width, F.col("changed_to"))))


def changed(rows: DataFrame) -> DataFrame:
    """Of the rows that ``RecentRows.add`` returned, those to be judged anew."""
    return rows.where(F.col("created_at").between(F.col("changed_from"), F.col("changed_to")))
