"""Dense 1-based positions of rows in a total order, computed without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.session import ensure_checkpoint_dir


def sequential_index(spark: SparkSession, df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``seq`` = 1-based position of each row in ``order`` (which must be total).

    The sort is a distributed range sort; positions come from per-partition row
    counts (one small row per partition, broadcast) plus the row's offset in its
    partition. The sorted frame is checkpointed to the shared folder first so
    both passes see identical partitions.
    """
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is tiny whatever the data size.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.sum("_n").over(before).alias("_off"))
    offsets = offsets.fillna(0, ["_off"])
    within = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn("seq", F.col("_off") + within + 1)
            .drop("_mid", "_part", "_off"))
