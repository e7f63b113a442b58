"""Alert store and agent registry as DataFrames.

Deliveries and registrations arrive as append-only logs; the current store is
derived with one aggregate per key (``min_by``/``max_by`` over a struct),
which is partial-aggregated map-side, so repeated deliveries never move as a
group through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.sources.paths import path_exists


def first_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """The row with the smallest ``order_cols`` per ``key`` (columns unchanged)."""
    others = [c for c in df.columns if c != key]
    order = F.struct(*[F.col(c) for c in order_cols])
    return (df.groupBy(key).agg(F.min_by(F.struct(*others), order).alias("_r"))
            .select(key, *[F.col("_r")[c].alias(c) for c in others]))


def alert_store(alert_log: DataFrame) -> DataFrame:
    """One row per alert_id: the first delivery (smallest id) wins."""
    return first_per_key(alert_log, "alert_id", ["id"])


def agent_registry(agents: DataFrame) -> DataFrame:
    """One row per agent_id: identity of the first registration (smallest
    registered_at, then hostname); last_seen = latest non-null last_seen."""
    identity = [c for c in agents.columns if c not in ("agent_id", "last_seen")]
    order = F.struct("registered_at", "hostname")
    return (agents.groupBy("agent_id")
            .agg(F.min_by(F.struct(*identity), order).alias("_r"), F.max("last_seen").alias("last_seen"))
            .select("agent_id", *[F.col("_r")[c].alias(c) for c in identity], "last_seen"))


def merge_alerts(spark: SparkSession, deliveries: DataFrame, store_path: str) -> int:
    """Insert-or-ignore deliveries into the Parquet alert store at ``store_path``.

    The first delivery of each new alert_id is appended; ids already stored are
    ignored, so replaying deliveries changes nothing. Returns the number inserted.
    """
    candidates = alert_store(deliveries)
    if path_exists(spark, store_path):
        stored_ids = spark.read.parquet(store_path).select("alert_id")
        candidates = candidates.join(stored_ids, "alert_id", "left_anti")
    candidates = candidates.cache()
    inserted = candidates.count()
    if inserted:
        candidates.write.mode("append").parquet(store_path)
    candidates.unpersist()
    return inserted


def merge_agents(spark: SparkSession, registrations: DataFrame, store_path: str) -> int:
    """Add agents not yet in the registry store; existing agents keep their row."""
    registry = agent_registry(registrations)
    if path_exists(spark, store_path):
        registry = registry.join(spark.read.parquet(store_path).select("agent_id"), "agent_id", "left_anti")
    registry = registry.cache()
    added = registry.count()
    if added:
        registry.write.mode("append").parquet(store_path)
    registry.unpersist()
    return added
