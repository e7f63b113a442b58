"""Spark session settings and the shared folder for checkpoints and stores."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# partition coalescing, skew-join splitting, broadcast conversion from real
# sizes) and the window-group-limit rewrite that keeps first-N-per-key steps
# from moving a hot key's full history through one shuffle.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "logwarden", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    On a cluster, pass the cluster master and a shuffle partition count sized
    so a partition holds ~128-256 MB of shuffle data.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime settings of RECOMMENDED_CONF to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, event/alert stores written by jobs and lineage
    cuts all live below it. The setting must be present: a machine-local
    temporary folder would not survive the loss of an executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "logwarden", job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder; returns that folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = os.path.join(shared_dir(spark), "logwarden", "rdd-checkpoints")
    sc.setCheckpointDir(path)
    return path
