"""Stored tables of the security-log store.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers only
name the table; projection and filters applied later by callers reach the scan
through Catalyst (column pruning, pushed filters).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sec_events", "log_lines", "syslog_packets", "agents", "agent_identities",
    "ip_geo", "alert_log", "alert_status_changes", "attack_techniques",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {TABLES}")
    return spark.read.parquet(table_path(data_dir, name))


def sec_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sec_events")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def syslog_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "syslog_packets")


def agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agents")


def agent_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_identities")


def ip_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_geo")


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_log")


def alert_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_status_changes")


def attack_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attack_techniques")
