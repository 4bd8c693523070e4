"""Default report time and I/O helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railbeat.functions.clock import DAY
from railbeat.headways.metrics import recent_write_metrics
from railbeat.sources.folders import new_workspace_path
from railbeat.sources.inputs import read_table, repartition_if_small
from railbeat.store import Store

# Default as-of time in epoch seconds (2025-11-03 14:00 UTC). Pass `now` to a job to override it.
REPORT_CLOCK = 1762178400

WEEK = 7 * DAY


def _read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, table_name), data_dir, table_name
    )


def departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the departure history, with one row per subway departure listed in a snapshot."""
    return read_table(spark, data_dir, "departures")


def load_metrics(spark: SparkSession, data_dir: str, since: int) -> DataFrame:
    """Read the store's metrics table, or compute metrics from `since` onward if it is missing."""
    table = Store(spark, data_dir).metrics
    if table.exists():
        return table.read()
    return recent_write_metrics(departures(spark, data_dir), since)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot topic's records."""
    return _read_text_table(spark, data_dir, "snapshot_messages")


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed poll log."""
    return _read_text_table(spark, data_dir, "feed_polls")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw message archive."""
    return _read_text_table(spark, data_dir, "raw_snapshots")


def output_dir(spark: SparkSession, out: str | None) -> str:
    """Return the job's output directory, defaulting to a new workspace path."""
    return out or new_workspace_path(spark, "job")
