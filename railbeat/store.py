"""Operational store for the raw archive, departures, and metrics computed at ingestion."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.feed.messages import flatten
from railbeat.headways.metrics import numbered_metrics
from railbeat.model import SUBWAY_SUFFIXES
from railbeat.operators.skew import NEVER_HOT_ROWS, HotKeys
from railbeat.sources.dated import DATE, with_date_partition
from railbeat.sources.folders import cached
from railbeat.sources.inputs import table_path
from railbeat.sources.tables import AppendTable


@contextmanager
def _write_in_background(spark: SparkSession, write: Callable) -> Iterator[Callable]:
    """Run `write` in a background thread and yield a function that awaits it. Errors propagate."""
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(inheritable_thread_target(spark)(write))
        yield future.result
        future.result()


class Store:
    """The archive, departures and metrics tables. Other jobs use `path` as their `data_dir`.

    Departures and metrics are partitioned by date so lookback queries can prune older partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, suffixes: Sequence[str] = SUBWAY_SUFFIXES
    ) -> None:
        self.suffixes = suffixes
        self.archive = AppendTable(spark, table_path(path, "raw_snapshots"))
        self.departures = AppendTable(
            spark, table_path(path, "departures"), partition_by=DATE
        )
        self.metrics = AppendTable(
            spark, table_path(path, "metrics"), partition_by=DATE
        )

    def add(self, messages_df: DataFrame, commit: int) -> None:
        """Archive timestamped messages, flatten them to departures and compute per-batch metrics.

        Messages are read and parsed once, and the writes overlap. The archive commits first so the
        other tables can always be rebuilt from it. Retrying a commit runs only the missing writes.
        """
        write_archive = partial(
            self.archive.append_with_ids, messages_df, "archive_id", commit
        )
        with cached(messages_df), _write_in_background(
            messages_df.sparkSession, write_archive
        ) as wait:
            self._derive(messages_df, commit, wait)

    def _derive(
        self, messages_df: DataFrame, commit: int, wait_for_archive: Callable
    ) -> None:
        with cached(
            with_date_partition(flatten(messages_df, self.suffixes, keep=["ingest_ts"]))
        ) as departures_df:
            hot_keys = HotKeys() if departures_df.count() <= NEVER_HOT_ROWS else None
            wait_for_archive()
            write_departures = partial(
                self.departures.append_with_ids, departures_df, "row_id", commit
            )
            with _write_in_background(messages_df.sparkSession, write_departures):
                self.metrics.append(
                    with_date_partition(numbered_metrics(departures_df, hot=hot_keys)),
                    commit,
                )

    def settle(self) -> int:
        """Recover any partial commit from a previous writer and return the next commit number."""
        last_commit = self.archive.next_commit() - 1
        if last_commit >= 0 and not (
            self.departures.has(last_commit) and self.metrics.has(last_commit)
        ):
            self._derive(
                self.archive.read_commit(last_commit),
                last_commit,
                wait_for_archive=lambda: None,
            )
        return last_commit + 1

    def contents(self) -> DataFrame:
        """Return the row count and departure time range for each table and station."""
        archive_df = self.archive.read().withColumn("sink", F.lit("archive"))
        departures_df = self.departures.read().withColumn("sink", F.lit("departures"))
        metrics_df = self.metrics.read().withColumn("sink", F.lit("metrics"))
        return (
            archive_df.unionByName(departures_df, allowMissingColumns=True)
            .unionByName(metrics_df, allowMissingColumns=True)
            .groupBy("sink", "station_uri")
            .agg(
                F.count("*").alias("row_count"),
                F.min("dep_ts").alias("first_dep_ts"),
                F.max("dep_ts").alias("last_dep_ts"),
            )
        )
