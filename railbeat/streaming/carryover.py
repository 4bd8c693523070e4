"""Streaming metrics and alerts that maintain state across micro-batches."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.headways.arrivals import (
    ROW_COLUMNS,
    get_arrivals,
    get_first_listings,
    classify_late_rows,
    with_lateness,
)
from railbeat.headways.metrics import headway_metrics, get_latest_rows, scorable_metrics
from railbeat.headways.rolling import MEASURES
from railbeat.model import PAIR_KEY
from railbeat.operators.joins import join_null_safe
from railbeat.operators.skew import HotKeys
from railbeat.parameters import DEFAULT_CHECK, GapCheckConfig
from railbeat.reports.gap_alerts import ALERT_COLUMNS, is_alert
from railbeat.sources.dated import (
    EPOCH_HOUR,
    collect_hour_partitions,
    with_hour_partition,
)
from railbeat.sources.folders import cached
from railbeat.sources.tables import AppendTable, VersionedTable, union_with_stored
from railbeat.streaming.jobs import MicroBatchJob


class StatefulSeriesJob(MicroBatchJob):
    """Base class for per-pair processing of a departure stream ordered by `ingest_ts`.

    On-time rows only extend their series, so their results never need recomputing. The only state
    required is `tails`, which holds the last few rows of each pair.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.tails = VersionedTable(spark, f"{path}/tails")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_arrivals(stream_df)

    def process(self, batch_df: DataFrame, commit: int) -> None:
        hot_keys = HotKeys.find(batch_df, PAIR_KEY)
        with cached(
            with_lateness(union_with_stored(batch_df, self.tails, commit), hot_keys)
        ) as flagged_df:
            self.emit(flagged_df, hot_keys, commit)
            self.tails.replace(
                get_latest_rows(flagged_df.filter("NOT is_late").select(*ROW_COLUMNS)),
                commit,
            )

    @abstractmethod
    def emit(self, flagged_df: DataFrame, hot_keys: HotKeys, commit: int) -> None:
        """Write a batch's output. `flagged_df` includes the `tails` rows, with a null `written`."""


class IncrementalMetrics(StatefulSeriesJob):
    """Append metrics for on-time rows to `metrics` and route late rows to `late`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.metrics = AppendTable(spark, f"{path}/metrics")
        self.late = AppendTable(spark, f"{path}/late")

    def emit(self, flagged_df: DataFrame, hot_keys: HotKeys, commit: int) -> None:
        self.late.append(
            flagged_df.filter("is_late").select(*ROW_COLUMNS, "behind_sec"), commit
        )
        metrics_df = headway_metrics(flagged_df.filter("NOT is_late"), hot=hot_keys)
        new_df = metrics_df.filter(F.col("written").isNotNull())
        self.metrics.append(new_df.select(*ROW_COLUMNS, *MEASURES), commit)


class GapAlerts(StatefulSeriesJob):
    """Append each alert once, in the micro-batch containing its row. Late rows never alert."""

    def __init__(
        self, spark: SparkSession, path: str, check: GapCheckConfig = DEFAULT_CHECK
    ) -> None:
        super().__init__(spark, path)
        self.check = check
        self.alerts = AppendTable(spark, f"{path}/alerts")

    def emit(self, flagged_df: DataFrame, hot_keys: HotKeys, commit: int) -> None:
        metrics_df = scorable_metrics(
            flagged_df.filter("NOT is_late").select(*ROW_COLUMNS, "written"),
            hot=hot_keys,
        )
        new_df = metrics_df.filter(F.col("written").isNotNull())
        self.alerts.append(
            new_df.filter(is_alert(self.check)).select(*ALERT_COLUMNS), commit
        )


class LateDepartures(StatefulSeriesJob):
    """Append late rows to `late`, classified as duplicates or previously missed departures.

    Lateness is unbounded, so `seen` retains distinct departure times indefinitely, partitioned by
    hour. A batch reads only the partitions it has rows in and rewrites only those with new times.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.seen = VersionedTable(spark, f"{path}/seen", partition_by=EPOCH_HOUR)
        self.late = AppendTable(spark, f"{path}/late")

    def emit(self, flagged_df: DataFrame, hot_keys: HotKeys, commit: int) -> None:
        join_keys = ["dep_ts", *PAIR_KEY]
        new_df = flagged_df.filter(F.col("written").isNotNull())
        with cached(with_hour_partition(get_first_listings(new_df))) as listings_df:
            seen_df = union_with_stored(
                listings_df.limit(0),
                self.seen,
                commit,
                only=collect_hour_partitions(listings_df),
            )
            duplicates_df = join_null_safe(seen_df, listings_df, join_keys, "left_semi")
            self.late.append(
                classify_late_rows(
                    flagged_df, listings_df.unionByName(duplicates_df), hot_keys
                ),
                commit,
            )

            unseen_df = join_null_safe(listings_df, seen_df, join_keys, "left_anti")
            updated_df = union_with_stored(
                unseen_df, self.seen, commit, only=collect_hour_partitions(unseen_df)
            )
            self.seen.write(updated_df.hint("rebalance", EPOCH_HOUR), commit)
