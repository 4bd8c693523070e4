"""Recurring freshness and gap checks, triggered by new data or on a schedule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from railbeat.headways.metrics import recent_with_history
from railbeat.parameters import DEFAULT_CHECK, FRESHNESS_THRESHOLD, GapCheckConfig
from railbeat.reports.digest import (
    summarize_alerts,
    digest,
    digest_notification,
    format_headline,
)
from railbeat.reports.freshness import latest_departure_per_check, with_verdict
from railbeat.reports.gap_alerts import Watchlist, stored_gap_alerts
from railbeat.reports.notifications import build_notifications
from railbeat.reports.schedule import CheckIntervals
from railbeat.sources.tables import AppendTable, VersionedTable, union_with_stored
from railbeat.store import Store
from railbeat.streaming.jobs import MicroBatchJob

# Maps each of the store's running totals to the aggregate function that merges partial results.
_TOTAL_AGGREGATES = {"check_ts": F.max, "rows_stored": F.sum, "newest_dep_ts": F.max}


class PeriodicChecks(MicroBatchJob):
    """Store each micro-batch, check the store, log the result and notify about failed checks.

    Checks run at the trigger interval and use the latest ingestion time as the current time. That
    time never decreases, so the gap check only needs `recent` (the lookback window plus a few
    preceding rows) and its cost does not grow with the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        check: GapCheckConfig = DEFAULT_CHECK,
        threshold_min: int = FRESHNESS_THRESHOLD.default,
    ) -> None:
        super().__init__(spark, path)
        FRESHNESS_THRESHOLD.check(threshold_min)
        self.check = check
        self.threshold_min = threshold_min
        self.departures = AppendTable(spark, f"{path}/departures")
        self.recent = VersionedTable(spark, f"{path}/recent")
        self.log = AppendTable(spark, f"{path}/log")
        self.alerts = AppendTable(spark, f"{path}/alerts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def process(self, batch_df: DataFrame, commit: int) -> None:
        appended_df = self.departures.append(batch_df, commit)
        totals = self._store_totals(appended_df, commit)
        if not totals.grown and self.log.exists(before=commit):
            return
        now = totals.check_ts or 0

        combined_df = union_with_stored(appended_df, self.recent, commit)
        recent_df = self.recent.replace(
            recent_with_history(combined_df, self.check.since(now)), commit
        )
        summary_df = summarize_alerts(
            Watchlist.of(recent_df, now, self.check).alerts(recent_df)
        )
        total_cols = [
            F.lit(totals[name]).cast("long").alias(name) for name in _TOTAL_AGGREGATES
        ]
        results_df = with_verdict(
            summary_df.select(*total_cols, "alerts"), self.threshold_min
        )

        # An empty first batch has nothing to log, but still creates the tables.
        logged_df = self.log.append(results_df.filter(F.lit(totals.grown)), commit)
        freshness_alerts_df = build_notifications(
            logged_df, "freshness", F.col("message")
        )
        gap_alerts_df = build_notifications(
            logged_df, "gap", format_headline(self.check)
        )
        self.alerts.append(
            freshness_alerts_df.unionByName(gap_alerts_df).coalesce(1), commit
        )

    def _store_totals(self, appended_df: DataFrame, commit: int) -> Row:
        """Merge the batch into the last logged totals. `grown` indicates whether it added rows."""
        partials_df = appended_df.agg(
            F.unix_seconds(F.max("ingest_ts")), F.count("*"), F.max("dep_ts")
        )
        previous_commit = self.log.last_commit(before=commit)
        if previous_commit is not None:
            partials_df = partials_df.union(
                self.log.read_commit(previous_commit).select(*_TOTAL_AGGREGATES)
            )
        agg_exprs = [
            agg_fn(name).alias(name) for name, agg_fn in _TOTAL_AGGREGATES.items()
        ]
        return (
            partials_df.toDF(*_TOTAL_AGGREGATES)
            .agg(*agg_exprs, (F.min("rows_stored") > 0).alias("grown"))
            .first()
        )


def read_clock_stream(spark: SparkSession) -> DataFrame:
    """Return a rate stream that emits one `timestamp` per second of wall-clock time."""
    return spark.readStream.format("rate").option("numPartitions", 1).load()


class StoreMonitor(MicroBatchJob):
    """Monitor a store written by another job, using a `timestamp` stream as the clock.

    Each check runs at multiples of its interval, and missed runs collapse into one. Because checks
    are clock-driven, they still notify when the feed or the ingest job has stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        store: Store,
        check: GapCheckConfig = DEFAULT_CHECK,
        threshold_min: int = FRESHNESS_THRESHOLD.default,
        intervals: CheckIntervals = CheckIntervals(),
    ) -> None:
        super().__init__(spark, path)
        FRESHNESS_THRESHOLD.check(threshold_min)
        self.store = store
        self.check = check
        self.threshold_min = threshold_min
        self.cadence = intervals
        self.alerts = AppendTable(spark, f"{path}/alerts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(F.unix_seconds("timestamp").alias("now"))

    def process(self, batch_df: DataFrame, commit: int) -> None:
        start_ts, now = batch_df.agg(F.min("now"), F.max("now")).first()
        if now is None:
            return
        intervals = {
            self.staleness: self.cadence.freshness_sec,
            self.gaps: self.cadence.gap_sec,
        }
        if alert_dfs := [
            check(now)
            for check, interval in intervals.items()
            if now - now % interval >= start_ts
        ]:
            self.alerts.append(reduce(DataFrame.unionByName, alert_dfs), commit)

    def gaps(self, now: int) -> DataFrame:
        """Run the gap check as of `now` and return its notification, if any."""
        if not (self.store.departures.exists() and self.store.metrics.exists()):
            return self.staleness(now).limit(0)
        departures_df = self.store.departures.read()
        alerts_df = stored_gap_alerts(
            departures_df, self.store.metrics.read(), now, self.check
        )
        digest_df = digest(alerts_df.withColumnRenamed("seq", "row_id"), self.check)
        return digest_notification(digest_df, now)

    def staleness(self, now: int) -> DataFrame:
        """Run the freshness check as of `now` and return its notification, if any."""
        table = self.store.departures
        departures_df = (
            table.read() if table.exists() else self.spark.range(0).toDF("dep_ts")
        )
        results_df = with_verdict(
            latest_departure_per_check(departures_df, [now]), self.threshold_min
        )
        return build_notifications(results_df, "freshness", F.col("message"))
