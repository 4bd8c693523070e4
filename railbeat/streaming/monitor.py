"""Maintain a store of departures and run scheduled checks against it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from railbeat.headways.metrics import headway_metrics
from railbeat.headways.rolling import PER_WRITE
from railbeat.parameters import DEFAULT_CHECK, FRESHNESS_THRESHOLD, GapCheckConfig
from railbeat.reports.digest import format_headline
from railbeat.reports.notifications import build_notifications
from railbeat.reports.schedule import (
    CheckIntervals,
    run_freshness_checks,
    run_gap_checks,
)
from railbeat.sources.dated import DATE, filter_departures_since, with_date_partition
from railbeat.sources.inputs import table_path
from railbeat.sources.tables import AppendTable
from railbeat.streaming.jobs import MicroBatchJob


class CheckLog:
    """Results and notifications for a check that runs at each epoch second in `schedule`.

    Progress is read from the log itself, so retries and restarts never skip or duplicate a check.
    `run` receives the due check times and the most recent earlier result, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        schedule: range,
        run: Callable[[range, Row | None], DataFrame],
    ) -> None:
        self.name = name
        self._schedule = schedule
        self._run = run
        self.results = AppendTable(spark, f"{path}/log/{name}")
        self.alerts = AppendTable(spark, f"{path}/alerts/{name}")
        self._commits = self.results.next_commit()

    def _notify(self) -> DataFrame:
        logged_df = self.results.read_commit(self._commits - 1)
        self.alerts.append(
            build_notifications(logged_df, self.name, F.col("message")),
            self._commits - 1,
        )
        return logged_df

    def advance(self, now: int) -> None:
        """Run and log the checks that are due by `now` and not yet logged."""
        last_result = (
            self._notify().orderBy(F.desc("check_ts")).first()
            if self._commits
            else None
        )
        interval = self._schedule.step
        next_check_ts = (
            last_result.check_ts + interval if last_result else self._schedule.start
        )
        if check_times := range(
            next_check_ts, min(now + 1, self._schedule.stop), interval
        ):
            self.results.append(self._run(check_times, last_result), self._commits)
            self._commits += 1
            self._notify()


class MonitoredStore(MicroBatchJob):
    """Store departures and metrics from a stream ordered by `ingest_ts`, and run scheduled checks.

    Ingestion time drives the clock. Each check runs at its own interval from `start` to `end`,
    including periods with no data, and sees only the rows ingested by its scheduled time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: int,
        end: int,
        intervals: CheckIntervals = CheckIntervals(),
        check: GapCheckConfig = DEFAULT_CHECK,
        threshold_min: int = FRESHNESS_THRESHOLD.default,
    ) -> None:
        super().__init__(spark, path)
        FRESHNESS_THRESHOLD.check(threshold_min)
        self.check = check
        self.threshold_min = threshold_min
        self.departures = AppendTable(
            spark, table_path(path, "departures"), partition_by=DATE
        )
        self.metrics = AppendTable(
            spark, table_path(path, "metrics"), partition_by=DATE
        )
        self.freshness, self.gap = (
            CheckLog(spark, path, name, range(start, end + 1, interval), run)
            for name, interval, run in (
                ("freshness", intervals.freshness_sec, self._check_freshness),
                ("gap", intervals.gap_sec, self._check_gaps),
            )
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_date_partition(stream_df)

    def process(self, batch_df: DataFrame, commit: int) -> None:
        appended_df = self.departures.append(batch_df, commit)
        departure_times_df = appended_df.select("row_id", *PER_WRITE.by, "dep_ts", DATE)
        self.metrics.append(headway_metrics(departure_times_df, PER_WRITE), commit)
        max_ingest_ts = appended_df.agg(F.unix_seconds(F.max("ingest_ts"))).first()[0]
        if max_ingest_ts is not None:
            self.advance(max_ingest_ts)

    def advance(self, now: int) -> None:
        """Run the checks due by `now`. Call only after all rows ingested by then have arrived."""
        self.freshness.advance(now)
        self.gap.advance(now)

    def _check_freshness(
        self, check_times: range, last_result: Row | None
    ) -> DataFrame:
        departures_df = self.departures.read()
        if last_result and last_result.newest_dep_ts is not None:
            departures_df = filter_departures_since(
                departures_df, last_result.newest_dep_ts
            )
        results_df = run_freshness_checks(
            departures_df, check_times, self.threshold_min
        )
        return results_df.selectExpr(
            "check_ts", "verdict = 'ok' AS ok", "newest_dep_ts", "message"
        )

    def _check_gaps(self, check_times: range, last_result: Row | None) -> DataFrame:
        recent_df = filter_departures_since(
            self.metrics.read(), self.check.since(check_times.start)
        )
        results_df = run_gap_checks(
            recent_df.withColumn("weight", F.lit(1)), check_times, self.check
        )
        return results_df.select(
            "check_ts", "ok", "alerts", format_headline(self.check).alias("message")
        )

    def log(self) -> DataFrame:
        """Return one row for each check run so far."""
        freshness_df, gap_df = (
            check_log.results.read().select(
                F.lit(check_log.name).alias("check_name"), "*"
            )
            for check_log in (self.freshness, self.gap)
        )
        return freshness_df.unionByName(gap_df, allowMissingColumns=True).drop(
            "message"
        )
