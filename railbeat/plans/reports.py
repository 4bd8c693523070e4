"""Jobs that report on freshness, headways and gaps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.functions.clock import DAY, MINUTE
from railbeat.headways.metrics import weighted_metrics
from railbeat.headways.rolling import MEASURES, PER_WRITE
from railbeat.model import PAIR_KEY
from railbeat.parameters import (
    DEFAULT_CHECK,
    FRESHNESS_THRESHOLD,
    HEALTH_THRESHOLD,
    GapCheckConfig,
    NameFilter,
)
from railbeat.plans.common import (
    REPORT_CLOCK,
    WEEK,
    departures,
    output_dir,
    load_metrics,
)
from railbeat.reports import digest, estimates, freshness, schedule, summary, tuning
from railbeat.reports import gap_alerts as gap_check
from railbeat.reports.notifications import build_notifications, append_new_notifications
from railbeat.reports.overview import build_overview
from railbeat.reports.schedule import CheckIntervals
from railbeat.sources.folders import materialize
from railbeat.sources.tables import AppendTable, VersionedTable

_METRIC_COLUMNS = ("row_id", *PAIR_KEY, "dep_ts", *MEASURES)


def _notify(out: str | None, job_name: str, df: DataFrame, **settings: object) -> None:
    spark = df.sparkSession
    append_new_notifications(
        AppendTable(spark, f"{output_dir(spark, out)}/alerts/{job_name}"),
        df,
        repr(settings),
    )


def latest_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored departure."""
    return freshness.latest_departure(departures(spark, data_dir))


def health(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    threshold_min: int = HEALTH_THRESHOLD.default,
) -> DataFrame:
    """Return the data freshness status, lag and latest departure."""
    return freshness.health(departures(spark, data_dir), now, threshold_min)


def freshness_alert(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    check_times: Sequence[int] = (REPORT_CLOCK, REPORT_CLOCK + DAY),
    threshold_min: int = FRESHNESS_THRESHOLD.default,
) -> DataFrame:
    """Check freshness at each of `check_times` and notify if the table is stale or empty."""
    latest_df = freshness.latest_departure_per_check(
        departures(spark, data_dir), check_times
    )
    checks_df = materialize(freshness.with_verdict(latest_df, threshold_min))
    notifications_df = build_notifications(checks_df, "freshness", F.col("message"))
    _notify(out, "freshness", notifications_df, threshold_min=threshold_min)
    return checks_df.select("check_ts", "verdict", "newest_iso", "lag_min", "message")


def station_freshness(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    threshold_min: int = FRESHNESS_THRESHOLD.default,
) -> DataFrame:
    """Check data freshness for each station-route pair."""
    return freshness.station_freshness(departures(spark, data_dir), now, threshold_min)


def scheduled_freshness_checks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: int = REPORT_CLOCK,
    threshold_min: int = FRESHNESS_THRESHOLD.default,
) -> DataFrame:
    """Replay the last week's freshness checks at three-minute intervals and write notifications."""
    check_times = range(now - WEEK, now + 1, CheckIntervals.freshness_sec)
    departures_df = departures(spark, data_dir)
    checks_df = materialize(
        schedule.run_freshness_checks(departures_df, check_times, threshold_min)
    )
    notifications_df = build_notifications(checks_df, "freshness", F.col("message"))
    _notify(out, "scheduled_freshness", notifications_df, threshold_min=threshold_min)
    return checks_df.select("check_ts", "newest_dep_ts", "lag_min", "verdict")


def store_outages(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    threshold_min: int = FRESHNESS_THRESHOLD.default,
) -> DataFrame:
    """Group the last week's consecutive failed freshness checks into one row per outage."""
    check_times = range(now - WEEK, now + 1, CheckIntervals.freshness_sec)
    departures_df = departures(spark, data_dir)
    return schedule.find_outages(
        schedule.run_freshness_checks(departures_df, check_times, threshold_min)
    )


def scheduled_gap_checks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: int = REPORT_CLOCK,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Replay the last week's gap checks at five-minute intervals and write notifications."""
    check_times = range(now - WEEK, now + 1, CheckIntervals.gap_sec)
    metrics_df = weighted_metrics(departures(spark, data_dir), PER_WRITE)
    checks_df = materialize(schedule.run_gap_checks(metrics_df, check_times, check))
    notifications_df = build_notifications(
        checks_df, "gap", digest.format_headline(check)
    )
    _notify(out, "scheduled_gap", notifications_df, check=check)
    return checks_df


def headway_summary(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    lookback_min: int = 1440,
    stations: NameFilter = None,
    routes: NameFilter = None,
) -> DataFrame:
    """Return the headway count, mean, 95th percentile and gap rate for the lookback window."""
    return summary.headway_summary(
        departures(spark, data_dir), now, lookback_min, stations, routes
    )


def stored_headway_summary(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    lookback_min: int = 1440,
    stations: NameFilter = None,
    routes: NameFilter = None,
) -> DataFrame:
    """Summarize headways from stored metrics, computed per write batch during ingestion."""
    metrics_df = load_metrics(spark, data_dir, now - lookback_min * MINUTE)
    return summary.summarise_stored_headways(
        metrics_df, now, lookback_min, stations, routes
    )


def stored_gap_alerts(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Run the gap check on stored metrics, computed per write batch during ingestion."""
    metrics_df = load_metrics(spark, data_dir, check.since(now))
    alerts_df = gap_check.stored_gap_alerts(
        departures(spark, data_dir), metrics_df, now, check
    )
    return alerts_df.select(*PAIR_KEY, "dep_ts", "headway_mins", "roll_mean", "z")


def stored_overview(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    summary_min: int = 1440,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Summarize headways and gap alerts from stored metrics at network, station and route level."""
    metrics_df = load_metrics(
        spark, data_dir, min(now - summary_min * MINUTE, check.since(now))
    )
    return build_overview(
        departures(spark, data_dir), metrics_df, now, summary_min, check
    )


def _busiest_stations(departures_df: DataFrame, top_n: int) -> list[str]:
    counts_df = (
        departures_df.filter(F.col("station_uri") != "").groupBy("station_uri").count()
    )
    return [
        row.station_uri
        for row in counts_df.orderBy(F.desc("count"), "station_uri").take(top_n)
    ]


def hub_headway_summary(
    spark: SparkSession, data_dir: str, now: int = REPORT_CLOCK
) -> DataFrame:
    """Summarize the last three hours of headways at the station with the most stored rows."""
    departures_df = departures(spark, data_dir)
    return summary.headway_summary(
        departures_df, now, stations=_busiest_stations(departures_df, 1)
    )


def headway_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily headway summaries by station-route pair, route and network."""
    return summary.build_daily_rollup(departures(spark, data_dir))


def pair_counts(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Count rows per station-route pair in the lookback window (two hours by default)."""
    return gap_check.pair_counts(departures(spark, data_dir), check.since(now))


def top_pairs(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Return the busiest station-route pairs (by default, the top five in the last two hours)."""
    return gap_check.top_pairs(departures(spark, data_dir), now, check)


def top_pair_metrics(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Return recent metrics for the busiest station-route pairs only."""
    departures_df = departures(spark, data_dir)
    return gap_check.watched_metrics(departures_df, now, check, top_only=True).select(
        *_METRIC_COLUMNS
    )


def watched_metrics(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Return the metrics the gap check monitors: any top pair's station on any top pair's route."""
    return gap_check.watched_metrics(departures(spark, data_dir), now, check).select(
        *_METRIC_COLUMNS
    )


def gap_alerts(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Return recent abnormal headways for the busiest stations and routes, or those in `check`."""
    return gap_check.gap_alerts(departures(spark, data_dir), now, check)


def major_station_alerts(
    spark: SparkSession, data_dir: str, now: int = REPORT_CLOCK
) -> DataFrame:
    """Return the last day's gap alerts for the three stations with the most stored rows."""
    departures_df = departures(spark, data_dir)
    check = replace(
        DEFAULT_CHECK, lookback_min=1440, stations=_busiest_stations(departures_df, 3)
    )
    return gap_check.gap_alerts(departures_df, now, check).drop("in_top_pair")


def last_gap_alerts(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Return the ten most recent gap alerts, oldest first."""
    return digest.latest_alerts(gap_alerts(spark, data_dir, now, check))


def gap_alert_summary(
    spark: SparkSession,
    data_dir: str,
    now: int = REPORT_CLOCK,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Return a single row with the gap check status and alert count."""
    return digest.summarize_alerts(gap_alerts(spark, data_dir, now, check))


def gap_alert_digest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: int = REPORT_CLOCK,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Summarize the gap check in one notification with the alert count and ten latest alerts."""
    digest_df = digest.digest(
        materialize(gap_alerts(spark, data_dir, now, check)), check
    )
    _notify(out, "gap", digest.digest_notification(digest_df, now), check=check)
    return digest_df


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each route would raise across allowed z-score thresholds and gap factors."""
    return tuning.sweep_thresholds(departures(spark, data_dir))


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the departures that would be dropped per route at each allowed-lateness setting."""
    return tuning.sweep_allowed_lateness(departures(spark, data_dir))


def headway_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail headway quantiles per station-route pair over the full history."""
    return estimates.headway_quantiles(departures(spark, data_dir))


def trailing_p95(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write hourly summaries and derive each route's trailing one-day 95th percentile from them."""
    table = VersionedTable(spark, f"{output_dir(spark, out)}/hourly_summaries")
    summaries_df = table.replace(
        estimates.hourly_summaries(departures(spark, data_dir))
    )
    return estimates.trailing_p95(summaries_df)


def distinct_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct departure counts per route and day, and overall."""
    return estimates.distinct_departures(departures(spark, data_dir))
