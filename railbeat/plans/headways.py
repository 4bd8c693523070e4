"""Jobs that compute headway and gap metrics over the full departure history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.feed.messages import flatten
from railbeat.functions.clock import DAY, HOUR
from railbeat.headways import baselines, disruptions, metrics, service, trends
from railbeat.headways.gaps import (
    gaps,
    exclude_closures,
    long_gaps,
    median_alerts,
    select_departure_times,
)
from railbeat.headways.rolling import RollingConfig
from railbeat.model import PAIR_KEY, PLATFORM_KEY, SURFACE_SUFFIXES
from railbeat.plans.common import REPORT_CLOCK, WEEK, departures, output_dir, records
from railbeat.sources.inputs import read_table
from railbeat.sources.tables import VersionedTable


def headway_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each row's headway, rolling mean and standard deviation, z-score and anomaly flag."""
    table = VersionedTable(spark, f"{output_dir(spark, out)}/metrics")
    departures_df = departures(spark, data_dir).select(*metrics.METRIC_KEYS)
    return table.replace(metrics.headway_metrics(departures_df))


def anomalous_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with anomalous headways, computed without deduplicating departures."""
    departures_df = departures(spark, data_dir).select(*PAIR_KEY, "dep_ts", "row_id")
    return metrics.scorable_metrics(departures_df).filter("anomaly").drop("anomaly")


def headway_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous headways, deduplicating departures to avoid distorting the statistics."""
    return metrics.anomalies(departures(spark, data_dir))


def platform_headway_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway metrics per platform, so trains in the other direction cannot mask a gap."""
    platform_config = RollingConfig(by=PLATFORM_KEY)
    return metrics.distinct_metrics(departures(spark, data_dir), platform_config).drop(
        "headway_sec"
    )


def service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds between consecutive distinct departure times per station-route pair."""
    return gaps(departures(spark, data_dir))


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways with rolling mean and standard deviation over each pair's distinct times."""
    return metrics.distinct_metrics(departures(spark, data_dir)).drop("z", "anomaly")


def surface_route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap statistics for the bus and streetcar routes excluded by the subway filter."""
    return service.gap_statistics(flatten(records(spark, data_dir), SURFACE_SUFFIXES))


def hourly_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listings, departures and gaps per station-route pair and UTC hour with service."""
    listings_df = select_departure_times(departures(spark, data_dir)).withColumn(
        "listings", F.lit(1)
    )
    return service.summarise_hourly_gaps(service.count_listings_per_second(listings_df))


def hourly_service_grid(
    spark: SparkSession, data_dir: str, now: int = REPORT_CLOCK
) -> DataFrame:
    """Build a dense hourly series per pair for the last week, including hours without service."""
    return service.build_hourly_grid(
        departures(spark, data_dir), now - WEEK, WEEK // HOUR
    )


def daily_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily headway variability and the resulting excess wait time."""
    return service.daily_regularity(departures(spark, data_dir))


def longest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest gaps per route and day."""
    return service.longest_gaps(departures(spark, data_dir))


def rolling_median_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps reaching twice the rolling median, a baseline robust to a single outlier."""
    return median_alerts(departures(spark, data_dir))


def historical_baseline(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the baseline gap for each station-route pair and local hour of the day."""
    table = VersionedTable(spark, f"{output_dir(spark, out)}/baseline")
    baseline_df = baselines.hourly_baseline(gaps(departures(spark, data_dir)))
    return table.replace(baseline_df).drop("sample")


def baseline_deviations(
    spark: SparkSession, data_dir: str, now: int = REPORT_CLOCK
) -> DataFrame:
    """Score the last day's gaps against a baseline of earlier days, by pair and local hour."""
    gaps_df = gaps(departures(spark, data_dir))
    is_recent = F.col("dep_ts") >= now - DAY
    baseline_df = baselines.hourly_baseline(gaps_df.filter(~is_recent))
    return baselines.score_gaps(gaps_df.filter(is_recent), baseline_df).drop("start_ts")


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's baseline gap, repeating 3-sigma clipping until no outliers remain."""
    return baselines.clipped_baseline(gaps(departures(spark, data_dir)))


def smoothed_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted moving average of gaps over each pair's full history."""
    return trends.smoothed_headways(gaps(departures(spark, data_dir)))


def headway_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained headway increases that a rolling mean baseline would mask."""
    return trends.detect_drift(gaps(departures(spark, data_dir)))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group closely spaced anomalies into episodes so that operators get one alert per episode."""
    return disruptions.group_anomaly_episodes(
        metrics.anomalies(departures(spark, data_dir))
    )


def route_wide_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with concurrent long gaps at three or more stations on a route."""
    return disruptions.find_route_wide_gaps(
        exclude_closures(long_gaps(departures(spark, data_dir)))
    )


def disruption_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster long gaps into disruptions where they overlap along a route or at an interchange."""
    return disruptions.disruption_clusters(
        exclude_closures(long_gaps(departures(spark, data_dir)))
    )


def confirm_long_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether one snapshot listed both ends of each long gap, to rule out polling outages."""
    departures_df = departures(spark, data_dir)
    return disruptions.confirm_gaps(long_gaps(departures_df), departures_df)


def evaluate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each route's anomaly flags against staff-reported incidents."""
    incidents_df = read_table(spark, data_dir, "incident_reports")
    return disruptions.evaluate_anomalies(
        metrics.anomalies(departures(spark, data_dir)), incidents_df
    )
