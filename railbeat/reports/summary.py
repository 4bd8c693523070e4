"""Headway summary statistics: count, mean, 95th percentile and gap rate, all computed exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.functions.clock import MINUTE, local_date
from railbeat.functions.exact import round_exact
from railbeat.headways.counted import compute_weighted_headways
from railbeat.operators.filters import matches_stations_and_routes
from railbeat.operators.histograms import histogram, percentile
from railbeat.parameters import SUMMARY_LOOKBACK, NameFilter
from railbeat.sources.dated import filter_departures_since


def summarise_headways(headways: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise weighted headways per group. A gap is a headway of at least twice the mean."""
    headway = F.col("hundredths")
    count = F.col("group_weight")
    total = F.col("group_total")
    is_gap = (headway > 0) & (headway * count >= 2 * total)
    return (
        histogram(headways, by, "hundredths")
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.max(count)).alias("headway_count"),
            F.max(total / (count * 100)).alias("avg_mins"),
            (percentile("hundredths", 95) / 100).alias("p95_mins"),
            (F.sum(F.col("weight") * is_gap.cast("int")) / F.max(count)).alias(
                "gap_rate"
            ),
        )
        .withColumn("gap_rate", round_exact(F.col("gap_rate"), 3))
    )


def headway_summary(
    departures: DataFrame,
    now: int,
    lookback_min: int = SUMMARY_LOOKBACK.default,
    stations: NameFilter = None,
    routes: NameFilter = None,
) -> DataFrame:
    """Return a one-row summary of the headways that end in or after the lookback window."""
    since = now - lookback_min * MINUTE
    return summarise_headways(
        compute_weighted_headways(
            departures.filter(matches_stations_and_routes(stations, routes)), since
        )
    )


def select_stored_headways(metrics: DataFrame, since: int) -> DataFrame:
    """Select metrics rows with a headway ending at or after `since`, adding it as `hundredths`."""
    recent = filter_departures_since(metrics, since).filter(
        F.col("headway_mins").isNotNull()
    )
    return recent.withColumn("hundredths", F.rint(F.col("headway_mins") * 100))


def summarise_stored_headways(
    metrics: DataFrame,
    now: int,
    lookback_min: int = SUMMARY_LOOKBACK.default,
    stations: NameFilter = None,
    routes: NameFilter = None,
) -> DataFrame:
    """Like `headway_summary`, but use the precomputed headways in a metrics table."""
    filtered = metrics.filter(matches_stations_and_routes(stations, routes))
    return summarise_headways(
        select_stored_headways(filtered, now - lookback_min * MINUTE)
    )


def build_daily_rollup(departures: DataFrame) -> DataFrame:
    """Summarise headways per local date at the station-route pair, route and network levels."""
    network_keys = ["local_date", "hundredths"]
    route_keys = [*network_keys, "route_uri"]
    pair_keys = [*route_keys, "station_uri"]
    scope = (
        F.when(F.grouping("route_uri") == 1, "network")
        .when(F.grouping("station_uri") == 1, "route")
        .otherwise("pair")
    )
    histograms = (
        compute_weighted_headways(departures, local_date=local_date(F.col("dep_ts")))
        .groupingSets([pair_keys, route_keys, network_keys], *pair_keys)
        .agg(F.sum("weight").alias("weight"), scope.alias("scope"))
    )
    return summarise_headways(
        histograms, ["local_date", "scope", "route_uri", "station_uri"]
    )
