"""Gap check: detect recent abnormal headways at the specified or busiest stations and routes."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.functions.exact import meets_threshold
from railbeat.headways.metrics import (
    headway_metrics,
    recent_with_history,
    scorable_metrics,
)
from railbeat.model import PAIR_KEY
from railbeat.operators.filters import matches_stations_and_routes, is_one_of
from railbeat.operators.ranking import top_n_per_group
from railbeat.operators.skew import NEVER_HOT_ROWS, HotKeys
from railbeat.parameters import DEFAULT_CHECK, GapCheckConfig, name_list
from railbeat.sources.dated import filter_departures_since

ALERT_COLUMNS = ("row_id", *PAIR_KEY, "dep_ts", "headway_mins", "roll_mean", "z")


def is_eligible() -> Column:
    """Return whether a metrics row has a headway and a non-null, non-zero rolling mean."""
    return F.col("headway_mins").isNotNull() & (F.zeroifnull("roll_mean") != 0)


def headway_to_mean_ratio() -> Column:
    """Return the ratio of a metrics row's headway to its rolling mean."""
    return F.try_divide("headway_mins", "roll_mean")


def is_alert(check: GapCheckConfig = DEFAULT_CHECK) -> Column:
    """Return whether a row is eligible and meets the z-score or ratio threshold; never null."""
    is_abnormal = meets_threshold(F.abs("z"), check.z_limit) | meets_threshold(
        headway_to_mean_ratio(), check.gap_factor
    )
    return is_eligible() & F.coalesce(is_abnormal, F.lit(False))


def pair_counts(departures: DataFrame, since: int) -> DataFrame:
    """Count the rows per station-route pair that depart at or after `since`."""
    return (
        filter_departures_since(departures, since)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("row_count"))
    )


def rank_busiest_pairs(
    counts: DataFrame, top_n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `top_n` pairs by `row_count`, overall or per group, with their `pair_rank`."""
    return top_n_per_group(
        counts, by, [F.desc("row_count"), *PAIR_KEY], top_n, "pair_rank"
    )


def top_pairs(
    departures: DataFrame, now: int, check: GapCheckConfig = DEFAULT_CHECK
) -> DataFrame:
    """Return the busiest pairs in the check's lookback window."""
    ranked = rank_busiest_pairs(pair_counts(departures, check.since(now)), check.top_n)
    return ranked.select("pair_rank", *PAIR_KEY, "row_count")


@dataclass(frozen=True, eq=False)
class Watchlist:
    """The stations and routes monitored by one gap check.

    The `covers` predicate matches the specified stations and routes or, if none are given, any top
    pair's station on any top pair's route. It is built from literals, so scans skip other stations.
    """

    check: GapCheckConfig
    since: int
    covers: Column
    in_top_pair: Column
    hot: HotKeys

    @classmethod
    def of(cls, departures: DataFrame, now: int, check: GapCheckConfig) -> Watchlist:
        """Build the watchlist, collecting at most 20 pairs (the `top_n` limit) to the driver."""
        since = check.since(now)
        if name_list(check.stations) or name_list(check.routes):
            is_selected = matches_stations_and_routes(check.stations, check.routes)
            hot_keys = HotKeys.find(
                filter_departures_since(departures.filter(is_selected), since), PAIR_KEY
            )
            return cls(check, since, is_selected, F.lit(False), hot_keys)

        busiest_pairs = top_pairs(departures, now, check).collect()
        station_filter, route_filter = (
            is_one_of(F.col(key), {pair[key] for pair in busiest_pairs})
            for key in PAIR_KEY
        )
        pair_filters = (
            F.col("station_uri").eqNullSafe(pair.station_uri)
            & F.col("route_uri").eqNullSafe(pair.route_uri)
            for pair in busiest_pairs
        )
        in_top_pair = reduce(operator.or_, pair_filters, F.lit(False))
        within_skew_threshold = all(
            pair.row_count <= NEVER_HOT_ROWS for pair in busiest_pairs
        )
        hot_keys = HotKeys() if within_skew_threshold else HotKeys.everything()
        return cls(check, since, station_filter & route_filter, in_top_pair, hot_keys)

    def alerts(self, departures: DataFrame) -> DataFrame:
        """Return the lookback window's alerts; `departures` must include the required history."""
        metrics = scorable_metrics(departures.filter(self.covers), hot=self.hot)
        alerts = filter_departures_since(metrics, self.since).filter(
            is_alert(self.check)
        )
        return alerts.select(*ALERT_COLUMNS, self.in_top_pair.alias("in_top_pair"))


def gap_alerts(
    departures: DataFrame, now: int, check: GapCheckConfig = DEFAULT_CHECK
) -> DataFrame:
    """Run the gap check on departures, computing metrics only for the rows it needs."""
    watchlist = Watchlist.of(departures, now, check)
    return watchlist.alerts(
        recent_with_history(departures.filter(watchlist.covers), watchlist.since)
    )


def stored_gap_alerts(
    departures: DataFrame,
    metrics: DataFrame,
    now: int,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Run the gap check on precomputed metrics and return the rows that trigger an alert."""
    watchlist = Watchlist.of(departures, now, check)
    return filter_departures_since(metrics, watchlist.since).filter(
        watchlist.covers & is_alert(check)
    )


def watched_metrics(
    departures: DataFrame,
    now: int,
    check: GapCheckConfig = DEFAULT_CHECK,
    top_only: bool = False,
) -> DataFrame:
    """Return recent metrics for the check's watchlist, or only for its top pairs if `top_only`."""
    watchlist = Watchlist.of(departures, now, check)
    filtered = departures.filter(
        watchlist.in_top_pair if top_only else watchlist.covers
    )
    metrics = headway_metrics(
        recent_with_history(filtered, watchlist.since), hot=watchlist.hot
    )
    return filter_departures_since(metrics, watchlist.since)
