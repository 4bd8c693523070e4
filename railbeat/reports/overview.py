"""Headway summaries and gap checks at network, station and route level, from stored metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.functions.clock import MINUTE
from railbeat.model import PAIR_KEY
from railbeat.parameters import DEFAULT_CHECK, GapCheckConfig
from railbeat.reports.gap_alerts import Watchlist, is_alert
from railbeat.reports.summary import select_stored_headways, summarise_headways
from railbeat.sources.dated import filter_departures_since

_SCOPE_COLUMNS = ["scope", "uri"]


def _explode_scopes(df: DataFrame) -> DataFrame:
    """Emit each row for the network scope, and for its station and route unless null or empty."""
    scopes = F.expr(
        "stack(3, 'network', '', 'station', station_uri, 'route', route_uri)"
    )
    return df.select("*", scopes.alias(*_SCOPE_COLUMNS)).filter(
        "scope = 'network' OR uri != ''"
    )


def build_overview(
    departures: DataFrame,
    metrics: DataFrame,
    now: int,
    summary_min: int,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Return one row per scope with its alerts and a summary of the last `summary_min` minutes.

    Station and route rows count all their alerts; the network row counts only watchlist alerts.
    """
    network = departures.sparkSession.range(1).select(F.lit("network"), F.lit(""))
    scopes = (
        _explode_scopes(departures.select(*PAIR_KEY).distinct())
        .select(_SCOPE_COLUMNS)
        .union(network)
    )
    headways = _explode_scopes(
        select_stored_headways(metrics, now - summary_min * MINUTE)
    )
    watchlist = Watchlist.of(departures, now, check)
    alerts = (
        _explode_scopes(
            filter_departures_since(metrics, watchlist.since).filter(is_alert(check))
        )
        .filter(watchlist.covers | (F.col("scope") != "network"))
        .groupBy(_SCOPE_COLUMNS)
        .agg(F.count("*").alias("alerts"), F.max("dep_ts").alias("last_alert_ts"))
    )
    return (
        scopes.distinct()
        .join(summarise_headways(headways, _SCOPE_COLUMNS), _SCOPE_COLUMNS, "left")
        .join(alerts, _SCOPE_COLUMNS, "left")
        .fillna(0, ["headway_count", "alerts"])
        .withColumn("uri", F.nullif("uri", F.lit("")))
    )
