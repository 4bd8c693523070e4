"""Data freshness checks based on the age of the latest stored departure.

Departures are announced ahead of time, so the lag of a healthy store is often negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.functions.clock import MINUTE, ceil_epoch_second, iso_text
from railbeat.functions.exact import format_one_decimal, round_exact
from railbeat.model import PAIR_KEY
from railbeat.operators.series import scan_series
from railbeat.parameters import FRESHNESS_THRESHOLD, HEALTH_THRESHOLD
from railbeat.sources.dated import filter_latest_partitions

# Sentinel lag reported when there is no departure timestamp to compare against.
UNKNOWN_LAG_MIN = 9999.0


def lag_minutes(check_ts: Column, latest_ts: Column) -> Column:
    """Return the unrounded minutes from `latest_ts` to `check_ts`."""
    return (check_ts.cast("double") - latest_ts) / MINUTE


def lag_or_unknown(check_ts: Column, latest_ts: Column) -> Column:
    """Return `lag_minutes`, or `UNKNOWN_LAG_MIN` if it is null."""
    return F.coalesce(lag_minutes(check_ts, latest_ts), F.lit(UNKNOWN_LAG_MIN))


def latest_departure(departures: DataFrame) -> DataFrame:
    """Return exactly one row: the latest `dep_ts` with its station and route, or nulls if none."""
    columns = ["dep_ts", *PAIR_KEY]
    timestamped = departures.filter(F.col("dep_ts").isNotNull()).select(columns)
    latest = timestamped.orderBy(columns, ascending=False).limit(1)
    return latest.agg(*[F.max(name).alias(name) for name in columns])


def health(
    departures: DataFrame, now: int, threshold_min: int = HEALTH_THRESHOLD.default
) -> DataFrame:
    """Return one row with the store's freshness status, lag and latest departure."""
    lag = lag_or_unknown(F.lit(now), F.col("dep_ts"))
    return latest_departure(filter_latest_partitions(departures, now)).select(
        (lag <= threshold_min).alias("healthy"),
        round_exact(lag, 1).alias("lag_min"),
        "*",
    )


def with_verdict(
    checks: DataFrame, threshold_min: int = FRESHNESS_THRESHOLD.default
) -> DataFrame:
    """Add `verdict`, `newest_iso`, `lag_min` and `message` from `check_ts` and `newest_dep_ts`."""
    FRESHNESS_THRESHOLD.check(threshold_min)
    lag = lag_minutes(F.col("check_ts"), F.col("newest_dep_ts"))
    is_fresh = lag <= threshold_min
    result_columns = {
        "verdict": F.when(is_fresh, "ok").when(~is_fresh, "stale").otherwise("empty"),
        "newest_iso": iso_text(F.col("newest_dep_ts")),
        "lag_min": round_exact(lag, 1),
    }
    stale_message = F.format_string(
        f"Stale store: the newest departure, %s, is %s minutes old (threshold {threshold_min}).",
        "newest_iso",
        format_one_decimal(lag),
    )
    verdict = F.col("verdict")
    message = F.when(verdict == "stale", stale_message).when(
        verdict == "empty", "There are no departures."
    )
    return checks.withColumns(result_columns).withColumn("message", message)


def latest_departure_per_check(
    departures: DataFrame, check_times: Sequence[int]
) -> DataFrame:
    """Return the table-wide `newest_dep_ts` for each entry in a short list of `check_times`."""
    check_ts = F.explode(F.lit(list(check_times)).cast("array<bigint>"))
    latest = filter_latest_partitions(departures, min(check_times)).agg(
        F.max("dep_ts").alias("newest_dep_ts")
    )
    return latest.withColumn("check_ts", check_ts)


def latest_departure_as_of(departures: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the `newest_dep_ts` among the rows ingested as of each distinct `check_ts`."""
    ingest_events = departures.select(
        ceil_epoch_second("ingest_ts").alias("check_ts"), "dep_ts"
    )
    timeline = (
        checks.select("check_ts", F.lit(True).alias("asked"))
        .unionByName(ingest_events, allowMissingColumns=True)
        .groupBy("check_ts")
        .agg(F.max("dep_ts").alias("dep_ts"), F.max("asked").alias("asked"))
        .withColumn("store", F.lit(0))
    )
    with_running_max = scan_series(
        timeline, ["store"], "check_ts", maxima={"earlier": "dep_ts"}
    )
    latest_ts = F.greatest("earlier", "dep_ts").alias("newest_dep_ts")
    return with_running_max.filter("asked").select("check_ts", latest_ts)


def station_freshness(
    departures: DataFrame, now: int, threshold_min: int = FRESHNESS_THRESHOLD.default
) -> DataFrame:
    """Check freshness per station-route pair, so that active feeds cannot mask a stale one."""
    FRESHNESS_THRESHOLD.check(threshold_min)
    return (
        departures.groupBy(*PAIR_KEY)
        .agg(
            *[F.max(name).alias(f"newest_{name}") for name in ("dep_ts", "snapshot_ts")]
        )
        .withColumn("lag_min", lag_or_unknown(F.lit(now), F.col("newest_dep_ts")))
        .withColumn("ok", F.col("lag_min") <= threshold_min)
    )
