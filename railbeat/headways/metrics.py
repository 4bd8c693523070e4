"""Compute headway metrics from a departures table.

Functions that retain duplicate listings use a single window for non-skewed series and delegate hot
keys to `hot_series`. They detect hot keys eagerly when called, unless `hot` is provided.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.functions.clock import local_time
from railbeat.headways import hot_series
from railbeat.headways.rolling import MEASURES, PER_PAIR, PER_WRITE, RollingConfig
from railbeat.model import PAIR_KEY
from railbeat.operators.ranking import top_n_per_group
from railbeat.operators.skew import HotKeys, Plan
from railbeat.sources.dated import filter_departures_since, get_history_before

# Departure columns retained in a metrics table.
METRIC_KEYS = ("row_id", *PAIR_KEY, "dep_ts", "snapshot_ts")


def _full_series_plan(rolling: RollingConfig, hot: HotKeys) -> Plan:
    return hot.by_key(
        partial(rolling.add_measures, series=rolling.series("row_id")), rolling.by
    )


def headway_metrics(
    departures: DataFrame, rolling: RollingConfig = PER_PAIR, hot: HotKeys | None = None
) -> DataFrame:
    """Add metrics to every row, ordering each series by `dep_ts` and then the unique `row_id`."""
    hot = hot or HotKeys.find(departures, rolling.by)
    return hot.apply(
        departures,
        ordinary=_full_series_plan(rolling, hot),
        hot=partial(hot_series.all_rows, rolling=rolling, tasks=hot.tasks),
    ).drop("headway_sec")


def scorable_metrics(
    departures: DataFrame, rolling: RollingConfig = PER_PAIR, hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows of `headway_metrics` with a positive rolling mean, including `headway_sec`.

    Only these rows can be anomalies or raise alerts, and excluding the rest avoids a join.
    """
    hot = hot or HotKeys.find(departures, rolling.by)
    return hot.apply(
        departures,
        ordinary=_full_series_plan(rolling, hot),
        hot=partial(hot_series.leading_rows, rolling=rolling),
    ).filter(F.col("roll_mean") > 0)


def weighted_metrics(
    departures: DataFrame, rolling: RollingConfig = PER_PAIR, hot: HotKeys | None = None
) -> DataFrame:
    """Compute metrics without row IDs. Each output row represents `weight` input rows."""

    def compute_per_row(rows: DataFrame) -> DataFrame:
        metrics = rolling.add_measures(rows, rolling.series("dep_ts"))
        return metrics.withColumn("weight", F.lit(1).cast("long"))

    hot = hot or HotKeys.find(departures, rolling.by)
    times = departures.select(*rolling.by, "dep_ts")
    default_plan = hot.by_key(compute_per_row, rolling.by)
    return hot.apply(
        times, default_plan, partial(hot_series.weighted_rows, rolling=rolling)
    )


def numbered_metrics(
    departures: DataFrame, rolling: RollingConfig = PER_PAIR, hot: HotKeys | None = None
) -> DataFrame:
    """Compute metrics for rows without IDs, numbered in `seq` by `dep_ts` and `snapshot_ts`."""

    def compute_per_row(rows: DataFrame) -> DataFrame:
        window = rolling.series("snapshot_ts")
        numbered = rows.withColumn("seq", F.row_number().over(window))
        return rolling.add_measures(numbered, window)

    hot = hot or HotKeys.find(departures, rolling.by)
    listings = departures.select(*rolling.by, "dep_ts", "snapshot_ts")
    default_plan = hot.by_key(compute_per_row, rolling.by)
    metrics = hot.apply(
        listings, default_plan, partial(hot_series.numbered_rows, rolling=rolling)
    )
    return metrics.select(
        *rolling.by,
        F.col("seq").cast("long"),
        "dep_ts",
        *MEASURES,
        "snapshot_ts",
        local_time(F.col("snapshot_ts")).alias("snapshot_dt"),
    )


def recent_write_metrics(departures: DataFrame, since: int) -> DataFrame:
    """Compute metrics independently for each write containing a departure at or after `since`."""
    writes = filter_departures_since(departures, since).select("ingest_ts").distinct()
    min_ingest_micros = writes.agg(F.min(F.unix_micros("ingest_ts"))).first()[0]
    recent_rows = departures.filter(
        F.col("ingest_ts") >= F.timestamp_micros(F.lit(min_ingest_micros).cast("long"))
    )
    rows = recent_rows.select("row_id", *PER_WRITE.by, "dep_ts").join(
        writes, "ingest_ts", "left_semi"
    )
    return headway_metrics(rows, PER_WRITE, HotKeys.find(recent_rows, PER_WRITE.by))


def distinct_metrics(
    departures: DataFrame, rolling: RollingConfig = PER_PAIR
) -> DataFrame:
    """Compute metrics on each series' distinct departure times, ignoring null times and keys."""
    return rolling.measure_times(departures.select(*rolling.by, "dep_ts").dropna())


def anomalies(departures: DataFrame, rolling: RollingConfig = PER_PAIR) -> DataFrame:
    """Return the distinct departure times whose headway is anomalously long or short."""
    return distinct_metrics(departures, rolling).filter("anomaly").drop("anomaly")


def get_latest_rows(
    departures: DataFrame, rolling: RollingConfig = PER_PAIR
) -> DataFrame:
    """Return the latest `rolling.depth` rows per series, the lookback needed by subsequent rows."""
    latest_first = [F.desc("dep_ts"), F.desc("row_id")]
    return top_n_per_group(
        departures, rolling.by, latest_first, rolling.depth, "_age"
    ).drop("_age")


def recent_with_history(departures: DataFrame, since: int) -> DataFrame:
    """Return the ID, pair key and `dep_ts` of rows at or after `since`, plus lookback rows."""
    columns = ["row_id", *PAIR_KEY, "dep_ts"]
    history = get_latest_rows(
        get_history_before(departures, since, PER_PAIR.depth).select(columns)
    )
    return (
        filter_departures_since(departures, since).select(columns).unionByName(history)
    )
