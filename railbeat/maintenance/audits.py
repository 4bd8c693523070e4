"""Audits of the departures table: data quality, ingest latency and changes between snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railbeat.functions.clock import HOUR, MINUTE, floor_to
from railbeat.headways.metrics import headway_metrics
from railbeat.headways.rolling import PER_WRITE
from railbeat.model import DEPARTURE_KEY, PAIR_KEY
from railbeat.operators.columns import computed_once
from railbeat.operators.histograms import histogram, percentile
from railbeat.operators.runs import merge_runs, same_as_previous
from railbeat.operators.series import BLOCK_COL, block_index, with_next
from railbeat.operators.sizing import spread, task_count_for_rows
from railbeat.parameters import FRESHNESS_THRESHOLD

_CHANGES_SCHEMA = "STRUCT<previous_ts: LONG, kept: LONG, added: LONG, departed: LONG, withdrawn: LONG>"


def departure_quality(departures: DataFrame) -> DataFrame:
    """Count nulls, mislabelled rows and distinct departures and listings per station-route pair."""
    counters = {
        "row_count": F.count("*"),
        "null_dep": F.count_if(F.isnull("dep_ts")),
        "null_snapshot": F.count_if(F.isnull("snapshot_ts")),
        "null_stop": F.count_if(F.isnull("stop_uri")),
        "mislabelled": F.count_if(F.col("payload_uri") != F.col("station_uri")),
    }
    totals = [F.sum(name).alias(name) for name in counters]
    return (
        departures.groupBy(*DEPARTURE_KEY, "snapshot_ts")
        .agg(*[count.alias(name) for name, count in counters.items()])
        .groupBy(*DEPARTURE_KEY)
        .agg(*totals, F.count("*").alias("listings"))
        .groupBy(*PAIR_KEY)
        .agg(
            *totals,
            F.count("*").alias("distinct_departures"),
            F.sum("listings").alias("distinct_listings"),
        )
    )


def ingest_delays(
    departures: DataFrame, threshold_min: int = FRESHNESS_THRESHOLD.default
) -> DataFrame:
    """Summarise ingest latency in seconds, grouped by the UTC hour of the snapshot."""
    delays = departures.filter(F.col("snapshot_ts").isNotNull()).select(
        floor_to(F.col("snapshot_ts"), HOUR).alias("hour_start"),
        F.try_subtract(F.unix_seconds("ingest_ts"), "snapshot_ts").alias("delay"),
    )
    late_count = F.when(
        F.col("delay") > threshold_min * MINUTE, F.col("weight")
    ).otherwise(0)
    return (
        histogram(delays, ["hour_start"], "delay")
        .groupBy("hour_start")
        .agg(
            F.sum("weight").alias("row_count"),
            percentile("delay", 50).alias("p50_sec"),
            percentile("delay", 95).alias("p95_sec"),
            F.max("delay").alias("max_sec"),
            F.sum(late_count).alias("over_threshold"),
        )
    )


def write_boundary_effects(departures: DataFrame) -> DataFrame:
    """Compare metrics computed per write with metrics over the full history, for each route.

    Each write restarts its series, so its first rows have no headways or scores. It also misses
    intervening departures that belong to other writes.
    """
    df = departures.select("row_id", *PAIR_KEY, "dep_ts", "ingest_ts")
    full_metrics = headway_metrics(df).select(
        "row_id", "route_uri", "headway_mins", "anomaly"
    )
    per_write_metrics = headway_metrics(df, PER_WRITE).select(
        "row_id", F.struct("headway_mins", "anomaly").alias("apart")
    )
    headway = F.col("headway_mins")
    headway_per_write = F.col("apart.headway_mins")
    flagged, flagged_per_write = (
        F.col(name).eqNullSafe(True) for name in ("anomaly", "apart.anomaly")
    )
    return (
        full_metrics.join(per_write_metrics, "row_id")
        .groupBy("route_uri")
        .agg(
            F.count(headway).alias("headways"),
            F.count_if(headway.isNotNull() & headway_per_write.isNull()).alias(
                "lost_headways"
            ),
            F.count_if(headway != headway_per_write).alias("changed_headways"),
            F.count_if(flagged).alias("anomalies"),
            F.count_if(flagged & ~flagged_per_write).alias("missed_anomalies"),
            F.count_if(flagged_per_write & ~flagged).alias("extra_anomalies"),
        )
    )


def _encode_listing_key() -> Column:
    """Encode a listing's time, route and stop as a unique string that starts with the time.

    Spark compares sets of strings by hashing, but sets of structs element by element.
    """
    encoded_uris = [
        F.coalesce(
            F.concat(F.octet_length(name).cast("string"), F.lit(":"), name), F.lit("-")
        )
        for name in ("route_uri", "stop_uri")
    ]
    return F.concat_ws(":", F.col("dep_ts").cast("string"), *encoded_uris)


def _fill_snapshot_changes(snapshots: DataFrame, series: WindowSpec) -> DataFrame:
    """Fill null `changes` for snapshots that have a predecessor in the `series` window."""

    def is_due(entry: Column) -> Column:
        return F.substring_index(entry, ":", 1).cast("long") <= F.col("snapshot_ts")

    num_kept = F.size("previous.entries") - F.size("gone")
    num_departed = F.size(F.filter("gone", is_due))
    changes = F.struct(
        "previous.snapshot_ts",
        num_kept,
        F.size("entries") - num_kept,
        num_departed,
        F.size("gone") - num_departed,
    )
    computed_changes = F.when(
        F.col("previous").isNotNull(), changes.cast(_CHANGES_SCHEMA)
    )
    return (
        snapshots.withColumn(
            "previous", F.lag(F.struct("snapshot_ts", "entries")).over(series)
        )
        .withColumn("gone", F.array_except("previous.entries", "entries"))
        .withColumn("changes", F.coalesce("changes", computed_changes))
        .drop("previous", "gone")
    )


def snapshot_changes(departures: DataFrame) -> DataFrame:
    """Count the entries kept, added and removed between consecutive snapshots of each station.

    A removed entry counts as departed if it was due by the snapshot time, and as withdrawn
    otherwise. Snapshots are first compared within time blocks. Only each block's first and last
    snapshot retain their entries for a second, per-station pass across block boundaries.
    """
    station_col, ts_col = "station_uri", "snapshot_ts"
    block_window = Window.partitionBy(BLOCK_COL, station_col).orderBy(ts_col)
    boundary_window = Window.partitionBy("lane", station_col).orderBy(ts_col)
    is_interior = (
        F.lag(ts_col).over(block_window).isNotNull()
        & F.lead(ts_col).over(block_window).isNotNull()
    )
    return (
        departures.dropna(subset=[station_col, ts_col, "dep_ts"])
        .select(
            block_index(ts_col).alias(BLOCK_COL),
            station_col,
            ts_col,
            _encode_listing_key().alias("entry"),
        )
        .transform(
            spread, task_count_for_rows(departures.count()), BLOCK_COL, station_col
        )
        .groupBy(ts_col, BLOCK_COL, station_col)
        .agg(
            F.collect_set("entry").alias("entries"),
            F.lit(None).cast(_CHANGES_SCHEMA).alias("changes"),
        )
        .withColumn("lane", F.when(is_interior, F.col(BLOCK_COL)))
        .transform(_fill_snapshot_changes, block_window)
        .withColumn("entries", F.when(F.col("lane").isNull(), F.col("entries")))
        .transform(_fill_snapshot_changes, boundary_window)
        .transform(computed_once, changes=F.col("changes"))
        .filter(F.col("changes").isNotNull())
        .select(station_col, ts_col, "changes.*")
    )


def route_name_history(departures: DataFrame) -> DataFrame:
    """Return validity periods of route names, using the most frequent name per snapshot time."""
    most_frequent_name = F.min_by("route_name", F.struct(-F.col("count"), "route_name"))
    route_names = (
        departures.select(
            "route_uri", F.col("snapshot_ts").alias("valid_from"), "route_name"
        )
        .dropna()
        .groupBy("valid_from", "route_uri", "route_name")
        .count()
        .groupBy("valid_from", "route_uri")
        .agg(most_frequent_name.alias("route_name"), F.lit(1).alias("snapshot_times"))
    )
    periods = merge_runs(
        route_names,
        by=["route_uri"],
        order="valid_from",
        continues=same_as_previous("route_name"),
        measures={
            "route_name": F.max("route_name"),
            "snapshot_times": F.sum("snapshot_times"),
        },
        block=block_index("valid_from"),
    )
    history = with_next(periods, ["route_uri"], "valid_from", valid_to="valid_from")
    return history.select(
        "route_uri", "valid_from", "valid_to", "route_name", "snapshot_times"
    )
