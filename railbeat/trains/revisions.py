"""Merge revisions of an announced departure time into one record per train."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from railbeat.functions.samples import sorted_array_median
from railbeat.maintenance.labels import correct_station_labels
from railbeat.model import ROLLING_WINDOW_SIZE, PLATFORM_KEY
from railbeat.operators.runs import merge_runs
from railbeat.operators.series import block_index, scan_series, with_previous
from railbeat.sources.folders import materialize

# A block of about 1.5 days holds far more trains per platform than its overlap with adjacent blocks.
TRAIN_BLOCK_BITS = 17


def _replaces(new: Column, old: Column) -> Column:
    """Check whether `new` first appeared after `old` was last seen but before `old` was due."""
    return (new["first_seen"] > old["last_seen"]) & (new["first_seen"] < old["dep_ts"])


def _seen_intervals_overlap(left: Column, right: Column) -> Column:
    return (left["first_seen"] <= right["last_seen"]) & (
        right["first_seen"] <= left["last_seen"]
    )


def _flag_revisions(departures: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each platform's distinct departure times with revision flags.

    `revises` is true if a time and the previous one belong to the same train, and `revised` is the
    next time's `revises`. A time that moves by more than half the local median headway is closer to
    another train's position and counts as that train. A time also cannot match two others that were
    listed concurrently, so it is linked only to the nearer one.
    """

    def link_revisions(times: DataFrame, series: WindowSpec) -> DataFrame:
        current = F.struct("dep_ts", "first_seen", "last_seen")
        neighbours = F.array(
            *[F.lag(current, offset).over(series) for offset in (2, 1, -1)]
        )
        second_previous, previous, following = (
            F.col("near")[index] for index in range(3)
        )
        gap_sec = F.try_subtract("dep_ts", previous["dep_ts"])
        is_candidate = F.coalesce(
            _replaces(current, previous) | _replaces(previous, current), F.lit(False)
        )
        centred_window = series.rowsBetween(-ROLLING_WINDOW_SIZE, ROLLING_WINDOW_SIZE)
        headways = F.sort_array(
            F.collect_list(F.when(~is_candidate, gap_sec)).over(centred_window)
        )
        exceeds_max_shift = F.coalesce(
            gap_sec > sorted_array_median(F.col("headways")) / 2, F.lit(False)
        )
        shift = F.col("shift")
        has_closer_match = (
            _seen_intervals_overlap(second_previous, current)
            & (F.lag(shift).over(series) <= shift)
        ) | (
            _seen_intervals_overlap(previous, following)
            & (F.lead(shift).over(series) < shift)
        )
        return (
            times.withColumn("near", neighbours)
            .withColumn("headways", headways)
            .withColumn("shift", F.when(is_candidate & ~exceeds_max_shift, gap_sec))
            .withColumn(
                "revises",
                shift.isNotNull() & ~F.coalesce(has_closer_match, F.lit(False)),
            )
            .withColumn("revised", F.lead("revises", default=False).over(series))
            .drop("near", "headways", "shift")
        )

    times = (
        departures.dropna(subset=[*by, "dep_ts"])
        .groupBy(*by, "dep_ts")
        .agg(
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
            F.count("*").alias("listings"),
        )
    )
    overlap = ROLLING_WINDOW_SIZE + 2
    return scan_series(
        times,
        by,
        "dep_ts",
        look_back=overlap,
        look_ahead=overlap,
        compute=link_revisions,
        block_bits=TRAIN_BLOCK_BITS,
    )


def resolve_trains(departures: DataFrame) -> DataFrame:
    """Return one row per train and platform, with its corrected station and latest announced time.

    Two adjacent times are merged if they are close and one appeared just as the other was withdrawn.
    Distinct trains that run close together are listed concurrently, so they are not merged.
    """
    return merge_revisions(correct_station_labels(departures))


def merge_revisions(
    departures: DataFrame, by: Sequence[str] = PLATFORM_KEY
) -> DataFrame:
    """Merge revisions as `resolve_trains` does, assuming the platform key `by` is already correct.

    Most trains have only one announced time and bypass the merge.
    """
    versions = materialize(_flag_revisions(departures, by)).withColumns(
        {
            "first": F.struct("first_seen", "dep_ts"),
            "last": F.struct("last_seen", "dep_ts"),
            "versions": F.lit(1).cast("long"),
        }
    )
    has_revisions = F.col("revises") | F.col("revised")
    merged = merge_runs(
        versions.filter(has_revisions),
        by=by,
        order="dep_ts",
        continues=lambda _: F.col("revises"),
        measures={
            "revises": F.min("revises"),
            "first": F.min("first"),
            "last": F.max("last"),
            "versions": F.sum("versions"),
            "listings": F.sum("listings"),
        },
        block=block_index("dep_ts"),
    )
    trains = merged.unionByName(versions.filter(~has_revisions).select(merged.columns))
    return trains.select(
        *by,
        "last.dep_ts",
        (F.col("versions") - 1).alias("revisions"),
        (F.col("last.dep_ts") - F.col("first.dep_ts")).alias("shift_sec"),
        "listings",
        F.col("first.first_seen").alias("first_snapshot_ts"),
        F.col("last.last_seen").alias("last_snapshot_ts"),
    )


def with_headway(trains: DataFrame, by: Sequence[str] = PLATFORM_KEY) -> DataFrame:
    """Add `headway_sec`, the time since the previous train left the platform."""
    lagged = with_previous(trains, by, "dep_ts", headway_sec="dep_ts")
    return lagged.withColumn("headway_sec", F.try_subtract("dep_ts", "headway_sec"))
