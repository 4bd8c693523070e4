"""Group departures at successive stations into train runs, without a timetable or a map.

After subtracting each platform's offset along its line, the departures of one run cluster around
one timestamp. Each density peak is a run, so a run is not split when a station has no record of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railbeat.functions.clock import floor_div
from railbeat.functions.samples import sorted_array_median
from railbeat.maintenance.labels import correct_station_labels
from railbeat.model import CLOSURE_SEC, ROLLING_WINDOW_SIZE, PLATFORM_KEY
from railbeat.operators.series import scan_series
from railbeat.sources.folders import materialize
from railbeat.trains.offsets import (
    LINE_KEY,
    SLOTS_PER_HEADWAY,
    estimate_platform_offsets,
)
from railbeat.trains.revisions import TRAIN_BLOCK_BITS, merge_revisions

# Measured in slots, which scale with the line's headway: two runs are more than a third of a
# headway apart, and a departure is at most two headways from its run.
_MIN_SPACING = SLOTS_PER_HEADWAY // 3
_MAX_DRIFT = 2 * SLOTS_PER_HEADWAY

# A peak below this fraction of a nearby peak is treated as an outlier rather than a run.
_MIN_SUPPORT = 1 / 3

# Maximum number of trains assumed to queue behind one hold. As a train count, it also scales with
# the line's headway. A longer queue drops no departures, but its late trains join the following runs.
_MAX_QUEUE = 8


def _smooth_counts(series: WindowSpec) -> Column:
    """Smooth the `count` column with a five-slot triangular kernel."""
    slot = F.col("slot")
    density = 3 * F.col("count")
    for offset in (-2, -1, 1, 2):
        weight = F.greatest(
            3 - F.abs(F.lag(slot, offset).over(series) - slot), F.lit(0)
        )
        density += weight * F.lag("count", offset, 0).over(series)
    return density


def _build_platform_lookup(listings: DataFrame) -> DataFrame:
    """Map each platform ID to its natural key, most frequent direction and line ID."""
    shape_frequency = F.when(F.col("shape") != "", F.struct("count", "shape"))
    return (
        listings.groupBy("platform", *PLATFORM_KEY, "shape")
        .count()
        .groupBy("platform", *PLATFORM_KEY)
        .agg(F.coalesce(F.max(shape_frequency)["shape"], F.lit("")).alias("direction"))
        .withColumn("line", F.xxhash64(*LINE_KEY))
    )


def _assign_slots_to_runs(aligned: DataFrame) -> DataFrame:
    """Number each section's density peaks as `run`, and assign slots to their nearest peak."""

    def find_peaks(slots: DataFrame, series: WindowSpec) -> DataFrame:
        slot_window = series.orderBy("slot")
        score = F.struct("density", (-F.col("slot")).alias("earliness"))
        max_score = F.max(score).over(
            slot_window.rangeBetween(-_MIN_SPACING, _MIN_SPACING)
        )
        max_density = F.max("density").over(
            slot_window.rangeBetween(-_MAX_DRIFT, _MAX_DRIFT)
        )
        is_peak = (score == max_score) & (F.col("density") > _MIN_SUPPORT * max_density)
        return slots.withColumn("density", _smooth_counts(series)).withColumn(
            "is_peak", is_peak
        )

    def assign_slots(peaks: DataFrame, series: WindowSpec) -> DataFrame:
        slot = F.col("slot")
        first_slot = F.greatest(
            F.shiftright(F.lag(slot).over(series) + slot, 1) + 1, slot - _MAX_DRIFT
        )
        last_slot = F.least(
            F.shiftright(F.lead(slot).over(series) + slot, 1), slot + _MAX_DRIFT
        )
        return peaks.withColumn("slots", F.sequence(first_slot, last_slot))

    keys, overlap = ["section"], _MAX_DRIFT + 2
    counts = aligned.filter(F.col("slot").isNotNull()).groupBy(*keys, "slot").count()
    flagged = scan_series(
        counts, keys, "slot", look_back=overlap, look_ahead=overlap, compute=find_peaks
    )
    peaks = flagged.filter("is_peak").select(*keys, "slot", F.lit(1).alias("one"))
    runs = scan_series(
        peaks,
        keys,
        "slot",
        look_back=1,
        look_ahead=1,
        compute=assign_slots,
        sums={"run": "one"},
    )
    return runs.select(*keys, F.explode("slots").alias("slot"), "run")


def _reassign_held_trains(trains: DataFrame, series: WindowSpec) -> DataFrame:
    """Reassign held trains to their original runs, and compute headways.

    Trains do not overtake. If a platform skips some runs and then has that many extra trains, those
    are the skipped runs arriving late. This appears as a short spike in the difference between the
    run number and the platform's train count, which a rolling minimum then a rolling maximum removes.
    """
    run_offset = F.col("run") - F.col("number")
    smoothed_offset = F.max("least_lead").over(series.rowsBetween(-_MAX_QUEUE, 0))
    headway = F.col("headway_sec")
    prior_headways = F.sort_array(
        F.collect_list(headway).over(series.rowsBetween(-ROLLING_WINDOW_SIZE, -1))
    )
    return (
        trains.withColumn("number", F.count("run").over(series))
        .withColumn(
            "headway_sec", F.try_subtract("dep_ts", F.lag("dep_ts").over(series))
        )
        .withColumn(
            "least_lead", F.min(run_offset).over(series.rowsBetween(0, _MAX_QUEUE))
        )
        .withColumns(
            {
                "run": F.col("run") - run_offset + smoothed_offset,
                "earlier": prior_headways,
            }
        )
        .withColumn(
            "is_long",
            headway.between(2 * sorted_array_median(F.col("earlier")), CLOSURE_SEC),
        )
    )


def _track_gap_growth(stops: DataFrame) -> DataFrame:
    """Order the stops of each `service`, and track how the headway changes from stop to stop.

    A new run starts where a departure is no later than the one at the previous stop, as happens when
    a hold is not propagated downstream. Times are therefore strictly increasing within a run.
    """
    order_cols = ["offset_sec", "station_uri", "stop_uri"]
    service_window = Window.partitionBy("peak", "service").orderBy(order_cols)
    leg_window = Window.partitionBy("peak", "service", "leg").orderBy(order_cols)
    is_long = F.coalesce("is_long", F.lit(False))
    is_gap_start = is_long & ~F.lag(is_long, default=False).over(leg_window)
    gap_origin = F.last("begins_at", ignorenulls=True).over(leg_window)
    return (
        stops.withColumn(
            "goes_back", F.col("dep_ts") <= F.lag("dep_ts").over(service_window)
        )
        .withColumn("leg", F.count_if("goes_back").over(service_window))
        .withColumn("begins_at", F.when(is_gap_start, F.col("station_uri")))
        .select(
            *LINE_KEY,
            F.xxhash64("service", "leg").alias("run_id"),
            F.row_number().over(leg_window).alias("stop_no"),
            "station_uri",
            "stop_uri",
            "dep_ts",
            (F.col("dep_ts") - F.lag("dep_ts").over(leg_window)).alias("travel_sec"),
            "headway_sec",
            (F.col("headway_sec") - F.lag("headway_sec").over(leg_window)).alias(
                "gap_growth_sec"
            ),
            F.when(is_long, gap_origin).alias("gap_origin_uri"),
        )
    )


def build_train_runs(departures: DataFrame) -> DataFrame:
    """Return one row per train and platform, with the run it belongs to.

    `gap_growth_sec` is how much the headway grew since the run's previous stop. Where the headway
    is at least twice the platform's recent median, `gap_origin_uri` is the station where that long
    gap began. An unmatched departure forms its own run, and a train that follows another by less
    than a third of the headway may be split into two runs.

    Trains are sorted repeatedly, so they use a numeric surrogate key for the platform, and the
    natural key columns are joined back only at the end.
    """
    corrected = correct_station_labels(departures).dropna(subset=list(PLATFORM_KEY))
    listings = corrected.withColumn("platform", F.xxhash64(*PLATFORM_KEY))
    platforms = materialize(_build_platform_lookup(listings))
    times = merge_revisions(listings, ["platform"]).select("platform", "dep_ts")
    trains = materialize(
        times.join(platforms.select("platform", "line"), "platform", "left")
    )
    slot = floor_div(F.try_subtract("dep_ts", "offset_sec"), F.col("slot_sec"))
    with_offsets = trains.join(
        materialize(estimate_platform_offsets(trains)), "platform"
    )
    aligned = with_offsets.withColumn("slot", slot).drop("slot_sec", "line")
    stops = scan_series(
        aligned.join(
            materialize(_assign_slots_to_runs(aligned)), ["slot", "section"], "left"
        ).drop("slot"),
        by=["platform", "section", "offset_sec"],
        axis="dep_ts",
        look_back=max(ROLLING_WINDOW_SIZE + 1, _MAX_QUEUE),
        look_ahead=_MAX_QUEUE,
        compute=_reassign_held_trains,
        block_bits=TRAIN_BLOCK_BITS,
    )

    def build_run_key(*platform_cols: str) -> list[Column | str]:
        return [
            "section",
            "run",
            F.when(F.col("run").isNull(), F.struct(*platform_cols, "dep_ts")),
        ]

    # Trains that still share a run at one platform are split into parallel runs.
    parallel_run_no = F.row_number().over(
        Window.partitionBy("peak", "platform").orderBy("dep_ts")
    )
    return _track_gap_growth(
        stops.withColumn("peak", F.xxhash64(*build_run_key("platform")))
        .repartition("peak")
        .withColumn("spare", parallel_run_no)
        .join(platforms, "platform", "left")
        .withColumn("service", F.xxhash64(*build_run_key(*PLATFORM_KEY), "spare"))
    )
