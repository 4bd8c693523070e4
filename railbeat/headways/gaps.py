"""Compute gaps: the seconds between consecutive distinct departure times of a station-route pair.

A gap runs from `start_ts` to `dep_ts`. Departure times are deduplicated, and rows with a null
station, route or departure time are ignored.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.functions.samples import sorted_array_median
from railbeat.model import CLOSURE_SEC, ROLLING_WINDOW_SIZE, PAIR_KEY
from railbeat.operators.columns import computed_once
from railbeat.operators.series import with_preceding_values


def select_departure_times(departures: DataFrame) -> DataFrame:
    """Select the pair key and departure time, dropping rows with nulls but keeping duplicates."""
    has_pair_key = F.col("station_uri").isNotNull() & F.col("route_uri").isNotNull()
    return departures.filter(has_pair_key & F.col("dep_ts").isNotNull()).select(
        *PAIR_KEY, "dep_ts"
    )


def lagged_gaps(num_gaps: int) -> list[Column]:
    """Return `num_gaps` gaps between the times in `earlier`, latest first, padded with nulls."""
    times = [F.get("earlier", lag) for lag in range(num_gaps + 1)]
    return [F.try_subtract(end, start) for end, start in pairwise(times)]


def _with_gap(times: DataFrame) -> DataFrame:
    start_ts = F.get("earlier", 0)
    return times.withColumns(
        {"start_ts": start_ts, "gap_sec": F.try_subtract("dep_ts", start_ts)}
    )


def times_with_gaps(departures: DataFrame) -> DataFrame:
    """Return each distinct departure time with its preceding gap (null for a pair's first time)."""
    return _with_gap(
        with_preceding_values(select_departure_times(departures), PAIR_KEY, "dep_ts", 1)
    ).drop("earlier")


def gaps(departures: DataFrame) -> DataFrame:
    """Return one row per gap."""
    return times_with_gaps(departures).filter(F.col("gap_sec").isNotNull())


def gaps_with_history(
    departures: DataFrame, window_size: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Return one row per gap, with up to `window_size` preceding gaps.

    The `earlier` array holds the preceding gaps, latest first. `earlier_count` is their count and
    `earlier_sec` is their total duration.
    """
    times = with_preceding_values(
        select_departure_times(departures), PAIR_KEY, "dep_ts", window_size + 1
    )
    gap_count = F.size("earlier") - 1
    history_cols = {
        "earlier_count": gap_count,
        "earlier_sec": F.try_subtract("start_ts", F.get("earlier", gap_count)),
        "earlier": F.slice(
            F.array(*lagged_gaps(window_size)), 1, F.greatest(gap_count, F.lit(0))
        ),
    }
    return (
        _with_gap(times).filter(F.col("gap_sec").isNotNull()).withColumns(history_cols)
    )


def exclude_closures(all_gaps: DataFrame) -> DataFrame:
    """Filter out gaps longer than `CLOSURE_SEC`, which are treated as line closures."""
    return all_gaps.filter(F.col("gap_sec") <= CLOSURE_SEC)


def long_gaps(departures: DataFrame, factor: int = 2) -> DataFrame:
    """Return gaps of at least `factor` times the mean of the preceding gaps, including closures."""
    gap_count = F.col("earlier_count").cast("double")
    is_long = (gap_count > 0) & (
        F.col("gap_sec") * gap_count >= F.col("earlier_sec") * float(factor)
    )
    flagged_gaps = gaps_with_history(departures).filter(is_long)
    return flagged_gaps.select(*PAIR_KEY, "start_ts", "dep_ts", "gap_sec")


def median_alerts(departures: DataFrame, factor: int = 2) -> DataFrame:
    """Return gaps of at least `factor` times the median of the preceding gaps."""
    gap = F.col("gap_sec")
    median = F.col("median_sec")
    return (
        computed_once(gaps_with_history(departures), earlier=F.sort_array("earlier"))
        .withColumn("median_sec", sorted_array_median(F.col("earlier")))
        .filter(gap >= factor * median)
        .select(*PAIR_KEY, "dep_ts", gap, median, (gap / median).alias("gap_ratio"))
    )
