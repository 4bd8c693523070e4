"""Interval overlap operations that use a sweep line instead of pairwise comparisons.

An interval is a row with the columns `start_ts` and `end_ts`, in whole seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.operators.joins import join_null_safe
from railbeat.operators.series import scan_series


def with_chain_start(intervals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `chain_ts`, the earliest start in each row's chain of overlapping intervals.

    Adjacent intervals do not count as overlapping. Expects one row per series and start time.
    """
    with_max_end = scan_series(intervals, by, "start_ts", maxima={"_reach": "end_ts"})
    overlaps = F.col("_reach") > F.col("start_ts")
    with_starts = with_max_end.withColumn(
        "_opens", F.when(overlaps, None).otherwise(F.col("start_ts"))
    )
    chained = scan_series(
        with_starts.drop("_reach"), by, "start_ts", maxima={"chain_ts": "_opens"}
    )
    return chained.withColumn("chain_ts", F.coalesce("_opens", "chain_ts")).drop(
        "_opens"
    )


def with_overlap_flag(
    intervals: DataFrame, others: DataFrame, by: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, indicating whether the interval overlaps any of `others` in its series.

    Among the `others` that start before the interval ends, an overlap exists if the maximum end
    time is after the interval's start.
    """
    # Shift starts by one second so that "starts before the end" reduces to a running maximum.
    starts = others.select(
        *by, (F.col("start_ts") + 1).alias("end_ts"), F.col("end_ts").alias("_far")
    )
    events = (
        starts.unionByName(intervals.select(*by, "end_ts"), allowMissingColumns=True)
        .groupBy(*by, "end_ts")
        .agg(F.max("_far").alias("_far"))
    )
    max_ends = scan_series(events, by, "end_ts", maxima={"_reach": "_far"})
    overlaps = F.coalesce(
        F.greatest("_reach", "_far") > F.col("start_ts"), F.lit(False)
    )
    joined = join_null_safe(intervals, max_ends, ["end_ts", *by], "left")
    return joined.withColumn(flag_col, overlaps).drop("_reach", "_far")
