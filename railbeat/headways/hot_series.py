"""Compute headway metrics for hot keys, whose series are too large for a single task.

Each series is partitioned into time blocks. That alone does not remove the skew: polls list the
same departure repeatedly, so one timestamp can have any number of rows. However, only the first
`history + 1` of them have different metrics, since the rolling window of each later row contains
only zero headways. The plans here filter out or aggregate those duplicates before the shuffle, and
differ in how they account for them afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbeat.headways.rolling import MEASURES, RollingConfig
from railbeat.operators.joins import join_null_safe
from railbeat.operators.ranking import top_n_per_group
from railbeat.operators.sizing import spread

_ZERO_FOR_DUPLICATES = ("headway_sec", "headway_mins", "roll_mean", "roll_std")
_ROWS_PER_EXPANSION = 100_000


def leading_rows(departures: DataFrame, rolling: RollingConfig) -> DataFrame:
    """Compute metrics for the first `rolling.depth` rows, by `row_id`, per series and `dep_ts`."""
    valid_rows = departures.filter(F.col("dep_ts").isNotNull())
    leading = top_n_per_group(
        valid_rows, ["dep_ts", *rolling.by], ["row_id"], rolling.depth, "_place"
    )
    other_cols = [name for name in departures.columns if name != "row_id"]
    return rolling.measure_in_blocks(leading.select("row_id", *other_cols))


def all_rows(
    departures: DataFrame, rolling: RollingConfig, tasks: int = 1
) -> DataFrame:
    """Compute metrics for the leading rows and assign zero headways to the remaining duplicates."""
    leading = leading_rows(departures.select("row_id", *rolling.by, "dep_ts"), rolling)
    metrics = leading.select(
        "row_id", F.lit(True).alias("_leading"), "headway_sec", *MEASURES
    )
    is_duplicate = F.col("_leading").isNull() & F.col("dep_ts").isNotNull()
    zero_filled = {
        name: F.when(is_duplicate, 0).otherwise(F.col(name))
        for name in _ZERO_FOR_DUPLICATES
    }
    rows = spread(departures, tasks, "row_id")
    return (
        rows.join(metrics, "row_id", "left").withColumns(zero_filled).drop("_leading")
    )


def _build_weighted_rows(departures: DataFrame, rolling: RollingConfig) -> DataFrame:
    """Collapse the duplicates of each series and departure time into weighted rows.

    Each leading position (`place`) keeps its own row. The rest share one row, whose `weight` is
    their count.
    """
    overflow_position = rolling.depth + 1
    row_count = F.col("count")
    position = F.col("place")
    weight = (
        F.when(position == overflow_position, row_count - rolling.depth)
        .otherwise(1)
        .alias("weight")
    )
    return (
        departures.groupBy(*rolling.by, "dep_ts")
        .count()
        .withColumn(
            "place",
            F.explode(
                F.sequence(F.lit(1), F.least(row_count, F.lit(overflow_position)))
            ),
        )
        .select(*rolling.by, "dep_ts", "place", weight)
    )


def weighted_rows(departures: DataFrame, rolling: RollingConfig) -> DataFrame:
    """Compute metrics for pre-aggregated rows, each representing `weight` input rows."""
    return rolling.measure_in_blocks(_build_weighted_rows(departures, rolling)).drop(
        "place"
    )


def numbered_rows(departures: DataFrame, rolling: RollingConfig) -> DataFrame:
    """Compute metrics and a row number, `seq`, ordered by `dep_ts` and `snapshot_ts`.

    Rows that tie on both columns are interchangeable, so they are shuffled as a count and exploded
    back into rows across many tasks at the end.
    """
    departure_keys = ["dep_ts", *rolling.by]
    metrics = rolling.measure_in_blocks(
        _build_weighted_rows(departures, rolling), {"rows_before": "weight"}
    )
    snapshot_window = Window.partitionBy(*departure_keys).orderBy("snapshot_ts")
    listings = (
        departures.groupBy(*departure_keys, "snapshot_ts")
        .count()
        .withColumn("last_place", F.sum("count").over(snapshot_window))
    )
    # Listings and weighted rows each cover a range of positions. Emit rows where they overlap.
    position = F.col("place")
    last_position = F.col("last_place")
    seq_offset = F.col("rows_before") + 1 - position
    first_seq = F.greatest(position, last_position - F.col("count") + 1) + seq_offset
    last_seq = F.least(position + F.col("weight") - 1, last_position) + seq_offset
    chunk_size = F.lit(_ROWS_PER_EXPANSION)
    return (
        join_null_safe(listings, metrics, departure_keys)
        .filter(first_seq <= last_seq)
        .withColumn("_from", F.explode(F.sequence(first_seq, last_seq, chunk_size)))
        .withColumn("_to", F.least(last_seq, F.col("_from") + chunk_size - 1))
        .repartition("_from", *rolling.by)
        .withColumn("seq", F.explode(F.sequence("_from", "_to")))
        .select(*departure_keys, "snapshot_ts", "seq", "headway_sec", *MEASURES)
    )
