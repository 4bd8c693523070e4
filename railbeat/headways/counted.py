"""Weighted headways for aggregate statistics that do not need row-level detail.

Each distinct departure time of a station-route pair contributes the interval since the previous
one, and each duplicate contributes a zero. Only the distinct times and row count of each block
therefore need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbeat.headways.rolling import hundredths
from railbeat.model import PAIR_KEY
from railbeat.operators.columns import computed_once
from railbeat.operators.series import ITEMS_COL, SERIES_COL, block_index, pack_blocks
from railbeat.sources.dated import filter_departures_since, get_history_before


def _headway(seconds: Column, weight: Column | int = 1) -> Column:
    count = F.lit(weight).cast("long")
    return F.struct(hundredths(seconds).alias("hundredths"), count.alias("weight"))


def _blocks(departures: DataFrame, periods: Mapping[str, Column]) -> DataFrame:
    """Collect sorted distinct `times` and count duplicates per pair, period and time block."""
    valid_rows = departures.filter(F.col("dep_ts").isNotNull()).withColumns(periods)
    row_count = F.count("*").alias("rows")
    packed = pack_blocks(
        valid_rows,
        [*PAIR_KEY, *periods],
        F.col("dep_ts"),
        block_index("dep_ts"),
        row_count,
    )
    # Prevent pruning of either aggregate so that all consumers of the blocks reuse one shuffle.
    blocks = computed_once(
        packed, times=F.col(ITEMS_COL), repeats=F.col("rows") - F.size(ITEMS_COL)
    )
    return blocks.select(f"{SERIES_COL}.*", "times", "repeats")


def _headways_within_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    headways = F.transform(
        "times", lambda ts, index: _headway(ts - F.get("times", index - 1))
    )
    zero_headway = _headway(F.lit(0), weight=F.col("repeats"))
    return blocks.select(
        *keys, F.explode_outer(F.array_append(headways, zero_headway)).alias("headway")
    )


def _headways_between_blocks(bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    previous_ts = F.lag("last").over(Window.partitionBy(*PAIR_KEY).orderBy("last"))
    return bounds.select(
        *keys, _headway(F.try_subtract("first", previous_ts)).alias("headway")
    )


def compute_weighted_headways(
    departures: DataFrame, since: int | None = None, **periods: Column
) -> DataFrame:
    """Return headways in `hundredths` of a minute, each with a `weight`.

    If `since` is given, only headways ending at or after it are included. The result replaces
    `dep_ts` with `periods`: expressions that bucket `dep_ts` into intervals, such as hours.
    """
    keys = [*PAIR_KEY, *periods]
    blocks = _blocks(
        departures if since is None else filter_departures_since(departures, since),
        periods,
    )
    first_ts = F.element_at("times", 1).alias("first")
    last_ts = F.element_at("times", -1).alias("last")
    bounds = blocks.select(*keys, first_ts, last_ts)
    if since is not None:
        history = get_history_before(departures, since, depth=1).groupBy(*PAIR_KEY)
        bounds = bounds.unionByName(
            history.agg(F.max("dep_ts").alias("last")), allowMissingColumns=True
        )
    return (
        _headways_within_blocks(blocks, keys)
        .unionByName(_headways_between_blocks(bounds, keys))
        .select(*keys, "headway.*")
        .filter(F.col("hundredths").isNotNull() & (F.col("weight") > 0))
    )
