"""Skew-resistant window functions over arbitrarily long series.

A window partitioned by series would put a busy station's entire history into one task. Instead,
each series is split into blocks along its integer ordering column (`axis`). Each block is reduced
to a small summary (boundary rows and aggregates), and only these summaries are windowed across the
full series. Each block then runs a regular window over its own rows plus a few overlap rows from
neighbouring blocks. The rows are shuffled once, packed into an array per block.

Callers first reduce their input to a few rows per axis value, which bounds the block size
regardless of skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railbeat.operators.columns import computed_once
from railbeat.operators.joins import never_broadcast

SERIES_COL = "_series"
BLOCK_COL = "_block"
ITEMS_COL = "_items"

# Leading with a hash means that sorting by block key rarely has to compare the series keys.
_HASH_COL = "_hash"
_BLOCK_KEY = [_HASH_COL, BLOCK_COL, SERIES_COL]

# A block spans 2 ** 14 axis values, or about 4.5 hours when the axis is in seconds.
BLOCK_BITS = 14

_NULLS_FIRST_SENTINEL = -(2**63)


def block_index(axis: str, bits: int = BLOCK_BITS) -> Column:
    """Return the block index for each value of the `axis` column."""
    return F.coalesce(F.shiftright(axis, bits), F.lit(_NULLS_FIRST_SENTINEL))


def pack_blocks(
    df: DataFrame, by: Sequence[str], item: Column, block: Column, *aggregates: Column
) -> DataFrame:
    """Return one row per series and block, with a sorted array of distinct items and `aggregates`.

    The series key is wrapped in a struct so that joins on it are null-safe.
    """
    key_cols = {
        _HASH_COL: F.xxhash64(block, *by),
        BLOCK_COL: block,
        SERIES_COL: F.struct(*by),
    }
    grouped = df.withColumns(key_cols).groupBy(_BLOCK_KEY)
    return grouped.agg(F.sort_array(F.collect_set(item)).alias(ITEMS_COL), *aggregates)


def _array_tail(items: Column, count: int) -> Column:
    return F.slice(items, F.greatest(F.size(items) - count + 1, F.lit(1)), count)


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda total, value: total + value
    )


def _with_block_context(
    blocks_df: DataFrame,
    look_back: int,
    look_ahead: int,
    sums: Mapping[str, str],
    maxima: Mapping[str, str],
) -> DataFrame:
    """Add each block's overlap items (`_before`, `_after`) and aggregates of all earlier blocks."""
    items = F.col(ITEMS_COL)
    summaries_df = blocks_df.select(
        *_BLOCK_KEY,
        _array_tail(items, look_back).alias("_tail"),
        F.slice(items, 1, look_ahead).alias("_head"),
        *[_array_sum(items[source]).alias(name) for name, source in sums.items()],
        *[F.array_max(items[source]).alias(name) for name, source in maxima.items()],
    )
    series_window = Window.partitionBy(SERIES_COL).orderBy(BLOCK_COL)
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)

    def collect_items(name: str, start: int, end: int) -> Column:
        if start > end:
            return F.col(name)
        return F.flatten(
            F.collect_list(name).over(series_window.rowsBetween(start, end))
        )

    context_df = summaries_df.select(
        *_BLOCK_KEY,
        collect_items("_tail", -look_back, -1).alias("_before"),
        F.slice(collect_items("_head", 1, look_ahead), 1, look_ahead).alias("_after"),
        *[F.sum(name).over(preceding_window).alias(name) for name in sums],
        *[F.max(name).over(preceding_window).alias(name) for name in maxima],
    ).withColumn("_before", _array_tail(F.col("_before"), look_back))
    joined_df = blocks_df.join(never_broadcast(context_df), _BLOCK_KEY, "left")
    # Both sides of the join reuse the same shuffle unless a filter is pushed down to only one side.
    return computed_once(joined_df, **{SERIES_COL: F.col(SERIES_COL)})


def with_preceding_values(
    df: DataFrame, by: Sequence[str], axis: str, count: int
) -> DataFrame:
    """Return distinct `axis` values per series, with up to `count` preceding values in `earlier`.

    The `earlier` array is in descending order. It is sliced from the block's array, which is
    several times faster than using a window.
    """
    blocks_df = _with_block_context(
        pack_blocks(df, by, F.col(axis), block_index(axis)), count, 0, {}, {}
    )
    exploded_df = blocks_df.withColumn(
        "_descending", F.reverse(F.concat("_before", ITEMS_COL))
    ).select(
        SERIES_COL,
        "_descending",
        F.posexplode_outer(F.reverse(ITEMS_COL)).alias("_position", axis),
    )
    preceding_values = F.slice("_descending", F.col("_position") + 2, count)
    return computed_once(exploded_df, earlier=preceding_values).select(
        f"{SERIES_COL}.*", axis, "earlier"
    )


def scan_series(
    df: DataFrame,
    by: Sequence[str],
    axis: str,
    *,
    look_back: int = 0,
    look_ahead: int = 0,
    compute: Callable[[DataFrame, WindowSpec], DataFrame] | None = None,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Deduplicate rows and add window function columns computed over each series.

    Args:
        df: the input, with a bounded number of distinct rows per series and axis value.
        by: series key columns; null is treated as a regular key value.
        axis: the BIGINT column that orders a series, nulls first. The remaining columns, from
            left to right, break ties.
        look_back: maximum number of preceding rows that `compute` may access.
        look_ahead: maximum number of following rows that `compute` may access.
        compute: callback that adds columns, given a DataFrame and an ordered window to use in
            place of a window over the full series.
        sums: output column -> non-null integer column to sum over all preceding rows (0 if none).
        maxima: output column -> column to take the maximum of over all preceding rows.
        block_bits: a block spans 2 ** block_bits axis values.
    """
    sums, maxima = sums or {}, maxima or {}
    value_cols = [name for name in df.columns if name != axis and name not in by]
    blocks_df = pack_blocks(
        df, by, F.struct(axis, *value_cols), block_index(axis, block_bits)
    )
    passthrough_cols = [*_BLOCK_KEY, *sums, *maxima]
    exploded_df = (
        _with_block_context(blocks_df, look_back, look_ahead, sums, maxima)
        .select(
            *passthrough_cols,
            F.size("_before").alias("_first_own"),
            (F.size("_before") + F.size(ITEMS_COL) - 1).alias("_last_own"),
            F.concat("_before", ITEMS_COL, "_after").alias(ITEMS_COL),
        )
        .select("*", F.posexplode_outer(ITEMS_COL).alias("_position", "_item"))
        .select(
            "_item.*",
            *passthrough_cols,
            "_position",
            F.col("_position")
            .between(F.col("_first_own"), F.col("_last_own"))
            .alias("_own"),
        )
    )

    block_window = Window.partitionBy(_BLOCK_KEY).orderBy("_position")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    for name, source in sums.items():
        block_running_sum = F.sum(F.when(F.col("_own"), F.col(source))).over(
            preceding_window
        )
        exploded_df = exploded_df.withColumn(
            name, F.zeroifnull(name) + F.zeroifnull(block_running_sum)
        )
    for name, source in maxima.items():
        exploded_df = exploded_df.withColumn(
            name, F.greatest(name, F.max(source).over(preceding_window))
        )
    if compute:
        exploded_df = compute(exploded_df, block_window)
    result_df = exploded_df.filter("_own").select(f"{SERIES_COL}.*", "*")
    return result_df.drop(*_BLOCK_KEY, "_position", "_own")


def with_previous(
    df: DataFrame, by: Sequence[str], axis: str, **lag_cols: str
) -> DataFrame:
    """Add values from the previous row of each series, given as `new_column="source_column"`."""

    def add_lag_columns(exploded_df: DataFrame, window: WindowSpec) -> DataFrame:
        return exploded_df.withColumns(
            {name: F.lag(source).over(window) for name, source in lag_cols.items()}
        )

    return scan_series(df, by, axis, look_back=1, compute=add_lag_columns)


def with_next(
    df: DataFrame, by: Sequence[str], axis: str, **lead_cols: str
) -> DataFrame:
    """Add values from the next row of each series, given as `new_column="source_column"`."""

    def add_lead_columns(exploded_df: DataFrame, window: WindowSpec) -> DataFrame:
        return exploded_df.withColumns(
            {name: F.lead(source).over(window) for name, source in lead_cols.items()}
        )

    return scan_series(df, by, axis, look_ahead=1, compute=add_lead_columns)
