"""Maximal runs of consecutive rows (gaps and islands), found per block and merged across blocks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railbeat.operators.series import BLOCK_COL

RunPredicate = Callable[[WindowSpec], Column]


def same_as_previous(col_name: str) -> RunPredicate:
    """Return a predicate that continues a run while the value of `col_name` is unchanged."""
    return lambda window: F.col(col_name) == F.lag(col_name).over(window)


def _collapse_runs(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    continues: RunPredicate,
    measures: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("_starts", F.when(continues(window), 0).otherwise(1))
        .withColumn("_run", F.sum("_starts").over(cumulative_window))
        .groupBy(*by, "_run")
        .agg(
            F.min(order).alias(order),
            *[value.alias(name) for name, value in measures.items()],
        )
    )


def merge_runs(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    continues: RunPredicate,
    measures: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Collapse each series to one row per run, with the run's first `order` value and its measures.

    Args:
        df: the input, in which each row represents a run of length one.
        by: key columns that identify a series.
        order: the sort column, which must be unique within a series.
        continues: a predicate over the ordered window, true if a row extends the previous run.
        measures: output column name -> aggregate expression. Aggregates are reapplied to partial
            runs, so a count must be expressed as the sum of a column of ones.
        block: an expression, non-decreasing in `order`, that splits a series into task-sized
            blocks. If omitted, rows are range-partitioned evenly at the cost of an extra shuffle.
    """
    if block is None:
        df = df.repartitionByRange(*by, order)
        block = F.spark_partition_id()
    partial_runs = _collapse_runs(
        df.withColumn(BLOCK_COL, block), [BLOCK_COL, *by], order, continues, measures
    )

    # Only a block's first and last runs can cross a block boundary. They share one window partition
    # per series (null `_lane`), while interior runs stay partitioned by block.
    last_run = F.max("_run").over(Window.partitionBy(BLOCK_COL, *by))
    is_interior = (F.col("_run") > 1) & (F.col("_run") < last_run)
    keyed_runs = partial_runs.withColumn("_lane", F.when(is_interior, F.col(BLOCK_COL)))

    def continues_across_blocks(window: WindowSpec) -> Column:
        return continues(window) & (F.col(BLOCK_COL) != F.lag(BLOCK_COL).over(window))

    return _collapse_runs(
        keyed_runs, ["_lane", *by], order, continues_across_blocks, measures
    ).drop("_lane", "_run")
