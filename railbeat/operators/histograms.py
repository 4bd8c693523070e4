"""Exact order statistics computed from value counts.

Durations in whole seconds have low cardinality regardless of the row count. Counting them first
means that only the distinct values need to be sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(
    df: DataFrame, by: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count rows per group and distinct value, weighted by the `weight` column if present.

    The result has `weight`, the aggregates in `extra_aggs`, `weight_up_to` (inclusive cumulative
    weight), `group_weight` (the group's total weight) and `group_total` (its weighted value sum).
    """
    weight = F.sum("weight") if "weight" in df.columns else F.count("*")
    counts = df.groupBy(*by, value_col).agg(weight.alias("weight"), *extra_aggs)
    window = Window.partitionBy(*by).orderBy(value_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "weight_up_to": F.sum("weight").over(cumulative_window),
            "group_weight": F.sum("weight").over(group_window),
            "group_total": F.sum(
                F.col(value_col).cast("double") * F.col("weight")
            ).over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a histogram to the value at zero-based index floor(percent / 100 * (n - 1))."""
    covers_index = F.col("weight_up_to") * 100 > (F.col("group_weight") - 1) * percent
    return F.min(F.when(covers_index, F.col(value_col)))
