"""Partition sizing helpers that keep task size constant as a table grows.

Spark sizes tasks by compressed bytes. Departures and messages compress so well that a task can hold
gigabytes once it sorts or caches its rows, so these helpers use row counts and uncompressed bytes.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1 << 19
MESSAGE_BYTES_PER_TASK = 32 << 20


def task_count_for_rows(row_count: float) -> int:
    """Return the number of tasks needed for `row_count` rows."""
    return max(ceil(row_count / ROWS_PER_TASK), 1)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count from row count or binary column size, whichever needs more tasks."""
    byte_sum_exprs = [
        F.sum(F.octet_length(name)) for name, dtype in rows.dtypes if dtype == "binary"
    ]
    row_count, *byte_counts = rows.agg(
        F.count("*"), *map(F.zeroifnull, byte_sum_exprs)
    ).first()
    return max(
        task_count_for_rows(row_count), ceil(sum(byte_counts) / MESSAGE_BYTES_PER_TASK)
    )


def spread(rows: DataFrame, tasks: int, *by: Column | str) -> DataFrame:
    """Repartition by key into `tasks` partitions, with at least one per core, unless `tasks` is 1.

    Adaptive query execution does not coalesce these partitions, and an aggregation or window on the
    same key needs no further shuffle.
    """
    if tasks == 1:
        return rows
    return rows.repartition(
        max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *by
    )
