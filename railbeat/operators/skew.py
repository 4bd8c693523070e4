"""Skew handling with two exact, equivalent plans: one for regular keys and one for hot keys.

A window partitioned by key needs a single shuffle, but sends all rows of a key to one task. Plans
that split a key across tasks need several shuffles, so they are reserved for the few hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.operators.sizing import spread, task_count_for_rows

Plan = Callable[[DataFrame], DataFrame]

# A key is hot if its row count exceeds a quarter of the rows per core. The threshold is clamped
# between a size that any task processes quickly and a size that is too large for a single task.
NEVER_HOT_ROWS = 100_000
ALWAYS_HOT_ROWS = 5_000_000

_PROBED_SHARE = 0.01
_MOST_LISTED_KEYS = 1000


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Skewed keys that must be split across tasks.

    `test` is a predicate matching their rows, or None if there are no hot keys. `tasks` is the
    number of tasks needed for the entire input.
    """

    test: Column | None = None
    tasks: int = 1

    @classmethod
    def everything(cls) -> HotKeys:
        """Treat every key as hot, which is safe for any data."""
        return cls(F.lit(True))

    @classmethod
    def find(cls, rows: DataFrame, by: Sequence[str]) -> HotKeys:
        """Detect hot keys with a lightweight sampling job. The estimate only affects plan choice.

        Keys are identified by hash. Collisions are harmless, as the hot plan is valid for any key.
        """
        key_hash = F.xxhash64(*by)
        sample_df = rows.select(key_hash.alias("key")).sample(_PROBED_SHARE, seed=0)
        key_sizes_df = sample_df.rollup("key").agg(
            (F.count("*") / _PROBED_SHARE).alias("size")
        )
        top_key_sizes = dict(
            key_sizes_df.orderBy(F.desc("size")).take(_MOST_LISTED_KEYS + 2)
        )
        total_rows = top_key_sizes.pop(None, 0)
        rows_per_core = total_rows / rows.sparkSession.sparkContext.defaultParallelism
        threshold = min(max(rows_per_core / 4, NEVER_HOT_ROWS), ALWAYS_HOT_ROWS)
        hot_hashes = [
            hash_value for hash_value, size in top_key_sizes.items() if size > threshold
        ]
        if len(hot_hashes) > _MOST_LISTED_KEYS:
            return cls(F.lit(True), task_count_for_rows(total_rows))
        return cls(
            key_hash.isin(hot_hashes) if hot_hashes else None,
            task_count_for_rows(total_rows),
        )

    def by_key(self, plan: Plan, by: Sequence[str]) -> Plan:
        """Wrap a sort or aggregation plan to repartition its input by key, sized by `tasks`."""
        return lambda rows: plan(spread(rows, self.tasks, *by))

    def apply(self, rows: DataFrame, ordinary: Plan, hot: Plan) -> DataFrame:
        """Run `ordinary` on regular keys and `hot` on hot keys, then union the results."""
        if self.test is None:
            return ordinary(rows)
        return ordinary(rows.filter(~self.test)).unionByName(
            hot(rows.filter(self.test))
        )
