"""Find the busiest pairs in a departure stream, per sliding window and overall."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railbeat.functions.clock import DAY, HOUR, MINUTE, floor_to
from railbeat.model import PAIR_KEY
from railbeat.parameters import TOP_N
from railbeat.reports.gap_alerts import rank_busiest_pairs
from railbeat.sources.dated import (
    EPOCH_HOUR,
    collect_hour_partitions,
    with_hour_partition,
)
from railbeat.sources.tables import VersionedTable, union_with_stored
from railbeat.streaming.jobs import MicroBatchJob


def aggregate_panes(panes_df: DataFrame, width_sec: int, slide_sec: int) -> DataFrame:
    """Roll up each pair's `row_count` from panes of `slide_sec` seconds into sliding windows.

    Windows are grouped by start time into buckets of `width_sec` seconds. Each pane contributes to
    two groups, so it is shuffled twice instead of once per window that contains it.
    """
    pane_start = F.col("pane_start")
    group_start = F.col("group_start")
    pane_group_start = floor_to(pane_start, width_sec)
    window_counts = [
        F.sum(
            F.when(
                (pane_start - group_start).between(offset, offset + width_sec - 1),
                F.col("row_count"),
            )
        )
        for offset in range(0, width_sec, slide_sec)
    ]
    group_starts = F.array(
        pane_group_start, F.try_subtract(pane_group_start, F.lit(width_sec))
    )
    window_start = F.try_add(group_start, F.col("number") * slide_sec).alias(
        "window_start"
    )
    return (
        panes_df.withColumn("group_start", F.explode(group_starts))
        .groupBy(*PAIR_KEY, group_start)
        .agg(F.array(*window_counts).alias("counts"))
        .select(
            *PAIR_KEY, group_start, F.posexplode("counts").alias("number", "row_count")
        )
        .filter(F.col("row_count").isNotNull())
        .select(window_start, *PAIR_KEY, "row_count")
    )


class SlidingTopPairs(MicroBatchJob):
    """Maintain the `top_n` busiest pairs per sliding window, accepting arbitrarily late rows.

    State is a count per pair and pane. Both tables are partitioned by hour, so a batch rewrites
    only the pane partitions it updates and the ranking partitions that depend on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width_sec: int = 2 * HOUR,
        slide_sec: int = 5 * MINUTE,
        top_n: int = TOP_N.default,
    ) -> None:
        super().__init__(spark, path)
        if width_sec % slide_sec or width_sec > DAY:
            raise ValueError(
                "width_sec must be a multiple of slide_sec and at most a day"
            )
        self.width = width_sec
        self.slide = slide_sec
        self.top_n = top_n
        self.panes = VersionedTable(spark, f"{path}/panes", partition_by=EPOCH_HOUR)
        self.rankings = VersionedTable(
            spark, f"{path}/rankings", partition_by=EPOCH_HOUR
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        pane_start = floor_to(F.col("dep_ts"), self.slide).alias("pane_start")
        df = stream_df.select(*PAIR_KEY, pane_start, F.lit(1).alias("row_count"))
        return with_hour_partition(
            df.filter(F.col("pane_start").isNotNull()), "pane_start"
        )

    def process(self, batch_df: DataFrame, commit: int) -> None:
        changed_hours = collect_hour_partitions(batch_df)
        offsets = range(ceil((self.width - self.slide) / HOUR) + 1)
        hours_to_rerank = {
            hour - offset for hour in changed_hours for offset in offsets
        }
        hours_to_read = {
            hour + offset for hour in hours_to_rerank for offset in offsets
        }

        combined_df = union_with_stored(
            batch_df, self.panes, commit, only=changed_hours
        )
        grouped_panes = combined_df.groupBy(*PAIR_KEY, "pane_start", EPOCH_HOUR)
        pane_counts_df = grouped_panes.agg(F.sum("row_count").alias("row_count"))
        self.panes.write(pane_counts_df.hint("rebalance", EPOCH_HOUR), commit)

        panes_df = self.panes.read(before=commit + 1, only=hours_to_read)
        window_counts_df = with_hour_partition(
            aggregate_panes(panes_df, self.width, self.slide), "window_start"
        )
        window_counts_df = window_counts_df.filter(
            F.col(EPOCH_HOUR).isin(hours_to_rerank)
        )
        ranked_df = rank_busiest_pairs(
            window_counts_df, self.top_n, by=["window_start"]
        ).repartition(EPOCH_HOUR)
        columns = ["window_start", "pair_rank", *PAIR_KEY, "row_count", EPOCH_HOUR]
        self.rankings.write(ranked_df.select(columns), commit)


class HeavyHitterPairs(MicroBatchJob):
    """Find pairs that make up at least `min_share` of a stream, using a fixed number of counters.

    Each batch's counts are merged into a Misra-Gries summary (Agarwal et al., "Mergeable
    summaries", 2012). With 4 / `min_share` counters, estimates never overcount, and they undercount
    by at most `min_share` / 4 of the total row count.
    """

    def __init__(self, spark: SparkSession, path: str, min_share: float = 0.01) -> None:
        super().__init__(spark, path)
        self.share = min_share
        self.capacity = int(4 / min_share) + 1
        self.counters = VersionedTable(spark, f"{path}/counters")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*PAIR_KEY, F.lit(1).alias("row_estimate"))

    def process(self, batch_df: DataFrame, commit: int) -> None:
        total_rows = self._rows_before(commit) + batch_df.count()
        # When the summary is full, subtract the minimum count from every counter to free a slot.
        estimate = F.col("row_estimate")
        global_window = Window.partitionBy()
        decrement = F.when(
            F.count("*").over(global_window) == self.capacity,
            F.min(estimate).over(global_window),
        )
        summary_df = (
            union_with_stored(batch_df, self.counters, commit)
            .groupBy(*PAIR_KEY)
            .agg(F.sum(estimate).alias("row_estimate"))
            .orderBy(estimate.desc(), *PAIR_KEY)
            .limit(self.capacity)
            .withColumn("row_estimate", estimate - F.zeroifnull(decrement))
            .withColumn("total_rows", F.lit(total_rows).cast("long"))
        )
        self.counters.replace(summary_df, commit)

    def _rows_before(self, commit: int) -> int:
        if not self.counters.exists(before=commit):
            return 0
        counter_row = self.counters.read(before=commit).first()
        return counter_row.total_rows if counter_row else 0

    def heavy(self) -> DataFrame:
        """Return every pair with at least `self.share` of the rows, and none below half of that."""
        threshold = F.col("total_rows") * self.share / 2
        return self.counters.read().filter(F.col("row_estimate") > threshold)
