"""Replay the periodic checks against the state of the store as of each check time.

All checks in a schedule are evaluated in a single pass over the departures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railbeat.functions.clock import (
    MINUTE,
    ceil_div,
    clamp,
    ceil_epoch_second,
    floor_div,
)
from railbeat.model import PAIR_KEY
from railbeat.operators.runs import merge_runs, same_as_previous
from railbeat.operators.series import block_index
from railbeat.parameters import DEFAULT_CHECK, FRESHNESS_THRESHOLD, GapCheckConfig
from railbeat.reports.freshness import latest_departure_as_of, with_verdict
from railbeat.reports.gap_alerts import rank_busiest_pairs, is_alert
from railbeat.sources.folders import materialize


@dataclass(frozen=True)
class CheckIntervals:
    """Scheduling intervals for the freshness and gap checks, in seconds."""

    freshness_sec: int = 3 * MINUTE
    gap_sec: int = 5 * MINUTE

    def __post_init__(self) -> None:
        if min(self.freshness_sec, self.gap_sec) < 1:
            raise ValueError("the intervals between checks must be positive")


def _generate_check_times(spark: SparkSession, schedule: range) -> DataFrame:
    return spark.range(schedule.start, schedule.stop, schedule.step).toDF("check_ts")


def run_freshness_checks(
    departures: DataFrame,
    schedule: range,
    threshold_min: int = FRESHNESS_THRESHOLD.default,
) -> DataFrame:
    """Run the freshness check at each epoch second in `schedule`."""
    checks = _generate_check_times(departures.sparkSession, schedule)
    return with_verdict(latest_departure_as_of(departures, checks), threshold_min)


def find_outages(checks: DataFrame) -> DataFrame:
    """Return one row per run of consecutive freshness checks that failed with the same verdict."""
    single_check_runs = checks.select(
        F.lit(0).alias("store"),
        F.col("check_ts").alias("first_check_ts"),
        F.col("check_ts").alias("last_check_ts"),
        "verdict",
        F.lit(1).alias("checks"),
        F.col("lag_min").alias("worst_lag_min"),
    )
    runs = merge_runs(
        single_check_runs,
        by=["store"],
        order="first_check_ts",
        continues=same_as_previous("verdict"),
        measures={
            "last_check_ts": F.max("last_check_ts"),
            "verdict": F.max("verdict"),
            "checks": F.sum("checks"),
            "worst_lag_min": F.max("worst_lag_min"),
        },
        block=block_index("first_check_ts"),
    )
    return runs.filter(F.col("verdict") != "ok").drop("store")


def _count_in_lookback(
    metrics: DataFrame, schedule: range, check: GapCheckConfig
) -> DataFrame:
    """Count rows and alerts in the lookback window per pair and check range (`first` to `last`).

    A row enters the window when it is ingested and exits when it is older than the lookback.
    Aggregating only these two events produces at most one row per pair and check.
    """
    start, step = schedule.start, schedule.step
    lookback_sec = check.lookback_min * MINUTE
    dep_ts = clamp(
        F.col("dep_ts"), start - lookback_sec - 1, schedule[-1] - lookback_sec
    )
    entry_index = F.greatest(
        ceil_div(ceil_epoch_second("ingest_ts") - start, step), F.lit(0)
    )
    exit_index = floor_div(dep_ts + lookback_sec - start, step) + 1
    deltas = F.stack(F.lit(2), entry_index, "weight", exit_index, -F.col("weight"))
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("first")
    return (
        metrics.filter(entry_index < exit_index)
        .select(
            *PAIR_KEY,
            is_alert(check).cast("int").alias("alert"),
            deltas.alias("first", "rows"),
        )
        .groupBy(*PAIR_KEY, "first")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.col("rows") * F.col("alert")).alias("alerts"),
        )
        .select(
            *PAIR_KEY,
            "first",
            (F.lead("first").over(pair_window) - 1).alias("last"),
            F.sum("rows").over(pair_window).alias("row_count"),
            F.sum("alerts").over(pair_window).alias("alerts"),
        )
        .filter(F.col("row_count") > 0)
    )


def run_gap_checks(
    metrics: DataFrame, schedule: range, check: GapCheckConfig = DEFAULT_CHECK
) -> DataFrame:
    """Run the gap check at each epoch second in `schedule` on metrics with a `weight` per write."""
    counts_per_check = (
        materialize(_count_in_lookback(metrics, schedule, check))
        .withColumn("number", F.explode(F.sequence("first", "last")))
        .withColumn("check_ts", F.col("number") * schedule.step + schedule.start)
    )
    top_keys = (
        rank_busiest_pairs(counts_per_check, check.top_n, by=["check_ts"])
        .groupBy("check_ts")
        .agg(*[F.collect_set(F.struct(name)).alias(f"top_{name}") for name in PAIR_KEY])
    )
    in_top_keys = [F.array_contains(f"top_{name}", F.struct(name)) for name in PAIR_KEY]
    watchlist_alerts = F.when(in_top_keys[0] & in_top_keys[1], F.col("alerts")).alias(
        "alerts"
    )
    alert_counts = (
        counts_per_check.filter(F.col("alerts") > 0)
        .join(top_keys, "check_ts")
        .select("check_ts", watchlist_alerts)
    )
    return (
        _generate_check_times(metrics.sparkSession, schedule)
        .unionByName(
            counts_per_check.select("check_ts", "row_count"), allowMissingColumns=True
        )
        .unionByName(alert_counts, allowMissingColumns=True)
        .groupBy("check_ts")
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("rows_seen"),
            F.zeroifnull(F.sum("alerts")).alias("alerts"),
        )
        .withColumn("ok", F.col("alerts") == 0)
    )
