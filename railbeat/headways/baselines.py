"""Compute baseline gap statistics per station-route pair and score gaps against them."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from railbeat.functions.clock import local_hour
from railbeat.functions.exact import exceeds_threshold
from railbeat.functions.samples import Sample
from railbeat.model import ANOMALY_Z, PAIR_KEY

_PAIR_HOUR_KEYS = [*PAIR_KEY, "local_hour"]

_CLIPPED_STATS_SCHEMA = (
    StructType()
    .add("size", LongType())
    .add("total", DoubleType())
    .add("spread", DoubleType())
    .add("passes", IntegerType())
)


def _with_local_hour(gaps: DataFrame) -> DataFrame:
    return gaps.withColumn("local_hour", local_hour(F.col("dep_ts")))


def hourly_baseline(gaps: DataFrame) -> DataFrame:
    """Compute the gap count, mean and standard deviation per pair and local hour.

    The `sample` column holds the exact sums used by `score_gaps`.
    """
    sample = Sample.stored("sample")
    return (
        _with_local_hour(gaps)
        .groupBy(_PAIR_HOUR_KEYS)
        .agg(Sample.of_group("gap_sec").packed().alias("sample"))
        .withColumns(
            {
                "gap_count": sample.size,
                "mean_sec": sample.mean(),
                "std_sec": sample.std(),
            }
        )
    )


def score_gaps(
    gaps: DataFrame, baseline: DataFrame, z_limit: float = ANOMALY_Z
) -> DataFrame:
    """Add baseline statistics, a z-score and an anomaly flag, retaining gaps with no baseline."""
    sample = Sample.stored("sample")
    scores = {
        "base_count": F.zeroifnull(sample.size),
        "base_mean_sec": sample.mean(),
        "z": sample.z(F.col("gap_sec")),
    }
    return (
        _with_local_hour(gaps)
        .join(baseline.select(*_PAIR_HOUR_KEYS, "sample"), _PAIR_HOUR_KEYS, "left")
        .withColumns(scores)
        .select(
            *gaps.columns,
            "local_hour",
            *scores,
            exceeds_threshold(F.abs("z"), z_limit).alias("anomaly"),
        )
    )


@F.udf(returnType=_CLIPPED_STATS_SCHEMA, useArrow=True)
def _sigma_clip(
    lengths: list[int], counts: list[int], z_limit: int
) -> tuple[int, float, float, int]:
    """Sigma-clip an ascending histogram until no outliers remain, in exact integer arithmetic."""
    bins = deque(zip(map(int, lengths), map(int, counts)))
    iterations = 0
    while True:
        size, total, sum_sq = (
            sum(n * gap**power for gap, n in bins) for power in range(3)
        )
        spread = size * sum_sq - total**2
        threshold = int(z_limit) ** 2 * size * spread
        previous_bin_count = len(bins)
        for end_index, pop_bin in ((0, bins.popleft), (-1, bins.pop)):
            while (size * bins[end_index][0] - total) ** 2 * (size - 1) > threshold:
                pop_bin()
        if len(bins) == previous_bin_count:
            return size, float(total), float(spread), iterations
        iterations += 1


def clipped_baseline(gaps: DataFrame, z_limit: int = ANOMALY_Z) -> DataFrame:
    """Compute each pair's gap mean and standard deviation after iterative sigma clipping.

    Clipping runs on the pair's histogram. The distinct gap lengths sum to at most the time span of
    the data, which limits the histogram to about 1,100 bins for a week and 25,000 for ten years.
    """
    sample = Sample.stored("clipped")
    return (
        gaps.groupBy(*PAIR_KEY, "gap_sec")
        .count()
        .groupBy(*PAIR_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("gap_sec", "count"))).alias("bars"),
            F.sum("count").alias("gap_count"),
        )
        .withColumn(
            "clipped", _sigma_clip("bars.gap_sec", "bars.count", F.lit(z_limit))
        )
        .select(
            *PAIR_KEY,
            sample.size.alias("kept"),
            (F.col("gap_count") - sample.size).alias("discarded"),
            F.col("clipped.passes").alias("rounds"),
            sample.mean().alias("mean_sec"),
            sample.std().alias("std_sec"),
        )
    )
