"""Daily service profiles: clustering of similar pairs and detection of anomalous days."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbeat.functions.clock import (
    DAY,
    HOUR,
    floor_to,
    is_weekend,
    local_date,
    local_hour,
)
from railbeat.headways.gaps import gaps, select_departure_times
from railbeat.model import PAIR_KEY
from railbeat.operators.series import scan_series
from railbeat.sources.folders import materialize

_HOURS = range(24)

# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_TO_STD = 1.4826

# Assume waits vary by at least 5%, so a very regular line is not flagged for minor deviations.
_MIN_STD = 0.05

# Gaps over a year, which one outlier timestamp can cause, expand to only their first and last days.
_MAX_LISTED_SEC = 366 * DAY


def service_profiles(departures: DataFrame) -> DataFrame:
    """Return each pair's `profile`: the share of its distinct departure times per local hour."""
    times = (
        select_departure_times(departures)
        .distinct()
        .withColumn("hour", local_hour(F.col("dep_ts")))
    )
    hourly_counts = times.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("departure_count"),
        F.array(*[F.count_if(F.col("hour") == hour) for hour in _HOURS]).alias(
            "counts"
        ),
    )
    return hourly_counts.select(
        *PAIR_KEY,
        "departure_count",
        (F.array_position("counts", F.array_max("counts")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.transform("counts", lambda count: count / F.col("departure_count")).alias(
            "profile"
        ),
    )


def cluster_profiles(
    departures: DataFrame, clusters: int = 4, min_times: int = 100
) -> DataFrame:
    """Cluster pairs by profile with k-means. Pairs with too few departures get a null cluster."""
    profiles = materialize(service_profiles(departures))
    is_eligible = F.col("departure_count") >= min_times
    if profiles.filter(is_eligible).isEmpty():
        clustered = profiles.withColumn("prediction", F.lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector(F.col("profile")))
        # Only the row solver handles fewer distinct profiles than clusters.
        model = KMeans(k=clusters, seed=1, solver="row").fit(
            features.filter(is_eligible)
        )
        clustered = model.transform(features)
    clustered = clustered.withColumn(
        "cluster_id", F.when(is_eligible, F.col("prediction"))
    )

    mean_profile = F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS]).alias(
        "centre"
    )
    centroids = clustered.groupBy("cluster_id").agg(mean_profile)
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Small enough to broadcast: one centroid per cluster, plus one for the unclustered pairs.
    return clustered.join(F.broadcast(centroids), "cluster_id", "left").select(
        *PAIR_KEY,
        "departure_count",
        "peak_hour",
        "cluster_id",
        distance.alias("distance"),
    )


def _hourly_waits(departures: DataFrame) -> DataFrame:
    """Compute the mean rider wait for each arrival hour between a pair's first and last departure.

    Waits are capped at one hour, so all closed hours are equal regardless of when service resumes.
    The partially observed first and last hours are not comparable and get a null wait.
    """
    start = F.col("start_ts")
    end = F.col("dep_ts")
    hour = F.col("hour_start")
    first_hour = floor_to(start, HOUR)
    last_hour = floor_to(end - 1, HOUR)

    def hour_range(earliest: Column, latest: Column) -> Column:
        return F.sequence(earliest, latest, F.lit(HOUR))

    def sum_waits_from(from_ts: Column) -> Column:
        """Return the total wait from `from_ts` to the gap's end, assuming one rider per second."""
        remaining = (end - from_ts).cast("double")
        return F.when(remaining < HOUR, remaining * remaining / 2).otherwise(
            HOUR * (remaining - HOUR / 2)
        )

    boundary_hours = F.concat(
        hour_range(first_hour, first_hour + 2 * DAY),
        hour_range(last_hour - 2 * DAY, last_hour),
    )
    gap_hours = F.when(F.col("gap_sec") > _MAX_LISTED_SEC, boundary_hours).otherwise(
        hour_range(first_hour, last_hour)
    )
    overlap_start = F.greatest(start, hour)
    overlap_end = F.least(end, hour + HOUR)
    observed_sec = F.sum(overlap_end - overlap_start)
    mean_wait = F.when(
        observed_sec >= HOUR,
        F.sum(sum_waits_from(overlap_start) - sum_waits_from(overlap_end))
        / observed_sec,
    )
    return (
        gaps(departures.filter(local_date(end).isNotNull()))
        .withColumn("hour_start", F.explode(gap_hours))
        .groupBy(
            *PAIR_KEY,
            local_date(hour).alias("local_date"),
            local_hour(hour).alias("hour"),
        )
        .agg(mean_wait.alias("wait_sec"))
    )


def _hourly_wait_deviations(departures: DataFrame) -> DataFrame:
    """Compute the mean wait and its log ratio to the baseline (`surprise`) per pair, day and hour.

    The baseline is the pair's median for that hour, adjusted by a route-level effect for the hour
    and day type. `surprise` is null for closed hours that are also normally closed.
    """
    median_wait = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait_sec)")
    hourly_df = materialize(
        _hourly_waits(departures)
        .withColumn(
            "usual_sec", median_wait.over(Window.partitionBy(*PAIR_KEY, "hour"))
        )
        .withColumn("offset", F.round(F.log(F.col("wait_sec") / F.col("usual_sec")), 2))
        .withColumn("weekend", is_weekend(F.col("local_date")))
    )
    # Use the value nearest zero between the medians, so one outlier day of two sets no baseline.
    lower_median, upper_median = (
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY offset {direction})")
        for direction in ("ASC", "DESC")
    )
    effect_keys = ["route_uri", "weekend", "hour"]
    effect = F.greatest(lower_median, F.least(upper_median, F.lit(0.0))).alias("effect")
    residual = F.col("offset") - F.col("effect")
    is_informative = (F.col("wait_sec") < HOUR) | (residual > _MIN_STD)
    joined = hourly_df.join(
        materialize(hourly_df.groupBy(effect_keys).agg(effect)), effect_keys
    )
    return joined.withColumn("surprise", F.when(is_informative, residual))


def _with_rank(days: DataFrame) -> DataFrame:
    """Rank all days by descending score without a single-partition sort. Ties share a rank."""
    quantised = days.withColumn("grade", -F.round(F.col("score") * 1e6).cast("long"))
    counts = quantised.groupBy("grade").count().withColumn("everything", F.lit(0))
    ranks = scan_series(counts, ["everything"], "grade", sums={"ahead": "count"})
    return quantised.join(ranks, "grade").select(
        *days.columns, (F.col("ahead") + 1).alias("day_rank")
    )


def rank_anomalous_days(departures: DataFrame) -> DataFrame:
    """Score and rank every day of every pair by how far its hourly waits deviate from the baseline.

    The score is the root mean square of the hourly robust z-scores, so a partially observed day is
    not penalised. Hours and whole days without service count, unless the pair is normally closed
    then. The most anomalous hour is included to explain the score.
    """
    abs_residual = F.abs("surprise")
    hour_details = F.struct(
        F.col("hour").alias("worst_hour"),
        F.col("wait_sec").alias("worst_wait_sec"),
        (F.col("wait_sec") / F.exp("surprise")).alias("normal_wait_sec"),
    )
    robust_std = (
        F.median("typical_size").over(Window.partitionBy(*PAIR_KEY)) * _MAD_TO_STD
    )
    daily_scores = (
        _hourly_wait_deviations(departures)
        .groupBy(*PAIR_KEY, "local_date")
        .agg(
            F.count("surprise").alias("hours"),
            F.zeroifnull(F.sqrt(F.avg(abs_residual * abs_residual))).alias(
                "overall_size"
            ),
            F.median(abs_residual).alias("typical_size"),
            F.max_by(hour_details, F.struct(abs_residual, "hour")).alias("worst"),
        )
        .withColumn(
            "score", F.col("overall_size") / F.greatest(robust_std, F.lit(_MIN_STD))
        )
        .select(*PAIR_KEY, "local_date", "hours", "worst.*", "score")
    )
    return _with_rank(materialize(daily_scores))
