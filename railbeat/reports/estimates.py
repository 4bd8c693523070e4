"""Quantiles and distinct counts from histograms and sketches that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.functions.clock import HOUR, floor_to, utc_date
from railbeat.headways.counted import compute_weighted_headways
from railbeat.model import DEPARTURE_KEY, PAIR_KEY
from railbeat.operators.histograms import histogram, percentile

# Bucket widths in an hourly summary grow by this factor, so a bucket's midpoint is within
# 1.5% of every headway in it (Masson, Rim and Lee, "DDSketch", 2019).
_BUCKET_GROWTH = 1.03

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def headway_quantiles(departures: DataFrame) -> DataFrame:
    """Compute the median, 95th and 99th percentile headway for each station-route pair.

    A pair has at most about 1,100 distinct headways in a week, so an exact histogram is smaller
    than a quantile sketch would be.
    """
    return (
        histogram(compute_weighted_headways(departures), PAIR_KEY, "hundredths")
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("weight").alias("headway_count"),
            *[
                (percentile("hundredths", p) / 100).alias(f"p{p}_mins")
                for p in (50, 95, 99)
            ],
        )
    )


def hourly_summaries(departures: DataFrame) -> DataFrame:
    """Aggregate headway counts and sums into logarithmic `buckets` per route and UTC hour."""
    headway = F.col("hundredths")
    bucket = (
        F.when(headway > 0, F.rint(F.log(_BUCKET_GROWTH, headway)))
        .otherwise(-1)
        .cast("int")
    )
    return (
        compute_weighted_headways(
            departures, hour_start=floor_to(F.col("dep_ts"), HOUR)
        )
        .groupBy("route_uri", "hour_start", bucket.alias("bucket"))
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(headway * F.col("weight")).alias("total"),
        )
        .groupBy("route_uri", "hour_start")
        .agg(F.collect_list(F.struct("bucket", "weight", "total")).alias("buckets"))
    )


def trailing_p95(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Merge summaries over a trailing window into an exact count and mean and an estimated p95."""
    route_hour_key = ["route_uri", "hour_start"]
    window_buckets = (
        summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))))
        .withColumn("hour_start", F.try_add("hour_start", F.col("age") * HOUR))
        .repartition(*route_hour_key)
        .join(summaries.select(route_hour_key), route_hour_key, "left_semi")
        .select(*route_hour_key, F.inline("buckets"))
    )
    p95_bucket = percentile("bucket", 95)
    midpoint = F.when(p95_bucket < 0, 0.0).otherwise(F.pow(_BUCKET_GROWTH, p95_bucket))
    return (
        histogram(
            window_buckets, route_hour_key, "bucket", F.sum("total").alias("total")
        )
        .groupBy(route_hour_key)
        .agg(
            F.sum("weight").alias("headway_count"),
            (F.sum("total") / (F.sum("weight") * 100)).alias("avg_mins"),
            (midpoint / 100).alias("p95_mins"),
        )
    )


def distinct_departures(departures: DataFrame) -> DataFrame:
    """Count rows and estimate distinct departures per route and UTC date, per route and overall."""
    # xxhash64 skips nulls, so add null flags to distinguish keys with nulls in different columns.
    key_hash = F.xxhash64(
        *DEPARTURE_KEY, *[F.col(name).isNull() for name in DEPARTURE_KEY]
    )
    scope = (
        F.when(F.grouping("route_uri") == 1, "network")
        .when(F.grouping("dep_date") == 1, "route")
        .otherwise("route_day")
    )
    estimate = F.least(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("rows"))
    return (
        departures.filter(F.col("dep_ts").isNotNull())
        .groupBy("route_uri", utc_date(F.col("dep_ts")).alias("dep_date"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(key_hash, _REGISTER_BITS).alias("sketch"),
        )
        .rollup("route_uri", "dep_date")
        .agg(
            scope.alias("scope"),
            F.sum("rows").alias("listings"),
            estimate.alias("estimate"),
        )
        .select("scope", "route_uri", "dep_date", "listings", "estimate")
        .withColumnRenamed("estimate", "departure_estimate")
    )
