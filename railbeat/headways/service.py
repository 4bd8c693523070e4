"""Passenger service-level metrics by hour, day and transport mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbeat.functions.clock import HOUR, clamp, floor_to, local_date
from railbeat.functions.samples import Sample
from railbeat.headways.gaps import (
    gaps,
    exclude_closures,
    select_departure_times,
    times_with_gaps,
)
from railbeat.model import PAIR_KEY
from railbeat.operators.histograms import histogram, percentile
from railbeat.operators.ranking import top_n_per_group


def daily_gaps(departures: DataFrame) -> DataFrame:
    """Return gaps, excluding closures, with the `local_date` on which each ends."""
    return exclude_closures(gaps(departures)).withColumn(
        "local_date", local_date(F.col("dep_ts"))
    )


def count_listings_per_second(rows: DataFrame) -> DataFrame:
    """Sum `listings` per pair and departure time, and add the UTC hour as `hour_start`."""
    listing_counts = rows.groupBy(*PAIR_KEY, "dep_ts").agg(
        F.sum("listings").alias("listings")
    )
    return listing_counts.withColumn("hour_start", floor_to(F.col("dep_ts"), HOUR))


def summarise_hourly_gaps(listing_counts: DataFrame) -> DataFrame:
    """Aggregate per-second listing counts by hour. Each window partition has at most 3,600 rows."""
    group_keys = [*PAIR_KEY, "hour_start"]
    gap = F.col("dep_ts") - F.lag("dep_ts").over(
        Window.partitionBy(group_keys).orderBy("dep_ts")
    )
    return (
        listing_counts.withColumn("gap", gap)
        .groupBy(group_keys)
        .agg(
            F.sum("listings").alias("listings"),
            F.count("*").alias("departure_count"),
            F.avg("gap").alias("mean_gap_sec"),
            F.max("gap").alias("max_gap_sec"),
        )
    )


def build_hourly_grid(
    departures: DataFrame, start_ts: int, num_hours: int
) -> DataFrame:
    """Return each pair's hourly departure count and idle time for `num_hours` from `start_ts`.

    Times before the grid go into one extra bucket, which seeds `last_dep_ts`, and times after it go
    into another, so each pair has at most `num_hours + 2` buckets.
    """
    end_ts = start_ts + num_hours * HOUR
    hour_start = (
        floor_to(clamp(F.col("dep_ts"), start_ts - HOUR, end_ts) - start_ts, HOUR)
        + start_ts
    )
    hourly_counts = (
        select_departure_times(departures)
        .groupBy(*PAIR_KEY, hour_start.alias("hour_start"))
        .agg(F.count_distinct("dep_ts").alias("times"), F.max("dep_ts").alias("latest"))
        .groupBy(*PAIR_KEY)
        .agg(
            F.collect_list(F.struct("hour_start", F.struct("times", "latest"))).alias(
                "hours"
            )
        )
    )
    grid = F.sequence(
        F.lit(start_ts - HOUR).cast("long"), F.lit(end_ts - HOUR), F.lit(HOUR)
    )
    cumulative_window = Window.partitionBy(*PAIR_KEY).orderBy("hour_start")
    return (
        hourly_counts.withColumn("hours", F.map_from_entries("hours"))
        .withColumn("hour_start", F.explode(grid))
        .withColumn("hour", F.try_element_at("hours", "hour_start"))
        .select(
            *PAIR_KEY,
            "hour_start",
            F.zeroifnull("hour.times").alias("departure_count"),
            F.max("hour.latest").over(cumulative_window).alias("last_dep_ts"),
        )
        .withColumn(
            "idle_sec", F.try_subtract(F.col("hour_start") + HOUR, "last_dep_ts")
        )
        .filter(F.col("hour_start") >= start_ts)
    )


def daily_regularity(departures: DataFrame) -> DataFrame:
    """Compute the gaps' coefficient of variation and the expected wait time per pair and day.

    Passengers are assumed to arrive at random. With uniform gaps, the expected wait is half a gap.
    The excess wait is the population variance of the gaps divided by twice their mean.
    """
    sample = Sample.stored("sample")
    excess_wait = sample.spread / (2 * sample.size * sample.total)
    return (
        daily_gaps(departures)
        .groupBy(*PAIR_KEY, "local_date")
        .agg(Sample.of_group("gap_sec").packed().alias("sample"))
        .select(
            *PAIR_KEY,
            "local_date",
            sample.size.alias("gap_count"),
            sample.mean().alias("mean_sec"),
            (sample.std() / sample.mean()).alias("variation"),
            (sample.mean() / 2 + excess_wait).alias("wait_sec"),
            excess_wait.alias("excess_wait_sec"),
        )
    )


def longest_gaps(departures: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` longest gaps per route and day, across all stations."""
    group_keys = ["route_uri", "local_date"]
    longest_first = [F.desc("gap_sec"), "dep_ts", "station_uri"]
    ranked = top_n_per_group(
        daily_gaps(departures), group_keys, longest_first, top_n, "gap_rank"
    )
    return ranked.select(*group_keys, "gap_rank", "station_uri", "dep_ts", "gap_sec")


def gap_statistics(departures: DataFrame) -> DataFrame:
    """Return each pair's transport mode and gap count, mean, 95th percentile and maximum."""
    # Keep each pair's first departure with zero weight so that pairs without gaps still appear.
    weight = F.col("gap_sec").isNotNull().cast("long")
    times = times_with_gaps(departures).withColumn("weight", weight)
    return (
        histogram(times, PAIR_KEY, "gap_sec")
        .groupBy(*PAIR_KEY, F.substring_index("route_uri", "_", -1).alias("route_mode"))
        .agg(
            F.sum("weight").alias("gap_count"),
            F.try_divide(F.max("group_total"), F.sum("weight")).alias("mean_sec"),
            percentile("gap_sec", 95).alias("p95_sec"),
            F.max("gap_sec").alias("max_sec"),
        )
    )
