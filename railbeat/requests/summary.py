"""Batch processing of headway summary requests.

The lookback windows requested for a scope are nested, so they split time into disjoint bands. Each
headway is counted in one band, and a lookback's histogram is the sum over the bands it covers.

Full histograms would need a row per lookback and distinct headway. Instead, each lookback gets a
coarse histogram whose bucket count is roughly the square root of the number of distinct headways.
Only the two buckets containing its 95th percentile and gap threshold are expanded to exact values.

No table here is broadcast. Each grows with the network or the number of requests, and its repeated
scopes compress so well that its size on disk is a tiny fraction of its size in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbeat.functions.clock import MINUTE, floor_div
from railbeat.headways.counted import compute_weighted_headways
from railbeat.operators.joins import never_broadcast
from railbeat.operators.series import scan_series
from railbeat.reports.summary import summarise_headways
from railbeat.requests.scopes import explode_scopes, named, scope
from railbeat.requests.validation import accepted
from railbeat.sources.folders import materialize

_BAND = ["scope", "band"]


def _bucketize(hundredths: Column) -> Column:
    return F.floor(F.sqrt(F.rint(hundredths)))


def _assign_lookback_bands(queries: DataFrame, headways: DataFrame) -> DataFrame:
    """Assign each lookback and headway age a `band`: the count of shorter lookbacks in its scope."""
    ages = (
        queries.select("scope", "age", F.lit(1).alias("asked"))
        .unionByName(headways.select("scope", "age", F.lit(0).alias("asked")))
        .groupBy("scope", "age")
        .agg(F.max("asked").alias("asked"))
    )
    return scan_series(ages, by=["scope"], axis="age", sums={"band": "asked"})


def _build_coarse_histograms(counts: DataFrame, bands: DataFrame) -> DataFrame:
    """Reduce each bucket of a lookback to two adjacent values that preserve its count and sum."""
    last_bands = (
        bands.filter("asked = 1").groupBy("scope").agg(F.max("band").alias("last_band"))
    )
    band_window = Window.partitionBy("bucket", "scope").orderBy("band")
    count, total = F.col("count"), F.col("total")
    remainder = total % count
    lower_value = F.rint((total - remainder) / count)
    upper_weight = remainder.cast("long")
    weighted_values = F.stack(
        F.lit(2), lower_value, count - upper_weight, lower_value + 1, upper_weight
    )
    return (
        counts.groupBy("bucket", *_BAND)
        .agg(
            F.sum(F.sum("weight")).over(band_window).alias("count"),
            F.sum(F.sum(F.col("weight") * F.col("hundredths")))
            .over(band_window)
            .alias("total"),
            (F.lead("band").over(band_window) - 1).alias("unchanged_until"),
        )
        .join(never_broadcast(last_bands), "scope")
        .filter("band <= last_band")
        .withColumn(
            "band",
            F.explode(F.sequence("band", F.least("unchanged_until", "last_band"))),
        )
        .select("bucket", *_BAND, weighted_values.alias("hundredths", "weight"))
        .filter("weight > 0")
    )


def _build_exact_histograms(counts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Build exact histograms for the given buckets of each lookback."""
    value_keys = ["hundredths", "bucket", "scope"]
    target_values = buckets.join(
        never_broadcast(counts.select(value_keys).distinct()), ["bucket", "scope"]
    )
    return (
        counts.unionByName(
            target_values.withColumn("wanted", F.lit(True)), allowMissingColumns=True
        )
        .withColumn(
            "weight",
            F.sum("weight").over(Window.partitionBy(value_keys).orderBy("band")),
        )
        .filter("wanted AND weight > 0")
        .drop("wanted")
    )


def _summarise_bands(counts: DataFrame, bands: DataFrame) -> DataFrame:
    coarse_histograms = materialize(_build_coarse_histograms(counts, bands))
    buckets_to_refine = F.array(
        _bucketize(100 * F.col("p95_mins")), _bucketize(200 * F.col("avg_mins"))
    )
    bucket = F.explode(F.array_distinct(buckets_to_refine)).alias("bucket")
    buckets = materialize(
        summarise_headways(coarse_histograms, _BAND).select(bucket, *_BAND)
    )
    unrefined = coarse_histograms.join(
        never_broadcast(buckets), buckets.columns, "left_anti"
    )
    return summarise_headways(
        unrefined.unionByName(_build_exact_histograms(counts, buckets)), _BAND
    )


def answer_summary(requests: DataFrame, departures: DataFrame, now: int) -> DataFrame:
    """Evaluate each valid summary request as of `now`, using its station, route and lookback."""
    station, route = (
        F.when(F.col(name) != "", named(F.col(name)))
        for name in ("station_arg", "route_arg")
    )
    queries = accepted(requests, "summary").select(
        "request_id",
        scope(station, route),
        F.col("lookback_min").cast("long").alias("age"),
    )
    max_lookback = queries.agg(F.max("age")).first()[0] or 0
    age = -floor_div(F.col("dep_ts") - now, MINUTE)
    weighted_headways = compute_weighted_headways(
        departures, since=now - max_lookback * MINUTE, age=age
    )
    headways = explode_scopes(materialize(weighted_headways))
    bands = materialize(_assign_lookback_bands(queries, headways))
    counts = materialize(
        headways.join(never_broadcast(bands), ["age", "scope"])
        .groupBy("hundredths", _bucketize(F.col("hundredths")).alias("bucket"), *_BAND)
        .agg(F.sum("weight").alias("weight"))
    )
    summaries = _summarise_bands(counts, bands).join(
        never_broadcast(bands.filter("asked = 1")), _BAND
    )
    return queries.join(never_broadcast(summaries), ["scope", "age"], "left").select(
        "request_id",
        F.zeroifnull("headway_count").alias("headway_count"),
        "avg_mins",
        "p95_mins",
        "gap_rate",
    )
