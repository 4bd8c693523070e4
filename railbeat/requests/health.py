"""Batch processing of health and freshness requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.reports.freshness import lag_or_unknown, latest_departure_as_of
from railbeat.requests.validation import accepted


def answer_health(requests: DataFrame, departures: DataFrame) -> DataFrame:
    """Evaluate each valid request against the departures ingested as of its request time."""
    valid_requests = accepted(requests, "health", "freshness").select(
        "request_id", "threshold_min", F.unix_seconds("requested_at").alias("check_ts")
    )
    lag = lag_or_unknown(F.col("check_ts"), F.col("newest_dep_ts"))
    return valid_requests.join(
        latest_departure_as_of(departures, valid_requests), "check_ts", "left"
    ).select(
        "request_id",
        "newest_dep_ts",
        lag.alias("lag_min"),
        (lag <= F.col("threshold_min")).alias("ok"),
    )
