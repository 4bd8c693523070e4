"""Parameter sweeps: alert counts per threshold and dropped departures per allowed lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.functions.clock import MINUTE
from railbeat.functions.exact import meets_threshold
from railbeat.headways.metrics import weighted_metrics
from railbeat.model import PAIR_KEY
from railbeat.reports.gap_alerts import is_eligible, headway_to_mean_ratio


def sweep_thresholds(
    departures: DataFrame,
    z_limits: Sequence[int] = (2, 3, 4, 5),
    factor_tenths: Sequence[int] = (12, 20, 30, 50),
) -> DataFrame:
    """Count the rows flagged by each threshold and by either, per route and threshold combination.

    Rows are pre-aggregated by the highest thresholds they meet, so only those few counts are
    exploded across the combinations.
    """
    z_levels = [F.when(meets_threshold(F.abs("z"), z), z) for z in z_limits]
    factor_levels = [
        F.when(meets_threshold(headway_to_mean_ratio(), tenths / 10), tenths)
        for tenths in factor_tenths
    ]
    row_count = F.col("rows")
    meets_z = F.col("z_level") >= F.col("z_limit")
    meets_factor = F.col("factor_level") >= F.col("factor_tenths")
    conditions = {
        "by_z": meets_z,
        "by_factor": meets_factor,
        "alerts": meets_z | meets_factor,
    }
    return (
        weighted_metrics(departures)
        .groupBy(
            "route_uri",
            F.greatest(F.lit(0), *z_levels).alias("z_level"),
            F.greatest(F.lit(0), *factor_levels).alias("factor_level"),
        )
        .agg(F.sum(F.when(is_eligible(), F.col("weight")).otherwise(0)).alias("rows"))
        .withColumn("z_limit", F.explode(F.lit(list(z_limits))))
        .withColumn("factor_tenths", F.explode(F.lit(list(factor_tenths))))
        .groupBy("route_uri", "z_limit", "factor_tenths")
        .agg(
            F.sum(row_count).alias("eligible"),
            *[
                F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )


def sweep_allowed_lateness(
    departures: DataFrame, allowances_min: Sequence[int] = (0, 15, 120, 360, 1440)
) -> DataFrame:
    """Count the distinct departure times a stream would drop, per route and allowed lateness.

    A departure is dropped if even its earliest record was ingested more than the allowed lateness
    after the departure time.
    """
    first_ingest_ts = F.unix_seconds(F.min("ingest_ts")).alias("first_written")
    allowed_lateness = F.col("allowance_min")
    return (
        departures.dropna(subset=["station_uri", "dep_ts"])
        .groupBy(*PAIR_KEY, "dep_ts")
        .agg(first_ingest_ts)
        .withColumn("allowance_min", F.explode(F.lit(list(allowances_min))))
        .groupBy("route_uri", allowed_lateness)
        .agg(
            F.count("*").alias("departure_count"),
            F.count_if(
                F.col("dep_ts") < F.col("first_written") - allowed_lateness * MINUTE
            ).alias("lost"),
        )
    )
