"""Jobs that process the report service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railbeat.plans.common import REPORT_CLOCK, departures, output_dir
from railbeat.requests.gap import answer_gap
from railbeat.requests.health import answer_health
from railbeat.requests.summary import answer_summary
from railbeat.requests.validation import PARAMETER_COLUMNS, validate
from railbeat.sources.inputs import read_table
from railbeat.sources.tables import VersionedTable


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_requests")


def validate_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply service defaults and range checks, and write rejected requests to a separate table."""
    validated_df = validate(_read_requests(spark, data_dir))
    rejected_table = VersionedTable(
        spark, f"{output_dir(spark, out)}/rejected_requests"
    )
    rejected_table.replace(validated_df.filter("NOT accepted").drop("accepted"))
    return validated_df.select(
        "request_id", "accepted", "rejected_for", *PARAMETER_COLUMNS
    )


def answer_health_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each health and freshness request against the data as of its request time."""
    return answer_health(_read_requests(spark, data_dir), departures(spark, data_dir))


def answer_summary_requests(
    spark: SparkSession, data_dir: str, now: int = REPORT_CLOCK
) -> DataFrame:
    """Evaluate all summary requests in one batch, each with its own station, route and lookback."""
    return answer_summary(
        _read_requests(spark, data_dir), departures(spark, data_dir), now
    )


def answer_gap_requests(
    spark: SparkSession, data_dir: str, now: int = REPORT_CLOCK
) -> DataFrame:
    """Evaluate all valid gap requests in one batch, each with its own filters and thresholds."""
    return answer_gap(_read_requests(spark, data_dir), departures(spark, data_dir), now)
