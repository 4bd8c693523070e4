"""Machine learning jobs on historical departures.

Prediction jobs train on gaps that ended more than a day before `now` and use the remaining gaps
as the test set. Test metrics are logged and written to a single-row table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.functions.clock import DAY
from railbeat.learning import profiles
from railbeat.learning.features import build_gap_features
from railbeat.learning.forecast import Forecaster, forecast_errors
from railbeat.learning.incidents import IncidentModel, ranking_quality, with_labels
from railbeat.learning.limits import GapLimits, limit_quality
from railbeat.maintenance.labels import correct_station_labels
from railbeat.model import PAIR_KEY
from railbeat.plans.common import REPORT_CLOCK, departures, output_dir
from railbeat.sources.folders import materialize
from railbeat.sources.inputs import read_table
from railbeat.sources.tables import VersionedTable
from railbeat.trains.journeys import build_train_runs
from railbeat.trains.revisions import resolve_trains, with_headway

_LOG = logging.getLogger(__name__)
_GAP_COLUMNS = (*PAIR_KEY, "dep_ts", "gap_sec")


def _train_test_split(features_df: DataFrame, now: int) -> tuple[DataFrame, DataFrame]:
    """Split gap features into training and test sets, with the cutoff one day before `now`."""
    materialized_df = materialize(features_df)
    is_train = F.col("dep_ts") < now - DAY
    return materialized_df.filter(is_train), materialized_df.filter(~is_train)


def _write_quality_report(
    quality_df: DataFrame, out: str | None, table_name: str
) -> None:
    spark = quality_df.sparkSession
    report_df = VersionedTable(spark, f"{output_dir(spark, out)}/{table_name}").replace(
        quality_df
    )
    _LOG.info("%s: %s", table_name, report_df.first().asDict())


def forecast_headways(
    spark: SparkSession, data_dir: str, out: str | None = None, now: int = REPORT_CLOCK
) -> DataFrame:
    """Forecast each gap in the last day as of its start, with the rolling mean as a baseline."""
    train_df, test_df = _train_test_split(
        build_gap_features(departures(spark, data_dir)), now
    )
    predictions_df = Forecaster.fit(train_df).predict(test_df)
    _write_quality_report(forecast_errors(predictions_df), out, "forecast_errors")
    return predictions_df.select(*_GAP_COLUMNS, "rolling_sec", "predicted_sec")


def learn_gap_limits(
    spark: SparkSession, data_dir: str, out: str | None = None, now: int = REPORT_CLOCK
) -> DataFrame:
    """Check the last day's gaps against a learned 95th percentile instead of a fixed factor."""
    train_df, test_df = _train_test_split(
        build_gap_features(departures(spark, data_dir)).drop("earlier"), now
    )
    scored_df = (
        GapLimits.fit(train_df)
        .apply(test_df)
        .select(*_GAP_COLUMNS, "limit_sec", "exceeded")
    )
    scored_df = materialize(scored_df)
    _write_quality_report(limit_quality(scored_df), out, "limit_quality")
    return scored_df


def classify_incident_gaps(
    spark: SparkSession, data_dir: str, out: str | None = None, now: int = REPORT_CLOCK
) -> DataFrame:
    """Score the last day's gaps by their probability of being a staff-reported incident."""
    features_df = materialize(
        build_gap_features(departures(spark, data_dir)).drop("earlier")
    )
    incidents_df = read_table(spark, data_dir, "incident_reports")
    train_df, test_df = _train_test_split(with_labels(features_df, incidents_df), now)
    scored_df = IncidentModel.fit(train_df).score(test_df)
    _write_quality_report(ranking_quality(scored_df), out, "ranking_quality")
    return scored_df.select(*_GAP_COLUMNS, "is_incident", "score")


def cluster_service_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster station-route pairs by daily service profile so they can share baselines."""
    return profiles.cluster_profiles(departures(spark, data_dir))


def score_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each station-route pair's days by how far wait times deviate from its typical day."""
    return profiles.rank_anomalous_days(
        correct_station_labels(departures(spark, data_dir))
    )


def resolve_revised_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by train and platform so revised times are not mistaken for short headways."""
    return with_headway(resolve_trains(departures(spark, data_dir)))


def reconstruct_train_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link departures into train runs to show where a gap originated and how it propagated."""
    return build_train_runs(departures(spark, data_dir))
