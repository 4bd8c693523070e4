"""Tests for the ML jobs, including model evaluation on holdout gaps."""

from __future__ import annotations

from itertools import accumulate, cycle, islice

import numpy as np
import pandas as pd
import pytest

from railbeat.functions.clock import DAY, HOUR
from railbeat.learning.features import build_gap_features
from railbeat.learning.forecast import Forecaster
from railbeat.learning.profiles import cluster_profiles, rank_anomalous_days
from railbeat.model import PAIR_KEY
from railbeat.plans.catalog import jobs
from railbeat.plans.common_sql import DAY_AGO, GAPS_CTES, TIMES_CTE, local
from railbeat.sources.tables import VersionedTable
from tests.background import started_early
from tests.compare import fetch_rows

TIMES_SCHEMA = "station_uri STRING, route_uri STRING, dep_ts BIGINT"


def parametrize_scales(job):
    return pytest.mark.parametrize(("job", "scale"), [(job, "sf0.01"), (job, "sf0.1")])


@pytest.fixture(scope="module")
def outcomes(request, spark, folders, tmp_path_factory):
    models_dir = tmp_path_factory.mktemp("models")

    def run_job(job, scale):
        options = (
            {}
            if job == "cluster_service_profiles"
            else {"out": str(models_dir / scale)}
        )
        return (
            jobs()[job](spark, folders[scale], **options).toPandas(),
            models_dir / scale,
        )

    with started_early(request, run_job, "job", "scale") as futures:
        yield futures


@pytest.fixture
def rows(outcomes, job, scale):
    return outcomes[job, scale].result()[0]


@pytest.fixture
def reported(spark, outcomes, job, scale):
    output_dir = outcomes[job, scale].result()[1]
    return lambda name: VersionedTable(spark, str(output_dir / name)).read().first()


@parametrize_scales("forecast_headways")
def test_forecast_outperforms_rolling_mean_baseline(rows, reported):
    model_mae, baseline_mae = (
        abs(rows.gap_sec - rows[col]).mean() for col in ("predicted_sec", "rolling_sec")
    )
    assert model_mae <= 0.95 * baseline_mae
    assert reported("forecast_errors") == pytest.approx(
        (len(rows), model_mae, baseline_mae)
    )


@parametrize_scales("learn_gap_limits")
def test_learned_limits_outperform_constant_baseline(folders, scale, rows, reported):
    def pinball_loss(limit):
        return np.maximum(
            0.95 * (rows.gap_sec - limit), 0.05 * (limit - rows.gap_sec)
        ).mean()

    train_sql = f"WITH {GAPS_CTES} SELECT gap_sec FROM gaps WHERE dep_ts < {DAY_AGO}"
    assert pinball_loss(rows.limit_sec) <= 0.9 * pinball_loss(
        np.percentile(fetch_rows(folders[scale], train_sql), 95)
    )
    assert 0.01 <= rows.exceeded.mean() <= 0.2
    assert reported("limit_quality").exceeded_share == pytest.approx(
        rows.exceeded.mean()
    )


@parametrize_scales("classify_incident_gaps")
def test_incident_classifier_meets_auc_threshold(rows, reported):
    ranks = rows.score.rank()[rows.is_incident]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(rows) - len(ranks))
    assert auc >= 0.8
    assert reported("ranking_quality").auc == pytest.approx(auc, abs=0.005)


@parametrize_scales("cluster_service_profiles")
def test_clusters_meet_explained_variance_threshold(folders, scale, rows):
    hours_sql = f"WITH {TIMES_CTE} SELECT station_uri, route_uri, hour({local('dep_ts')}) FROM times"
    times = pd.DataFrame(
        fetch_rows(folders[scale], hours_sql), columns=[*PAIR_KEY, "hour"]
    )
    clustered = rows.dropna().set_index(list(PAIR_KEY))
    hourly_shares = pd.crosstab(
        [times.station_uri, times.route_uri], times.hour, normalize="index"
    )
    profiles = hourly_shares.loc[clustered.index]
    centroids = profiles.groupby(clustered.cluster_id).transform("mean")
    assert np.allclose(clustered.distance, np.linalg.norm(profiles - centroids, axis=1))
    assert (clustered.distance**2).sum() <= 0.6 * np.linalg.norm(
        profiles - profiles.mean()
    ) ** 2


def _series(spark, gaps):
    times = accumulate(gaps, initial=0)
    return spark.createDataFrame([("s", "r", time) for time in times], TIMES_SCHEMA)


def test_gap_features_do_not_leak_future_data(spark):
    past_gaps = list(islice(cycle([100, 200]), 15))
    short_gap_df, long_gap_df = (
        build_gap_features(_series(spark, past_gaps + future_gaps)).where(
            f"start_ts = {sum(past_gaps)}"
        )
        for future_gaps in ([50], [9000, 7, 7])
    )
    assert (
        short_gap_df.drop("dep_ts", "gap_sec").first()
        == long_gap_df.drop("dep_ts", "gap_sec").first()
    )


def test_forecast_falls_back_to_rolling_mean_without_training_data(spark):
    features_df = build_gap_features(_series(spark, [100, 300, 50]))
    predictions_df = Forecaster.fit(features_df.limit(0)).predict(features_df)
    assert sorted(row.predicted_sec for row in predictions_df.collect()) == [100, 200]


def test_equal_profiles_share_a_cluster(spark):
    rows = [(station, "r", 600 * step) for station in ("a", "b") for step in range(100)]
    clusters_df = cluster_profiles(spark.createDataFrame(rows, TIMES_SCHEMA))
    assert [(row.cluster_id, row.distance) for row in clusters_df.collect()] == [
        (0, 0.0)
    ] * 2


def test_day_with_halved_frequency_is_most_anomalous(spark):
    reduced_service = ("s2", 5)
    rows = [
        (station, "r", day * DAY + second)
        for station in ("s1", "s2", "s3", "s4")
        for day in range(7)
        for second in range(
            12 * HOUR, 20 * HOUR, 600 if (station, day) == reduced_service else 300
        )
    ]
    top_ranked = (
        rank_anomalous_days(spark.createDataFrame(rows, TIMES_SCHEMA))
        .where("day_rank = 1")
        .collect()
    )
    assert [(row.station_uri, row.local_date.day - 1) for row in top_ranked] == [
        reduced_service
    ]


@pytest.mark.parametrize("stations", [["s"], ["s", "t", "u"]], ids=len)
def test_shutdowns_outrank_missed_train_and_overnight_gaps_are_not_anomalous(
    spark, stations
):
    missing = {4: range(24 * HOUR), 6: range(14 * HOUR, 20 * HOUR), 8: [15 * HOUR]}
    rows = [
        (station, "r", day * DAY + second)
        for station in stations
        for day in range(12)
        for second in range(11 * HOUR, 24 * HOUR, 300)
        if station != "s" or second not in missing.get(day, ())
    ]
    ranked_days = (
        rank_anomalous_days(spark.createDataFrame(rows, TIMES_SCHEMA))
        .orderBy("day_rank")
        .collect()
    )
    assert len(ranked_days) == 12 * len(stations)
    assert [row.local_date.day - 1 for row in ranked_days[:3]] == list(missing)
    assert ranked_days[1].score > 10 * ranked_days[2].score > 0 == ranked_days[4].score
