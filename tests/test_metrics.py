"""Tests that the default and hot-key plans produce identical, exact metrics."""

from __future__ import annotations

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from railbeat.headways import metrics
from railbeat.headways.arrivals import late_departures
from railbeat.headways.rolling import MEASURES, RollingConfig
from railbeat.model import PAIR_KEY
from railbeat.operators.skew import HotKeys
from railbeat.parameters import GapCheckConfig
from railbeat.plans.common import departures as stored_departures
from railbeat.plans.maintenance_sql import LATE_DEPARTURES
from railbeat.reports.gap_alerts import is_alert
from tests import brute_force
from tests.compare import assert_same_rows, fetch_rows

SCHEMA = "row_id BIGINT, station_uri STRING, route_uri STRING, dep_ts BIGINT, snapshot_ts BIGINT"


def _generate_rows():
    """Generate series with duplicate timestamps, nulls, and sparse blocks of at most one row."""
    rng = Random(3)
    rows = []
    for station in ("a", "b", None):
        gaps = rng.choices([1, 7, 300, 300, 4000, 20000, 90000], k=60)
        for dep_ts in [None, *accumulate(gaps, initial=-100_000)]:
            num_copies = rng.choice([1, 1, 1, 2, 3, 10, 11, 12, 13, 30])
            rows += [
                (station, "r", dep_ts, rng.choice([None, 5, 6, 7]))
                for _ in range(num_copies)
            ]
    rng.shuffle(rows)
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _compute_expected_rows(tie_break, history=10):
    """Yield (row, row number in series, metrics), breaking ties on column index `tie_break`."""

    def sort_key(row):
        return [(row[index] is not None, row[index]) for index in (1, 3, tie_break)]

    for _, group in groupby(
        sorted(_generate_rows(), key=sort_key), key=lambda row: row[1]
    ):
        series = list(group)
        measures = brute_force.compute_series_metrics(
            [row[3] for row in series], history
        )
        yield from zip(series, range(1, len(series) + 1), measures)


@pytest.fixture(scope="module")
def departures(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("series") / "rows")
    spark.createDataFrame(_generate_rows(), SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(params=["no series", "one series", "every series"])
def hot(request, spark):
    single_key = HotKeys(F.col("station_uri").isNull())
    choices = {
        "no series": HotKeys(),
        "one series": single_key,
        "every series": HotKeys.everything(),
    }
    return choices[request.param]


def test_computes_metrics_for_every_row(departures, hot):
    expected = [
        (*row, *measures) for row, _, measures in _compute_expected_rows(tie_break=0)
    ]
    assert_same_rows(metrics.headway_metrics(departures, hot=hot), expected)


def test_rolling_window_size_is_configurable(departures):
    metrics_df = metrics.headway_metrics(
        departures, RollingConfig(history=3), HotKeys.everything()
    )
    assert_same_rows(
        metrics_df,
        [
            (*row, *measures)
            for row, _, measures in _compute_expected_rows(0, history=3)
        ],
    )


def test_scorable_metrics_keeps_only_rows_with_rolling_mean(departures, hot):
    metrics_df = metrics.scorable_metrics(departures, hot=hot).select(
        "row_id", *MEASURES
    )
    expected = [
        (row[0], *measures)
        for row, _, measures in _compute_expected_rows(0)
        if measures[1]
    ]
    assert_same_rows(metrics_df, expected)


def test_weighted_metrics_expand_to_per_row_metrics(departures, hot):
    weighted_df = metrics.weighted_metrics(departures, hot=hot)
    rows = weighted_df.select("weight", *PAIR_KEY, "dep_ts", *MEASURES).collect()
    expanded = [row[1:] for row in rows for _ in range(row.weight)]
    assert_same_rows(
        expanded,
        [(*row[1:4], *measures) for row, _, measures in _compute_expected_rows(0)],
    )


def test_numbered_metrics_assigns_sequence_numbers(departures, hot):
    numbered_df = metrics.numbered_metrics(departures, hot=hot).drop("snapshot_dt")
    expected = [
        (*row[1:3], seq, row[3], *measures, row[4])
        for row, seq, measures in _compute_expected_rows(4)
    ]
    assert_same_rows(numbered_df, expected)


def test_detects_late_arriving_rows(spark, folders, hot):
    late_df = late_departures(stored_departures(spark, folders["awkward"]), hot)
    assert_same_rows(late_df, fetch_rows(folders["awkward"], LATE_DEPARTURES))


def _measure_last_row(spark, headways_sec):
    times = accumulate(headways_sec, initial=0)
    rows = [(row_id, "a", "r", dep_ts, None) for row_id, dep_ts in enumerate(times)]
    metrics_df = metrics.headway_metrics(
        spark.createDataFrame(rows, SCHEMA), hot=HotKeys()
    )
    return metrics_df.filter(F.col("row_id") == len(headways_sec))


def test_z_score_of_exactly_three_alerts_without_anomaly_flag(spark):
    last_row = (
        _measure_last_row(spark, [606, 612, 618, 630])
        .withColumn("alert", is_alert())
        .first()
    )
    assert (last_row.z, last_row.anomaly, last_row.alert) == (3.0, False, True)


def test_gap_factor_alert_threshold_is_inclusive(spark):
    last_row_df = _measure_last_row(spark, [3, 3, 3, 3, 9, 9, 6, 6, 3, 6])
    assert last_row_df.select(is_alert(GapCheckConfig(gap_factor=1.2))).first()[0]


@pytest.mark.parametrize("headway_sec", [6, 10**9 + 7])
def test_equal_headways_have_zero_stddev(spark, headway_sec):
    last_row = _measure_last_row(spark, [headway_sec] * 7 + [500]).first()
    assert (last_row.roll_std, last_row.z, last_row.anomaly) == (0.0, None, None)
