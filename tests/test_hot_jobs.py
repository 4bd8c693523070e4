"""End-to-end tests that job results are unchanged when some series use the hot-key plan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railbeat.operators.skew import HotKeys
from railbeat.plans.catalog import jobs, get_reference_sql
from tests.background import started_early
from tests.compare import Result, assert_matches_sql


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_job(job):
        return Result.of(jobs()[job](spark, folders["awkward"]), folders["awkward"])

    hot_keys = HotKeys(F.coalesce(F.col("station_uri") == "hub", F.lit(True)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HotKeys, "find", lambda df, by: hot_keys)
        with started_early(request, run_job, "job") as futures:
            yield futures


@pytest.mark.parametrize(
    "job",
    [
        "stream_metrics_carryover",
        "stream_late_departures",
        "stream_gap_alerts",
        "refresh_metrics",
        "answer_gap_requests",
        "scheduled_gap_checks",
        "rebuild_metrics_from_archive",
        "alert_threshold_sweep",
        "headway_metrics",
        "anomalous_listings",
    ],
)
def test_matches_sql(results, job):
    assert_matches_sql(results[(job,)].result(), get_reference_sql(jobs()[job]))
