"""Tests for every job on the edge-case, empty and smallest provided datasets."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from math import ceil, floor, isfinite
from statistics import fmean

import pytest

from railbeat.plans.catalog import jobs, get_reference_sql
from railbeat.plans.common_sql import (
    DAY_AGO,
    GAPS_CTES,
    RELABELLED_CTE,
    TIMES_CTE,
    local,
)
from tests import brute_force
from tests.background import started_early
from tests.compare import Result, assert_matches_sql, assert_same_rows, fetch_rows

JOBS = jobs()

pytestmark = pytest.mark.parametrize("tables", ["awkward", "empty", "sf0.001"])


def parametrize_jobs(*names):
    return pytest.mark.parametrize("job", names)


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_job(job, tables):
        return Result.of(JOBS[job](spark, folders[tables]), folders[tables])

    with started_early(request, run_job, "job", "tables") as futures:
        yield futures


@pytest.fixture
def result(results, job, tables):
    return results[job, tables].result()


@parametrize_jobs(*[name for name, job in JOBS.items() if get_reference_sql(job)])
def test_matches_sql(job, result):
    assert_matches_sql(result, get_reference_sql(JOBS[job]))


@parametrize_jobs(
    "clipped_baseline",
    "smoothed_headways",
    "headway_drift_alarms",
    "disruption_clusters",
)
def test_matches_brute_force(job, result):
    assert_same_rows(result.rows, getattr(brute_force, job)(result.data_dir))


@parametrize_jobs("trailing_p95")
def test_trailing_p95_is_within_tolerance(result):
    hourly = brute_force.headways_by_route_hour(result.data_dir)
    assert sorted(row[:2] for row in result.rows) == sorted(hourly)
    for route, hour, count, average, p95 in result.rows:
        headways = sorted(
            h for lag in range(24) for h in hourly.get((route, hour - 3600 * lag), [])
        )
        assert (count, average) == (len(headways), pytest.approx(fmean(headways)))
        assert (
            0.98 * headways[floor(0.94 * (count - 1))]
            <= p95
            <= 1.02 * headways[ceil(0.96 * (count - 1))]
        )


@parametrize_jobs("distinct_departures")
def test_approx_distinct_counts_are_within_tolerance(result):
    exact_rows = fetch_rows(
        result.data_dir,
        """SELECT ['route_day', 'route', '', 'network'][grouping(route_uri, day) + 1], route_uri,
            day, count(*), count(DISTINCT (station_uri, route_uri, stop_uri, dep_ts, shape))
        FROM (SELECT *, make_timestamp(dep_ts * 1000000)::DATE AS day FROM departures)
        WHERE dep_ts IS NOT NULL GROUP BY ROLLUP (route_uri, day) HAVING count(*) > 0""",
    )
    distinct_counts = {row[:4]: row[4] for row in exact_rows}
    assert_same_rows([row[:4] for row in result.rows], distinct_counts)
    for row in result.rows:
        assert row.departure_estimate == pytest.approx(
            distinct_counts[row[:4]], rel=0.05, abs=2
        )
        assert 1 <= row.departure_estimate <= row.listings


@parametrize_jobs("heavy_pairs")
def test_detects_heavy_hitter_pairs(result):
    counts = Counter(
        fetch_rows(result.data_dir, "SELECT station_uri, route_uri FROM departures")
    )
    total = counts.total()
    reported_pairs = {row[:2] for row in result.rows}
    assert reported_pairs >= {
        pair for pair, count in counts.items() if count >= 0.01 * total
    }
    for row in result.rows:
        assert (
            counts[row[:2]] >= 0.005 * total >= abs(counts[row[:2]] - row.row_estimate)
        )
        assert row.total_rows == total


def _fetch_holdout_rows(result, columns, condition="true"):
    return fetch_rows(
        result.data_dir,
        f"""WITH {GAPS_CTES} SELECT station_uri, route_uri, dep_ts, {columns} FROM gaps
        WHERE dep_ts >= {DAY_AGO} AND {condition}""",
    )


@parametrize_jobs("forecast_headways")
def test_every_holdout_gap_with_history_has_forecast(result):
    expected = _fetch_holdout_rows(
        result, "gap_sec, list_avg(earlier)", "len(earlier) > 0"
    )
    assert_same_rows([row[:5] for row in result.rows], expected)
    assert all(
        isfinite(row.predicted_sec) and row.predicted_sec >= 0 for row in result.rows
    )


@parametrize_jobs("learn_gap_limits")
def test_every_holdout_gap_has_limit(result):
    assert_same_rows(
        [row[:4] for row in result.rows], _fetch_holdout_rows(result, "gap_sec")
    )
    for row in result.rows:
        assert isfinite(row.limit_sec) and row.limit_sec > 0
        assert row.exceeded == (row.gap_sec > row.limit_sec)


@parametrize_jobs("classify_incident_gaps")
def test_every_holdout_gap_has_label_and_score(result):
    is_incident_sql = """EXISTS (
        FROM incident_reports r
        WHERE r.station_uri = gaps.station_uri AND r.route_uri = gaps.route_uri
            AND r.end_ts > r.start_ts
            AND r.start_ts + r.end_ts BETWEEN 2 * gaps.start_ts AND 2 * gaps.dep_ts - 1)"""
    assert_same_rows(
        [row[:5] for row in result.rows],
        _fetch_holdout_rows(result, f"gap_sec, {is_incident_sql}"),
    )
    assert all(0 <= row.score <= 1 for row in result.rows)


@parametrize_jobs("cluster_service_profiles")
def test_clusters_only_pairs_with_enough_departures(result):
    expected = fetch_rows(
        result.data_dir,
        f"""WITH {TIMES_CTE}
        SELECT station_uri, route_uri, sum(n), first(hour ORDER BY n DESC, hour)
        FROM (SELECT station_uri, route_uri, hour({local("dep_ts")}) AS hour, count(*) AS n
              FROM times GROUP BY ALL)
        GROUP BY ALL""",
    )
    assert_same_rows([row[:4] for row in result.rows], expected)
    for row in result.rows:
        has_min_departures = row.departure_count >= 100
        assert (
            (row.cluster_id in range(4))
            == (row.distance is not None)
            == has_min_departures
        )


@parametrize_jobs("score_unusual_days")
def test_ranks_days_in_service_date_range(result):
    date_ranges = fetch_rows(
        result.data_dir,
        f"""WITH {RELABELLED_CTE}, {GAPS_CTES} SELECT DISTINCT station_uri, route_uri,
            {local("start_ts")}::DATE, {local("dep_ts - 1")}::DATE FROM gaps""",
    )
    expected_days = {
        (*pair, start + timedelta(days=offset))
        for *pair, start, end in date_ranges
        for offset in range((end - start).days + 1)
        if (end - start).days <= 366 or not 2 < offset < (end - start).days - 2
    }
    assert_same_rows([row[:3] for row in result.rows], expected_days)
    scores = [round(row.score, 6) for row in result.rows]
    for row, score in zip(result.rows, scores):
        assert row.day_rank == 1 + sum(other > score for other in scores)


@parametrize_jobs("resolve_revised_departures")
def test_every_listing_resolves_to_one_train(result):
    listing_count, distinct_time_count = fetch_rows(
        result.data_dir,
        f"""WITH {RELABELLED_CTE}
        SELECT count(*), count(DISTINCT (station_uri, route_uri, stop_uri, dep_ts))
        FROM departures WHERE (station_uri || stop_uri || dep_ts) IS NOT NULL""",
    )[0]
    assert sum(row.listings for row in result.rows) == listing_count
    assert sum(row.revisions + 1 for row in result.rows) == distinct_time_count


@parametrize_jobs("reconstruct_train_runs")
def test_train_runs_have_increasing_times_and_unique_platforms(result):
    stops = {(row.run_id, row.stop_no): row for row in result.rows}
    visits = {(row.run_id, row.station_uri, row.stop_uri) for row in result.rows}
    assert len(stops) == len(visits) == len(result.rows)
    for row in result.rows:
        if row.stop_no > 1:
            assert (
                0
                < row.travel_sec
                == row.dep_ts - stops[row.run_id, row.stop_no - 1].dep_ts
            )
