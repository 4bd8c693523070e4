"""Tests with thousands of requests for one station, each with its own lookback and thresholds."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from railbeat.operators.dominance import dominated_weight
from railbeat.plans import requests_sql
from railbeat.plans.common import REPORT_CLOCK, departures
from railbeat.requests import summary
from railbeat.requests.gap import TILE_ROWS, answer_gap
from railbeat.requests.summary import answer_summary
from railbeat.sources.folders import materialize
from railbeat.sources.inputs import read_table
from tests import awkward
from tests.compare import assert_same_rows, fetch_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = Random(7)
    requests = [
        (
            *(request_id, 0, rng.choice(["gap", "summary"]), "hub", None),
            *(rng.randint(5, 1440), None),
            *(rng.randint(2000, 5000) / 1000, rng.randint(1200, 5000) / 1000, None),
        )
        for request_id in range(4000)
    ]
    timestamps = [REPORT_CLOCK + 600 - rng.randrange(100_000) for _ in range(1200)]
    rows = [
        (
            row_id,
            "hub",
            ts,
            ts,
            "hub",
            "p",
            f"{row_id % 3}_subway",
            "Line",
            ts,
            "north",
            0,
        )
        for row_id, ts in enumerate(timestamps + timestamps[:60])
    ]
    tables = {"departures": rows, "report_requests": requests}
    return awkward.write_tables(tmp_path_factory.mktemp("requests"), tables)


@pytest.fixture
def inputs(spark, data_dir):
    return (
        read_table(spark, data_dir, "report_requests"),
        departures(spark, data_dir),
        REPORT_CLOCK,
    )


@pytest.mark.parametrize("tile_rows", [TILE_ROWS, 100])
def test_gap_results_are_independent_of_tile_size(data_dir, inputs, tile_rows):
    expected = fetch_rows(data_dir, requests_sql.ANSWER_GAP_REQUESTS)
    assert_same_rows(answer_gap(*inputs, tile_rows), expected)


def test_summary_results_match_reference_sql(data_dir, inputs):
    assert_same_rows(
        answer_summary(*inputs),
        fetch_rows(data_dir, requests_sql.ANSWER_SUMMARY_REQUESTS),
    )


def test_summary_requests_avoid_broadcast_joins(inputs, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(summary, "materialize", explain_and_materialize)
    answer_summary(*inputs).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_dominated_weight_matches_brute_force_with_ties():
    rng = np.random.default_rng(0)
    points, query_points = rng.integers(0, 12, (2, 3000, 3))
    weights = rng.integers(1, 9, 3000)
    expected = (points < query_points[:, None]).all(axis=2) @ weights
    assert np.array_equal(dominated_weight(points, weights, query_points), expected)
