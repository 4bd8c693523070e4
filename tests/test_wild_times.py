"""Test that every job tolerates invalid feed timestamps, up to the BIGINT limits."""

from __future__ import annotations

import json
from itertools import product

import pytest

from railbeat.plans.catalog import jobs
from railbeat.plans.common import REPORT_CLOCK as NOW
from tests import awkward
from tests.background import started_early

EXTREME_TIMESTAMPS = [
    -(2**63),
    -(2**63) + 1,
    -(10**11),
    253402300800,
    NOW * 1000,
    2**63 - 2,
    2**63 - 1,
]


def _make_extreme_timestamp_tables():
    tables = awkward.tables()
    cases = product(EXTREME_TIMESTAMPS, ("hub", "far"), ("red_subway", "1_bus"))
    for row_id, (ts, station, route) in enumerate(cases, start=10**13):
        arrival_micros = (NOW - row_id % 100 * 2000) * awkward.MICROS_PER_SECOND
        payload = awkward.payload(station, ts, route, EXTREME_TIMESTAMPS)
        message = awkward.message(payload)
        listing = (station, ts, ts, station, "p", route, "Line", ts, "north")
        tables["departures"].append((row_id, *listing, arrival_micros))
        tables["snapshot_messages"].append(
            (row_id % 4 + 2, ts, arrival_micros, None, message.encode())
        )
        tables["raw_snapshots"].append((row_id, message, arrival_micros))
        tables["feed_polls"].append(
            (row_id, station, arrival_micros, 200, json.dumps(payload))
        )
        tables["incident_reports"].append(
            (row_id, station, route, ts, EXTREME_TIMESTAMPS[-1])
        )
    return tables


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    data_dir = awkward.write_tables(
        tmp_path_factory.mktemp("wild"), _make_extreme_timestamp_tables()
    )

    def run_job(job):
        jobs()[job](spark, data_dir).write.format("noop").mode("append").save()

    with started_early(request, run_job, "job") as futures:
        yield futures


@pytest.mark.parametrize("job", jobs())
def test_job_completes_with_extreme_timestamps(runs, job):
    assert runs[(job,)].exception() is None
