"""Test train reconstruction from the listings of synthetic lines with known ground-truth runs."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest

from railbeat.plans.common import departures
from railbeat.sources.folders import materialize
from railbeat.trains import revisions
from railbeat.trains.journeys import build_train_runs
from railbeat.trains.revisions import resolve_trains
from tests.compare import assert_same_rows

SCHEMA = """payload_uri STRING, station_uri STRING, route_uri STRING, stop_uri STRING, shape STRING,
    snapshot_ts BIGINT, dep_ts BIGINT"""

# Travel time in seconds from the start of the line to each station.
STATION_OFFSETS_SEC = {"west": 0, "mill": 130, "park": 300, "dock": 410, "east": 600}
HELD_RUN, HELD_AT, HOLD_SEC = 40, "park", 420


def _make_listings_df(spark, rows):
    listings = [
        (station, station, "r", "p", "out", snapshot, ts)
        for station, snapshot, ts in rows
    ]
    return spark.createDataFrame(listings, SCHEMA)


def test_merges_revised_departures_and_keeps_close_trains_separate(spark):
    snapshots = {
        100: [1000, 2000, 2060, 16380],
        200: [1030, 2000, 2060, 16380],
        300: [1075, 2000, 2050, 16390],
        None: [5000],
    }
    rows = [
        ("s", snapshot, ts)
        for snapshot, dep_times in snapshots.items()
        for ts in dep_times
    ]
    trains_df = resolve_trains(
        _make_listings_df(spark, [*rows, *rows, ("s", 300, None)])
    )
    assert_same_rows(
        trains_df.select("dep_ts", "revisions", "shift_sec"),
        [(1075, 2, 75), (2000, 0, 0), (2050, 1, -10), (16390, 1, 10), (5000, 0, 0)],
    )


def test_revision_tolerance_depends_on_headway(spark):
    snapshots = {
        ("rare", 100): [1000, 2000, 3000, 4000],
        ("rare", 200): [1000, 2240, 3000, 4000],
        ("busy", 100): [1000, 1120, 1240],
        ("busy", 200): [1000, 1120, 1360],
    }
    rows = [
        (*snapshot, ts) for snapshot, dep_times in snapshots.items() for ts in dep_times
    ]
    revised_df = resolve_trains(_make_listings_df(spark, rows)).filter("revisions > 0")
    assert_same_rows(
        revised_df.select("station_uri", "dep_ts", "shift_sec"), [("rare", 2240, 240)]
    )


def test_merges_revisions_across_block_boundary(spark):
    boundary_ts = 1 << revisions.TRAIN_BLOCK_BITS
    unchanged = [boundary_ts + 600 * step for step in range(-15, 16) if step]
    revised = {100: boundary_ts - 5, 200: boundary_ts + 5, 300: boundary_ts + 20}
    rows = [
        ("s", snapshot, ts)
        for snapshot, dep_ts in revised.items()
        for ts in [*unchanged, dep_ts]
    ]
    trains_df = resolve_trains(_make_listings_df(spark, rows)).select(
        "dep_ts", "revisions", "listings"
    )
    assert_same_rows(
        trains_df, [(boundary_ts + 20, 2, 3), *[(ts, 0, 3) for ts in unchanged]]
    )


def test_shuffle_keys_exclude_station_and_route_uris(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(revisions, "materialize", explain_and_materialize)
    build_train_runs(
        _make_listings_df(spark, [("s", 100, 1000), ("s", 100, 1300)])
    ).explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning" in line
    ]
    assert shuffles and not any(
        "station_uri" in line or "route_uri" in line for line in shuffles
    )


def test_invalid_station_labels_do_not_create_extra_trains(spark):
    labels = [("s", "s"), ("s", "S "), ("s", None), (None, "hub")]
    rows = [(*label, "r", "p", "out", 100, 1000) for label in labels]
    trains_df = resolve_trains(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(trains_df.select("station_uri", "listings"), [("s", 4)])


def test_builds_one_run_per_train_across_line_lengths_and_headways(spark):
    # Per route: (station count, seconds between stations, min headway, max headway).
    route_specs = {
        "77 minutes": (30, 160, 240, 420),
        "three hours": (30, 372, 240, 420),
        "far apart": (4, 5000, 1500, 2400),
        "dense": (12, 100, 60, 100),
        "clockwork": (30, 160, 300, 300),
    }
    rng, true_runs = Random(6), {}
    for route, (num_stations, travel_sec, *headways) in route_specs.items():
        for run, start in enumerate(
            accumulate(rng.randint(*headways) for _ in range(120))
        ):
            leg_durations = (
                travel_sec + rng.randint(-3, 3) for _ in range(num_stations - 1)
            )
            for station_idx, ts in enumerate(
                accumulate(leg_durations, initial=start + 10**9)
            ):
                true_runs[route, f"s{station_idx}", ts] = run
    rows = [
        (station, station, route, station, "out", ts - 60, ts)
        for route, station, ts in true_runs
    ]
    stops = build_train_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    matches = {
        (s.route_uri, true_runs[s.route_uri, s.station_uri, s.dep_ts], s.run_id)
        for s in stops
    }
    assert len(stops) == len(true_runs)
    assert Counter(route for route, *_ in matches) == dict.fromkeys(route_specs, 120)
    assert len({run_id for *_, run_id in matches}) == len(matches)


@pytest.fixture(scope="module")
def line(spark):
    """Return the reconstructed stops of a synthetic line, grouped by ground-truth run.

    One train is held at a station, the following trains queue without overtaking, and some
    stops are omitted from the listings.
    """
    rng = Random(5)
    start_times = accumulate(rng.randrange(240, 420) for _ in range(120))
    true_runs = {}
    earliest_dep_ts = dict.fromkeys(STATION_OFFSETS_SEC, 0)
    for run, start in enumerate(start_times):
        for station, offset in STATION_OFFSETS_SEC.items():
            hold_sec = HOLD_SEC * (
                run == HELD_RUN and offset >= STATION_OFFSETS_SEC[HELD_AT]
            )
            ts = max(
                start + offset + hold_sec, earliest_dep_ts[station]
            ) + rng.randrange(-10, 10)
            earliest_dep_ts[station] = ts + 90
            if abs(run - HELD_RUN) < 12 or rng.random() > 0.03:
                true_runs[station, ts] = run
    rows = [
        (station, ts - lead_sec, ts)
        for station, ts in true_runs
        for lead_sec in (60, 500)
    ]
    stops_by_run = defaultdict(list)
    for stop in (
        build_train_runs(_make_listings_df(spark, rows)).orderBy("dep_ts").collect()
    ):
        stops_by_run[true_runs.pop((stop.station_uri, stop.dep_ts))].append(stop)
    assert not true_runs
    return stops_by_run


def test_run_ids_are_not_shared_between_trains(line):
    run_ids_per_train = [{stop.run_id for stop in stops} for stops in line.values()]
    assert len(set().union(*run_ids_per_train)) == sum(map(len, run_ids_per_train))


def test_builds_one_run_per_train_unless_bunched(line):
    split_runs = {
        run for run, stops in line.items() if len({stop.run_id for stop in stops}) > 1
    }
    assert split_runs <= {HELD_RUN + 1, HELD_RUN + 2}


def test_gap_origin_is_station_where_train_was_held(line):
    origins = {stop.station_uri: stop.gap_origin_uri for stop in line[HELD_RUN]}
    assert origins == {
        "west": None,
        "mill": None,
        "park": "park",
        "dock": "park",
        "east": "park",
    }
    assert line[HELD_RUN][2].gap_growth_sec == pytest.approx(HOLD_SEC, abs=40)


def test_single_stop_runs_are_rare_in_sample_data(spark, folders):
    runs_df = build_train_runs(departures(spark, folders["sf0.01"]))
    stop_counts = Counter(row.run_id for row in runs_df.collect())
    assert Counter(stop_counts.values())[1] < 0.03 * stop_counts.total()
