"""Small input tables covering edge cases. All names, messages and malformed inputs are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from railbeat.functions.clock import DAY, HOUR
from railbeat.plans.common import REPORT_CLOCK as NOW
from railbeat.sources.inputs import SCHEMAS, table_path

MICROS_PER_SECOND = 1_000_000
DST_END_TS = 1762063200

# The last two stations sort differently by code point than by UTF-16 unit.
LINES = {
    "red_subway": ["hub", "elm", "oak", "fir"],
    "blue_subway": ["ash", "hub", "～yew", "\U0001f687box"],
}

# Service runs for three hours from each of these times, crossing the time boundaries the jobs use.
_SERVICE_STARTS = (
    NOW - 7 * DAY - HOUR,
    DST_END_TS - HOUR,
    NOW - DAY - 2 * HOUR,
    NOW - 9000,
)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

_MALFORMED_MESSAGES = [
    None,
    "",
    " \n",
    "{}",
    "[]",
    "null",
    "7",
    "<html>down</html>",
    '{"time": 5, "sto',
]


def payload(
    station: object, time: object, route: object, times: list, stop: object = "p"
) -> dict:
    """Build a poll response body with one route at one stop."""
    stop_times = [{"departure_timestamp": dep_ts, "shape": "north"} for dep_ts in times]
    routes = [{"uri": route, "name": "Line", "stop_times": stop_times}]
    return {"uri": station, "time": time, "stops": [{"uri": stop, "routes": routes}]}


def message(body: dict) -> str:
    """Wrap a response body in a snapshot envelope and return it as JSON."""
    envelope = {
        "snapshot_ts": body.get("time"),
        "station_uri": body.get("uri"),
        "payload": body,
    }
    return json.dumps(envelope, ensure_ascii=False)


def _generate_timetable(rng: Random) -> Iterator[tuple[str, str, list[int]]]:
    """Yield each station's departure times per service period. A hold delays the whole line."""
    headways = [300] * 6 + [240, 330, 360, 600, 900, 901, 1500]
    for start, (route, stations) in product(_SERVICE_STARTS, LINES.items()):
        times = [start]
        while times[-1] < start + 3 * HOUR:
            times.append(times[-1] + rng.choice(headways))
        for position, station in enumerate(stations):
            yield station, route, [
                time + 60 * position for time in times if rng.random() > 0.05
            ]


def _generate_payloads(rng: Random) -> list[dict]:
    """Generate poll payloads that each list the next few trains, so most trains appear twice."""
    bodies = []
    for station, route, times in _generate_timetable(rng):
        for index in range(0, len(times), 2):
            listed_times = times[index : index + rng.choice([2, 4, 4])]
            listed_times[0] += rng.choice([0] * 9 + [25])
            bodies.append(payload(station, times[index] - 90, route, listed_times))
    return bodies


def _make_edge_case_payloads() -> list[dict]:
    dep_times = [NOW - 600, NOW - 300, NOW + 900]
    with_duplicates = payload("hub", NOW - 700, "red_subway", dep_times)
    with_duplicates["stops"] += [
        *with_duplicates["stops"],
        None,
        {"uri": "q", "routes": [None, {"stop_times": []}]},
    ]
    with_nulls = payload("elm", NOW - 650, "red_subway", dep_times, stop=None)
    with_nulls["stops"][0]["routes"][0]["stop_times"] += [None, {}]
    non_subway_routes = (
        "x_SUBWAY",
        "x-subway",
        "x_subway ",
        "x_subway_2",
        None,
        "9_bus",
        "_streetcar",
    )
    return [
        with_duplicates,
        with_nulls,
        *[payload("hub", NOW - 800, route, dep_times) for route in non_subway_routes],
        payload("oak", NOW - 500, "lone_bus", [NOW]),
        payload("HUB", str(NOW), "red_subway", [str(NOW), NOW + 0.5, None, NOW, 2**63]),
        payload(None, NOW - 400, "red_subway", dep_times * 6),
        payload(12, None, "red_subway", [NOW - 3 * DAY, NOW + 3 * DAY], stop=7),
        payload("fir", NOW + 2 * HOUR, "red_subway", []),
        {
            "uri": "ash",
            "stops": None,
            "a.b": [[1, None], {"deep": [True]}],
            "a": {"b": "x" * 9000},
        },
    ]


def _generate_departures(rng: Random, bodies: list[dict]) -> list[tuple]:
    rows = []

    def add_row(
        station,
        route,
        dep_ts,
        snapshot_ts,
        ingest_ts,
        stop="p",
        shape="north",
        name="Line",
    ):
        source_station = (
            "hub"
            if station in ("HUB", " hub", "")
            else rng.choice([station] * 9 + [None])
        )
        rows.append(
            (
                source_station,
                snapshot_ts,
                snapshot_ts,
                station,
                stop,
                route,
                name,
                dep_ts,
                shape,
                ingest_ts,
            )
        )

    for body in bodies:
        route = body["stops"][0]["routes"][0]
        # Ingest times fall exactly on a check time or just after it, and some are a day late.
        ingest_ts = (
            (body["time"] // 900 + rng.choice([1] * 12 + [9, 100]))
            * 900
            * MICROS_PER_SECOND
        )
        ingest_ts += rng.choice([0, 0, 1])
        station = rng.choice([body["uri"]] * 30 + [None, "HUB", " hub", ""])
        name = rng.choice(["Line"] * 12 + ["line", "Ligne é", None])
        for entry in route["stop_times"] * rng.choice([1] * 12 + [0, 2]):
            fields = [entry["departure_timestamp"], body["time"], "p", "north"]
            dep_ts, snapshot_ts, stop, shape = (
                None if rng.random() < 0.03 else f for f in fields
            )
            shape = "" if rng.random() < 0.02 else shape
            add_row(
                station, route["uri"], dep_ts, snapshot_ts, ingest_ts, stop, shape, name
            )

    recent_ts = (NOW - 60) * MICROS_PER_SECOND
    for i in range(40):
        add_row(
            "hub",
            "red_subway",
            NOW - 3000,
            NOW - 3100 - i % 7,
            recent_ts - i % 3 * MICROS_PER_SECOND,
        )
    for dep_ts in (*range(NOW - 7200, NOW - 1200, 120), NOW - 1080, NOW - 1080):
        add_row(None, "even_subway", dep_ts, dep_ts - 30, recent_ts)
    for dep_ts in (-5000, -1, 0, 1, NOW - DAY, NOW - DAY + 1):
        add_row("old", "rare_subway", dep_ts, dep_ts, (NOW - DAY) * MICROS_PER_SECOND)
    add_row("mute", "timeless_subway", None, None, recent_ts)
    ids = rng.sample(range(-(10**12), 10**12), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _generate_arrival_micros(rng: Random, body: dict | None) -> int:
    time = (body or {}).get("time")
    epoch_sec = time if isinstance(time, int) else NOW - rng.randrange(HOUR)
    return (
        epoch_sec + rng.choice([0] * 20 + [3 * HOUR])
    ) * MICROS_PER_SECOND + rng.choice([0, 999_999])


def _generate_requests(rng: Random) -> list[tuple]:
    choices = (
        [
            (NOW - age) * MICROS_PER_SECOND + 5
            for age in (0, 900, 901, DAY, 3 * DAY, 8 * DAY)
        ],
        ["gap"] * 4 + ["summary"] * 3 + ["health", "freshness", "Gap", ""],
        [None] * 5
        + ["", ",", "hub", "HUB", " hub", "hub,,hub,elm", "nowhere", "～yew,ash"],
        [None] * 5
        + ["", "red_subway", "even_subway", "blue_subway,red_subway", "none"],
        [None] * 4
        + [5, 45, 120, 1439, 1440] * 2
        + [1441, 4, 0, -10, 2**31 - 1, -(2**31)],
        [None, 1, 240, 241, 0, -3],
        [None] * 6 + [2.0, 2.5, 3.0, 5.0] * 2 + [1.99, float("nan"), float("inf")],
        [None] * 6 + [1.2, 1.5, 2.0, 5.0] * 2 + [1.19, float("nan")],
        [None] * 4 + [1, 2, 3, 20] * 2 + [0, 21],
    )
    return [(request_id, *map(rng.choice, choices)) for request_id in range(400)]


def _generate_incidents(rng: Random) -> list[tuple]:
    rows = []
    for service_start, (route, stations), _ in product(
        _SERVICE_STARTS, LINES.items(), range(8)
    ):
        start_ts = service_start + 60 * rng.randrange(180)
        end_ts = rng.choice(
            [start_ts + 600] * 5 + [start_ts + 1, start_ts, start_ts - 60, None]
        )
        location = rng.choice([*stations, None]), rng.choice(
            [route] * 9 + [None, "unknown"]
        )
        rows += [(*location, start_ts, end_ts, "signal")] * rng.choice([1, 1, 2])
    return [(incident_id, *row) for incident_id, row in enumerate(rows)]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of all six input tables, keyed by table name."""
    rng = Random(seed)
    regular_bodies = _generate_payloads(rng)
    bodies = [
        body for body in regular_bodies if body["time"] > NOW - 2 * DAY
    ] + _make_edge_case_payloads()
    bodies += rng.choices(bodies, k=30)
    events = [
        (_generate_arrival_micros(rng, body), json.dumps(body, indent=1), message(body))
        for body in bodies
    ]
    events += [
        (_generate_arrival_micros(rng, None), text, text)
        for text in _MALFORMED_MESSAGES * 2
    ]
    events.sort(key=lambda event: event[0])

    records, polls, archive = [], [], []
    offsets = [16380, -3]
    for index, (arrival_ts, body, text) in enumerate(events):
        partition = rng.randrange(2)
        offsets[partition] += rng.choice([1] * 20 + [2, 40000])
        value = None if text is None else text.encode()
        records.append((partition, offsets[partition], arrival_ts, None, value))
        station = next(
            (name for name in ("hub", "elm") if name in (body or "")), 'say "é"'
        )
        poll = (index, station, arrival_ts, rng.choice([200] * 8 + [None, 503]), body)
        polls += [poll] * rng.choice([1] * 9 + [2])
        archive.append((-index, text, arrival_ts))
    return {
        "departures": _generate_departures(rng, regular_bodies),
        "snapshot_messages": records,
        "feed_polls": polls,
        "raw_snapshots": archive,
        "report_requests": _generate_requests(rng),
        "incident_reports": _generate_incidents(rng),
    }


def write_tables(data_dir: Path, rows: Mapping[str, list[tuple]]) -> str:
    """Write all input tables to `data_dir` and return its path. Tables not in `rows` are empty."""
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(",")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)
