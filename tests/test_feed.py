"""Parsing and publishing. The messages, broken ones included, are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from railbeat.feed.census import profile_json_fields
from railbeat.feed.messages import flatten, with_parse_fault
from railbeat.feed.polls import build_snapshot_messages
from railbeat.sources.inputs import SCHEMAS
from railbeat.sources.topic import rename_kafka_columns, to_kafka
from tests.awkward import message, payload
from tests.compare import assert_same_rows

INSTANT = datetime.fromtimestamp(99.9, timezone.utc)
VALID_MESSAGE = message(payload("s", 1, "a_subway", [10, 20]))
QUOTED_STOP = json.dumps(json.dumps(payload("s", 1, "a_subway", [30])["stops"][0]))
DEEPLY_NESTED_JSON = "[" * 1200 + "]" * 1200
LONG_NAME = "n" * 60_000

# Case name -> (raw message, expected departure times, expected parse fault).
CASES = {
    "good": (VALID_MESSAGE, [10, 20], None),
    "padded": (f" \n{VALID_MESSAGE}\t", [10, 20], None),
    "unknown member": (
        VALID_MESSAGE.replace('"stops"', '"x": [{"stops": 1}], "stops"'),
        [10, 20],
        None,
    ),
    "member named like a helper": (
        VALID_MESSAGE[:-1] + ', "error": "x", "_seal": 1}',
        [10, 20],
        None,
    ),
    "very long number": (VALID_MESSAGE[:-1] + f', "x": {"9" * 5000}}}', [10, 20], None),
    "very deep member": (
        VALID_MESSAGE[:-1] + f', "x": {DEEPLY_NESTED_JSON}}}',
        [10, 20],
        None,
    ),
    "very long name": (
        VALID_MESSAGE.replace('"stops"', f'"{LONG_NAME}" : 1, "stops"'),
        [10, 20],
        None,
    ),
    "null": (None, [], None),
    "blank": (" \t\n", [], None),
    "empty object": ("{}", [], None),
    "cut off": (VALID_MESSAGE[:-1], [], "unreadable"),
    "trailing text": (VALID_MESSAGE + " x", [], "unreadable"),
    "two objects": (f"{VALID_MESSAGE},{VALID_MESSAGE}", [], "unreadable"),
    "extra brackets": (VALID_MESSAGE + "]}", [], "unreadable"),
    "closed and reopened": (VALID_MESSAGE + '],"x":[1', [], "unreadable"),
    "closed after a second": (VALID_MESSAGE + ',{}],"x":[1', [], "unreadable"),
    "reopened before": ('1],"items":[{},' + VALID_MESSAGE, [], "unreadable"),
    "bad escape in a long name": (
        VALID_MESSAGE[:-1] + f', "{LONG_NAME}\\q": 1}}',
        [],
        "unreadable",
    ),
    "list of objects": (f"[{VALID_MESSAGE}]", [], "unreadable"),
    "JSON null": ("null", [], "unreadable"),
    "JSON string": ('""', [], "unreadable"),
    "single quotes": (VALID_MESSAGE.replace('"', "'"), [], "unreadable"),
    "trailing comma": (VALID_MESSAGE[:-1] + ",}", [], "unreadable"),
    "bad token inside": (VALID_MESSAGE.replace("10", "NaN"), [], "unreadable"),
    "quoted time": (VALID_MESSAGE.replace("10", '"10"'), [None, 20], "degraded"),
    "fractional time": (VALID_MESSAGE.replace("10", "10.0"), [None, 20], "degraded"),
    "oversized time": (VALID_MESSAGE.replace("10", str(2**63)), [None, 20], "degraded"),
    "object for a time": (
        VALID_MESSAGE.replace("10", '{"a": [1]}'),
        [None, 20],
        "degraded",
    ),
    "text for the payload": ('{"snapshot_ts": 1, "payload": ""}', [], "degraded"),
    "object for a list": ('{"payload": {"stops": {}}}', [], "degraded"),
    "number for a stop": (
        VALID_MESSAGE.replace('"stops": [', '"stops": [5, '),
        [10, 20],
        "degraded",
    ),
    "quoted stop": (
        VALID_MESSAGE.replace('"stops": [', f'"stops": [{QUOTED_STOP}, '),
        [10, 20],
        "degraded",
    ),
    "list for a route": (
        VALID_MESSAGE.replace('"routes": [', '"routes": [[], '),
        [10, 20],
        "degraded",
    ),
    "text for an entry": (
        VALID_MESSAGE.replace('times": [', 'times": ["x", '),
        [None, 10, 20],
        "degraded",
    ),
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(name, case[0]) for name, case in CASES.items()]
    archive_df = spark.createDataFrame(rows, "name STRING, raw_json STRING")
    faults = {row.name: row.fault for row in with_parse_fault(archive_df).collect()}
    return flatten(archive_df, keep=["name"]).collect(), faults


@pytest.mark.parametrize("name", CASES)
def test_parses_only_well_formed_objects_and_keeps_valid_siblings(parsed, name):
    departures, faults = parsed
    assert (
        [row.dep_ts for row in departures if row.name == name],
        faults[name],
    ) == CASES[name][1:]


def test_invalid_utf8_does_not_drop_message(spark):
    records_df = spark.createDataFrame(
        [(VALID_MESSAGE.encode().replace(b"north", b"\xff"),)], ["msg_value"]
    )
    assert [row.shape for row in flatten(records_df).collect()] == ["�"] * 2


def test_snapshot_ts_preserves_body_time_value_and_type(spark):
    times = [
        5,
        -5,
        "5",
        "",
        5.0,
        5.5,
        None,
        True,
        [5],
        {"a": "é"},
        2**63,
        10**45,
        1e300,
    ]
    bodies = [{"time": time} for time in times] + [{}, {"inner": {"time": 5}}]
    polls = [
        (n, 'a "b"', INSTANT, 200, json.dumps(body)) for n, body in enumerate(bodies)
    ]
    messages = build_snapshot_messages(
        spark.createDataFrame(polls * 2, SCHEMAS["feed_polls"])
    ).collect()
    assert len(messages) == len(bodies)
    for poll_id, key, snapshot_ts, msg_value, _ in messages:
        body = bodies[poll_id]
        time = body.get("time", 99)
        envelope = json.loads(msg_value)
        assert envelope == {"snapshot_ts": time, "station_uri": key, "payload": body}
        assert type(envelope["snapshot_ts"]) is type(time)
        assert snapshot_ts == (time if type(time) is int and time < 2**63 else None)


def test_fallback_parsing_preserves_long_strings_and_embedded_braces(spark):
    shapes = ['{"a": ["{b"]}', LONG_NAME]
    texts = [
        VALID_MESSAGE.replace('"north"', json.dumps(shape)).replace("10", '"10"')
        for shape in shapes
    ]
    departures_df = flatten(
        spark.createDataFrame([(text,) for text in texts], ["raw_json"])
    )
    assert_same_rows(departures_df.filter("dep_ts = 20").select("shape"), zip(shapes))


def test_published_messages_are_valid_json(spark):
    fields = [f'"x": {DEEPLY_NESTED_JSON}', f'"{LONG_NAME}": 1']
    bodies = ['{"time":5}],"x":[1', *(f'{{{field}, "time": "5"}}' for field in fields)]
    polls = [(n, "s", INSTANT, 200, body) for n, body in enumerate(bodies)]
    messages = build_snapshot_messages(
        spark.createDataFrame(polls, SCHEMAS["feed_polls"])
    ).collect()
    published = [
        (row.poll_id, json.loads(row.msg_value)["snapshot_ts"]) for row in messages
    ]
    assert_same_rows(published, [(1, "5"), (2, "5")])


def test_field_profiling_handles_nesting_beyond_recursion_limit(spark):
    depth = 10_500
    text = '{"b": "]", "a": ' + "[" * depth + "1, {}" + "]" * depth + "}"
    with pytest.raises(RecursionError):
        json.loads(text)
    texts = [
        text,
        text[:-1],
        text + "]",
        text.replace("1", "NaN"),
        text.replace("]}", "}}"),
    ]
    records = [(text.encode(), INSTANT) for text in texts]
    profile_df = profile_json_fields(
        spark.createDataFrame(records, ["msg_value", "broker_ts"])
    )
    expected = [("array", depth), ("number", 1), ("object", 1), ("string", 1)]
    assert_same_rows(profile_df.groupBy("json_type").sum("occurrences"), expected)


def test_field_profiling_uses_last_value_of_duplicate_key(spark):
    texts = [rb'{"a": 1, "a": [[null], 2, 3]}', b'{"a": NaN}', b'{"a": "\xff"}']
    records_df = spark.createDataFrame(
        [(text, INSTANT) for text in texts], ["msg_value", "broker_ts"]
    )
    paths = [
        ("a", "array", 1),
        ("a[]", "array", 1),
        ("a[]", "number", 2),
        ("a[][]", "null", 1),
    ]
    assert_same_rows(
        profile_json_fields(records_df), [(*path, 1, 99, False) for path in paths]
    )


def test_kafka_columns_round_trip(spark):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    records_df = rename_kafka_columns(
        spark.createDataFrame([(b"k", b"v", 3, 8, INSTANT)], schema)
    )
    assert (
        records_df.schema
        == spark.createDataFrame([], SCHEMAS["snapshot_messages"]).schema
    )
    assert to_kafka(records_df).first().asDict() == {"key": b"k", "value": b"v"}
