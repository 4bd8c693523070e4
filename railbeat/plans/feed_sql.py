"""DuckDB reference queries for the feed jobs."""

from railbeat.plans.common_sql import (
    IS_ALERT,
    TOPIC,
    json_integer,
    json_object,
    with_sequenced_metrics,
    discrete_percentile,
    seconds,
    build_message_ctes,
    build_watchlist_ctes,
)

_POLLS_CTE = f"""polls AS (
    SELECT *, coalesce(status_code = 200 AND feed IS NOT NULL, false) AS good,
        {json_integer("feed", "$.time")} AS feed_time, {seconds("polled_at")} AS polled_ts
    FROM (SELECT *, {json_object("body")} AS feed FROM (SELECT DISTINCT * FROM feed_polls)))"""

_PUBLISHED_CTES = f"""{_POLLS_CTE}, published AS (
    SELECT poll_id, station_uri AS msg_key,
        '{{"snapshot_ts":' || coalesce((feed -> '$.time')::VARCHAR, polled_ts::VARCHAR)
        || ',"station_uri":' || to_json(station_uri) || ',"payload":' || body || '}}' AS raw_json
    FROM polls WHERE good),
{build_message_ctes("published")}"""


def _element_counts(join_keys: str) -> str:
    tables = {
        "stop": "stops",
        "route": "routes",
        "time": "listed",
        "subway_time": "subway",
    }
    count_cols = ", ".join(
        f"coalesce({name}_count, 0) AS {name}_count" for name in tables
    )
    joins = " ".join(
        f"LEFT JOIN (SELECT {join_keys}, count(*) {name}_count FROM {table} GROUP BY ALL) USING ({join_keys})"
        for name, table in tables.items()
    )
    envelope_cols = "snapshot_ts, station_uri, payload_uri, payload_time"
    return f"SELECT {join_keys}, {envelope_cols}, {count_cols} FROM messages {joins}"


def _has_wrong_json_type(expected_type: str, value: str, path: str) -> str:
    return f"json_type({value}, '{path}') NOT IN ('{expected_type}', 'NULL')"


def _is_invalid_integer(value: str, path: str) -> str:
    return f"(json_type({value}, '{path}') <> 'NULL' AND {json_integer(value, path)} IS NULL)"


PUBLISH_SNAPSHOTS = f"""
WITH {_PUBLISHED_CTES} SELECT poll_id, msg_key, snapshot_ts, raw_json AS msg_value FROM messages"""

SNAPSHOT_ENVELOPES = f"WITH {_PUBLISHED_CTES} {_element_counts('poll_id')}"

FEED_TO_ALERTS = f"""
WITH {_PUBLISHED_CTES}, {build_watchlist_ctes(with_sequenced_metrics("subway"))}
SELECT station_uri, route_uri, dep_ts, headway_mins, roll_mean, z FROM watched WHERE {IS_ALERT}"""

RAW_ARCHIVE = "SELECT decode(msg_value) AS raw_json FROM snapshot_messages"

PARSE_MESSAGES = f"WITH {TOPIC} {_element_counts('partition_id, msg_offset')}"

LISTED_STOPS = f"""
WITH {TOPIC}
SELECT partition_id, msg_offset, station_uri, snapshot_ts, stop_uri
FROM stops WHERE json_type(stop) = 'OBJECT'"""

LISTED_ROUTES = f"""
WITH {TOPIC}
SELECT partition_id, msg_offset, station_uri, snapshot_ts, stop_uri, route_uri, route_name
FROM routes WHERE json_type(route) = 'OBJECT'"""

LISTED_SUBWAY_ROUTES = f"{LISTED_ROUTES} AND ends_with(route_uri, '_subway')"

FLATTEN_DEPARTURES = f"""
WITH {TOPIC}
SELECT payload_uri, payload_time, snapshot_ts, snapshot_dt, station_uri, stop_uri, route_uri,
    route_name, dep_ts, shape
FROM subway"""

QUARANTINE_MESSAGES = rf"""
WITH {TOPIC}, degraded AS (
    SELECT partition_id, msg_offset FROM messages
    WHERE {_is_invalid_integer("doc", "$.snapshot_ts")} OR {_is_invalid_integer("doc", "$.payload.time")}
        OR {_has_wrong_json_type("OBJECT", "doc", "$.payload")} OR {_has_wrong_json_type("ARRAY", "doc", "$.payload.stops")}
    UNION SELECT partition_id, msg_offset FROM stops
    WHERE {_has_wrong_json_type("OBJECT", "stop", "$")} OR {_has_wrong_json_type("ARRAY", "stop", "$.routes")}
    UNION SELECT partition_id, msg_offset FROM routes
    WHERE {_has_wrong_json_type("OBJECT", "route", "$")} OR {_has_wrong_json_type("ARRAY", "route", "$.stop_times")}
    UNION SELECT partition_id, msg_offset FROM listed
    WHERE {_has_wrong_json_type("OBJECT", "entry", "$")} OR {_is_invalid_integer("entry", "$.departure_timestamp")})
SELECT partition_id, msg_offset, 'degraded' AS fault, raw_json
FROM messages JOIN degraded USING (partition_id, msg_offset)
UNION ALL SELECT partition_id, msg_offset, 'unreadable', raw_json
FROM messages WHERE doc IS NULL AND regexp_matches(raw_json, '\S')"""

STOP_ROUTE_CATALOG = f"""
WITH {TOPIC}
SELECT station_uri, stop_uri, route_uri,
    coalesce(ends_with(route_uri, '_subway'), false) AS is_subway, count(*) AS listings,
    coalesce(sum(json_array_length(route, '$.stop_times')), 0)::BIGINT AS listed_times,
    min(snapshot_ts) AS first_snapshot_ts, max(snapshot_ts) AS last_snapshot_ts
FROM routes WHERE json_type(route) = 'OBJECT' GROUP BY ALL"""

PAYLOAD_FIELD_CENSUS = rf"""
WITH RECURSIVE {TOPIC}, nodes AS (
    SELECT partition_id, msg_offset, broker_ts, NULL::VARCHAR AS json_path, doc AS node
    FROM messages WHERE doc IS NOT NULL
    UNION ALL
    SELECT partition_id, msg_offset, broker_ts,
        CASE WHEN name IS NULL THEN json_path || '[]' ELSE concat_ws('.', json_path, name) END,
        child
    FROM (
        SELECT * EXCLUDE (node), unnest(json_keys(node)) AS name,
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes))
SELECT json_path,
    CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE lower(json_type(node)) END AS json_type,
    count(*) AS occurrences, count(DISTINCT (partition_id, msg_offset)) AS records,
    min({seconds("broker_ts")}) AS first_seen,
    regexp_full_match(json_path,
        'snapshot_ts|station_uri|payload(\.(uri|time|stops(\[\](\.(uri|routes(\[\](\.(uri|name|'
        || 'stop_times(\[\](\.(departure_timestamp|shape))?)?))?)?))?)?))?') AS declared
FROM nodes WHERE json_path IS NOT NULL GROUP BY 1, 2"""

TOPIC_OFFSET_GAPS = f"""
SELECT partition_id, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER w - 1 AS missing,
    lag({seconds("broker_ts")}) OVER w AS before_ts, {seconds("broker_ts")} AS after_ts
FROM snapshot_messages WINDOW w AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing > 0"""

TOPIC_PARTITION_LOAD = """
SELECT partition_id, sum(n)::BIGINT AS records, coalesce(sum(size), 0)::BIGINT AS value_bytes,
    count(*) AS key_count, first(label ORDER BY n DESC, label NULLS FIRST) AS top_key,
    max(n) / sum(n) AS top_key_share
FROM (
    SELECT partition_id, decode(msg_key) AS label, count(*) n, sum(octet_length(msg_value)) size
    FROM snapshot_messages GROUP BY ALL)
GROUP BY 1"""

POLL_INTERVALS = f"""
WITH {_POLLS_CTE}, waits AS (
    SELECT station_uri, polled_ts - lag(polled_ts) OVER w AS wait
    FROM polls WHERE good WINDOW w AS (PARTITION BY station_uri ORDER BY polled_ts))
SELECT station_uri, count(*) AS intervals, {discrete_percentile("wait", 50)} AS p50_sec,
    {discrete_percentile("wait", 95)} AS p95_sec, max(wait) AS max_sec
FROM waits WHERE wait > 0 GROUP BY 1"""

POLL_RELIABILITY = f"""
WITH {_POLLS_CTE}, streaks AS (
    SELECT *, sum((NOT good)::INT) OVER (PARTITION BY station_uri, successes) AS streak
    FROM (SELECT *, sum(good::INT) OVER (PARTITION BY station_uri ORDER BY polled_at, poll_id)
              AS successes
          FROM polls))
SELECT station_uri, count(*) AS polls, count(*) FILTER (status_code IS NULL) AS timeouts,
    count(*) FILTER (status_code <> 200) AS bad_statuses,
    count(*) FILTER (status_code = 200 AND NOT good) AS bad_bodies,
    count(*) FILTER (good) AS published, avg(good::INT) AS success_rate,
    max(streak)::BIGINT AS longest_failure_run
FROM streaks GROUP BY ALL"""

FROZEN_FEED_RUNS = f"""
WITH {_POLLS_CTE}, runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_uri ORDER BY polled_at, poll_id)
        - row_number() OVER (PARTITION BY station_uri, feed_time ORDER BY polled_at, poll_id) AS run
    FROM polls WHERE good AND feed_time IS NOT NULL)
SELECT first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, station_uri, feed_time,
    count(*) AS polls, min(polled_ts) AS from_ts, max(polled_ts) AS to_ts,
    max(polled_ts) - feed_time AS stale_sec
FROM runs GROUP BY station_uri, feed_time, run HAVING count(*) > 1"""
