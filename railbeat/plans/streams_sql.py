"""DuckDB reference queries that compute the streaming jobs' final results in a single batch."""

from railbeat.plans.common_sql import (
    IS_ALERT,
    ORDER_BY_BUSIEST,
    PARTITION_BY_PAIR,
    GAP_SCORES,
    GAP_SUMS,
    GAPS_CTES,
    LATENESS_CTES,
    MEASURES,
    NOW,
    TOPIC,
    floor_to,
    build_hourly_query,
    local,
    with_headway_metrics,
    with_sequenced_metrics,
    seconds,
)
from railbeat.plans.feed_sql import FLATTEN_DEPARTURES, RAW_ARCHIVE
from railbeat.plans.maintenance_sql import LATE_DEPARTURES
from railbeat.plans.reports_sql import (
    CHECK_TOTALS_CTE,
    SCHEDULED_FRESHNESS_CHECKS,
    SCHEDULED_GAP_CHECKS,
    VERDICT,
    build_overview_query,
)

INGEST_SNAPSHOTS = f"""
WITH {TOPIC}
SELECT unnest(['departures', 'metrics']) AS sink, station_uri, count(*) AS row_count,
    min(dep_ts) AS first_dep_ts, max(dep_ts) AS last_dep_ts
FROM subway GROUP BY station_uri
UNION ALL SELECT 'archive', NULL, count(*), NULL, NULL FROM messages HAVING count(*) > 0"""

STREAM_RAW_ARCHIVE = RAW_ARCHIVE

STREAM_FLATTEN = FLATTEN_DEPARTURES

_PER_BATCH_CTES = f"""{TOPIC},
batched AS (SELECT *, {floor_to(seconds("broker_ts"), 21600)} AS batch_start FROM subway),
per_batch AS {with_sequenced_metrics("batched", f"{PARTITION_BY_PAIR}, batch_start")}"""

STREAM_METRICS_PER_BATCH = f"""
WITH {_PER_BATCH_CTES}
SELECT batch_start, station_uri, route_uri, seq, dep_ts, {MEASURES}, snapshot_ts, snapshot_dt
FROM per_batch"""

REPORTS_FROM_STORE = f"WITH {_PER_BATCH_CTES}, {build_overview_query('per_batch')}"

MONITOR_LIVE_STORE = f"""
SELECT 'freshness' AS check_name, check_ts, verdict = 'ok' AS ok, newest_dep_ts
FROM ({SCHEDULED_FRESHNESS_CHECKS})
UNION ALL BY NAME SELECT 'gap' AS check_name, check_ts, ok, alerts FROM ({SCHEDULED_GAP_CHECKS})"""

STREAM_DEDUP_DEPARTURES = f"""
WITH {TOPIC}
SELECT DISTINCT station_uri, route_uri, stop_uri, dep_ts, shape
FROM subway WHERE abs(dep_ts - {seconds("broker_ts")}) <= 86400"""

STREAM_DEPARTURE_BOARD = f"""
WITH {TOPIC}, newest AS (
    SELECT partition_id, msg_offset FROM messages
    WHERE station_uri IS NOT NULL AND snapshot_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_uri ORDER BY snapshot_ts DESC, partition_id DESC, msg_offset DESC) = 1)
SELECT station_uri, snapshot_ts, stop_uri, route_uri, dep_ts, shape
FROM subway JOIN newest USING (partition_id, msg_offset)"""

STREAM_FEED_SILENCES = f"""
WITH {TOPIC}, heard AS (
    SELECT DISTINCT station_uri, {seconds("broker_ts")} AS silent_from
    FROM messages WHERE station_uri IS NOT NULL)
SELECT *, coalesce(resumed_at, {NOW}) - silent_from AS silent_sec
FROM (
    SELECT *, lead(silent_from) OVER (PARTITION BY station_uri ORDER BY silent_from) AS resumed_at
    FROM heard)
WHERE silent_sec > 7200"""

STREAM_BASELINE_SCORES = f"""
WITH {TOPIC}, {GAPS_CTES},
baseline AS (SELECT station_uri, route_uri, local_hour, {GAP_SUMS} FROM gaps GROUP BY 1, 2, 3),
announced AS (
    SELECT *, hour({local("dep_ts")}) AS local_hour,
        dep_ts - lag(dep_ts) OVER (
            PARTITION BY partition_id, msg_offset, route_uri ORDER BY dep_ts) AS gap_sec
    FROM (
        SELECT DISTINCT partition_id, msg_offset, station_uri, route_uri, dep_ts
        FROM subway WHERE station_uri IS NOT NULL AND dep_ts IS NOT NULL))
SELECT partition_id, msg_offset, station_uri, route_uri, dep_ts, gap_sec, {GAP_SCORES}
FROM announced LEFT JOIN baseline USING (station_uri, route_uri, local_hour)
WHERE gap_sec IS NOT NULL"""

STREAM_PERIODIC_CHECKS = f"""
WITH days AS (
    SELECT max(ingest_ts) AS last_write, max({seconds("ingest_ts")}) AS check_ts
    FROM departures GROUP BY {floor_to(seconds("ingest_ts"), 86400)}),
so_far AS (FROM days JOIN departures ON ingest_ts <= last_write),
seen AS (
    SELECT check_ts, station_uri, route_uri, count(*) row_count, count(*) FILTER {IS_ALERT} hits
    FROM {with_headway_metrics("so_far", f"{PARTITION_BY_PAIR}, check_ts ORDER BY dep_ts NULLS FIRST, row_id")}
    WHERE dep_ts >= check_ts - 7200 GROUP BY ALL),
{CHECK_TOTALS_CTE}
SELECT check_ts, rows_stored, newest_dep_ts, {VERDICT} AS verdict, coalesce(alerts, 0) AS alerts
FROM (SELECT check_ts, count(*) rows_stored, max(dep_ts) newest_dep_ts FROM so_far GROUP BY 1)
LEFT JOIN totals USING (check_ts)"""

STREAM_METRICS_CARRYOVER = f"""
WITH {LATENESS_CTES} SELECT row_id, station_uri, route_uri, dep_ts, {MEASURES} FROM on_time"""

STREAM_LATE_DEPARTURES = LATE_DEPARTURES

STREAM_GAP_ALERTS = f"""
WITH {LATENESS_CTES}
SELECT row_id, station_uri, route_uri, dep_ts, headway_mins, roll_mean, z
FROM on_time WHERE {IS_ALERT}"""

STREAM_HOURLY_HEADWAYS = build_hourly_query(f"{seconds('ingest_ts')} - dep_ts <= 7200")

STREAM_SERVICE_SPELLS = f"""
WITH counted AS (
    SELECT station_uri, route_uri, dep_ts, count(*) AS n,
        coalesce(dep_ts - lag(dep_ts) OVER ({PARTITION_BY_PAIR} ORDER BY dep_ts) > 900, true) AS opens
    FROM departures WHERE station_uri IS NOT NULL AND dep_ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT station_uri, route_uri, min(dep_ts) AS first_dep_ts, max(dep_ts) AS last_dep_ts,
    sum(n)::BIGINT AS listings
FROM (SELECT *, sum(opens::INT) OVER ({PARTITION_BY_PAIR} ORDER BY dep_ts) AS spell FROM counted)
GROUP BY station_uri, route_uri, spell"""

STREAM_SLIDING_TOP_PAIRS = f"""
WITH counted AS (
    SELECT window_start, station_uri, route_uri, count(*) AS row_count
    FROM (SELECT *, {floor_to("dep_ts", 300)} - unnest(range(0, 7200, 300)) AS window_start
          FROM departures WHERE dep_ts IS NOT NULL)
    GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start {ORDER_BY_BUSIEST})::INT pair_rank,
    station_uri, route_uri, row_count
FROM counted QUALIFY pair_rank <= 5"""
