"""DuckDB SQL reference queries for the maintenance jobs."""

from railbeat.plans.common_sql import (
    ARCHIVE_CTES,
    DAY_AGO,
    LATENESS_CTES,
    MEASURES,
    METRICS_CTE,
    PER_WRITE_CTE,
    TOPIC,
    floor_to,
    with_headway_metrics,
    with_sequenced_metrics,
    discrete_percentile,
    same,
    seconds,
)

_DEPARTURE_KEY = "station_uri, route_uri, stop_uri, dep_ts, shape"
_LISTING_KEY = "station_uri, snapshot_ts, stop_uri, route_uri, dep_ts, shape"
_IS_OLD = f"epoch_us(ingest_ts) < {DAY_AGO * 1_000_000}"


def _latest_per_departure(source: str) -> str:
    return f"""(
    SELECT {_DEPARTURE_KEY}, snapshot_ts, route_name FROM {source}
    QUALIFY row_number() OVER (
        PARTITION BY {_DEPARTURE_KEY}
        ORDER BY snapshot_ts DESC NULLS LAST, route_name DESC NULLS LAST) = 1)"""


LOOKBACK_DEPARTURES = f"""
SELECT row_id, {_DEPARTURE_KEY}, snapshot_ts FROM departures WHERE dep_ts >= {DAY_AGO}"""

DEDUP_DEPARTURES = f"""
SELECT row_id, {_DEPARTURE_KEY}, route_name, snapshot_ts,
    count(*) OVER (PARTITION BY {_DEPARTURE_KEY}) AS listings
FROM departures
QUALIFY row_number() OVER (
    PARTITION BY {_DEPARTURE_KEY} ORDER BY snapshot_ts DESC NULLS LAST, row_id DESC) = 1"""

UPSERT_DEPARTURES = f"""
WITH {TOPIC}, kept AS {_latest_per_departure("departures")}, changed AS {_latest_per_departure("subway")},
merged AS (
    SELECT kept, changed, CASE
        WHEN kept.route_uri IS NULL THEN 'inserted'
        WHEN changed.snapshot_ts > kept.snapshot_ts
            OR (changed.snapshot_ts IS NOT NULL AND kept.snapshot_ts IS NULL) THEN 'updated'
        ELSE 'kept' END AS outcome
    FROM kept FULL JOIN changed ON {same("kept", "changed", _DEPARTURE_KEY.replace(",", ""))})
SELECT unnest(CASE outcome WHEN 'kept' THEN kept ELSE changed END), outcome FROM merged"""

REFRESH_METRICS = f"""
WITH {METRICS_CTE}, earlier AS {with_headway_metrics(f"(FROM departures WHERE {_IS_OLD})")}
SELECT row_id, station_uri, route_uri, dep_ts, {MEASURES}, NOT {_IS_OLD} AS is_new, old_headway_mins
FROM metrics LEFT JOIN (SELECT row_id, headway_mins old_headway_mins FROM earlier) USING (row_id)"""

BACKFILL_DEPARTURES = f"""
WITH {ARCHIVE_CTES}
SELECT {_LISTING_KEY}, count(*) AS archive_rows, min(archive_id) AS first_archive_id
FROM subway ANTI JOIN departures ON {same("subway", "departures", _LISTING_KEY.replace(",", ""))}
GROUP BY ALL"""

REBUILD_METRICS_FROM_ARCHIVE = f"""
WITH {ARCHIVE_CTES}
SELECT station_uri, route_uri, seq, dep_ts, {MEASURES}, snapshot_ts, snapshot_dt
FROM {with_sequenced_metrics("subway")}"""

RECONCILE_ARCHIVE = f"""
WITH {ARCHIVE_CTES}, expected AS (
    SELECT station_uri, snapshot_ts, count(DISTINCT archive_id) messages, count(*) expected_rows
    FROM subway WHERE station_uri IS NOT NULL AND snapshot_ts IS NOT NULL GROUP BY ALL)
SELECT station_uri, snapshot_ts, messages, expected_rows, count(row_id) AS stored_rows,
    CASE WHEN stored_rows = 0 THEN 'missing' WHEN stored_rows < expected_rows THEN 'short'
        WHEN stored_rows > expected_rows THEN 'surplus' ELSE 'matched' END AS verdict
FROM expected LEFT JOIN departures USING (station_uri, snapshot_ts) GROUP BY 1, 2, 3, 4"""

COMPACT_ARCHIVE = f"""
SELECT first(archive_id ORDER BY ingest_ts, archive_id) AS archive_id, raw_json, count(*) AS copies,
    min({seconds("ingest_ts")}) AS first_ingest, max({seconds("ingest_ts")}) AS last_ingest
FROM raw_snapshots GROUP BY raw_json"""

DEPARTURE_QUALITY = """
SELECT station_uri, route_uri, count(*) AS row_count, count(*) - count(dep_ts) AS null_dep,
    count(*) - count(snapshot_ts) AS null_snapshot, count(*) - count(stop_uri) AS null_stop,
    count(*) FILTER (payload_uri <> station_uri) AS mislabelled,
    count(DISTINCT (stop_uri, dep_ts, shape)) AS distinct_departures,
    count(DISTINCT (stop_uri, dep_ts, shape, snapshot_ts)) AS distinct_listings
FROM departures GROUP BY 1, 2"""

STATION_LABEL_CORRECTIONS = """
WITH owners AS (
    SELECT stop_uri, payload_uri AS stop_owner FROM departures
    WHERE payload_uri IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY stop_uri ORDER BY count(*) DESC, payload_uri) = 1)
SELECT row_id, station_uri, coalesce(payload_uri, stop_owner) AS correct_uri,
    CASE WHEN station_uri IS NULL THEN 'missing'
        WHEN lower(trim(station_uri, ' ')) = lower(correct_uri) THEN 'misspelled'
        ELSE 'other_station' END AS fault
FROM departures LEFT JOIN owners USING (stop_uri)
WHERE correct_uri IS NOT NULL AND station_uri IS DISTINCT FROM correct_uri"""

INGEST_DELAYS = f"""
SELECT {floor_to("snapshot_ts", 3600)} AS hour_start, count(*) AS row_count,
    {discrete_percentile("delay", 50)} AS p50_sec, {discrete_percentile("delay", 95)} AS p95_sec,
    max(delay) AS max_sec, count(*) FILTER (delay > 900) AS over_threshold
FROM (SELECT snapshot_ts, {seconds("ingest_ts")} - snapshot_ts AS delay FROM departures)
WHERE snapshot_ts IS NOT NULL GROUP BY 1"""

LATE_DEPARTURES = f"""
WITH {LATENESS_CTES}
SELECT row_id, station_uri, route_uri, dep_ts, reached - dep_ts AS behind_sec, seen_before
FROM marked WHERE dep_ts <= reached"""

WRITE_BOUNDARY_EFFECTS = f"""
WITH {METRICS_CTE}, {PER_WRITE_CTE}
SELECT whole.route_uri, count(whole.c) AS headways,
    count(whole.c) FILTER (apart.c IS NULL) AS lost_headways,
    count(*) FILTER (whole.c <> apart.c) AS changed_headways,
    count(*) FILTER (whole.anomaly) AS anomalies,
    count(*) FILTER (whole.anomaly AND apart.anomaly IS NOT TRUE) AS missed_anomalies,
    count(*) FILTER (apart.anomaly AND whole.anomaly IS NOT TRUE) AS extra_anomalies
FROM metrics whole JOIN per_write apart USING (row_id) GROUP BY 1"""

SNAPSHOT_CHANGES = """
WITH snapshots AS (
    SELECT station_uri, snapshot_ts,
        list(DISTINCT {'place': to_json([route_uri, stop_uri])::VARCHAR, 'due': dep_ts}) AS later
    FROM departures
    WHERE station_uri IS NOT NULL AND snapshot_ts IS NOT NULL AND dep_ts IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, [entry.due FOR entry IN earlier IF NOT list_contains(later, entry)] AS gone
    FROM (
        SELECT *, lag(snapshot_ts) OVER w AS previous_ts, lag(later) OVER w AS earlier
        FROM snapshots WINDOW w AS (PARTITION BY station_uri ORDER BY snapshot_ts)))
SELECT station_uri, snapshot_ts, previous_ts, len(earlier) - len(gone) AS kept,
    len(later) - kept AS added, len([due FOR due IN gone IF due <= snapshot_ts]) AS departed,
    len(gone) - departed AS withdrawn
FROM compared WHERE previous_ts IS NOT NULL"""

ROUTE_NAME_HISTORY = """
WITH names AS (
    SELECT route_uri, snapshot_ts, route_name FROM departures
    WHERE snapshot_ts IS NOT NULL AND route_name IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY route_uri, snapshot_ts ORDER BY count(*) DESC, route_name) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY route_uri ORDER BY snapshot_ts)
        - row_number() OVER (PARTITION BY route_uri, route_name ORDER BY snapshot_ts) AS run
    FROM names)
SELECT route_uri, min(snapshot_ts) AS valid_from,
    lead(valid_from) OVER (PARTITION BY route_uri ORDER BY valid_from) AS valid_to,
    route_name, count(*) AS snapshot_times
FROM runs GROUP BY route_uri, route_name, run"""

EXPIRE_DEPARTURES = f"""
SELECT row_id, station_uri, route_uri, dep_ts,
    if(coalesce(dep_ts, {seconds("ingest_ts")}) >= {DAY_AGO}, 'recent', 'context') AS kept_as
FROM departures
QUALIFY kept_as = 'recent' OR dep_ts IS NOT NULL AND row_number() OVER (
    PARTITION BY station_uri, route_uri, kept_as ORDER BY dep_ts DESC, row_id DESC) <= 11"""
