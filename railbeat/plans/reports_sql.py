"""DuckDB SQL reference queries for the report jobs."""

from railbeat.plans.common_sql import (
    IS_ALERT,
    ORDER_BY_BUSIEST,
    DAY_AGO,
    IS_ELIGIBLE,
    MEASURES,
    METRICS_CTE,
    NOW,
    PER_WRITE_CTE,
    WEEK_AGO,
    by_factor,
    by_z,
    to_iso8601,
    local,
    discrete_percentile,
    round_half_even,
    same,
    seconds,
    summary,
    build_watchlist_ctes,
)

_ALERT_COLUMNS = "row_id, station_uri, route_uri, dep_ts, headway_mins, roll_mean, z"
_WATCHED_CTES = f"{METRICS_CTE}, {build_watchlist_ctes('metrics')}"
_LAG = "(check_ts - newest_dep_ts) / 60"

VERDICT = (
    f"CASE WHEN {_LAG} <= 15 THEN 'ok' WHEN {_LAG} > 15 THEN 'stale' ELSE 'empty' END"
)

# Aggregate `seen` (row and alert counts per check and station-route pair) into totals per check.
CHECK_TOTALS_CTE = f"""totals AS (
    SELECT check_ts, sum(row_count)::BIGINT AS rows_seen,
        sum(hits) FILTER (station_rank <= 5 AND route_rank <= 5)::BIGINT AS alerts
    FROM (
        SELECT *, min(place) OVER (PARTITION BY check_ts, station_uri) AS station_rank,
            min(place) OVER (PARTITION BY check_ts, route_uri) AS route_rank
        FROM (SELECT *, row_number() OVER (PARTITION BY check_ts {ORDER_BY_BUSIEST}) place FROM seen))
    GROUP BY ALL)"""


def _at_busiest_stations(top_n: int) -> str:
    return f"""station_uri IN (
        SELECT station_uri FROM departures WHERE station_uri <> ''
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT {top_n})"""


def _build_summary_query(condition: str, source: str = "metrics") -> str:
    filtered_sql = (
        f"(SELECT 0 AS one, c FROM {source} WHERE {condition} UNION ALL SELECT 0, NULL)"
    )
    return f"WITH {METRICS_CTE}, {PER_WRITE_CTE} SELECT * EXCLUDE (one) FROM ({summary(filtered_sql, 'one')})"


def build_overview_query(source: str) -> str:
    """Build the overview query's trailing CTEs and final SELECT from the metrics in `source`."""
    scopes_sql = f"""
        SELECT 'network' AS scope, NULL::VARCHAR AS uri, * FROM {source}
        UNION ALL SELECT 'station', station_uri, * FROM {source} WHERE station_uri <> ''
        UNION ALL SELECT 'route', route_uri, * FROM {source} WHERE route_uri <> ''
        UNION ALL BY NAME SELECT 'network' AS scope"""
    last_day_sql = f"(SELECT scope, uri, CASE WHEN dep_ts >= {DAY_AGO} THEN c END AS c FROM scoped)"
    return f"""{build_watchlist_ctes(source)}, scoped AS ({scopes_sql}), alerting AS (
        SELECT scope, uri, count(*) AS hits, max(dep_ts) AS last_alert_ts
        FROM (
            SELECT 'network' AS scope, NULL::VARCHAR AS uri, * EXCLUDE (in_top_pair) FROM watched
            UNION ALL FROM scoped WHERE scope <> 'network' AND dep_ts >= {NOW} - 7200)
        WHERE {IS_ALERT} GROUP BY ALL)
    SELECT summed.*, coalesce(hits, 0) AS alerts, last_alert_ts
    FROM ({summary(last_day_sql, "scope, uri")}) summed
    LEFT JOIN alerting ON {same("summed", "alerting", "scope uri")}"""


LATEST_DEPARTURE = """
SELECT max(dep_ts) AS dep_ts, max(station_uri) AS station_uri, max(route_uri) AS route_uri
FROM (
    SELECT * FROM departures WHERE dep_ts IS NOT NULL
    ORDER BY dep_ts DESC, station_uri DESC NULLS LAST, route_uri DESC LIMIT 1)"""

HEALTH = f"""
SELECT lag <= 10 AS healthy, {round_half_even("lag", 1)} AS lag_min, dep_ts, station_uri, route_uri
FROM (SELECT *, coalesce(({NOW} - dep_ts) / 60, 9999) AS lag FROM ({LATEST_DEPARTURE}))"""

FRESHNESS_ALERT = f"""
SELECT check_ts, {VERDICT} AS verdict, {to_iso8601("newest_dep_ts")} AS newest_iso,
    {round_half_even(_LAG, 1)} AS lag_min,
    CASE verdict WHEN 'empty' THEN 'There are no departures.' WHEN 'stale' THEN printf(
        'Stale store: the newest departure, %s, is %.1f minutes old (threshold 15).',
        newest_iso, lag_min) END AS message
FROM (
    SELECT unnest([{NOW}, {NOW} + 86400])::BIGINT AS check_ts, max(dep_ts) AS newest_dep_ts
    FROM departures)"""

STATION_FRESHNESS = f"""
SELECT station_uri, route_uri, max(dep_ts) AS newest_dep_ts, max(snapshot_ts) AS newest_snapshot_ts,
    coalesce(({NOW} - newest_dep_ts) / 60, 9999) AS lag_min, lag_min <= 15 AS ok
FROM departures GROUP BY 1, 2"""

SCHEDULED_FRESHNESS_CHECKS = f"""
WITH writes AS (SELECT epoch_us(ingest_ts) written, max(dep_ts) dep_ts FROM departures GROUP BY 1)
SELECT check_ts, newest_dep_ts, {round_half_even(_LAG, 1)} AS lag_min, {VERDICT} AS verdict
FROM (
    SELECT check_ts, max(dep_ts) AS newest_dep_ts
    FROM generate_series({WEEK_AGO}, {NOW}, 180) checks(check_ts)
    LEFT JOIN writes ON written <= check_ts * 1000000 GROUP BY 1)"""

STORE_OUTAGES = f"""
SELECT min(check_ts) AS first_check_ts, max(check_ts) AS last_check_ts, verdict,
    count(*) AS checks, max(lag_min) AS worst_lag_min
FROM (
    SELECT *, check_ts - 180 * row_number() OVER (PARTITION BY verdict ORDER BY check_ts) AS run
    FROM ({SCHEDULED_FRESHNESS_CHECKS}) WHERE verdict <> 'ok')
GROUP BY verdict, run"""

SCHEDULED_GAP_CHECKS = f"""
WITH checks AS (FROM generate_series({WEEK_AGO}, {NOW}, 300) checks(check_ts)),
{PER_WRITE_CTE},
seen AS (
    SELECT check_ts, station_uri, route_uri, count(*) row_count, count(*) FILTER {IS_ALERT} hits
    FROM checks JOIN per_write
        ON epoch_us(ingest_ts) <= check_ts * 1000000 AND dep_ts >= check_ts - 7200
    GROUP BY ALL),
{CHECK_TOTALS_CTE}
SELECT check_ts, coalesce(rows_seen, 0) AS rows_seen, coalesce(alerts, 0) AS alerts,
    coalesce(alerts, 0) = 0 AS ok
FROM checks LEFT JOIN totals USING (check_ts)"""

HEADWAY_SUMMARY = _build_summary_query(f"dep_ts >= {DAY_AGO}")

STORED_HEADWAY_SUMMARY = _build_summary_query(f"dep_ts >= {DAY_AGO}", "per_write")

STORED_GAP_ALERTS = f"""
WITH {PER_WRITE_CTE}, {build_watchlist_ctes("per_write")}
SELECT station_uri, route_uri, dep_ts, headway_mins, roll_mean, z FROM watched WHERE {IS_ALERT}"""

STORED_OVERVIEW = f"WITH {PER_WRITE_CTE}, {build_overview_query('per_write')}"

HUB_HEADWAY_SUMMARY = _build_summary_query(
    f"dep_ts >= {NOW} - 10800 AND {_at_busiest_stations(1)}"
)

HEADWAY_SUMMARY_ROLLUP = f"""
WITH {METRICS_CTE}, dated AS (
    SELECT {local("dep_ts")}::DATE AS local_date, route_uri, station_uri, c
    FROM metrics WHERE c IS NOT NULL),
scoped AS (
    SELECT local_date, 'pair' AS scope, route_uri, station_uri, c FROM dated
    UNION ALL SELECT local_date, 'route', route_uri, NULL, c FROM dated
    UNION ALL SELECT local_date, 'network', NULL, NULL, c FROM dated)
{summary("scoped", "local_date, scope, route_uri, station_uri")}"""

PAIR_COUNTS = f"""
SELECT station_uri, route_uri, count(*) AS row_count
FROM departures WHERE dep_ts >= {NOW} - 7200 GROUP BY ALL"""

TOP_PAIRS = f"""
SELECT row_number() OVER ({ORDER_BY_BUSIEST})::INT AS pair_rank, *
FROM ({PAIR_COUNTS}) QUALIFY pair_rank <= 5"""

WATCHED_METRICS = f"""
WITH {_WATCHED_CTES} SELECT row_id, station_uri, route_uri, dep_ts, {MEASURES} FROM watched"""

TOP_PAIR_METRICS = f"{WATCHED_METRICS} WHERE in_top_pair"

GAP_ALERTS = f"WITH {_WATCHED_CTES} SELECT {_ALERT_COLUMNS}, in_top_pair FROM watched WHERE {IS_ALERT}"

MAJOR_STATION_ALERTS = f"""
WITH {METRICS_CTE} SELECT {_ALERT_COLUMNS} FROM metrics
WHERE dep_ts >= {DAY_AGO} AND {_at_busiest_stations(3)} AND {IS_ALERT}"""

LAST_GAP_ALERTS = f"{GAP_ALERTS} ORDER BY dep_ts DESC, row_id DESC LIMIT 10"

GAP_ALERT_SUMMARY = f"SELECT count(*) = 0 AS ok, count(*) AS alerts FROM ({GAP_ALERTS})"

GAP_ALERT_DIGEST = f"""
WITH total AS ({GAP_ALERT_SUMMARY})
SELECT 0 AS line_no, ok, alerts, NULL::BIGINT AS row_id, NULL::VARCHAR AS dep_iso,
    CASE WHEN NOT ok THEN 'Abnormal headways in the last 120 minutes: ' || alerts END AS line_text
FROM total
UNION ALL
SELECT row_number() OVER (ORDER BY dep_ts, row_id)::INT, false, (SELECT alerts FROM total), row_id,
    {to_iso8601("dep_ts")} AS dep_iso,
    printf('%s at %s on %s: waited %.1f min against a usual %.1f min (z %s)',
        dep_iso, coalesce(station_uri, 'null'), route_uri, headway_mins, s1 / (n * 100),
        coalesce(printf('%.1f', z), 'nan'))
FROM (
    WITH {_WATCHED_CTES} SELECT * FROM watched WHERE {IS_ALERT}
    ORDER BY dep_ts DESC, row_id DESC LIMIT 10)"""

ALERT_THRESHOLD_SWEEP = f"""
WITH {METRICS_CTE}, tried AS (
    SELECT *, {IS_ELIGIBLE} AS usable, {by_z("z_limit")} AS far, {by_factor("factor_tenths / 10")} long
    FROM (SELECT *, unnest([12, 20, 30, 50]) AS factor_tenths
          FROM (SELECT *, unnest([2, 3, 4, 5]) AS z_limit FROM metrics)))
SELECT route_uri, z_limit, factor_tenths, count(*) FILTER (usable) AS eligible,
    count(*) FILTER (usable AND far) AS by_z, count(*) FILTER (usable AND long) AS by_factor,
    count(*) FILTER (usable AND (far OR long)) AS alerts
FROM tried GROUP BY ALL"""

LATENESS_SWEEP = f"""
SELECT route_uri, allowance_min, count(DISTINCT (station_uri, dep_ts)) AS departure_count,
    departure_count - count(DISTINCT (station_uri, dep_ts))
        FILTER ({seconds("ingest_ts")} - dep_ts <= 60 * allowance_min) AS lost
FROM (SELECT *, unnest([0, 15, 120, 360, 1440]) AS allowance_min FROM departures)
WHERE station_uri IS NOT NULL AND dep_ts IS NOT NULL GROUP BY 1, 2"""

HEADWAY_QUANTILES = f"""
WITH {METRICS_CTE}
SELECT station_uri, route_uri, count(*) AS headway_count, {discrete_percentile("c", 50)} / 100 AS p50_mins,
    {discrete_percentile("c", 95)} / 100 AS p95_mins, {discrete_percentile("c", 99)} / 100 AS p99_mins
FROM metrics WHERE c IS NOT NULL GROUP BY 1, 2"""
