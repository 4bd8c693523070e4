"""DuckDB reference queries for the request jobs, which join every request to every row."""

from railbeat.plans.common_sql import (
    ORDER_BY_BUSIEST,
    IS_ELIGIBLE,
    METRICS_CTE,
    NOW,
    by_factor,
    by_z,
    seconds,
    summary,
)

_VALIDATED_CTES = """filled AS (
    SELECT * REPLACE (
        CASE endpoint WHEN 'summary' THEN coalesce(lookback_min, 180)
            WHEN 'gap' THEN coalesce(lookback_min, 120) END AS lookback_min,
        CASE endpoint WHEN 'health' THEN coalesce(threshold_min, 10)
            WHEN 'freshness' THEN coalesce(threshold_min, 15) END AS threshold_min,
        CASE endpoint WHEN 'gap' THEN coalesce(z_limit, 3) END AS z_limit,
        CASE endpoint WHEN 'gap' THEN coalesce(gap_factor, 2) END AS gap_factor,
        CASE endpoint WHEN 'gap' THEN coalesce(top_n, 5) END AS top_n)
    FROM report_requests),
validated AS (
    SELECT *, CASE
        WHEN endpoint NOT IN ('health', 'summary', 'freshness', 'gap') THEN 'endpoint'
        WHEN endpoint = 'freshness' AND threshold_min NOT BETWEEN 1 AND 240 THEN 'threshold_min'
        WHEN endpoint = 'gap' AND lookback_min NOT BETWEEN 5 AND 1440 THEN 'lookback_min'
        WHEN z_limit NOT BETWEEN 2 AND 5 THEN 'z_limit'
        WHEN gap_factor NOT BETWEEN 1.2 AND 5 THEN 'gap_factor'
        WHEN top_n NOT BETWEEN 1 AND 20 THEN 'top_n' END AS rejected_for
    FROM filled),
accepted AS (SELECT * FROM validated WHERE rejected_for IS NULL)"""

_IN_LOOKBACK = f"dep_ts >= {NOW} - 60 * lookback_min::BIGINT"

VALIDATE_REQUESTS = f"""
WITH {_VALIDATED_CTES}
SELECT request_id, rejected_for IS NULL AS accepted, rejected_for, lookback_min, threshold_min,
    z_limit, gap_factor, top_n
FROM validated"""

ANSWER_HEALTH_REQUESTS = f"""
WITH {_VALIDATED_CTES}, asked AS (
    SELECT *, {seconds("requested_at")} AS clock
    FROM accepted WHERE endpoint IN ('health', 'freshness'))
SELECT request_id, max(dep_ts) AS newest_dep_ts,
    coalesce((clock - newest_dep_ts) / 60, 9999) AS lag_min, lag_min <= threshold_min AS ok
FROM asked LEFT JOIN departures ON epoch_us(ingest_ts) <= clock * 1000000
GROUP BY request_id, clock, threshold_min"""

ANSWER_SUMMARY_REQUESTS = f"""
WITH {_VALIDATED_CTES}, {METRICS_CTE}, asked AS (SELECT * FROM accepted WHERE endpoint = 'summary'),
chosen AS (
    SELECT request_id, c FROM asked JOIN metrics ON {_IN_LOOKBACK}
    WHERE (coalesce(station_arg, '') = '' OR station_arg = station_uri)
        AND (coalesce(route_arg, '') = '' OR route_arg = route_uri)
    UNION ALL SELECT request_id, NULL FROM asked)
{summary("chosen", "request_id")}"""

ANSWER_GAP_REQUESTS = f"""
WITH {_VALIDATED_CTES}, {METRICS_CTE}, asked AS (
    SELECT *, [name FOR name IN split(coalesce(station_arg, ''), ',') IF name <> ''] AS stations,
        [name FOR name IN split(coalesce(route_arg, ''), ',') IF name <> ''] AS routes
    FROM accepted WHERE endpoint = 'gap'),
per_pair AS (
    SELECT request_id, station_uri, route_uri, count(*) AS row_count,
        count(*) FILTER (hit) AS hits, max(dep_ts) FILTER (hit) AS last_hit
    FROM (
        SELECT request_id, station_uri, route_uri, dep_ts,
            {IS_ELIGIBLE} AND ({by_z("z_limit")} OR {by_factor("gap_factor")}) AS hit
        FROM asked JOIN metrics ON {_IN_LOOKBACK})
    GROUP BY ALL),
ranked AS (
    SELECT *, min(place) OVER (PARTITION BY request_id, station_uri) AS station_rank,
        min(place) OVER (PARTITION BY request_id, route_uri) AS route_rank
    FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id {ORDER_BY_BUSIEST}) AS place
        FROM per_pair)),
chosen AS (
    SELECT * FROM ranked JOIN asked USING (request_id)
    WHERE CASE WHEN len(stations) + len(routes) = 0 THEN greatest(station_rank, route_rank) <= top_n
        ELSE (len(stations) = 0 OR list_contains(stations, station_uri))
            AND (len(routes) = 0 OR list_contains(routes, route_uri)) END)
SELECT request_id, coalesce(sum(hits), 0) = 0 AS ok, coalesce(sum(hits), 0)::BIGINT AS alerts,
    max(last_hit) AS last_alert_ts
FROM asked LEFT JOIN chosen USING (request_id) GROUP BY 1"""
