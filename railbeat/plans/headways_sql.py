"""DuckDB SQL reference queries for the headway jobs."""

from railbeat.plans.common_sql import (
    PARTITION_BY_PAIR,
    DAY_AGO,
    DISTINCT_METRICS_CTES,
    GAP_SCORES,
    GAP_STD,
    GAP_SUMS,
    GAPS_CTES,
    MEASURES,
    METRICS_CTE,
    NOW,
    TIMES_CTE,
    TOPIC,
    WEEK_AGO,
    build_hourly_query,
    with_headway_metrics,
    discrete_percentile,
)

_LONG_GAPS_CTES = f"""{GAPS_CTES},
long_gaps AS (SELECT * FROM gaps WHERE gap_sec * len(earlier) >= 2 * list_sum(earlier))"""

_PLATFORM_TIMES = """(
    SELECT DISTINCT station_uri, route_uri, stop_uri, dep_ts FROM departures
    WHERE station_uri IS NOT NULL AND stop_uri IS NOT NULL AND dep_ts IS NOT NULL)"""

HEADWAY_METRICS = f"""
WITH {METRICS_CTE}
SELECT row_id, station_uri, route_uri, dep_ts, snapshot_ts, {MEASURES} FROM metrics"""

ANOMALOUS_LISTINGS = f"""
WITH {METRICS_CTE}
SELECT station_uri, route_uri, dep_ts, row_id, headway_sec, headway_mins, roll_mean, roll_std, z
FROM metrics WHERE anomaly"""

HEADWAY_ANOMALIES = f"""
WITH {DISTINCT_METRICS_CTES}
SELECT station_uri, route_uri, dep_ts, headway_sec, headway_mins, roll_mean, roll_std, z
FROM distinct_metrics WHERE anomaly"""

PLATFORM_HEADWAY_METRICS = f"""
SELECT station_uri, route_uri, stop_uri, dep_ts, {MEASURES}
FROM {with_headway_metrics(_PLATFORM_TIMES, f"{PARTITION_BY_PAIR}, stop_uri ORDER BY dep_ts")}"""

SERVICE_GAPS = f"WITH {GAPS_CTES} SELECT station_uri, route_uri, dep_ts, start_ts, gap_sec FROM gaps"

ROLLING_STATISTICS = f"""
WITH {DISTINCT_METRICS_CTES}
SELECT station_uri, route_uri, dep_ts, headway_sec, headway_mins, roll_mean, roll_std
FROM distinct_metrics"""

SURFACE_ROUTE_HEADWAYS = f"""
WITH {TOPIC}, surface AS (
    SELECT DISTINCT station_uri, route_uri, dep_ts,
        CASE WHEN ends_with(route_uri, '_bus') THEN 'bus'
            WHEN ends_with(route_uri, '_streetcar') THEN 'streetcar' END AS route_mode
    FROM listed WHERE station_uri IS NOT NULL AND dep_ts IS NOT NULL)
SELECT station_uri, route_uri, route_mode, count(gap) AS gap_count, avg(gap) AS mean_sec,
    {discrete_percentile("gap", 95)} AS p95_sec, max(gap) AS max_sec
FROM (SELECT *, dep_ts - lag(dep_ts) OVER ({PARTITION_BY_PAIR} ORDER BY dep_ts) AS gap FROM surface)
WHERE route_mode IS NOT NULL GROUP BY 1, 2, 3"""

HOURLY_HEADWAYS = build_hourly_query("dep_ts IS NOT NULL")

HOURLY_SERVICE_GRID = f"""
WITH {TIMES_CTE}, grid AS (
    SELECT *, unnest(range({WEEK_AGO}, {NOW}, 3600)) AS hour_start FROM times)
SELECT station_uri, route_uri, hour_start,
    count(*) FILTER (dep_ts >= hour_start AND dep_ts < hour_start + 3600) AS departure_count,
    max(dep_ts) FILTER (dep_ts < hour_start + 3600) AS last_dep_ts,
    hour_start + 3600 - last_dep_ts AS idle_sec
FROM grid GROUP BY 1, 2, 3"""

DAILY_REGULARITY = f"""
WITH {GAPS_CTES}
SELECT station_uri, route_uri, local_date, count(*) AS gap_count, avg(gap_sec) AS mean_sec,
    stddev_samp(gap_sec) / mean_sec AS variation,
    sum(gap_sec * gap_sec) / (2 * sum(gap_sec)) AS wait_sec,
    wait_sec - mean_sec / 2 AS excess_wait_sec
FROM gaps WHERE gap_sec <= 10800 GROUP BY 1, 2, 3"""

LONGEST_GAPS = f"""
WITH {GAPS_CTES}
SELECT route_uri, local_date,
    row_number() OVER (
        PARTITION BY route_uri, local_date ORDER BY gap_sec DESC, dep_ts, station_uri
    )::INT AS gap_rank,
    station_uri, dep_ts, gap_sec
FROM gaps WHERE gap_sec <= 10800 QUALIFY gap_rank <= 10"""

ROLLING_MEDIAN_ALERTS = f"""
WITH {GAPS_CTES}
SELECT station_uri, route_uri, dep_ts, gap_sec, median_sec, gap_sec / median_sec AS gap_ratio
FROM (SELECT *, list_median(earlier)::DOUBLE AS median_sec FROM gaps)
WHERE gap_sec >= 2 * median_sec"""

HISTORICAL_BASELINE = f"""
WITH {GAPS_CTES}
SELECT station_uri, route_uri, local_hour, n AS gap_count, s1 / n AS mean_sec, {GAP_STD} AS std_sec
FROM (SELECT station_uri, route_uri, local_hour, {GAP_SUMS} FROM gaps GROUP BY 1, 2, 3)"""

BASELINE_DEVIATIONS = f"""
WITH {GAPS_CTES}, baseline AS (
    SELECT station_uri, route_uri, local_hour, {GAP_SUMS}
    FROM gaps WHERE dep_ts < {DAY_AGO} GROUP BY 1, 2, 3)
SELECT station_uri, route_uri, dep_ts, gap_sec, local_hour, coalesce(n, 0) AS base_count,
    {GAP_SCORES}
FROM gaps LEFT JOIN baseline USING (station_uri, route_uri, local_hour)
WHERE dep_ts >= {DAY_AGO}"""

ANOMALY_EPISODES = f"""
WITH starts AS (
    SELECT *, coalesce(dep_ts - lag(dep_ts) OVER ({PARTITION_BY_PAIR} ORDER BY dep_ts) > 7200, true) AS opens
    FROM ({HEADWAY_ANOMALIES}))
SELECT station_uri, route_uri, min(dep_ts) AS first_dep_ts, max(dep_ts) AS last_dep_ts,
    count(*) AS anomalies, max(headway_sec) AS max_headway_sec, max(abs(z)) AS max_abs_z
FROM (SELECT *, sum(opens::INT) OVER ({PARTITION_BY_PAIR} ORDER BY dep_ts) AS episode FROM starts)
GROUP BY station_uri, route_uri, episode"""

ROUTE_WIDE_GAPS = f"""
WITH {_LONG_GAPS_CTES}, open_gaps AS (SELECT * FROM long_gaps WHERE gap_sec <= 10800),
moments AS (SELECT DISTINCT route_uri, unnest([start_ts, dep_ts]) AS moment FROM open_gaps),
levels AS (
    SELECT m.route_uri, moment, count(g.station_uri) AS stations
    FROM moments m LEFT JOIN open_gaps g
        ON g.route_uri = m.route_uri AND start_ts <= moment AND moment < dep_ts
    GROUP BY ALL),
periods AS (
    SELECT *, lead(moment) OVER w AS until, sum((stations < 3)::INT) OVER w AS period
    FROM levels WINDOW w AS (PARTITION BY route_uri ORDER BY moment))
SELECT route_uri, min(moment) AS start_ts, max(until) AS end_ts, max(stations) AS peak_stations
FROM periods WHERE stations >= 3 GROUP BY route_uri, period"""

CONFIRM_LONG_GAPS = f"""
WITH {_LONG_GAPS_CTES}, snapshots AS (
    SELECT station_uri, route_uri, snapshot_ts, list(DISTINCT dep_ts) AS listed
    FROM departures WHERE snapshot_ts IS NOT NULL GROUP BY ALL)
SELECT station_uri, route_uri, dep_ts, gap_sec,
    count(*) FILTER (list_has_all(listed, [start_ts, dep_ts])) AS witnesses,
    count(*) FILTER (snapshot_ts > start_ts AND snapshot_ts < dep_ts) AS snapshots_during,
    witnesses > 0 AS confirmed
FROM long_gaps LEFT JOIN snapshots USING (station_uri, route_uri) GROUP BY 1, 2, 3, 4"""

EVALUATE_ANOMALIES = f"""
WITH flagged AS (SELECT * FROM ({HEADWAY_ANOMALIES}) WHERE z > 0),
usable AS (
    SELECT * FROM incident_reports
    WHERE station_uri IS NOT NULL AND route_uri IS NOT NULL AND end_ts > start_ts),
links AS (
    SELECT coalesce(f.route_uri, r.route_uri) AS route_uri, report_id,
        f.dep_ts || f.station_uri AS flag
    FROM flagged f FULL JOIN usable r
        ON f.station_uri = r.station_uri AND f.route_uri = r.route_uri
        AND start_ts < dep_ts AND end_ts > dep_ts - headway_sec)
SELECT route_uri, count(DISTINCT flag) AS flags,
    count(DISTINCT flag) FILTER (report_id IS NOT NULL) AS matched_flags,
    count(DISTINCT report_id) AS reports,
    count(DISTINCT report_id) FILTER (flag IS NOT NULL) AS matched_reports,
    matched_flags / nullif(flags, 0) AS flag_precision,
    matched_reports / nullif(reports, 0) AS report_recall
FROM links GROUP BY 1"""
