"""DuckDB CTEs and expression builders shared by the other `_sql` modules.

They use one window per series and 128-bit integers, which is slow but easy to verify.
"""

from railbeat.plans.common import REPORT_CLOCK

NOW = REPORT_CLOCK
DAY_AGO = NOW - 86400
WEEK_AGO = NOW - 7 * 86400

PARTITION_BY_PAIR = "PARTITION BY station_uri, route_uri"
MEASURES = "headway_mins, roll_mean, roll_std, z, anomaly"


def seconds(timestamp: str) -> str:
    """Convert a timestamp to epoch seconds, rounding down."""
    return f"({floor_to(f'epoch_us({timestamp})', 1_000_000)} // 1000000)"


def floor_to(value: str, step: int) -> str:
    """Round `value` down to a multiple of `step`."""
    return f"({value} - ({value} % {step} + {step}) % {step})"


def local(epoch: str) -> str:
    """Convert epoch seconds to local wall-clock time."""
    return f"timezone('America/Toronto', to_timestamp({epoch}))"


def round_half_even(value: str, digits: int) -> str:
    """Round a double using its exact binary value, with ties to even."""
    return f"printf('%.{digits}f', ({value})::DOUBLE)::DOUBLE"


def to_iso8601(epoch: str) -> str:
    """Format epoch seconds as an ISO 8601 string in UTC."""
    return f"strftime(make_timestamp({epoch} * 1000000), '%Y-%m-%dT%H:%M:%S+00:00')"


def discrete_percentile(value: str, percent: int) -> str:
    """Select the value at zero-based index floor(percent / 100 * (n - 1)) in ascending order."""
    return f"list_sort(list({value}))[({percent} * (count({value}) - 1)) // 100 + 1]"


def same(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality condition on the space-separated `columns` of two tables."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns.split()
    )


def with_headway_metrics(
    source: str,
    series: str = f"{PARTITION_BY_PAIR} ORDER BY dep_ts NULLS FIRST, row_id",
) -> str:
    """Build a subquery that adds headway metrics to `source`, using the `series` window spec."""
    return f"""(
    SELECT *, c / 100 AS headway_mins, s1 / n / 100 AS roll_mean,
        CASE WHEN n > 1 THEN sqrt(spread / (n * (n - 1))) / 100 END AS roll_std,
        CASE WHEN spread > 0 THEN (n * c - s1) / n / sqrt(spread / (n * (n - 1))) END AS z,
        CASE WHEN spread > 0 THEN distance > 9 * n * spread END AS anomaly
    FROM (
        SELECT *, n * s2 - s1 * s1 AS spread, (n * c - s1) * (n * c - s1) * (n - 1) AS distance
        FROM (
            SELECT *, count(c) OVER ten AS n, sum(c) OVER ten AS s1, sum(c * c) OVER ten AS s2
            FROM (
                SELECT *, (headway_sec::HUGEINT * 100 + 30) // 60 AS c
                FROM (
                    SELECT *, dep_ts - lag(dep_ts) OVER ({series}) AS headway_sec FROM {source}))
            WINDOW ten AS ({series} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))))"""


def with_sequenced_metrics(
    source: str, partition_clause: str = PARTITION_BY_PAIR
) -> str:
    """Apply `with_headway_metrics` to rows without an ID, using a per-series row number `seq`."""
    order_clause = "ORDER BY dep_ts NULLS FIRST, snapshot_ts NULLS FIRST"
    numbered_sql = f"(SELECT *, row_number() OVER ({partition_clause} {order_clause}) AS seq FROM {source})"
    return with_headway_metrics(numbered_sql, f"{partition_clause} ORDER BY seq")


def by_z(threshold: str = "3") -> str:
    """Build a predicate for an absolute z-score of at least `threshold` (up to three decimals)."""
    thousandths = f"round({threshold} * 1000)::HUGEINT"
    return f"(spread > 0 AND distance * 1000000 >= {thousandths} * {thousandths} * n * spread)"


def by_factor(factor: str = "2") -> str:
    """Build a predicate for headway >= `factor` (up to three decimals) times the rolling mean."""
    return f"(c * n * 1000 >= round({factor} * 1000)::HUGEINT * s1)"


IS_ELIGIBLE = "(c IS NOT NULL AND s1 > 0)"
IS_ALERT = f"({IS_ELIGIBLE} AND ({by_z()} OR {by_factor()}))"
ORDER_BY_BUSIEST = "ORDER BY row_count DESC, station_uri NULLS FIRST, route_uri"

METRICS_CTE = f"metrics AS {with_headway_metrics('departures')}"

PER_WRITE_CTE = "per_write AS " + with_headway_metrics(
    "departures", f"{PARTITION_BY_PAIR}, ingest_ts ORDER BY dep_ts NULLS FIRST, row_id"
)

LATENESS_CTES = f"""marked AS (
    SELECT *, max(dep_ts) OVER (
            {PARTITION_BY_PAIR} ORDER BY epoch_us(ingest_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached,
        min(ingest_ts) OVER ({PARTITION_BY_PAIR}, dep_ts) < ingest_ts AS seen_before
    FROM departures WHERE dep_ts IS NOT NULL),
on_time AS {with_headway_metrics("(FROM marked WHERE reached IS NULL OR dep_ts > reached)")}"""

# Shadows the `departures` table.
RELABELLED_CTE = """departures AS (
    SELECT listed.* REPLACE (coalesce(payload_uri, owner, station_uri) AS station_uri)
    FROM main.departures listed LEFT JOIN (
        SELECT stop_uri, first(payload_uri ORDER BY n DESC, payload_uri) AS owner
        FROM (SELECT stop_uri, payload_uri, count(*) AS n FROM main.departures GROUP BY ALL)
        WHERE payload_uri IS NOT NULL GROUP BY ALL) USING (stop_uri))"""

TIMES_CTE = """times AS (
    SELECT DISTINCT station_uri, route_uri, dep_ts FROM departures
    WHERE station_uri IS NOT NULL AND dep_ts IS NOT NULL)"""

DISTINCT_METRICS_CTES = f"{TIMES_CTE}, distinct_metrics AS {with_headway_metrics('times', f'{PARTITION_BY_PAIR} ORDER BY dep_ts')}"

GAPS_CTES = f"""{TIMES_CTE}, gaps AS (
    SELECT *, hour({local("dep_ts")})::INT AS local_hour, {local("dep_ts")}::DATE AS local_date,
        list(gap_sec) OVER (
            {PARTITION_BY_PAIR} ORDER BY dep_ts ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS earlier
    FROM (
        SELECT *, dep_ts - start_ts AS gap_sec
        FROM (SELECT *, lag(dep_ts) OVER ({PARTITION_BY_PAIR} ORDER BY dep_ts) AS start_ts FROM times)
        WHERE start_ts IS NOT NULL))"""

GAP_SUMS = """count(*) AS n, sum(gap_sec) AS s1,
    count(*) * sum(gap_sec::HUGEINT * gap_sec) - sum(gap_sec) * sum(gap_sec) AS spread"""

GAP_STD = "CASE WHEN n > 1 THEN sqrt(spread / (n * (n - 1))) END"

GAP_SCORES = f"""s1 / n AS base_mean_sec,
    CASE WHEN spread > 0 THEN (n * gap_sec - s1) / n / {GAP_STD} END AS z,
    CASE WHEN spread > 0
        THEN (n * gap_sec - s1) * (n * gap_sec - s1) * (n - 1) > 9 * n * spread END AS anomaly"""


def json_object(text: str) -> str:
    """Cast `text` to JSON if it is a single valid object, yielding NULL otherwise."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN {text}::JSON END"


def json_integer(value: str, path: str) -> str:
    """Extract the value at `path` if it is a 64-bit integer, yielding NULL otherwise."""
    return f"""CASE WHEN json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string({value}, '{path}') AS BIGINT) END"""


def build_message_ctes(source: str) -> str:
    """Build the `messages`, `stops`, `routes`, `listed` and `subway` CTEs from `source.raw_json`."""
    return f"""messages AS (
        SELECT *, {json_integer("doc", "$.snapshot_ts")} AS snapshot_ts,
            doc ->> '$.station_uri' AS station_uri, doc ->> '$.payload.uri' AS payload_uri,
            {json_integer("doc", "$.payload.time")} AS payload_time
        FROM (SELECT *, {json_object("raw_json")} AS doc FROM {source})),
    stops AS (
        SELECT *, stop ->> '$.uri' AS stop_uri
        FROM (SELECT * EXCLUDE (doc, raw_json), unnest(json_extract(doc, '$.payload.stops[*]')) stop
              FROM messages)),
    routes AS (
        SELECT *, route ->> '$.uri' AS route_uri, route ->> '$.name' AS route_name
        FROM (SELECT * EXCLUDE (stop), unnest(json_extract(stop, '$.routes[*]')) route FROM stops)),
    listed AS (
        SELECT *, {json_integer("entry", "$.departure_timestamp")} AS dep_ts,
            entry ->> '$.shape' AS shape, {local("snapshot_ts")} AS snapshot_dt
        FROM (SELECT * EXCLUDE (route), unnest(json_extract(route, '$.stop_times[*]')) entry
              FROM routes)),
    subway AS (SELECT * FROM listed WHERE ends_with(route_uri, '_subway'))"""


TOPIC = build_message_ctes(
    "(SELECT * EXCLUDE (msg_key, msg_value), decode(msg_value) AS raw_json FROM snapshot_messages)"
)
ARCHIVE_CTES = build_message_ctes("raw_snapshots")


def build_watchlist_ctes(source: str) -> str:
    """Build the default gap check's `recent`, `top` and `watched` CTEs from a metrics source."""
    return f"""recent AS (SELECT * FROM {source} WHERE dep_ts >= {NOW} - 7200),
    top AS (
        SELECT station_uri, route_uri, count(*) AS row_count FROM recent
        GROUP BY ALL {ORDER_BY_BUSIEST} LIMIT 5),
    watched AS (
        SELECT *, EXISTS (FROM top WHERE {same("top", "recent", "station_uri route_uri")})
            AS in_top_pair
        FROM recent
        WHERE EXISTS (FROM top WHERE {same("top", "recent", "station_uri")})
            AND route_uri IN (SELECT route_uri FROM top))"""


def summary(source: str, group_keys: str) -> str:
    """Build a query that summarises headways per group, given `c` in hundredths of a minute."""
    return f"""
    SELECT {group_keys}, count(c) AS headway_count, avg(c) / 100 AS avg_mins,
        {discrete_percentile("c", 95)} / 100 AS p95_mins,
        {round_half_even("sum((c > 0 AND c * size >= 2 * total)::INT) / count(c)", 3)} AS gap_rate
    FROM (
        SELECT {group_keys}, c, count(c) OVER (PARTITION BY {group_keys}) AS size,
            sum(c) OVER (PARTITION BY {group_keys}) AS total
        FROM {source})
    GROUP BY {group_keys}"""


def build_hourly_query(condition: str) -> str:
    """Aggregate hourly listings and gaps per station-route pair, filtered by `condition`."""
    return f"""
    WITH counted AS (
        SELECT station_uri, route_uri, {floor_to("dep_ts", 3600)} AS hour_start, dep_ts,
            count(*) AS n
        FROM departures WHERE station_uri IS NOT NULL AND {condition} GROUP BY ALL)
    SELECT station_uri, route_uri, hour_start, sum(n)::BIGINT AS listings,
        count(*) AS departure_count, avg(gap) AS mean_gap_sec, max(gap) AS max_gap_sec
    FROM (
        SELECT *, dep_ts - lag(dep_ts) OVER ({PARTITION_BY_PAIR}, hour_start ORDER BY dep_ts) AS gap
        FROM counted)
    GROUP BY ALL"""
