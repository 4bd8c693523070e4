"""Batch processing of gap requests.

Each request is split into one query (a row of `questions`) per scope it covers, and queries are
deduplicated before evaluation. A scope's queries and candidate alerts are cogrouped and sorted in
tiles of bounded size. This avoids a pairwise join of requests and candidates, however many share a
station and whether or not their lookbacks and thresholds repeat.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from railbeat.functions.clock import MINUTE, ceil_div
from railbeat.functions.exact import least_reaching
from railbeat.headways.metrics import recent_with_history, scorable_metrics
from railbeat.model import PAIR_KEY
from railbeat.operators.dominance import dominated_weight
from railbeat.operators.joins import join_salted
from railbeat.operators.skew import HotKeys
from railbeat.parameters import GAP_FACTOR, GAP_LOOKBACK, TOP_N, Z_LIMIT, GapCheckConfig
from railbeat.reports.gap_alerts import (
    rank_busiest_pairs,
    is_alert,
    headway_to_mean_ratio,
)
from railbeat.requests.scopes import scope_wildcard, explode_scopes, named, scope
from railbeat.requests.validation import accepted
from railbeat.sources.dated import filter_departures_since
from railbeat.sources.folders import materialize

TILE_ROWS = 1 << 16

_SETTING_COLUMNS = ["lookback_min", "z_limit", "gap_factor"]
_QUERY_KEY = ["scope", *_SETTING_COLUMNS]


def _parse_name_set(column_name: str) -> Column:
    entries = F.array_remove(F.split(F.coalesce(column_name, F.lit("")), ","), "")
    return F.transform(F.array_distinct(entries), named)


def _find_shortest_lookback(lookbacks: Sequence[int], now: int) -> Column:
    """Return the shortest of the sorted `lookbacks` whose window includes the row's `dep_ts`."""
    lookback_by_age = (
        lookbacks[bisect_left(lookbacks, age)] for age in range(lookbacks[-1] + 1)
    )
    age = ceil_div(now - F.least("dep_ts", F.lit(now)), MINUTE).cast("int")
    return F.get(F.expr(f"array({', '.join(map(str, lookback_by_age))})"), age).alias(
        "lookback_min"
    )


def _get_top_pairs(
    departures: DataFrame, lookbacks: Sequence[int], now: int
) -> DataFrame:
    """Return a ranked array of the busiest pairs per lookback, up to the maximum `top_n`."""
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("lookback_min")
    next_change = F.lead("lookback_min", default=lookbacks[-1] + 1).over(pair_window)
    lookbacks_to_fill = F.filter(
        F.expr(f"array({', '.join(map(str, lookbacks))})"),
        lambda minutes: (minutes >= F.col("lookback_min"))
        & (minutes < F.col("next_change")),
    )
    counts = (
        filter_departures_since(departures, now - lookbacks[-1] * MINUTE)
        .groupBy(*PAIR_KEY, _find_shortest_lookback(lookbacks, now))
        .count()
        .withColumns(
            {"row_count": F.sum("count").over(pair_window), "next_change": next_change}
        )
        .withColumn("lookback_min", F.explode(lookbacks_to_fill))
    )
    ranked = rank_busiest_pairs(counts, TOP_N.bounds[1], by=["lookback_min"])
    entry = F.struct(
        "pair_rank", *[named(F.col(name)).alias(name) for name in PAIR_KEY]
    )
    return ranked.groupBy("lookback_min").agg(
        F.sort_array(F.collect_list(entry)).alias("top")
    )


def _find_candidate_alerts(
    departures: DataFrame, lookbacks: Sequence[int], now: int
) -> DataFrame:
    """Return the rows a request could flag, each with the strictest settings that flag it."""
    loosest_config = GapCheckConfig(
        lookbacks[-1], Z_LIMIT.bounds[0], GAP_FACTOR.bounds[0]
    )
    since = loosest_config.since(now)
    hot_keys = HotKeys.find(filter_departures_since(departures, since), PAIR_KEY)
    return (
        filter_departures_since(
            scorable_metrics(recent_with_history(departures, since), hot=hot_keys),
            since,
        )
        .filter(is_alert(loosest_config))
        .select(
            *PAIR_KEY,
            "dep_ts",
            _find_shortest_lookback(lookbacks, now),
            F.zeroifnull(F.abs("z")).alias("z_limit"),
            headway_to_mean_ratio().alias("gap_factor"),
        )
    )


def _split_into_queries(
    requests: DataFrame, top_pairs: DataFrame, rows: DataFrame
) -> DataFrame:
    """Split each request into queries over disjoint scopes."""
    is_unfiltered = (F.size("stations") == 0) & (F.size("routes") == 0)
    top_n_pairs = F.slice("top", 1, "top_n")
    filters = {
        filter_col: F.when(is_unfiltered, F.array_distinct(top_n_pairs[key])).otherwise(
            F.col(filter_col)
        )
        for filter_col, key in zip(("stations", "routes"), PAIR_KEY)
    }
    # Validation bounds the broadcast size: at most 1,436 lookbacks with 20 pairs each.
    resolved = requests.join(
        F.broadcast(top_pairs), "lookback_min", "left"
    ).withColumns(filters)
    has_stations = F.size("stations") > 0
    has_routes = F.size("routes") > 0

    wildcard_scopes = F.concat(
        F.transform("stations", lambda station: scope(station, scope_wildcard())),
        F.transform("routes", lambda route: scope(scope_wildcard(), route)),
    )
    wildcard_queries = resolved.filter(has_stations != has_routes).withColumn(
        "scope", F.explode(wildcard_scopes)
    )

    # With both filters set, query only the station-route pairs that have candidate alerts.
    candidate_pairs = (
        rows.select([named(F.col(name)) for name in PAIR_KEY])
        .toDF("station", "route")
        .distinct()
    )
    pair_queries = (
        resolved.filter(has_stations & has_routes)
        .withColumn("station", F.explode("stations"))
        .transform(join_salted, candidate_pairs, ["station"], "request_id")
        .filter(F.array_contains("routes", F.col("route")))
        .withColumn("scope", scope(F.col("station"), F.col("route")))
    )
    return wildcard_queries.select("request_id", *_QUERY_KEY).union(
        pair_queries.select("request_id", *_QUERY_KEY)
    )


def _evaluate_tile(rows: pa.Table, questions: pa.Table) -> pa.Table:
    """Return the alert count and latest alert time for each query that has alerts in this tile.

    A row is an alert if it is within the lookback window and meets at least one threshold.
    """
    points = np.column_stack([rows[name].to_numpy() for name in _SETTING_COLUMNS])
    lookback, *thresholds = (questions[name].to_numpy() for name in _SETTING_COLUMNS)
    upper_bounds = np.column_stack([lookback + 1, *map(least_reaching, thresholds)])
    weights = np.ones(len(rows), np.int64)
    alert_counts = dominated_weight(points[:, :1], weights, upper_bounds[:, :1])
    alert_counts -= dominated_weight(points, weights, upper_bounds)

    # If a query has any alerts, the latest row that meets a threshold is also within its lookback.
    latest_first = np.argsort(rows["dep_ts"].to_numpy())[::-1]
    running_max = np.maximum.accumulate(points[latest_first])
    first_match = np.minimum(
        *(
            np.searchsorted(running_max[:, axis], upper_bounds[:, axis])
            for axis in (1, 2)
        )
    )
    results = (
        questions.select(_QUERY_KEY)
        .append_column("alerts", [alert_counts])
        .filter(alert_counts > 0)
    )
    return results.append_column(
        "dep_ts", rows["dep_ts"].take(latest_first[first_match[alert_counts > 0]])
    )


def _answers(questions: DataFrame, rows: DataFrame, tile_rows: int) -> DataFrame:
    """Evaluate the distinct queries, salting each side of a large scope according to its size."""
    sides = {
        "row_salt": explode_scopes(rows).select("scope", *_SETTING_COLUMNS, "dep_ts"),
        "question_salt": questions.select(_QUERY_KEY).distinct(),
    }
    row_salt_counts, query_salt_counts = (
        side.groupBy("scope").agg(F.ceil(F.count("*") / tile_rows).alias(salt_col))
        for salt_col, side in sides.items()
    )
    salt_counts = materialize(row_salt_counts.join(query_salt_counts, "scope"))

    def group_by_tile(salt_col: str, other_salt_col: str) -> GroupedData:
        return (
            sides[salt_col]
            .join(salt_counts, "scope")
            .withColumn(
                salt_col, F.pmod(F.xxhash64(*sides[salt_col].columns), F.col(salt_col))
            )
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
            .groupBy("scope", *sides)
        )

    schema = f"{sides['question_salt'].schema.toDDL()}, alerts BIGINT, dep_ts BIGINT"
    return (
        group_by_tile("row_salt", "question_salt")
        .cogroup(group_by_tile("question_salt", "row_salt"))
        .applyInArrow(_evaluate_tile, schema)
        .groupBy(_QUERY_KEY)
        .agg(F.sum("alerts").alias("alerts"), F.max("dep_ts").alias("last_alert_ts"))
    )


def answer_gap(
    requests: DataFrame, departures: DataFrame, now: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Evaluate each valid gap request as of `now`, using its filters, lookback and thresholds."""
    valid_requests = accepted(requests, "gap").withColumns(
        {
            "stations": _parse_name_set("station_arg"),
            "routes": _parse_name_set("route_arg"),
        }
    )
    # Safe to collect: validation allows at most 1,436 distinct lookbacks.
    requested_lookbacks = valid_requests.agg(F.collect_set("lookback_min")).first()[0]
    lookbacks = sorted(requested_lookbacks) or [GAP_LOOKBACK.default]
    candidates = materialize(_find_candidate_alerts(departures, lookbacks, now))
    queries = materialize(
        _split_into_queries(
            valid_requests, _get_top_pairs(departures, lookbacks, now), candidates
        )
    )
    alert_count = F.zeroifnull(F.sum("alerts"))
    return (
        queries.join(_answers(queries, candidates, tile_rows), _QUERY_KEY)
        .unionByName(valid_requests.select("request_id"), allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            (alert_count == 0).alias("ok"),
            alert_count.alias("alerts"),
            F.max("last_alert_ts").alias("last_alert_ts"),
        )
    )
