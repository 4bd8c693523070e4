"""Parse snapshot messages and explode their stops, routes and departures.

Only `stop_route_catalog` shuffles. Everything else supports both batch and streaming DataFrames.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.functions.clock import local_time
from railbeat.functions.json_objects import with_parsed_json
from railbeat.model import LOCAL_ZONE, MESSAGE_SCHEMA, RECORD_KEY, SUBWAY_SUFFIXES


def with_raw_json(records: DataFrame) -> DataFrame:
    """Replace `msg_value` with its decoded text, `raw_json`. Archive rows pass through as is."""
    if "msg_value" not in records.columns:
        return records
    text = F.make_valid_utf8(F.col("msg_value").cast("string"))
    return records.withColumn("raw_json", text).drop("msg_value")


def with_ingest_ts(df: DataFrame) -> DataFrame:
    """Add the processing time as `ingest_ts`. It is fixed per micro-batch, even on replay."""
    return df.withColumn("ingest_ts", F.current_timestamp())


def raw_archive(records: DataFrame) -> DataFrame:
    """Return each message as unparsed text, with its processing time."""
    return with_ingest_ts(with_raw_json(records).select("raw_json"))


def parse(records: DataFrame) -> DataFrame:
    """Add `message` (null if unparseable) and `mistyped` to topic records or archive rows.

    Already parsed rows pass through unchanged, so the functions below accept all three inputs.
    """
    if "message" in records.columns:
        return records
    return with_parsed_json(
        with_raw_json(records), "raw_json", MESSAGE_SCHEMA, into="message"
    )


def has_suffix(route_uri: Column, suffixes: Sequence[str] = SUBWAY_SUFFIXES) -> Column:
    """Check whether the route URI ends with any of `suffixes`, matched literally."""
    return reduce(operator.or_, map(route_uri.endswith, suffixes))


def _envelope_columns() -> dict[str, Column]:
    return {
        "snapshot_ts": F.col("message.snapshot_ts"),
        "station_uri": F.col("message.station_uri"),
        "payload_uri": F.col("message.payload.uri"),
        "payload_time": F.col("message.payload.time"),
    }


def explode_stops(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per non-null stop, with its `routes`, the envelope and the `keep` columns."""
    envelope_cols = [col.alias(name) for name, col in _envelope_columns().items()]
    stop = F.explode_outer("message.payload.stops").alias("stop")
    stops = (
        parse(records)
        .select(*keep, *envelope_cols, stop)
        .filter(F.col("stop").isNotNull())
    )
    return stops.select("*", F.col("stop.uri").alias("stop_uri"), "stop.routes").drop(
        "stop"
    )


def explode_routes(
    records: DataFrame, suffixes: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each stop's non-null routes with their `stop_times`, filtered by any `suffixes`."""
    routes = explode_stops(records, keep).withColumn("route", F.explode_outer("routes"))
    route_filter = (
        has_suffix(F.col("route.uri"), suffixes)
        if suffixes
        else F.col("route").isNotNull()
    )
    route_cols = {
        "route_uri": F.col("route.uri"),
        "route_name": F.col("route.name"),
        "stop_times": F.col("route.stop_times"),
    }
    return routes.filter(route_filter).withColumns(route_cols).drop("route", "routes")


def flatten(
    records: DataFrame,
    suffixes: Sequence[str] = SUBWAY_SUFFIXES,
    keep: Sequence[str] = (),
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return one row per departure on routes matching `suffixes`, with the `keep` columns last."""
    departures = explode_routes(records, suffixes, keep).withColumn(
        "listed", F.explode("stop_times")
    )
    return departures.select(
        "payload_uri",
        "payload_time",
        "snapshot_ts",
        local_time(F.col("snapshot_ts"), zone).alias("snapshot_dt"),
        "station_uri",
        "stop_uri",
        "route_uri",
        "route_name",
        F.col("listed.departure_timestamp").alias("dep_ts"),
        "listed.shape",
        *keep,
    )


def flatten_non_null(arrays: Column) -> Column:
    """Flatten an array of arrays, skipping null inner arrays."""
    return F.flatten(F.array_compact(arrays))


def _array_size_or_zero(values: Column) -> Column:
    return F.zeroifnull(F.array_size(values)).cast("long")


def element_counts(records: DataFrame, keep: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Return each record's envelope and the element count at every level of its payload."""
    stops = F.col("message.payload.stops")
    subway_routes = F.filter("routes", lambda route: has_suffix(route["uri"]))
    return (
        parse(records)
        .withColumn("routes", flatten_non_null(stops["routes"]))
        .select(
            *keep,
            *[col.alias(name) for name, col in _envelope_columns().items()],
            _array_size_or_zero(stops).alias("stop_count"),
            _array_size_or_zero(F.col("routes")).alias("route_count"),
            _array_size_or_zero(flatten_non_null(F.col("routes.stop_times"))).alias(
                "time_count"
            ),
            _array_size_or_zero(flatten_non_null(subway_routes["stop_times"])).alias(
                "subway_time_count"
            ),
        )
    )


def with_parse_fault(records: DataFrame) -> DataFrame:
    """Add `fault`: "unreadable" if parsing fails, "degraded" if a type mismatch nulls a value.

    Null or blank text has no data to lose, so it is not flagged.
    """
    is_unreadable = F.col("message").isNull() & F.col("raw_json").rlike(r"(?U)\S")
    fault = F.when(is_unreadable, "unreadable").when(F.col("mistyped"), "degraded")
    return parse(records).withColumn("fault", fault).drop("message", "mistyped")


def stop_route_catalog(records: DataFrame) -> DataFrame:
    """Return listing counts and first and last snapshot times per stop and route, for all modes."""
    return (
        explode_routes(records)
        .withColumn(
            "is_subway", F.coalesce(has_suffix(F.col("route_uri")), F.lit(False))
        )
        .groupBy("station_uri", "stop_uri", "route_uri", "is_subway")
        .agg(
            F.count("*").alias("listings"),
            F.sum(_array_size_or_zero(F.col("stop_times"))).alias("listed_times"),
            F.min("snapshot_ts").alias("first_snapshot_ts"),
            F.max("snapshot_ts").alias("last_snapshot_ts"),
        )
    )
