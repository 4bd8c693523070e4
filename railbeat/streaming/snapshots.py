"""Live views of the snapshot stream: new departures, the departure board and scored gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.feed.messages import (
    flatten,
    has_suffix,
    parse,
    flatten_non_null,
    with_ingest_ts,
)
from railbeat.functions.clock import DAY
from railbeat.headways.baselines import score_gaps
from railbeat.model import DEPARTURE_KEY, LISTING_KEY, PAIR_KEY, RECORD_KEY
from railbeat.sources.tables import AppendTable, VersionedTable
from railbeat.streaming.jobs import AggregatingJob, MicroBatchJob


class DepartureDeduplicator(AggregatingJob):
    """Append each departure once, on its first occurrence in a stream ordered by `broker_ts`.

    Only listings within `range_sec` of their record's arrival are kept. A departure twice that far
    behind the latest one can therefore never recur, and the watermark evicts it from the state.
    An aggregation is used instead of `dropDuplicates` because it deduplicates before the shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, range_sec: int = DAY) -> None:
        super().__init__(spark, path)
        self.range_sec = range_sec
        self.departures = AppendTable(spark, f"{path}/departures")

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrival_ts = F.unix_seconds("broker_ts")
        in_range = F.col("dep_ts").between(
            arrival_ts - self.range_sec, arrival_ts + self.range_sec
        )
        only_in_this_batch = F.min("ingest_ts") == F.max("ingest_ts")
        return (
            with_ingest_ts(flatten(stream, keep=["broker_ts"]))
            .filter(in_range)
            .withColumn("dep_time", F.timestamp_seconds("dep_ts"))
            .withWatermark("dep_time", f"{2 * self.range_sec + 1} seconds")
            .groupBy("dep_time", *DEPARTURE_KEY)
            .agg(only_in_this_batch.alias("is_new"))
        )

    def process(self, batch: DataFrame, commit: int) -> None:
        self.departures.append(batch.filter("is_new").select(*DEPARTURE_KEY), commit)


class DepartureBoard(AggregatingJob):
    """Maintain a table of the subway departures in each station's latest snapshot."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.board = VersionedTable(spark, f"{path}/board")

    def prepare(self, stream: DataFrame) -> DataFrame:
        station_uri = F.col("message.station_uri")
        snapshot_ts = F.col("message.snapshot_ts")
        return (
            parse(stream)
            .filter(station_uri.isNotNull() & snapshot_ts.isNotNull())
            .groupBy(station_uri.alias("station_uri"))
            .agg(
                F.max_by("message", F.struct(snapshot_ts, *RECORD_KEY)).alias("message")
            )
        )

    def process(self, batch: DataFrame, commit: int) -> None:
        listings = flatten(batch).select(*LISTING_KEY)
        if self.board.exists(before=commit):
            unchanged = self.board.read(before=commit).join(
                batch, "station_uri", "left_anti"
            )
            listings = listings.unionByName(unchanged)
        self.board.write(listings, commit)


def extract_announced_gaps(records: DataFrame) -> DataFrame:
    """Return the gaps between consecutive distinct departure times per record and subway route.

    Each gap comes from a single message, so no shuffle is needed.
    """

    def collect_route_times(route_uri: Column) -> Column:
        matching_routes = F.filter("routes", lambda route: route["uri"] == route_uri)
        raw_times = F.array_compact(
            flatten_non_null(matching_routes["stop_times"])["departure_timestamp"]
        )
        times = F.sort_array(F.array_distinct(raw_times))
        return F.struct(route_uri.alias("route_uri"), times.alias("times"))

    subway_uris = F.filter(F.array_distinct("routes.uri"), lambda uri: has_suffix(uri))
    previous_times = F.array_prepend("times", F.lit(None).cast("long"))
    return (
        parse(records)
        .withColumn("routes", flatten_non_null(F.col("message.payload.stops.routes")))
        .select(
            *RECORD_KEY,
            "message.station_uri",
            F.inline(F.transform(subway_uris, collect_route_times)),
        )
        .select(
            "*",
            F.inline(F.arrays_zip(previous_times, "times")).alias("start_ts", "dep_ts"),
        )
        .select(
            *RECORD_KEY,
            *PAIR_KEY,
            "dep_ts",
            F.try_subtract("dep_ts", "start_ts").alias("gap_sec"),
        )
        .dropna(subset=["station_uri", "gap_sec"])
    )


class BaselineScores(MicroBatchJob):
    """Score the announced gaps in each incoming record against a stored hourly baseline."""

    def __init__(self, spark: SparkSession, path: str, baseline: DataFrame) -> None:
        super().__init__(spark, path)
        self.baseline = baseline
        self.scores = AppendTable(spark, f"{path}/scores")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_announced_gaps(stream)

    def process(self, batch: DataFrame, commit: int) -> None:
        scored = score_gaps(batch, self.baseline)
        self.scores.append(scored.drop("local_hour", "base_count"), commit)
