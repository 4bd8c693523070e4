"""Streaming detection of stations that stop sending messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railbeat.feed.messages import with_raw_json
from railbeat.functions.clock import HOUR, floor_div
from railbeat.functions.json_objects import with_parsed_json
from railbeat.sources.folders import cached
from railbeat.sources.tables import AppendTable, VersionedTable, union_with_stored
from railbeat.streaming.jobs import MicroBatchJob


class FeedSilences(MicroBatchJob):
    """Detect stations with no messages for over `threshold_sec` in a stream ordered by `broker_ts`.

    `ongoing` holds the stations that are silent as of the stream's latest timestamp, and `ended`
    gets a row when one resumes. The state is one last-seen timestamp per station.
    """

    def __init__(
        self, spark: SparkSession, path: str, threshold_sec: int = 2 * HOUR
    ) -> None:
        super().__init__(spark, path)
        self.threshold_sec = threshold_sec
        self.last_heard = VersionedTable(spark, f"{path}/last_heard")
        self.ongoing = VersionedTable(spark, f"{path}/alerts/ongoing")
        self.ended = AppendTable(spark, f"{path}/alerts/ended")

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = with_parsed_json(
            with_raw_json(stream), "raw_json", "station_uri STRING", into="envelope"
        )
        arrival_ts = F.unix_seconds("broker_ts").alias("at")
        return parsed.select("envelope.station_uri", arrival_ts).dropna()

    def process(self, batch: DataFrame, commit: int) -> None:
        # A silence cannot fit inside a time bucket as wide as the threshold, so only each bucket's
        # first and last arrivals matter. This reduces even the busiest station to a dozen rows a day.
        buckets = (
            batch.groupBy("station_uri", floor_div(F.col("at"), self.threshold_sec))
            .agg(F.min("at").alias("resumed_at"), F.max("at").alias("last_ts"))
            .select("station_uri", "resumed_at", "last_ts")
        )
        station_window = Window.partitionBy("station_uri").orderBy("resumed_at")
        activity = union_with_stored(buckets, self.last_heard, commit)
        with cached(
            activity.withColumn("silent_from", F.lag("last_ts").over(station_window))
        ) as gaps:
            self.ended.append(self._too_long(gaps, until=None), commit)
            latest = gaps.groupBy("station_uri").agg(F.max("last_ts").alias("last_ts"))
            stored = self.last_heard.replace(latest, commit)
        self.sweep(stored.agg(F.max("last_ts")).first()[0] or 0)

    def sweep(self, now: int) -> DataFrame:
        """Recompute and return `ongoing` as of `now`; this works even if no new messages arrive."""
        gaps = self.last_heard.read().withColumns(
            {"silent_from": F.col("last_ts"), "resumed_at": F.lit(None).cast("long")}
        )
        return self.ongoing.replace(self._too_long(gaps, until=now))

    def _too_long(self, gaps: DataFrame, until: int | None) -> DataFrame:
        duration = F.coalesce("resumed_at", F.lit(until)) - F.col("silent_from")
        silences = gaps.filter(duration > self.threshold_sec).withColumn(
            "silent_sec", duration
        )
        return silences.select("station_uri", "silent_from", "resumed_at", "silent_sec")
