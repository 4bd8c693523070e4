"""Incrementally maintain hourly headways and service sessions from a departure stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railbeat.functions.clock import FIRST_SECOND, HOUR, floor_div, utc_date
from railbeat.headways.gaps import select_departure_times
from railbeat.headways.service import summarise_hourly_gaps, count_listings_per_second
from railbeat.model import PAIR_KEY
from railbeat.sources.dated import DATE, collect_date_partitions, with_date_partition
from railbeat.sources.folders import cached
from railbeat.sources.tables import AppendTable, VersionedTable, union_with_stored
from railbeat.streaming.jobs import MicroBatchJob


class HourlyHeadways(MicroBatchJob):
    """Compute hourly departure counts and gap statistics from a stream ordered by `ingest_ts`.

    Rows ingested more than `lateness_sec` after departure are dropped. An hour is therefore final
    once ingestion time is that far past its end; it then moves from `provisional` to `closed` and
    is evicted from state. An event-time watermark would not work, because a single departure
    announced far in advance would push it past rows that are still valid.
    """

    def __init__(
        self, spark: SparkSession, path: str, lateness_sec: int = 2 * HOUR
    ) -> None:
        super().__init__(spark, path)
        self.lateness_sec = lateness_sec
        self.open_seconds = VersionedTable(spark, f"{path}/open_seconds")
        self.provisional = VersionedTable(spark, f"{path}/hours/provisional")
        self.closed = AppendTable(spark, f"{path}/hours/closed")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        df = stream_df.select(
            *PAIR_KEY, "dep_ts", F.unix_seconds("ingest_ts").alias("written")
        ).dropna()
        return df.filter(F.col("dep_ts") >= F.col("written") - self.lateness_sec)

    def process(self, batch_df: DataFrame, commit: int) -> None:
        max_ingest_ts = batch_df.agg(F.max("written")).first()[0]
        listings_df = batch_df.select(*PAIR_KEY, "dep_ts", F.lit(1).alias("listings"))
        counts_df = count_listings_per_second(
            union_with_stored(listings_df, self.open_seconds, commit)
        )
        is_final = F.lit(False)
        if max_ingest_ts is not None:
            is_final = F.col("hour_start") <= max_ingest_ts - self.lateness_sec - HOUR
        with cached(counts_df):
            open_df = self.open_seconds.replace(counts_df.filter(~is_final), commit)
            self.closed.append(
                summarise_hourly_gaps(counts_df.filter(is_final)), commit
            )
        self.provisional.replace(summarise_hourly_gaps(open_df), commit)

    def hours(self) -> DataFrame:
        """Return all hourly results, both final and provisional."""
        return self.closed.read().unionByName(self.provisional.read())


class ServiceSessions(MicroBatchJob):
    """Sessionize each pair's departures, splitting on gaps longer than `max_gap_sec`.

    Rows may arrive out of order and bridge existing sessions. The table is partitioned by session
    end date. A batch merges only the sessions near its rows for the same pair, and rewrites only
    the partitions for those sessions' old and new end dates.
    """

    def __init__(self, spark: SparkSession, path: str, max_gap_sec: int = 900) -> None:
        super().__init__(spark, path)
        self.pause_sec = max_gap_sec
        self.spells = VersionedTable(spark, f"{path}/spells", partition_by=DATE)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_departure_times(stream_df)

    def process(self, batch_df: DataFrame, commit: int) -> None:
        # Departures in the same `pause_sec` bucket always share a session. Pre-aggregating them
        # leaves even the busiest pair with fewer than 100 partial sessions per day.
        partials_df = (
            batch_df.groupBy(
                *PAIR_KEY, floor_div(F.col("dep_ts"), self.pause_sec).alias("period")
            )
            .agg(
                F.min("dep_ts").alias("first_dep_ts"),
                F.max("dep_ts").alias("last_dep_ts"),
                F.count("*").alias("listings"),
            )
            .drop("period")
        )
        with cached(partials_df), cached(
            self._within_reach(partials_df, commit)
        ) as affected_df:
            sessions_df = with_date_partition(
                self._join_up(partials_df.unionByName(affected_df.drop(DATE))),
                "last_dep_ts",
            )
            affected_dates = collect_date_partitions(
                sessions_df.unionByName(affected_df)
            )
            if self.spells.exists(before=commit):
                stored_df = self.spells.read(before=commit, only=affected_dates)
                sessions_df = sessions_df.unionByName(
                    stored_df.join(
                        affected_df, [*PAIR_KEY, "first_dep_ts"], "left_anti"
                    )
                )
            self.spells.write(sessions_df, commit, clear=set(map(str, affected_dates)))

    def _within_reach(self, partials_df: DataFrame, commit: int) -> DataFrame:
        """Return stored sessions within `pause_sec` of their pair's time range in `partials_df`."""
        earliest_ts = (
            F.greatest(F.min("first_dep_ts"), F.lit(FIRST_SECOND)) - self.pause_sec
        )
        if not (stored_dates := self.spells.partitions(before=commit)):
            return with_date_partition(partials_df.limit(0), "last_dep_ts")
        first_date = partials_df.agg(utc_date(earliest_ts)).first()[0].isoformat()
        ranges_df = partials_df.groupBy(*PAIR_KEY).agg(
            F.min("first_dep_ts").alias("from_ts"), F.max("last_dep_ts").alias("to_ts")
        )
        later_start = F.greatest("first_dep_ts", "from_ts")
        gap_sec = F.try_subtract(later_start, F.least("last_dep_ts", "to_ts"))
        sessions_df = self.spells.read(
            commit, only=[day for day in stored_dates if day >= first_date]
        )
        return (
            sessions_df.join(ranges_df, list(PAIR_KEY))
            .filter(gap_sec <= self.pause_sec)
            .select(sessions_df.columns)
        )

    def _join_up(self, partials_df: DataFrame) -> DataFrame:
        pair_window = Window.partitionBy(*PAIR_KEY).orderBy("first_dep_ts")
        previous_end = F.max("last_dep_ts").over(
            pair_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = F.try_subtract("first_dep_ts", previous_end) <= self.pause_sec
        return (
            partials_df.withColumn(
                "opens", F.when(is_same_session, None).otherwise(F.col("first_dep_ts"))
            )
            .withColumn("first_dep_ts", F.max("opens").over(pair_window))
            .groupBy(*PAIR_KEY, "first_dep_ts")
            .agg(
                F.max("last_dep_ts").alias("last_dep_ts"),
                F.sum("listings").alias("listings"),
            )
        )
