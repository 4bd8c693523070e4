"""Limit the size of the live departures table by moving expired rows to a history table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.headways.metrics import get_latest_rows
from railbeat.sources.dated import DATE, with_date_partition
from railbeat.sources.folders import materialize
from railbeat.sources.tables import AppendTable, VersionedTable


def _is_recent(cutoff: int) -> Column:
    return F.coalesce("dep_ts", F.unix_seconds("ingest_ts")) >= cutoff


class RetainedDepartures:
    """A `live` and a `history` table that together hold every row exactly once.

    The live table holds the recent rows plus a few lookback rows per station-route pair, so recent
    headway metrics are unaffected. Both tables use the cutoff as their commit number, which lets
    an interrupted move resume with its original cutoff.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.live = VersionedTable(spark, f"{path}/live_departures")
        self.history = AppendTable(
            spark, f"{path}/departure_history", partition_by=DATE
        )

    def expire(self, departures: DataFrame, cutoff: int) -> None:
        """Advance to a later `cutoff`, ingesting any `departures` not yet in either table."""
        last_cutoff = self.history.last_commit()
        if last_cutoff is not None and not self.live.has(last_cutoff):
            self._move(departures, last_cutoff)
        if last_cutoff is None or cutoff > last_cutoff:
            self._move(departures, cutoff)

    def _move(self, departures: DataFrame, cutoff: int) -> None:
        df = departures.drop(DATE)
        if self.live.exists():
            live = self.live.read()
            existing_ids = live.select("row_id").union(
                self.history.read().select("row_id")
            )
            df = live.unionByName(
                materialize(df.join(existing_ids, "row_id", "left_anti"))
            )
        expired = df.filter(~_is_recent(cutoff))
        lookback = materialize(
            get_latest_rows(expired.filter(F.col("dep_ts").isNotNull()))
        )
        self.history.append(
            with_date_partition(expired.join(lookback, "row_id", "left_anti")), cutoff
        )
        self.live.write(df.filter(_is_recent(cutoff)).unionByName(lookback), cutoff)

    def kept(self) -> DataFrame:
        """Return the live rows with `kept_as` set to "recent", or "context" for lookback rows."""
        is_recent = _is_recent(self.live.last_commit())
        return self.live.read().withColumn(
            "kept_as", F.when(is_recent, "recent").otherwise("context")
        )
