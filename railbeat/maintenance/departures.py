"""Deduplicate departures, either in a single batch or through incremental upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.model import DEPARTURE_KEY
from railbeat.operators.skew import HotKeys
from railbeat.sources.dated import (
    DATE,
    collect_date_partitions,
    build_date_filter,
    with_date_partition,
)
from railbeat.sources.folders import materialize
from railbeat.sources.tables import VersionedTable

# Putting the timestamp first lets sort-based aggregation skip most string comparisons.
_TIME_FIRST_KEY = sorted(DEPARTURE_KEY, key=lambda name: name != "dep_ts")


def _aggregate_by_departure(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group listings and compute struct aggregates, for which Spark uses sort-based aggregation.

    Rows are repartitioned first so that each scan task does not have to sort its entire input.
    Only hot keys, which are too large for one task, are aggregated map-side.
    """

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*by).agg(*aggregates)

    hot_keys = HotKeys.find(df, by)
    return hot_keys.apply(df, hot_keys.by_key(aggregate, by), aggregate)


def newest_listings(departures: DataFrame) -> DataFrame:
    """Return each departure's row from its latest snapshot, with its `listings` count."""
    latest = F.max(F.struct("snapshot_ts", "row_id", "route_name")).alias("survivor")
    return (
        _aggregate_by_departure(
            departures, _TIME_FIRST_KEY, latest, F.count("*").alias("listings")
        )
        .select("survivor.*", *DEPARTURE_KEY, "listings")
        .select("row_id", *DEPARTURE_KEY, "route_name", "snapshot_ts", "listings")
    )


def upsert(table: VersionedTable, listings: DataFrame) -> int:
    """Upsert each departure's latest listing into a date-partitioned table and return the commit.

    A stored row is replaced only by a strictly newer snapshot, so the upsert is idempotent.
    `inserted_in` and `written_in` record the commits that inserted and last wrote each row. Only
    the date partitions present in `listings` are rewritten.
    """
    commit = table.next_commit()
    audit_columns = {"inserted_in": F.lit(commit), "written_in": F.lit(commit)}
    df = with_date_partition(
        listings.select(*DEPARTURE_KEY, "snapshot_ts", "route_name")
    ).withColumns(audit_columns)
    if table.exists():
        df = materialize(df)
        df = df.unionByName(
            table.read().filter(build_date_filter(collect_date_partitions(df)))
        )
    tiebreaker = (-F.col("written_in")).alias("seniority")
    merged = _aggregate_by_departure(
        df,
        [*_TIME_FIRST_KEY, DATE],
        F.max(F.struct("snapshot_ts", tiebreaker, "route_name")).alias("newest"),
        F.min("inserted_in").alias("inserted_in"),
    )
    written_in = (-F.col("newest.seniority")).alias("written_in")
    columns = [
        "newest.snapshot_ts",
        "newest.route_name",
        "inserted_in",
        written_in,
        DATE,
    ]
    table.replace(merged.select(*DEPARTURE_KEY, *columns), commit)
    return commit


def upsert_outcomes(table: VersionedTable, commit: int) -> DataFrame:
    """Read the table as of `commit`, marking each row as inserted, updated or kept by it."""
    outcome = (
        F.when(F.col("inserted_in") == commit, "inserted")
        .when(F.col("written_in") == commit, "updated")
        .otherwise("kept")
    )
    df = table.read(before=commit + 1)
    return df.select(
        *DEPARTURE_KEY, "snapshot_ts", "route_name", outcome.alias("outcome")
    )
