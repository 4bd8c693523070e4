"""Compact the raw archive and use it to reconcile, backfill and rebuild downstream tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.feed.messages import explode_routes, flatten, with_ingest_ts
from railbeat.headways.metrics import numbered_metrics
from railbeat.model import LISTING_KEY, SUBWAY_SUFFIXES
from railbeat.operators.joins import join_null_safe, never_broadcast
from railbeat.sources.dated import with_date_partition
from railbeat.sources.folders import materialize
from railbeat.sources.tables import AppendTable, VersionedTable

_SNAPSHOT_KEY = ["station_uri", "snapshot_ts"]


def compact(archive: DataFrame) -> DataFrame:
    """Deduplicate by `raw_json`, returning the earliest copy's id, copy count and ingest range."""
    # The hash only speeds up sorting; the JSON strings are still compared in full.
    return (
        archive.groupBy(F.xxhash64("raw_json"), "raw_json")
        .agg(
            F.min(F.struct("ingest_ts", "archive_id")).alias("first"),
            F.count("*").alias("copies"),
            F.max("ingest_ts").alias("last"),
        )
        .select(
            "first.archive_id",
            "raw_json",
            "copies",
            F.unix_seconds("first.ingest_ts").alias("first_ingest"),
            F.unix_seconds("last").alias("last_ingest"),
        )
    )


def reconcile(archive: DataFrame, departures: DataFrame) -> DataFrame:
    """Compare the expected and stored row counts for each archived snapshot."""
    expected_counts = (
        explode_routes(archive, SUBWAY_SUFFIXES, keep=["archive_id"])
        .select(*_SNAPSHOT_KEY, "archive_id", F.array_size("stop_times").alias("rows"))
        .dropna()
        .filter(F.col("rows") > 0)
        .groupBy(_SNAPSHOT_KEY)
        .agg(
            F.count_distinct("archive_id").alias("messages"),
            F.sum("rows").alias("expected_rows"),
        )
    )
    stored_counts = departures.groupBy(_SNAPSHOT_KEY).agg(
        F.count("*").alias("stored_rows")
    )
    stored_rows = F.col("stored_rows")
    verdict = (
        F.when(stored_rows == 0, "missing")
        .when(stored_rows < F.col("expected_rows"), "short")
        .when(stored_rows > F.col("expected_rows"), "surplus")
        .otherwise("matched")
    )
    joined = expected_counts.join(stored_counts, _SNAPSHOT_KEY, "left").fillna(
        {"stored_rows": 0}
    )
    return joined.withColumn("verdict", verdict)


def find_missing_listings(archive: DataFrame, departures: DataFrame) -> DataFrame:
    """Return the first archived copy of each listing that is missing from `departures`."""
    details = F.struct("archive_id", "payload_uri", "payload_time", "route_name")
    archived = materialize(
        flatten(archive, keep=["archive_id"])
        .groupBy(F.xxhash64(*LISTING_KEY), *LISTING_KEY)
        .agg(F.count("*").alias("archive_rows"), F.min(details).alias("first"))
        .select(*LISTING_KEY, "archive_rows", "first.*")
        .withColumnRenamed("archive_id", "first_archive_id")
    )
    # The archive covers less history than the departures table, so most stored rows can be skipped.
    snapshots = archived.select(_SNAPSHOT_KEY).distinct()
    stored = join_null_safe(
        departures.select(*LISTING_KEY), snapshots, _SNAPSHOT_KEY, "left_semi"
    )
    return join_null_safe(
        archived, never_broadcast(stored.distinct()), LISTING_KEY, "left_anti"
    )


def backfill(table: AppendTable, archive: DataFrame) -> DataFrame:
    """Append the missing listings to a departures table with new ids, and return them."""
    stored = table.read()
    missing = materialize(find_missing_listings(archive, stored))
    new_rows = with_date_partition(with_ingest_ts(missing)).withColumn(
        "row_id", F.lit(None)
    )
    table.append_with_ids(new_rows.select(stored.columns), "row_id")
    return missing.select(*LISTING_KEY, "archive_rows", "first_archive_id")


def rebuild(
    archive: DataFrame, departures: VersionedTable, metrics: VersionedTable
) -> DataFrame:
    """Rebuild the departures and metrics tables from the archive, and return the metrics."""
    return metrics.replace(numbered_metrics(departures.replace(flatten(archive))))
