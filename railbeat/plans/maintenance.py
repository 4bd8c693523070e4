"""Jobs that store, merge, repair and audit the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.feed.messages import flatten
from railbeat.functions.clock import DAY, MINUTE
from railbeat.headways import arrivals
from railbeat.headways.rolling import MEASURES
from railbeat.maintenance import archive, audits, labels, refresh
from railbeat.maintenance.departures import newest_listings, upsert, upsert_outcomes
from railbeat.maintenance.retention import RetainedDepartures
from railbeat.model import DEPARTURE_KEY, PAIR_KEY
from railbeat.operators.filters import matches_stations_and_routes
from railbeat.parameters import NameFilter
from railbeat.plans.common import (
    REPORT_CLOCK,
    read_archive,
    departures,
    output_dir,
    records,
)
from railbeat.sources.dated import DATE, filter_departures_since, with_date_partition
from railbeat.sources.inputs import read_table
from railbeat.sources.tables import AppendTable, VersionedTable


def lookback_departures(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: int = REPORT_CLOCK,
    lookback_min: int = 1440,
    stations: NameFilter = None,
    routes: NameFilter = None,
) -> DataFrame:
    """Write date-partitioned departures and read the lookback window with partition pruning."""
    table = VersionedTable(spark, f"{output_dir(spark, out)}/departures_by_date", DATE)
    partitioned_df = table.replace(
        with_date_partition(departures(spark, data_dir)), clear=table.partitions()
    )
    recent_df = filter_departures_since(
        partitioned_df, now - lookback_min * MINUTE
    ).filter(matches_stations_and_routes(stations, routes))
    return recent_df.select("row_id", *DEPARTURE_KEY, "snapshot_ts")


def expire_departures(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: int = REPORT_CLOCK,
    retention_min: int = 1440,
) -> DataFrame:
    """Move expired departures to a history table, retaining rows that recent metrics depend on."""
    tables = RetainedDepartures(spark, output_dir(spark, out))
    tables.expire(departures(spark, data_dir), now - retention_min * MINUTE)
    return tables.kept().select("row_id", *PAIR_KEY, "dep_ts", "kept_as")


def dedup_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate departures, keeping the latest listing of each."""
    return newest_listings(departures(spark, data_dir))


def upsert_departures(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the topic's departures into a table holding the latest listing per departure."""
    table = VersionedTable(spark, f"{output_dir(spark, out)}/newest_listings", DATE)
    if not table.exists():
        upsert(table, departures(spark, data_dir))
    return upsert_outcomes(table, upsert(table, flatten(records(spark, data_dir))))


def refresh_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None, now: int = REPORT_CLOCK
) -> DataFrame:
    """Incrementally refresh metrics with rows ingested in the last day and report the changes."""
    table = VersionedTable(spark, f"{output_dir(spark, out)}/metrics_by_date", DATE)
    departures_df = departures(spark, data_dir)
    is_old = F.col("ingest_ts") < F.timestamp_seconds(F.lit(now - DAY))
    if not table.exists():
        refresh.refresh_metrics(table, departures_df.filter(is_old))
    refresh.refresh_metrics(table, departures_df.filter(~is_old))
    columns = ["row_id", *PAIR_KEY, "dep_ts", *MEASURES, "is_new", "old_headway_mins"]
    return refresh.read_with_refresh_changes(table).select(columns)


def backfill_departures(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill a copy of the departures table from the archive and return the inserted rows."""
    table = AppendTable(spark, f"{output_dir(spark, out)}/repaired_departures")
    table.append(departures(spark, data_dir), commit=0)
    return archive.backfill(table, read_archive(spark, data_dir))


def rebuild_metrics_from_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the archive as JSON and rebuild the departures and metrics tables from the export."""
    out = output_dir(spark, out)
    export_table = VersionedTable(spark, f"{out}/archive_export", file_format="json")
    return archive.rebuild(
        export_table.replace(
            read_archive(spark, data_dir).select("archive_id", "raw_json")
        ),
        departures=VersionedTable(spark, f"{out}/rebuilt_departures"),
        metrics=VersionedTable(spark, f"{out}/rebuilt_metrics"),
    )


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archived snapshots with stored rows to find lost, partial and duplicate writes."""
    return archive.reconcile(read_archive(spark, data_dir), departures(spark, data_dir))


def compact_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a new archive with duplicate messages removed."""
    table = VersionedTable(spark, f"{output_dir(spark, out)}/compact_archive")
    return table.replace(archive.compact(read_table(spark, data_dir, "raw_snapshots")))


def departure_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, incorrect station labels and duplicate listings per station-route pair."""
    return audits.departure_quality(departures(spark, data_dir))


def station_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with an incorrect station label, along with the corrected label."""
    return labels.label_corrections(departures(spark, data_dir))


def ingest_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize snapshot ingestion latency by hour."""
    return audits.ingest_delays(departures(spark, data_dir))


def late_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that arrived out of order, distinguishing duplicates from missed departures."""
    return arrivals.late_departures(departures(spark, data_dir))


def write_boundary_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each route's headways and anomaly flags that differ when computed per write batch."""
    return audits.write_boundary_effects(departures(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings kept, added, departed and withdrawn between consecutive station snapshots."""
    return audits.snapshot_changes(departures(spark, data_dir))


def route_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's display names with their validity intervals (SCD Type 2)."""
    return audits.route_name_history(departures(spark, data_dir))
