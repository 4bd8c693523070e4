"""Jobs that process the feed poll log and the snapshot topic's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.feed import census, messages, partitions
from railbeat.feed import polls as poll_log
from railbeat.headways.metrics import numbered_metrics
from railbeat.model import PAIR_KEY, RECORD_KEY, SUBWAY_SUFFIXES
from railbeat.parameters import DEFAULT_CHECK, GapCheckConfig
from railbeat.plans.common import REPORT_CLOCK, output_dir, polls, records
from railbeat.reports.gap_alerts import stored_gap_alerts
from railbeat.sources.inputs import read_table
from railbeat.sources.tables import AppendTable, VersionedTable

_STOP_COLUMNS = (*RECORD_KEY, "station_uri", "snapshot_ts", "stop_uri")
_ROUTE_COLUMNS = (*_STOP_COLUMNS, "route_uri", "route_name")


def _publish(spark: SparkSession, data_dir: str, out: str) -> AppendTable:
    topic = AppendTable(spark, f"{out}/topic")
    poll_log.publish(
        polls(spark, data_dir), topic, AppendTable(spark, f"{out}/skipped_polls")
    )
    return topic


def publish_snapshots(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish every successful poll once as a keyed message, and record why others were skipped."""
    topic = _publish(spark, data_dir, output_dir(spark, out))
    return topic.read().select("poll_id", "msg_key", "snapshot_ts", "msg_value")


def snapshot_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run publishing and return the envelope and element counts of each poll's message."""
    messages_df = poll_log.build_snapshot_messages(polls(spark, data_dir)).select(
        "poll_id", "msg_value"
    )
    return messages.element_counts(messages_df, keep=["poll_id"])


def feed_to_alerts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: int = REPORT_CLOCK,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Run the full pipeline, from polls through messages, departures and metrics to gap alerts."""
    out = output_dir(spark, out)
    topic = _publish(spark, data_dir, out)
    archive_table = AppendTable(spark, f"{out}/archive")
    departures_table = AppendTable(spark, f"{out}/departures")
    for commit in sorted(set(topic.commits()) - set(departures_table.commits())):
        raw_df = archive_table.append(
            messages.raw_archive(topic.read_commit(commit)), commit
        )
        departures_table.append(messages.flatten(raw_df, keep=["ingest_ts"]), commit)
    metrics_df = VersionedTable(spark, f"{out}/metrics").replace(
        numbered_metrics(departures_table.read())
    )
    alerts_df = stored_gap_alerts(departures_table.read(), metrics_df, now, check)
    return alerts_df.select(*PAIR_KEY, "dep_ts", "headway_mins", "roll_mean", "z")


def raw_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive a backlog of raw messages with an ingestion timestamp."""
    table = VersionedTable(spark, f"{output_dir(spark, out)}/archive")
    backlog_df = read_table(spark, data_dir, "snapshot_messages")
    return table.replace(messages.raw_archive(backlog_df)).select("raw_json")


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's envelope and count the elements at each nesting level."""
    return messages.element_counts(records(spark, data_dir))


def listed_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message into one row per stop."""
    return messages.explode_stops(records(spark, data_dir), keep=RECORD_KEY).select(
        *_STOP_COLUMNS
    )


def listed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message into one row per stop and route, for all transit modes."""
    return messages.explode_routes(records(spark, data_dir), keep=RECORD_KEY).select(
        *_ROUTE_COLUMNS
    )


def listed_subway_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message into one row per stop and subway route."""
    return messages.explode_routes(
        records(spark, data_dir), SUBWAY_SUFFIXES, keep=RECORD_KEY
    ).select(*_ROUTE_COLUMNS)


def flatten_departures(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Flatten a backlog of messages into a table of subway departures."""
    table = VersionedTable(spark, f"{output_dir(spark, out)}/departures")
    return table.replace(messages.flatten(records(spark, data_dir)))


def quarantine_messages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine unparseable messages, pass the rest through, and return all with parse errors."""
    table = VersionedTable(
        spark, f"{output_dir(spark, out)}/screened", partition_by="lane"
    )
    partition_col = F.when(F.col("fault") == "unreadable", "quarantine").otherwise(
        "passed"
    )
    classified_df = messages.with_parse_fault(records(spark, data_dir)).withColumn(
        "lane", partition_col
    )
    written_df = table.replace(classified_df, clear=table.partitions())
    return written_df.filter(F.col("fault").isNotNull()).select(
        *RECORD_KEY, "fault", "raw_json"
    )


def stop_route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the routes serving each stop, flagging those that match the subway filter."""
    return messages.stop_route_catalog(records(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type in the messages, including fields not in the schema."""
    return census.profile_json_fields(records(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic."""
    return partitions.find_offset_gaps(read_table(spark, data_dir, "snapshot_messages"))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the record volume and most frequent key of each topic partition."""
    return partitions.summarise_partition_load(
        read_table(spark, data_dir, "snapshot_messages")
    )


def poll_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p95 and maximum interval between successful polls per station."""
    return poll_log.poll_intervals(polls(spark, data_dir))


def poll_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's poll success rate, failures by type and longest failure streak."""
    return poll_log.poll_reliability(polls(spark, data_dir))


def frozen_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of successful polls in which a station's feed timestamp did not change."""
    return poll_log.find_stale_feed_runs(polls(spark, data_dir))
