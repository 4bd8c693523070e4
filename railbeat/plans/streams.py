"""Entry points that run the streaming jobs over the stored tables until they have caught up.

Each job stores its tables and checkpoint in its own directory under `out`, and resumes when called
again with the same `out`. Order-independent jobs stream the table's files directly; the others
replay the rows in arrival order. `batches` requests a replay with that many micro-batches. It never
affects a job's return value, although ingest computes its stored metrics per batch. To consume a
live source, start the job's class directly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.feed.messages import flatten, raw_archive, with_ingest_ts
from railbeat.feed.polls import publish
from railbeat.functions.clock import DAY, HOUR, floor_to
from railbeat.headways.baselines import hourly_baseline
from railbeat.headways.gaps import gaps
from railbeat.parameters import DEFAULT_CHECK, FRESHNESS_THRESHOLD, GapCheckConfig
from railbeat.plans.common import (
    REPORT_CLOCK,
    WEEK,
    departures,
    output_dir,
    polls,
    records,
)
from railbeat.plans.reports import stored_overview
from railbeat.reports.schedule import CheckIntervals
from railbeat.sources.dated import DATE, EPOCH_HOUR
from railbeat.sources.tables import AppendTable, VersionedTable
from railbeat.sources.topic import read_folder_stream
from railbeat.streaming.backlog import (
    DEPARTURES,
    TOPIC,
    estimate_batch_count,
    compute_period_boundaries,
    replay,
)
from railbeat.streaming.busiest import HeavyHitterPairs, SlidingTopPairs
from railbeat.streaming.carryover import IncrementalMetrics, GapAlerts, LateDepartures
from railbeat.streaming.checks import PeriodicChecks
from railbeat.streaming.ingest import Ingest, PerBatchMetrics
from railbeat.streaming.jobs import AppendSinkJob
from railbeat.streaming.monitor import MonitoredStore
from railbeat.streaming.service import HourlyHeadways, ServiceSessions
from railbeat.streaming.silences import FeedSilences
from railbeat.streaming.snapshots import (
    BaselineScores,
    DepartureBoard,
    DepartureDeduplicator,
)


def _stream_topic_to_files(
    spark: SparkSession,
    data_dir: str,
    path: str,
    transform: Callable[[DataFrame], DataFrame],
    batches: int | None,
) -> DataFrame:
    """Stream the topic into Spark's file sink and return the table without `ingest_ts`."""
    job = AppendSinkJob(spark, path, transform)
    TOPIC.in_any_order(job, data_dir, batches)
    return spark.read.parquet(job.table_path).drop("ingest_ts")


def ingest_snapshots(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Load the archive, departures and metrics tables, restarting midway, and summarise them."""
    job = Ingest(spark, f"{output_dir(spark, out)}/store", checkpoint)
    TOPIC.in_arrival_order(job, data_dir, batches, restart_midway=True)
    return job.store.contents()


def reports_from_store(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: int = REPORT_CLOCK,
    summary_min: int = 1440,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Ingest the topic in six-hour micro-batches and return the resulting `stored_overview`."""
    job = Ingest(spark, f"{output_dir(spark, out)}/reported_store")
    replay(
        records(spark, data_dir), floor_to(F.unix_seconds("broker_ts"), 6 * HOUR), job
    )
    return stored_overview(spark, job.path, now, summary_min, check)


def feed_to_consumers(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
    now: int = REPORT_CLOCK,
) -> DataFrame:
    """Publish the polls to a topic in batches, updating the live views from it after each batch.

    Return each station's record count, offset range and row count in each view.
    """
    path = f"{output_dir(spark, out)}/live_feed"
    topic, skipped_polls = (
        AppendTable(spark, f"{path}/{name}") for name in ("topic", "skipped_polls")
    )
    dedup_job = DepartureDeduplicator(spark, f"{path}/first_sightings")
    board_job = DepartureBoard(spark, f"{path}/departure_board")
    silences_job = FeedSilences(spark, f"{path}/silences")

    poll_log = polls(spark, data_dir)
    boundaries = compute_period_boundaries(
        poll_log,
        "polled_at",
        batches or estimate_batch_count(spark, data_dir, "feed_polls"),
    )
    for start, end in pairwise([-inf, *boundaries, inf]):
        publish(
            poll_log.filter(F.unix_seconds("polled_at").between(start, end - 1)),
            topic,
            skipped_polls,
        )
        for consumer in (dedup_job, board_job, silences_job):
            consumer.start(
                read_folder_stream(spark, topic.folder.path)
            ).awaitTermination()

    result = (
        topic.read().withColumnRenamed("msg_key", "station_uri").groupBy("station_uri")
    )
    result = result.agg(
        F.count("*").alias("records"),
        F.max("partition_id").alias("partition_id"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    views = {
        "departure_count": dedup_job.departures.read(),
        "board_rows": board_job.board.read(),
        "silences": silences_job.ended.read().unionByName(silences_job.sweep(now)),
    }
    for name, view in views.items():
        counts = view.groupBy("station_uri").agg(F.count("*").alias(name))
        result = result.join(counts, "station_uri", "left")
    return result.fillna(0, list(views))


def stream_raw_archive(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Archive every streamed message unparsed."""
    path = f"{output_dir(spark, out)}/streamed_archive"
    return _stream_topic_to_files(spark, data_dir, path, raw_archive, batches)


def stream_flatten(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Flatten streamed messages, appending one row per subway departure."""
    path = f"{output_dir(spark, out)}/streamed_departures"
    return _stream_topic_to_files(
        spark, data_dir, path, lambda stream: with_ingest_ts(flatten(stream)), batches
    )


def stream_metrics_per_batch(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute headway metrics per six-hour micro-batch, keeping no state between batches."""
    job = PerBatchMetrics(
        spark, f"{output_dir(spark, out)}/per_batch", labels=["batch_start"]
    )
    batch_start = floor_to(F.unix_seconds("broker_ts"), 6 * HOUR)
    replay(
        records(spark, data_dir).withColumn("batch_start", batch_start),
        batch_start,
        job,
    )
    return job.metrics.read()


def stream_dedup_departures(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Deduplicate the stream so that each departure is emitted once."""
    job = DepartureDeduplicator(spark, f"{output_dir(spark, out)}/first_sightings")
    TOPIC.in_arrival_order(job, data_dir, batches)
    return job.departures.read()


def stream_departure_board(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Maintain a board of upcoming subway departures from each station's latest snapshot."""
    job = DepartureBoard(spark, f"{output_dir(spark, out)}/departure_board")
    TOPIC.in_any_order(job, data_dir, batches)
    return job.board.read()


def stream_feed_silences(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
    now: int = REPORT_CLOCK,
) -> DataFrame:
    """Record when a station's messages stop for more than two hours, and when they resume."""
    job = FeedSilences(spark, f"{output_dir(spark, out)}/silences")
    TOPIC.in_arrival_order(job, data_dir, batches)
    return job.ended.read().unionByName(job.sweep(now))


def stream_baseline_scores(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Store the historical baseline, then score the gaps of each incoming snapshot against it."""
    path = f"{output_dir(spark, out)}/baseline_scores"
    baseline = hourly_baseline(gaps(departures(spark, data_dir)))
    stored_baseline = VersionedTable(spark, f"{path}/baseline").replace(
        baseline, commit=0
    )
    job = BaselineScores(spark, path, stored_baseline)
    TOPIC.in_any_order(job, data_dir, batches)
    return job.scores.read()


def stream_periodic_checks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Run the freshness and gap checks after each day's departures have been ingested."""
    job = PeriodicChecks(spark, f"{output_dir(spark, out)}/periodic_checks", check)
    replay(departures(spark, data_dir), floor_to(F.unix_seconds("ingest_ts"), DAY), job)
    return job.log.read().select(
        "check_ts", "rows_stored", "newest_dep_ts", "verdict", "alerts"
    )


def monitor_live_store(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
    now: int = REPORT_CLOCK,
    cadence: CheckIntervals = CheckIntervals(),
    check: GapCheckConfig = DEFAULT_CHECK,
    threshold_min: int = FRESHNESS_THRESHOLD.default,
) -> DataFrame:
    """Ingest departures in arrival order, running and logging the last week's checks when due."""
    path = f"{output_dir(spark, out)}/monitored_store"
    job = MonitoredStore(spark, path, now - WEEK, now, cadence, check, threshold_min)
    replace(DEPARTURES, columns=["*"]).in_arrival_order(job, data_dir, batches)
    job.advance(now)
    return job.log()


def stream_metrics_carryover(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Append headway metrics incrementally, keeping history as state between micro-batches."""
    job = IncrementalMetrics(spark, f"{output_dir(spark, out)}/carried_metrics")
    DEPARTURES.in_arrival_order(job, data_dir, batches)
    return job.metrics.read()


def stream_late_departures(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Write out-of-order departures to a side table, classified as duplicates or missed trains."""
    job = LateDepartures(spark, f"{output_dir(spark, out)}/late_departures")
    DEPARTURES.in_arrival_order(job, data_dir, batches)
    return job.late.read()


def stream_gap_alerts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
    check: GapCheckConfig = DEFAULT_CHECK,
) -> DataFrame:
    """Emit each gap alert once, in the micro-batch that contains its departure."""
    job = GapAlerts(spark, f"{output_dir(spark, out)}/gap_alerts", check)
    DEPARTURES.in_arrival_order(job, data_dir, batches)
    return job.alerts.read()


def stream_hourly_headways(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Maintain hourly departure counts and gaps, with an allowed lateness of two hours."""
    job = HourlyHeadways(spark, f"{output_dir(spark, out)}/hourly_headways")
    DEPARTURES.in_arrival_order(job, data_dir, batches)
    return job.hours()


def stream_service_spells(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Group each station-route pair's departures into sessions of continuous service."""
    job = ServiceSessions(spark, f"{output_dir(spark, out)}/service_spells")
    DEPARTURES.in_any_order(job, data_dir, batches)
    return job.spells.read().drop(DATE)


def stream_sliding_top_pairs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Track the five busiest pairs over two-hour windows that slide every five minutes."""
    job = SlidingTopPairs(spark, f"{output_dir(spark, out)}/sliding_top_pairs")
    DEPARTURES.in_any_order(job, data_dir, batches)
    return job.rankings.read().drop(EPOCH_HOUR)


def heavy_pairs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Find heavy-hitter pairs (1% or more of the stream) using fixed-size state."""
    job = HeavyHitterPairs(spark, f"{output_dir(spark, out)}/heavy_pairs")
    DEPARTURES.in_any_order(job, data_dir, batches)
    return job.heavy()
