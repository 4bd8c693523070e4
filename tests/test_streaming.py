"""Tests that streaming jobs recover from failures and restarts and retain only required state."""

from __future__ import annotations

import inspect
import re
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from railbeat.functions.clock import DAY, HOUR
from railbeat.model import PAIR_KEY
from railbeat.plans import feed_sql, streams
from railbeat.plans.catalog import jobs, get_reference_sql
from railbeat.plans.common import REPORT_CLOCK
from railbeat.plans.maintenance_sql import LATE_DEPARTURES
from railbeat.sources.folders import Folder
from railbeat.store import Store
from railbeat.streaming.busiest import HeavyHitterPairs
from railbeat.streaming.carryover import IncrementalMetrics
from railbeat.streaming.checks import PeriodicChecks, StoreMonitor
from railbeat.streaming.monitor import MonitoredStore
from railbeat.streaming.service import HourlyHeadways
from tests import awkward
from tests.background import started_early
from tests.compare import Result, assert_matches_sql, assert_same_rows, fetch_rows

STREAMING_JOBS = {
    name: job for name, job in jobs().items() if job.__module__ == streams.__name__
}
INJECTED_FAILURE_MESSAGE = "a failure made up for the test"


@dataclass(frozen=True)
class StreamRun:
    result: Result
    path: str
    crashes: int


def parametrize_jobs(*names):
    return pytest.mark.parametrize("job", names)


@pytest.fixture(scope="module")
def runs(request, spark, folders, tmp_path_factory):
    """Run jobs in four micro-batches with injected failures.

    Each write in the second batch fails once before its rename and once after.
    """
    root = tmp_path_factory.mktemp("crashing")
    attempts = Counter()
    original_publish = Folder.publish_as

    def publish_with_failures(staging_dir, target):
        should_fail = target.path.startswith(str(root)) and target.path.endswith(
            ("=1", "arrived/1")
        )
        attempts[target.path] += 1
        if not should_fail or attempts[target.path] > 1:
            original_publish(staging_dir, target)
        if should_fail:
            raise OSError(INJECTED_FAILURE_MESSAGE)

    def run_with_retries(job):
        data_dir = folders["awkward"]
        output_dir = root / job
        kwargs = (
            {"batches": 4}
            if "batches" in inspect.signature(STREAMING_JOBS[job]).parameters
            else {}
        )
        for crashes in range(20):
            try:
                df = STREAMING_JOBS[job](spark, data_dir, out=str(output_dir), **kwargs)
            except (OSError, StreamingQueryException) as error:
                assert INJECTED_FAILURE_MESSAGE in str(error)
            else:
                return StreamRun(
                    Result.of(df, data_dir), str(next(output_dir.iterdir())), crashes
                )
        pytest.fail("the job never got past its failures")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_as", publish_with_failures)
        with started_early(request, run_with_retries, "job") as futures:
            yield futures


@pytest.fixture
def run(runs, job):
    return runs[(job,)].result()


@parametrize_jobs(
    *[name for name, job in STREAMING_JOBS.items() if get_reference_sql(job)]
)
def test_results_match_reference_sql_after_failures_and_restarts(job, run):
    assert run.crashes > 0
    assert_matches_sql(run.result, get_reference_sql(STREAMING_JOBS[job]))


@parametrize_jobs("heavy_pairs")
def test_heavy_hitters_do_not_double_count_after_failure(run):
    counts_sql = """SELECT station_uri, route_uri, count(*) AS n, sum(count(*)) OVER () AS total
        FROM departures GROUP BY 1, 2 QUALIFY n > total * 0.005"""
    assert run.crashes > 0
    assert_same_rows(run.result.rows, fetch_rows(run.result.data_dir, counts_sql))


@parametrize_jobs("stream_flatten", "stream_raw_archive")
def test_each_micro_batch_has_distinct_ingest_timestamp(spark, run):
    timestamps_df = (
        spark.read.parquet(f"{run.path}/table").select("ingest_ts").dropna().distinct()
    )
    assert (
        timestamps_df.count()
        == len(list(Path(run.path, "replay", "arrived").iterdir()))
        > 1
    )


@parametrize_jobs("ingest_snapshots")
@pytest.mark.parametrize(
    "other",
    ["gap_alerts", "headway_summary", "reconcile_archive", "stream_service_spells"],
)
def test_downstream_jobs_run_on_ingested_store(spark, run, other):
    result = Result.of(jobs()[other](spark, run.path), run.path)
    assert result.rows
    assert_matches_sql(result, get_reference_sql(jobs()[other]))


@parametrize_jobs("ingest_snapshots")
def test_lookback_prunes_older_store_partitions(spark, run, capsys):
    jobs()["top_pairs"](spark, run.path).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*utc_date#\d+ >= 2025-11-03", capsys.readouterr().out
    )


@parametrize_jobs("ingest_snapshots")
def test_store_assigns_contiguous_ids(run):
    for table, key in (("departures", "row_id"), ("raw_snapshots", "archive_id")):
        ids = fetch_rows(run.path, f"SELECT {key} FROM {table} ORDER BY 1")
        assert ids == list(zip(range(1, len(ids) + 1)))


@parametrize_jobs("ingest_snapshots")
def test_monitor_alerts_without_new_data(spark, run, tmp_path):
    ticks_dir = str(tmp_path / "ticks")
    monitor = StoreMonitor(spark, str(tmp_path / "monitor"), Store(spark, run.path))
    stale_check_ts = REPORT_CLOCK + 4 * DAY
    for now in (REPORT_CLOCK, stale_check_ts):
        tick_df = spark.range(now, now + 1).select(
            F.timestamp_seconds("id").alias("timestamp")
        )
        tick_df.write.mode("append").parquet(ticks_dir)
        monitor.start(
            spark.readStream.schema(tick_df.schema).parquet(ticks_dir)
        ).awaitTermination()
    alerts_df = monitor.alerts.read().select("check_ts", "kind")
    assert_same_rows(alerts_df, [(REPORT_CLOCK, "gap"), (stale_check_ts, "freshness")])


def test_monitor_reports_empty_store(spark, tmp_path):
    monitor = StoreMonitor(spark, str(tmp_path), Store(spark, str(tmp_path / "store")))
    assert_same_rows(
        monitor.staleness(5), [(5, "freshness", "There are no departures.")]
    )
    assert monitor.gaps(5).isEmpty()


@parametrize_jobs("ingest_snapshots")
def test_monitor_checks_run_on_independent_schedules(spark, run, tmp_path):
    monitor = StoreMonitor(spark, str(tmp_path), Store(spark, run.path))
    check_times = [
        ts + 60 * n for ts in (REPORT_CLOCK, REPORT_CLOCK + 4 * DAY) for n in (1, 3, 5)
    ]
    for commit, now in enumerate(check_times):
        monitor.process(spark.range(now - 59, now + 1).toDF("now"), commit)
    alerts_df = monitor.alerts.read().select("check_ts", "kind")
    assert_same_rows(
        alerts_df, [(check_times[2], "gap"), (check_times[4], "freshness")]
    )


@parametrize_jobs("reports_from_store")
@pytest.mark.parametrize("report", ["stored_headway_summary", "stored_gap_alerts"])
def test_store_reports_read_only_recent_precomputed_metrics(spark, run, report, capsys):
    jobs()[report](spark, run.path).explain("formatted")
    plan = capsys.readouterr().out
    assert "headway_mins:double" in plan and "lag(" not in plan
    assert re.search(r"PartitionFilters: .*utc_date#\d+ >= 2025-11-0[23]", plan)


@parametrize_jobs("monitor_live_store")
def test_scheduled_checks_log_incrementally_and_alert_once(spark, run):
    job = MonitoredStore(spark, run.path, 0, 0)
    for log in (job.freshness, job.gap):
        failed = [
            row[1:2]
            for row in run.result.rows
            if row.check_name == log.name and not row.ok
        ]
        assert failed and len(log.results.commits()) > 2
        assert_same_rows(log.alerts.read().select("check_ts"), failed)


@parametrize_jobs("feed_to_consumers")
def test_live_views_match_published_topic(run):
    def query_topic(sql):
        topic_cte = f"""WITH snapshot_messages AS (
            SELECT * REPLACE (encode(msg_value) AS msg_value)
            FROM read_parquet('{run.path}/topic/commit=*/*.parquet'))"""
        return fetch_rows(run.path, f"{topic_cte} {sql}")

    published_ids = fetch_rows(
        run.result.data_dir, f"SELECT poll_id FROM ({feed_sql.PUBLISH_SNAPSHOTS})"
    )
    offset_sql = (
        "row_number() OVER (PARTITION BY partition_id ORDER BY broker_ts, poll_id) - 1"
    )
    matched_ids = query_topic(
        f"SELECT poll_id FROM snapshot_messages QUALIFY msg_offset = {offset_sql}"
    )
    assert run.crashes > 0
    assert_same_rows(matched_ids, published_ids)

    view_counts = [
        dict(
            query_topic(
                f"SELECT station_uri, count(*) FROM ({get_reference_sql(STREAMING_JOBS[name])}) GROUP BY 1"
            )
        )
        for name in (
            "stream_dedup_departures",
            "stream_departure_board",
            "stream_feed_silences",
        )
    ]
    station_stats = query_topic(
        """SELECT msg_key, count(*), partition_id, min(msg_offset), max(msg_offset)
        FROM snapshot_messages GROUP BY ALL"""
    )
    assert all(view_counts)
    expected = [
        (*row, *(counts.get(row[0], 0) for counts in view_counts))
        for row in station_stats
    ]
    assert_same_rows(run.result.rows, expected)


@parametrize_jobs("stream_metrics_carryover")
def test_late_rows_go_to_late_table_and_state_is_bounded_per_pair(spark, run):
    job = IncrementalMetrics(spark, run.path)
    late_rows = fetch_rows(run.result.data_dir, LATE_DEPARTURES)
    assert_same_rows(job.late.read(), [row[:-1] for row in late_rows])
    assert (
        job.tails.read().groupBy(*PAIR_KEY).count().agg(F.max("count")).first()[0] == 11
    )


@parametrize_jobs("stream_hourly_headways")
def test_finalized_hours_are_evicted_from_state(spark, run):
    state_df = HourlyHeadways(spark, run.path).open_seconds.read()
    assert state_df.agg(F.min("hour_start")).first()[0] >= REPORT_CLOCK - 3 * HOUR


@parametrize_jobs("stream_periodic_checks")
def test_each_failed_check_alerts_once(spark, run):
    freshness_alerts = [
        (row.check_ts, "freshness") for row in run.result.rows if row.verdict != "ok"
    ]
    gap_alerts = [(row.check_ts, "gap") for row in run.result.rows if row.alerts]
    assert freshness_alerts and gap_alerts
    alerts_df = PeriodicChecks(spark, run.path).alerts.read().select("check_ts", "kind")
    assert_same_rows(alerts_df, freshness_alerts + gap_alerts)


def test_expired_departures_are_evicted_from_dedup_state(spark, tmp_path):
    arrivals = [REPORT_CLOCK + 4 * DAY * step for step in range(3)]
    payloads = [
        awkward.payload("s", ts, "a_subway", [ts - DAY, ts + DAY]) for ts in arrivals
    ]
    records = [
        (
            0,
            offset,
            payload["time"] * awkward.MICROS_PER_SECOND,
            None,
            awkward.message(payload).encode(),
        )
        for offset, payload in enumerate(payloads)
    ]
    data_dir = awkward.write_tables(tmp_path, {"snapshot_messages": records})
    assert (
        streams.stream_dedup_departures(
            spark, data_dir, out=data_dir, batches=3
        ).count()
        == 6
    )
    state_df = spark.read.format("statestore").load(
        f"{data_dir}/first_sightings/checkpoint"
    )
    assert_same_rows(
        state_df.select("key.dep_ts"), [(arrivals[-1] - DAY,), (arrivals[-1] + DAY,)]
    )


def test_unset_shuffle_partitions_use_default_parallelism_for_query_only(
    spark, folders, tmp_path
):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.unset(conf_key)
    streams.stream_departure_board(session, folders["awkward"], out=str(tmp_path))
    state_partitions = tmp_path.glob("departure_board/checkpoint/state/0/[0-9]*")
    assert len(list(state_partitions)) == spark.sparkContext.defaultParallelism
    assert session.conf.get(conf_key, None) is None


def test_heavy_hitter_counters_stay_within_capacity(spark, tmp_path):
    job = HeavyHitterPairs(spark, str(tmp_path))
    station_sql = "CASE WHEN id % 100 = 0 THEN NULL WHEN id < 400 THEN 'early' ELSE string(id) END"
    for batch_id in range(3):
        ids_df = spark.range(batch_id * 10_000, (batch_id + 1) * 10_000)
        batch_df = ids_df.selectExpr(
            f"{station_sql} AS station_uri", "'r' AS route_uri"
        )
        job.process(job.prepare(batch_df), batch_id)
    assert job.counters.read().count() <= job.capacity
    estimates = {row.station_uri: row.row_estimate for row in job.heavy().collect()}
    assert estimates == pytest.approx({None: 300, "early": 396}, abs=75)
