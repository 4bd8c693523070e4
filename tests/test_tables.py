"""Tests for output tables and the jobs that write, upsert into and backfill them."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from railbeat.functions.clock import DAY, HOUR
from railbeat.headways.metrics import headway_metrics
from railbeat.maintenance.refresh import refresh_metrics
from railbeat.maintenance.retention import RetainedDepartures
from railbeat.plans.catalog import jobs, get_reference_sql
from railbeat.plans.common import REPORT_CLOCK, departures
from railbeat.sources.dated import DATE, with_date_partition
from railbeat.sources.folders import materialize
from railbeat.sources.tables import AppendTable, VersionedTable
from tests.background import started_early
from tests.compare import Result, assert_matches_sql, assert_same_rows, fetch_rows


def _make_dated_df(spark, *days):
    return with_date_partition(
        spark.createDataFrame([(day * DAY,) for day in days], "dep_ts BIGINT")
    )


def test_append_is_idempotent_per_commit(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(2), commit=0)
    table.append(spark.range(50), commit=0)
    table.append(spark.range(5, 6))
    assert_same_rows(table.read(), [(0,), (1,), (5,)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert_same_rows(table.read(), [(0,)])


def test_replace_overwrites_only_written_and_cleared_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=DATE)
    table.replace(_make_dated_df(spark, 0, 1, 1, 2))
    table.replace(_make_dated_df(spark, 1, 3), clear=["1970-01-03"])
    assert_same_rows(table.read().select("dep_ts"), [(0,), (DAY,), (3 * DAY,)])
    assert table.read(before=1).count() == 4
    for _ in range(2):
        table.replace(_make_dated_df(spark, 1, 3))
    assert table.superseded() == [f"{tmp_path}/commit=1"]


def test_ids_are_contiguous_across_tasks_and_empty_commits(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(1, 6).withColumn("row_id", F.col("id")))
    for row_count in (20, 0, 5):
        table.append_with_ids(spark.range(0, row_count, 1, 8), "row_id")
    assert_same_rows(table.read().select("row_id"), zip(range(1, 31)))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(1)).inputFiles()
    )


def test_refresh_rewrites_only_partitions_affected_by_late_row(spark, tmp_path):
    timestamps = [day * DAY + 600 * step for day in range(8) for step in range(6)] + [
        2 * DAY + 4000
    ]
    df = spark.createDataFrame(
        [(row_id, None, "r", ts, 0) for row_id, ts in enumerate(timestamps)],
        "row_id BIGINT, station_uri STRING, route_uri STRING, dep_ts BIGINT, snapshot_ts BIGINT",
    )
    table = VersionedTable(spark, str(tmp_path), partition_by=DATE)
    refresh_metrics(table, df.filter(F.col("dep_ts") != timestamps[-1]))
    expected_df = headway_metrics(df)
    assert_same_rows(
        refresh_metrics(table, df).select(expected_df.columns), expected_df.collect()
    )
    rewritten_dates = {day for day, commit in table.partitions().items() if commit == 1}
    assert rewritten_dates == {date(1970, 1, day).isoformat() for day in (3, 4, 5)}


def test_interrupted_expiry_recovers_and_preserves_recent_metrics(
    spark, folders, tmp_path, monkeypatch
):
    source_df = departures(spark, folders["awkward"])
    cutoff = REPORT_CLOCK - HOUR
    tables = RetainedDepartures(spark, str(tmp_path))
    tables.expire(source_df.filter("row_id % 2 = 0"), cutoff - 2 * DAY)
    with monkeypatch.context() as patch:
        patch.setattr(tables.live, "write", lambda *_: None)
        tables.expire(source_df, cutoff - DAY)
    tables.expire(source_df, cutoff)

    live_df = tables.live.read()
    assert_same_rows(
        live_df.unionByName(tables.history.read().drop(DATE)), source_df.collect()
    )
    assert live_df.count() < source_df.count() / 3
    actual_df, expected_df = (
        headway_metrics(df).filter(F.col("dep_ts") >= cutoff)
        for df in (live_df, source_df)
    )
    assert_same_rows(actual_df, expected_df.collect())


def parametrize_jobs(*names):
    return pytest.mark.parametrize("job", names)


@pytest.fixture(scope="module")
def reruns(request, spark, folders, tmp_path_factory):
    root = tmp_path_factory.mktemp("reruns")

    def run_twice(job):
        data_dir = folders["awkward"]
        output_dir = str(root / job)
        jobs()[job](spark, data_dir, out=output_dir)
        return (
            Result.of(jobs()[job](spark, data_dir, out=output_dir), data_dir),
            output_dir,
        )

    with started_early(request, run_twice, "job") as futures:
        yield futures


@pytest.fixture
def second(reruns, job):
    """Return the result of the job's second run."""
    return reruns[(job,)].result()[0]


@pytest.fixture
def out(reruns, job):
    """Return the output directory shared by both runs."""
    return reruns[(job,)].result()[1]


@parametrize_jobs(
    "publish_snapshots",
    "feed_to_alerts",
    "quarantine_messages",
    "rebuild_metrics_from_archive",
    "lookback_departures",
    "expire_departures",
    "refresh_metrics",
)
def test_rerun_matches_reference_sql(job, second):
    assert second.rows
    assert_matches_sql(second, get_reference_sql(jobs()[job]))


@parametrize_jobs("publish_snapshots")
def test_every_unpublished_poll_is_reported_once(spark, second, out):
    failed_polls = fetch_rows(
        second.data_dir,
        f"""SELECT DISTINCT poll_id, CASE WHEN status_code IS NULL THEN 'timeout'
            WHEN status_code = 200 THEN 'bad_body' ELSE 'bad_status' END
        FROM feed_polls WHERE poll_id NOT IN {[row.poll_id for row in second.rows]}""",
    )
    skipped_df = AppendTable(spark, f"{out}/skipped_polls").read()
    assert_same_rows(skipped_df.select("poll_id", "reason"), failed_polls)


@parametrize_jobs("upsert_departures")
def test_upsert_is_idempotent(job, second):
    merged_rows = fetch_rows(second.data_dir, get_reference_sql(jobs()[job]))
    assert_same_rows(second.rows, [(*row[:-1], "kept") for row in merged_rows])


@parametrize_jobs("refresh_metrics")
def test_refresh_rerun_adds_no_commits(spark, out):
    assert VersionedTable(spark, f"{out}/metrics_by_date").commits() == [0, 1]


@parametrize_jobs("backfill_departures")
def test_backfill_is_idempotent(spark, job, second, out):
    existing_ids = fetch_rows(second.data_dir, "SELECT row_id FROM departures")
    inserted_rows = fetch_rows(second.data_dir, get_reference_sql(jobs()[job]))
    repaired_df = AppendTable(spark, f"{out}/repaired_departures").read()
    assert inserted_rows and not second.rows
    assert repaired_df.select("row_id").distinct().count() == len(existing_ids) + len(
        inserted_rows
    )


@parametrize_jobs("quarantine_messages")
def test_only_unreadable_records_are_quarantined(spark, second, out):
    unreadable = [row for row in second.rows if row.fault == "unreadable"]
    total = fetch_rows(second.data_dir, "SELECT count(*) FROM snapshot_messages")[0][0]
    counts_df = (
        VersionedTable(spark, f"{out}/screened", "lane").read().groupBy("lane").count()
    )
    assert_same_rows(
        counts_df,
        [("quarantine", len(unreadable)), ("passed", total - len(unreadable))],
    )


@parametrize_jobs("validate_requests")
def test_invalid_requests_are_written_to_rejected_table(spark, second, out):
    rejected_df = VersionedTable(spark, f"{out}/rejected_requests").read()
    expected = [
        (row.request_id, row.rejected_for) for row in second.rows if not row.accepted
    ]
    assert_same_rows(rejected_df.select("request_id", "rejected_for"), expected)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("freshness_alert", "freshness"),
        ("scheduled_freshness_checks", "scheduled_freshness"),
        ("scheduled_gap_checks", "scheduled_gap"),
    ],
)
def test_each_failed_check_alerts_once(spark, table, second, out):
    failed = [
        row
        for row in second.rows
        if not (row.ok if "ok" in row else row.verdict == "ok")
    ]
    assert 0 < len(failed) < len(second.rows)
    alerts_df = AppendTable(spark, f"{out}/alerts/{table}").read()
    assert_same_rows(alerts_df.select("check_ts"), [(row.check_ts,) for row in failed])


@parametrize_jobs("gap_alert_digest")
def test_digest_is_sent_as_single_notification(spark, second, out):
    text = "\n".join(row.line_text for row in sorted(second.rows))
    assert_same_rows(
        AppendTable(spark, f"{out}/alerts/gap").read().select("message"), [(text,)]
    )
