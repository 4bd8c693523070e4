"""Tests that a new checkpoint loses no data and that micro-batches update state incrementally."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from railbeat.functions.clock import DAY, HOUR
from railbeat.sources.folders import Folder
from railbeat.sources.inputs import stream_table
from railbeat.store import Store
from railbeat.streaming.backlog import compute_period_boundaries
from railbeat.streaming.busiest import SlidingTopPairs
from railbeat.streaming.carryover import LateDepartures
from railbeat.streaming.ingest import Ingest
from railbeat.streaming.service import ServiceSessions
from railbeat.streaming.silences import FeedSilences
from tests import awkward
from tests.compare import assert_same_rows

MESSAGE = awkward.message(awkward.payload("s", 1, "a_subway", [10, 20]))
SECOND_DAY_NOON = DAY + 12 * HOUR


def _make_message_stream(spark, path, message_count):
    path.mkdir()
    records = [
        (0, offset, offset, None, MESSAGE.encode()) for offset in range(message_count)
    ]
    data_dir = awkward.write_tables(path, {"snapshot_messages": records})
    return stream_table(spark, data_dir, "snapshot_messages")


def _make_raw_json_df(spark):
    return spark.range(2).selectExpr(f"'{MESSAGE}' AS raw_json", "now() AS ingest_ts")


def test_new_checkpoint_appends_to_store_and_fences_old_writer(spark, tmp_path):
    first_df, second_df = (
        _make_message_stream(spark, tmp_path / str(size), size) for size in (81, 79)
    )
    old_job, new_job = (
        Ingest(spark, f"{tmp_path}/store", f"{tmp_path}/{name}")
        for name in ("old", "new")
    )
    for job, stream_df in (
        (old_job, first_df),
        (new_job, second_df),
        (new_job, second_df),
    ):
        job.start(stream_df).awaitTermination()
    totals_df = new_job.store.contents().select("sink", "row_count")
    assert_same_rows(
        totals_df, [("archive", 160), ("departures", 320), ("metrics", 320)]
    )
    with pytest.raises(StreamingQueryException, match="taken over"):
        old_job.start(second_df).awaitTermination()


def test_stateful_job_rejects_tables_from_another_checkpoint(spark, tmp_path):
    job = FeedSilences(spark, f"{tmp_path}/job")
    stream_df = _make_message_stream(spark, tmp_path / "topic", 3)
    job.start(stream_df).awaitTermination()
    job.checkpoint = f"{tmp_path}/other"
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.start(stream_df).awaitTermination()


def test_store_completes_partial_commit_from_previous_writer(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.archive.append_with_ids(_make_raw_json_df(spark), "archive_id")
    assert (store.settle(), store.metrics.read().count()) == (1, 4)


def test_store_append_does_not_list_commits(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    listed_keys = []
    original_values = Folder.values
    store.add(_make_raw_json_df(spark), 0)
    monkeypatch.setattr(
        Folder,
        "values",
        lambda self, key: listed_keys.append(key) or original_values(self, key),
    )
    store.add(_make_raw_json_df(spark), 1)
    assert "commit" not in listed_keys


def _run_with_week_of_history(spark, job, *timestamps):
    """Process a week of daytime departures at two stations, then a one-row batch per timestamp."""
    week_df = spark.range(0, 7 * DAY, 600).filter(
        f"id % {DAY} BETWEEN {9 * HOUR} AND {15 * HOUR}"
    )
    week_df = week_df.selectExpr("id", "explode(array('a', 'b')) AS station_uri")
    batches = [
        spark.range(ts, ts + 1).selectExpr("id", "'a' AS station_uri")
        for ts in timestamps
    ]
    for commit, df in enumerate([week_df, *batches]):
        columns = [
            "'r' AS route_uri",
            "id AS dep_ts",
            f"timestamp_seconds({commit}) AS ingest_ts",
        ]
        df = df.selectExpr(f"xxhash64(*, {commit}) AS row_id", "station_uri", *columns)
        job.process(job.prepare(df), commit)
    return job


def _get_rewritten_partitions(table):
    return {
        partition: commit for partition, commit in table.partitions().items() if commit
    }


def test_single_row_reranks_only_nearby_windows(spark, tmp_path):
    job = _run_with_week_of_history(
        spark, SlidingTopPairs(spark, str(tmp_path)), SECOND_DAY_NOON
    )
    assert set(_get_rewritten_partitions(job.panes)) == {"36"}
    assert set(_get_rewritten_partitions(job.rankings)) == {"34", "35", "36"}


def test_late_row_rewrites_only_its_session_date_partition(spark, tmp_path):
    job = _run_with_week_of_history(
        spark, ServiceSessions(spark, str(tmp_path)), SECOND_DAY_NOON
    )
    assert set(_get_rewritten_partitions(job.spells)) == {"1970-01-02"}
    assert_same_rows(job.spells.read().groupBy("listings").count(), [(37, 13), (38, 1)])


def test_only_new_departure_times_are_written_to_state(spark, tmp_path):
    job = LateDepartures(spark, str(tmp_path))
    _run_with_week_of_history(
        spark, job, SECOND_DAY_NOON + 1, SECOND_DAY_NOON + 1, SECOND_DAY_NOON + HOUR
    )
    assert _get_rewritten_partitions(job.seen) == {"36": 1}
    assert_same_rows(
        job.late.read().select("seen_before"), [(False,), (True,), (True,)]
    )


def test_outlier_timestamp_does_not_skew_batch_boundaries(spark):
    df = spark.range(1000).selectExpr("timestamp_seconds(if(id = 0, -1e9, id)) AS at")
    assert compute_period_boundaries(df, "at", 4) == pytest.approx(
        [250, 500, 750], abs=20
    )


def test_replay_files_are_deleted_on_exit_unless_output_dir_is_set(folders, tmp_path):
    script = f"""
from railbeat.plans.streams import stream_raw_archive
from railbeat.session import local_session

spark = local_session(2, "1g", {{"spark.checkpoint.dir": "{tmp_path}/shared"}})
for out in (None, "{tmp_path}/given"):
    stream_raw_archive(spark, "{folders["awkward"]}", out, batches=2)
"""
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, capture_output=True
    )
    assert [
        path.relative_to(tmp_path).parts[0] for path in tmp_path.rglob("replay")
    ] == ["given"]
