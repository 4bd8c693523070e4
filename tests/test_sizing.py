"""Tests that jobs scale task count rather than task size with input, without changing results."""

from __future__ import annotations

import re
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from railbeat.operators import sizing
from railbeat.operators.skew import HotKeys
from railbeat.plans import maintenance, maintenance_sql, streams, streams_sql
from railbeat.plans.common import REPORT_CLOCK
from railbeat.sources.tables import VersionedTable
from railbeat.streaming.backlog import replay
from railbeat.streaming.jobs import AppendSinkJob
from tests import awkward
from tests.compare import Result, assert_matches_sql, assert_same_rows, fetch_rows

ROWS, ROWS_PER_TASK = 12_000, 500


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write synthetic departures with key values that would collide if concatenated."""
    rng = Random(3)
    key_pairs = [
        ("p", "r"),
        (None, "r"),
        ("", "r"),
        ("-", "r"),
        ("b:c", "a"),
        ("c", "a:b"),
    ]
    rows = []
    for row_id in range(ROWS):
        snapshot_ts = REPORT_CLOCK - 3000 * rng.randrange(60)
        dep_ts = snapshot_ts + 3000 * rng.randrange(4)
        station = rng.choice([None, *"abcdefghijk"])
        key_pair = rng.choice(key_pairs)
        ingest_ts = (snapshot_ts + rng.randrange(2000)) * 10**6
        rows.append(
            (
                row_id,
                station,
                0,
                snapshot_ts,
                station,
                *key_pair,
                "Line",
                dep_ts,
                "out",
                ingest_ts,
            )
        )
    return awkward.write_tables(tmp_path_factory.mktemp("sizing"), {"departures": rows})


def _get_max_partitions(plan, key):
    """Return the largest partition count of any explicit repartition whose first key is `key`."""
    counts = re.findall(
        rf"hashpartitioning\({key}#[^)]*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    return max(map(int, counts), default=0)


def test_snapshot_changes_avoid_self_join(spark, data_dir, capsys):
    changes_df = maintenance.snapshot_changes(spark, data_dir)
    changes_df.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("Exchange") == 2
    assert _get_max_partitions(plan, "_block") == ROWS / ROWS_PER_TASK
    assert_matches_sql(
        Result.of(changes_df, data_dir), maintenance_sql.SNAPSHOT_CHANGES
    )


def _get_replay_row_counts(output_dir):
    """Return the per-file row counts for each micro-batch of a replay."""
    batches = output_dir.glob("*/replay/arrived/*")
    return [
        [pq.read_metadata(file).num_rows for file in batch.glob("*.parquet")]
        for batch in batches
    ]


def test_ingest_sizes_batches_by_uncompressed_bytes(
    spark, folders, tmp_path, monkeypatch
):
    input_dir = folders["sf0.001"]
    totals_sql = "SELECT count(*), sum(octet_length(msg_value)) FROM snapshot_messages"
    [(message_count, total_bytes)] = fetch_rows(input_dir, totals_sql)
    monkeypatch.setattr(sizing, "MESSAGE_BYTES_PER_TASK", total_bytes // 70)
    result_df = streams.ingest_snapshots(spark, input_dir, out=str(tmp_path))
    row_counts = _get_replay_row_counts(tmp_path)
    assert len(row_counts) == 3 and max(map(max, row_counts)) <= 2 * message_count / 70
    assert_matches_sql(Result.of(result_df, input_dir), streams_sql.INGEST_SNAPSHOTS)


@pytest.fixture
def written_plans(monkeypatch, capsys):
    plans, original_write = [], VersionedTable.write

    def capture_plan_and_write(table, df, *args):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_write(table, df, *args)

    monkeypatch.setattr(VersionedTable, "write", capture_plan_and_write)
    return plans


def test_refresh_bounds_task_size_for_recomputed_and_copied_rows(
    spark, data_dir, written_plans, monkeypatch
):
    # The copied date partitions hold only a fifth of the rows, but must need more tasks than cores.
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    refreshed_df = maintenance.refresh_metrics(spark, data_dir)
    load_plan, refresh_plan = written_plans
    for plan, key in [
        (load_plan, "station_uri"),
        (refresh_plan, "station_uri"),
        (refresh_plan, "row_id"),
    ]:
        assert _get_max_partitions(plan, key) > spark.sparkContext.defaultParallelism
    assert_matches_sql(
        Result.of(refreshed_df, data_dir), maintenance_sql.REFRESH_METRICS
    )


def test_gap_alerts_backlog_files_have_bounded_size(spark, data_dir, tmp_path):
    alerts_df = streams.stream_gap_alerts(spark, data_dir, out=str(tmp_path))
    assert max(map(max, _get_replay_row_counts(tmp_path))) <= 1.5 * ROWS_PER_TASK
    assert_matches_sql(Result.of(alerts_df, data_dir), streams_sql.STREAM_GAP_ALERTS)


def test_incremental_metrics_batch_count_scales_with_rows(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS // 70)
    metrics_df = streams.stream_metrics_carryover(spark, data_dir, out=str(tmp_path))
    assert len(_get_replay_row_counts(tmp_path)) == 3
    assert_matches_sql(
        Result.of(metrics_df, data_dir), streams_sql.STREAM_METRICS_CARRYOVER
    )


def test_incremental_metrics_backlog_is_written_without_shuffle(
    spark, data_dir, tmp_path
):
    metrics_df = streams.stream_metrics_carryover(spark, data_dir, out=str(tmp_path))
    batches = list(tmp_path.glob("*/replay/arrived/*"))
    assert len(batches) == 2 and sum(map(sum, _get_replay_row_counts(tmp_path))) == ROWS
    for batch in batches:
        id_lists = [
            pq.read_table(file)["row_id"].to_pylist()
            for file in batch.glob("*.parquet")
        ]
        row_ids = [row_id for id_list in sorted(id_lists) for row_id in id_list]
        assert row_ids == sorted(row_ids) and max(map(len, id_lists)) <= ROWS_PER_TASK
    assert_matches_sql(
        Result.of(metrics_df, data_dir), streams_sql.STREAM_METRICS_CARRYOVER
    )


def test_backlog_write_avoids_sort_and_preserves_session_conf(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def spy_on_write(writer, path):
        writer_limits.append(
            int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        assert session.conf.getAll == original_conf
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    original_conf = session.conf.getAll
    job = AppendSinkJob(session, f"{tmp_path}/job", lambda df: df)
    replay(session.range(ROWS), F.col("id") % 3, job)
    assert len(writer_limits) == 1 and writer_limits[0] > 3
    assert {
        file.suffixes[-2] for file in tmp_path.glob("job/replay/*/*/*.parquet")
    } == {".gz"}
    assert not session.catalog.listTables("global_temp")
    assert_same_rows(
        session.read.parquet(job.table_path), [(row_id,) for row_id in range(ROWS)]
    )


def test_dedup_repartitions_before_sorting(spark, data_dir, capsys):
    deduped_df = maintenance.dedup_departures(spark, data_dir)
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan[plan.index("Exchange") :]
    assert _get_max_partitions(plan, "dep_ts") > spark.sparkContext.defaultParallelism
    assert_matches_sql(
        Result.of(deduped_df, data_dir), maintenance_sql.DEDUP_DEPARTURES
    )


def test_dedup_with_hot_keys_matches_reference_sql(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        HotKeys, "find", lambda rows, by: HotKeys(F.isnull("station_uri"), 8)
    )
    deduped_df = maintenance.dedup_departures(spark, data_dir)
    assert_matches_sql(
        Result.of(deduped_df, data_dir), maintenance_sql.DEDUP_DEPARTURES
    )


def test_upsert_does_not_sort_in_scan_stage(spark, folders, written_plans):
    data_dir = folders["sf0.001"]
    merged_df = maintenance.upsert_departures(spark, data_dir)
    assert len(written_plans) == 2
    for plan in written_plans:
        assert (
            _get_max_partitions(plan, "dep_ts")
            and "Sort" not in plan[plan.index("Exchange") :]
        )
    assert_matches_sql(
        Result.of(merged_df, data_dir), maintenance_sql.UPSERT_DEPARTURES
    )
