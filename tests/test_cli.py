"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from railbeat import cli
from railbeat.plans.catalog import jobs
from railbeat.plans.common import REPORT_CLOCK
from railbeat.plans.feed_sql import SNAPSHOT_ENVELOPES
from railbeat.plans.reports_sql import TOP_PAIRS
from railbeat.store import Store
from tests.compare import assert_same_rows, fetch_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)


def test_lists_all_jobs(capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )


def test_run_passes_options_to_job_and_saves_result(spark, folders, tmp_path):
    data_dir = folders["awkward"]
    output_path = str(tmp_path / "top")
    options = ["--now", str(REPORT_CLOCK), "--top-n", "2"]
    cli.main(["run", "top_pairs", data_dir, *options, "--save", output_path])
    expected = fetch_rows(data_dir, f"FROM ({TOP_PAIRS}) WHERE pair_rank <= 2")
    assert_same_rows(spark.read.parquet(output_path), expected)


@pytest.mark.parametrize(
    ("job", "complaint"),
    [("health", "does not take top_n"), ("gap_alerts", "between 1 and 20")],
)
def test_run_rejects_invalid_options(folders, capsys, job, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", job, folders["empty"], "--top-n", "21"])
    assert complaint in capsys.readouterr().err


def test_ingesting_published_polls_is_idempotent(spark, folders, tmp_path):
    data_dir = folders["awkward"]
    store_path = str(tmp_path / "store")
    cli.main(["run", "publish_snapshots", data_dir, "--out", str(tmp_path)])
    for _ in range(2):
        cli.main(["ingest", store_path, "--folder", str(tmp_path / "topic")])
    totals_sql = f"SELECT count(*), sum(subway_time_count) FROM ({SNAPSHOT_ENVELOPES})"
    message_count, departure_count = fetch_rows(data_dir, totals_sql)[0]
    assert_same_rows(
        Store(spark, store_path).contents().groupBy("sink").sum("row_count"),
        [
            ("archive", message_count),
            ("departures", departure_count),
            ("metrics", departure_count),
        ],
    )


def test_no_freshness_alert_when_data_is_fresh(spark, folders, tmp_path):
    options = ["--now", str(REPORT_CLOCK), "--out", str(tmp_path)]
    cli.main(["run", "freshness_alert", folders["awkward"], *options])
    assert spark.read.parquet(f"{tmp_path}/alerts/freshness").isEmpty()
