"""Tests for the physical plan properties that job performance depends on."""

from __future__ import annotations

import re
from datetime import date

import pytest

from railbeat.feed.messages import flatten
from railbeat.functions.clock import DAY, HOUR
from railbeat.headways.metrics import METRIC_KEYS, headway_metrics, recent_with_history
from railbeat.operators.skew import HotKeys
from railbeat.plans import headways, maintenance, reports
from railbeat.plans.common import departures
from railbeat.sources.dated import DATE, with_date_partition
from railbeat.sources.inputs import read_table
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data_dir(folders):
    return folders["sf0.001"]


def _count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_flatten_parses_json_once_without_shuffle_or_python_udf(
    spark, data_dir, plan_of
):
    plan = plan_of(flatten(read_table(spark, data_dir, "snapshot_messages")))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<msg_value:binary>" in plan


def test_unskewed_metrics_use_one_shuffle_and_one_sort(spark, data_dir, plan_of):
    plan = plan_of(headway_metrics(departures(spark, data_dir).select(*METRIC_KEYS)))
    assert (_count_plan_nodes(plan, "Exchange"), _count_plan_nodes(plan, "Sort")) == (
        1,
        1,
    )


def test_hot_keys_limit_duplicates_and_avoid_shuffling_by_pair_alone(
    spark, data_dir, plan_of
):
    plan = plan_of(
        headway_metrics(departures(spark, data_dir), hot=HotKeys.everything())
    )
    assert "row_number(), 11, Partial" in plan
    assert "hashpartitioning(station_uri" not in plan


def test_service_gaps_prune_columns_and_deduplicate_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(headways.service_gaps(spark, data_dir))
    assert (
        "ReadSchema: struct<station_uri:string,route_uri:string,dep_ts:bigint>" in plan
    )
    assert "partial_collect_set" in plan


def test_gap_alerts_push_down_time_and_station_filters(spark, data_dir, plan_of):
    filters = re.findall(
        r"PushedFilters: .*", plan_of(reports.gap_alerts(spark, data_dir))
    )
    assert filters and all(
        "(dep_ts," in line and "(station_uri," in line for line in filters
    )


def test_top_pairs_avoid_global_sort(spark, data_dir, plan_of):
    assert (
        _count_plan_nodes(
            plan_of(reports.top_pairs(spark, data_dir)), "TakeOrderedAndProject"
        )
        == 1
    )


def test_lookback_prunes_older_date_partitions(spark, data_dir, plan_of):
    plan = plan_of(maintenance.lookback_departures(spark, data_dir))
    assert re.search(r"PartitionFilters: .*utc_date#\d+ >= 2025-11-02", plan)


def test_stored_summary_computes_metrics_only_for_writes_in_lookback(
    spark, data_dir, plan_of
):
    plan = plan_of(reports.stored_headway_summary(spark, data_dir))
    assert all(
        "GreaterThanOrEqual" in line for line in re.findall(r"PushedFilters: .*", plan)
    )
    assert plan.index("Join type: LeftSemi") < plan.index("lag(dep_ts")


@pytest.mark.parametrize(("pause_days", "dates_read"), [(0, 3), (5, 17), (30, None)])
def test_history_lookup_scans_date_partitions_only_as_far_back_as_needed(
    spark, tmp_path, plan_of, pause_days, dates_read
):
    since = 40 * DAY
    times_df = spark.range(0, since + DAY, HOUR).toDF("dep_ts")
    is_paused = f"dep_ts BETWEEN {since - pause_days * DAY} AND {since - 1}"
    key_exprs = ["dep_ts AS row_id", "'s' AS station_uri", "'r' AS route_uri"]
    df = times_df.filter(f"NOT {is_paused}").selectExpr(*key_exprs, "dep_ts")
    with_date_partition(df).coalesce(1).write.parquet(
        f"{tmp_path}/dated", partitionBy=DATE
    )

    recent_df = recent_with_history(spark.read.parquet(f"{tmp_path}/dated"), since)
    assert_same_rows(recent_df, recent_with_history(df, since).collect())
    lower_bounds = re.findall(
        r"PartitionFilters: .*>= (\d+-\d+-\d+)", plan_of(recent_df)
    )
    spans = sorted(
        (date(1970, 2, 11) - date.fromisoformat(bound)).days for bound in lower_bounds
    )
    assert spans == ([1, dates_read] if dates_read else [1])
