"""Tests for the core operators, using plain Python and Spark window functions as the reference."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from railbeat.operators import skew
from railbeat.operators.components import connected_components, extend_components
from railbeat.operators.histograms import histogram, percentile
from railbeat.operators.intervals import with_chain_start, with_overlap_flag
from railbeat.operators.joins import join_salted
from railbeat.operators.runs import merge_runs, same_as_previous
from railbeat.operators.series import block_index, scan_series
from railbeat.operators.skew import HotKeys
from tests.compare import assert_same_rows

INTERVALS_SCHEMA = "place STRING, start_ts BIGINT, end_ts BIGINT"


def _generate_intervals(seed, count):
    rng = Random(seed)
    starts = [2000 * step for step in rng.sample(range(-60, 60), count)]
    return [
        (rng.choice(["a", None]), start, start + 2000 * rng.choice([1, 2, 3, 12]))
        for start in starts
    ]


@pytest.mark.parametrize("block_bits", [0, 4, 14])
def test_blockwise_scan_matches_single_window(spark, block_bits):
    rng = Random(block_bits)
    axis_values = [None, -(2**63) + 1, 2**63 - 1, *rng.sample(range(-200, 200), 90)]
    rows = [
        (key, axis, rng.randrange(-9, 9)) for key in ("a", None) for axis in axis_values
    ]
    input_df = spark.createDataFrame(rows, "key STRING, axis BIGINT, value BIGINT")

    def add_lag_and_lead(df, window):
        before = F.lag("value", 3).over(window)
        after = F.lead("value", 2).over(window)
        return df.withColumns({"before": before, "after": after})

    key_window = Window.partitionBy("key").orderBy("axis")
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = add_lag_and_lead(input_df, key_window).withColumns(
        {
            "sum": F.zeroifnull(F.sum("value").over(preceding)),
            "max": F.max("value").over(preceding),
        }
    )
    actual_df = scan_series(
        input_df,
        ["key"],
        "axis",
        look_back=3,
        look_ahead=2,
        compute=add_lag_and_lead,
        sums={"sum": "value"},
        maxima={"max": "value"},
        block_bits=block_bits,
    )
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert_same_rows(actual_df.select(expected_df.columns), expected_df.collect())


@pytest.mark.parametrize("block_bits", [None, 0, 3])
def test_merges_runs_across_block_boundaries(spark, block_bits):
    rng = Random(1)
    colours = [colour for colour in "xyxzx" * 6 for _ in range(rng.choice([1, 2, 30]))]
    df = spark.createDataFrame(
        list(enumerate(colours)), "position BIGINT, colour STRING"
    )
    runs_df = merge_runs(
        df.withColumns({"key": F.lit("a"), "length": F.lit(1)}),
        by=["key"],
        order="position",
        continues=same_as_previous("colour"),
        measures={"colour": F.max("colour"), "length": F.sum("length")},
        block=None if block_bits is None else block_index("position", block_bits),
    )
    expected_runs = [
        list(run) for _, run in groupby(enumerate(colours), key=lambda row: row[1])
    ]
    assert_same_rows(runs_df, [("a", *run[0], len(run)) for run in expected_runs])


def test_percentile_uses_lower_rank(spark):
    sizes_df = spark.range(1, 130).toDF("size")
    values_df = sizes_df.withColumn(
        "value", F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    )
    actual_df = (
        histogram(values_df, ["size"], "value")
        .groupBy("size")
        .agg(percentile("value", 95))
    )
    assert_same_rows(
        actual_df, [(size, int(0.95 * (size - 1))) for size in range(1, 130)]
    )


def test_chains_overlapping_but_not_adjacent_intervals(spark):
    intervals = _generate_intervals(seed=2, count=60)
    expected = []
    for place in ("a", None):
        chain_start, max_end = None, float("-inf")
        for _, start, end in sorted(row for row in intervals if row[0] == place):
            chain_start = chain_start if start < max_end else start
            max_end = max(max_end, end)
            expected.append((place, start, end, chain_start))
    assert_same_rows(
        with_chain_start(spark.createDataFrame(intervals, INTERVALS_SCHEMA), ["place"]),
        expected,
    )


def test_overlap_flag_matches_pairwise_comparison(spark):
    left = _generate_intervals(seed=3, count=60)
    right = _generate_intervals(seed=4, count=20)
    dfs = [spark.createDataFrame(rows, INTERVALS_SCHEMA) for rows in (left, right)]
    expected = [
        (
            place,
            start,
            end,
            any(p == place and s < end and start < e for p, s, e in right),
        )
        for place, start, end in left
    ]
    assert_same_rows(with_overlap_flag(*dfs, ["place"], "overlaps"), expected)


@pytest.fixture(params=[7, 10_000])
def edges_per_batch(request, spark):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, request.param)
    yield
    spark.conf.unset(conf_key)


def test_each_long_path_forms_one_connected_component(spark, edges_per_batch):
    edges_df = (
        spark.range(300).filter("id % 100 < 99").selectExpr("id AS a", "id + 1 AS b")
    )
    by_component = connected_components(edges_df).groupBy("component")
    stats_df = by_component.agg(F.min("node"), F.max("node"), F.count("*")).drop(
        "component"
    )
    assert_same_rows(stats_df, [(0, 99, 100), (100, 199, 100), (200, 299, 100)])


def test_new_edges_merge_existing_components_and_add_new_ones(spark, edges_per_batch):
    rng = Random(5)
    edges = [tuple(rng.sample(range(400), 2)) for _ in range(260)]
    reachable = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = reachable[a] | reachable[b]
        reachable.update(dict.fromkeys(merged, merged))

    old_edges_df, new_edges_df = (
        spark.createDataFrame(batch, ["a", "b"]) for batch in (edges[:130], edges[130:])
    )
    components_df = extend_components(connected_components(old_edges_df), new_edges_df)
    actual = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    expected = {tuple(sorted(nodes)) for nodes in reachable.values()}
    assert sorted(tuple(nodes) for _, nodes in actual) == sorted(expected)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    left_df = spark.range(200_000).selectExpr(
        "id", "CASE WHEN id < 10 THEN id END AS key"
    )
    right_df = spark.createDataFrame(
        [(None, "hot"), (3, "cold")], "key BIGINT, value STRING"
    )
    joined_df = join_salted(left_df, right_df, ["key"], "id")
    assert_same_rows(
        joined_df.groupBy("value").count(), [("hot", 199_990), ("cold", 1), (None, 9)]
    )
    # Keep `id` in the plan, or the rows compress so well that Spark coalesces them into one partition.
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("value"), F.max("id")
    )
    assert max(row_count for _, row_count, _ in partition_stats_df.collect()) < 100_000


def _keys(spark, key_expr):
    return spark.range(900_000).selectExpr(f"{key_expr} AS key")


def test_detects_hot_key_with_one_third_of_rows(spark):
    df = _keys(spark, "CASE WHEN id % 3 > 0 THEN id % 500 END")
    hot_keys = HotKeys.find(df, ["key"])
    assert_same_rows(df.filter(hot_keys.test).groupBy("key").count(), [(None, 300_000)])


def test_uniform_distribution_has_no_hot_keys(spark):
    assert HotKeys.find(_keys(spark, "id % 500"), ["key"]).test is None


def test_treats_all_keys_as_hot_when_hot_key_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(skew, "_MOST_LISTED_KEYS", 2)
    df = _keys(spark, "CASE WHEN id > 9 THEN id % 4 END")
    assert df.filter(~HotKeys.find(df, ["key"]).test).isEmpty()
