"""Tests for column expressions, using Python arithmetic and datetime as the reference."""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from railbeat.functions import clock
from railbeat.functions.exact import format_one_decimal, round_exact
from railbeat.functions.samples import Sample
from railbeat.model import LOCAL_ZONE
from tests.awkward import DST_END_TS


@pytest.mark.parametrize(("divisor", "digits"), [(60, 1), (100, 1), (2000, 3), (16, 3)])
def test_rounding_uses_exact_binary_value(spark, divisor, digits):
    ratio = F.col("id") / divisor
    df = spark.range(-3000, 3000).select(
        ratio, round_exact(ratio, digits), format_one_decimal(ratio)
    )
    for value, rounded, formatted in df.collect():
        assert rounded == round(value, digits)
        assert formatted == f"{value:.1f}"


def test_floor_and_ceil_division_handle_negative_values(spark):
    value = F.col("id")
    exprs = [
        function(value, 7)
        for function in (clock.floor_div, clock.ceil_div, clock.floor_to)
    ]
    for number, *actual in spark.range(-15, 15).select(value, *exprs).collect():
        assert actual == [number // 7, -(-number // 7), number - number % 7]


def test_local_time_handles_dst_transition(spark):
    epoch_col = F.col("id")
    conversions = (clock.local_time, clock.local_hour, clock.local_date, clock.iso_text)
    epochs_df = spark.range(DST_END_TS - 10_000, DST_END_TS + 90_000, 500)
    converted_df = epochs_df.union(spark.range(-2, 2)).select(
        epoch_col, *[f(epoch_col) for f in conversions]
    )
    for epoch, *actual in converted_df.collect():
        local_dt = datetime.fromtimestamp(epoch, ZoneInfo(LOCAL_ZONE)).replace(
            tzinfo=None
        )
        iso = datetime.fromtimestamp(epoch, timezone.utc).isoformat()
        assert actual == [local_dt, local_dt.hour, local_dt.date(), iso]


def test_out_of_range_epoch_converts_to_null(spark):
    epoch_col = F.col("id") + (2**63 - 1)
    row = (
        spark.range(1)
        .select(clock.local_time(epoch_col), clock.iso_text(epoch_col))
        .first()
    )
    assert tuple(row) == (None, None)


def test_large_equal_values_have_zero_stddev(spark):
    df = spark.range(1000).withColumn("value", F.lit(10**12 + 1))
    sample = Sample.of_group("value")
    assert tuple(df.agg(sample.mean(), sample.std()).first()) == (10**12 + 1, 0.0)
