"""Detect late-arriving departure records.

A row is late if an earlier write had already advanced the watermark (the maximum `dep_ts`) of its
station-route pair to the row's departure time or beyond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbeat.model import PAIR_KEY
from railbeat.operators.joins import join_null_safe, join_salted, never_broadcast
from railbeat.operators.series import scan_series
from railbeat.operators.skew import HotKeys

ROW_COLUMNS = ("row_id", *PAIR_KEY, "dep_ts")

# Ingestion times are in microseconds, so each block spans about an hour.
_WRITE_BLOCK_BITS = 32


def get_arrivals(departures: DataFrame) -> DataFrame:
    """Select rows with a non-null `dep_ts`, adding the ingestion microsecond as `written`."""
    valid_rows = departures.filter(F.col("dep_ts").isNotNull())
    return valid_rows.select(*ROW_COLUMNS, F.unix_micros("ingest_ts").alias("written"))


def _with_watermark_by_row(rows: DataFrame) -> DataFrame:
    write_window = Window.partitionBy(*PAIR_KEY).orderBy("written")
    preceding_frame = write_window.rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("reached", F.max("dep_ts").over(preceding_frame))


def _with_watermark_by_write(rows: DataFrame) -> DataFrame:
    writes = rows.groupBy(*PAIR_KEY, "written").agg(F.max("dep_ts").alias("latest"))
    watermarks = scan_series(
        writes,
        PAIR_KEY,
        "written",
        maxima={"reached": "latest"},
        block_bits=_WRITE_BLOCK_BITS,
    )
    return join_salted(
        rows, watermarks.drop("latest"), ["written", *PAIR_KEY], "row_id"
    )


def with_lateness(rows: DataFrame, hot: HotKeys) -> DataFrame:
    """Add `is_late` and `behind_sec` to the output of `get_arrivals`.

    Rows with a null ingestion time are treated as historical: they sort first and are never late.
    """
    is_late = F.col("written").isNotNull() & (F.col("dep_ts") <= F.col("reached"))
    return hot.apply(
        rows, hot.by_key(_with_watermark_by_row, PAIR_KEY), _with_watermark_by_write
    ).select(
        *rows.columns,
        F.coalesce(is_late, F.lit(False)).alias("is_late"),
        F.try_subtract("reached", "dep_ts").alias("behind_sec"),
    )


def get_first_listings(rows: DataFrame) -> DataFrame:
    """Return the earliest ingestion time, `written`, for each pair and departure time."""
    return rows.groupBy(*PAIR_KEY, "dep_ts").agg(F.min("written").alias("written"))


def classify_late_rows(
    flagged_rows: DataFrame, listings: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return the late rows with a `seen_before` flag.

    The flag distinguishes duplicates of earlier `listings` from previously missed departures.
    """
    join_keys = ["dep_ts", *PAIR_KEY]
    first_seen = never_broadcast(
        get_first_listings(listings).withColumnRenamed("written", "first_written")
    )
    late_rows = hot.apply(
        flagged_rows.filter("is_late"),
        ordinary=lambda rows: join_null_safe(rows, first_seen, join_keys, "left"),
        hot=lambda rows: join_salted(rows, first_seen, join_keys, "row_id"),
    )
    seen_before = F.col("first_written") < F.col("written")
    return late_rows.select(
        *ROW_COLUMNS, "behind_sec", seen_before.alias("seen_before")
    )


def late_departures(departures: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Find and classify the late-arriving rows in a full departures table."""
    rows = get_arrivals(departures)
    hot = hot or HotKeys.find(rows, PAIR_KEY)
    return classify_late_rows(with_lateness(rows, hot), rows, hot)
