"""Helpers for partitioning tables by UTC date or hour and pruning partitions on read."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.functions.clock import DAY, HOUR, floor_div, utc_date
from railbeat.model import PAIR_KEY
from railbeat.operators.filters import is_one_of

DATE = "utc_date"
EPOCH_HOUR = "epoch_hour"

# Lookback windows to try on a date-partitioned table before falling back to a full scan.
_LOOKBACK_DAYS = (2, 16)


def with_date_partition(df: DataFrame, ts_col: str = "dep_ts") -> DataFrame:
    """Add the UTC date partition column from epoch seconds; it is null where `ts_col` is null."""
    return df.withColumn(DATE, utc_date(F.col(ts_col)))


def collect_date_partitions(df: DataFrame) -> set[date | None]:
    """Collect the distinct date partition values. With one per day, the result stays small."""
    return {row[DATE] for row in df.select(DATE).distinct().collect()}


def with_hour_partition(df: DataFrame, ts_col: str = "dep_ts") -> DataFrame:
    """Add the hourly partition column, used for state that changes with every micro-batch."""
    return df.withColumn(EPOCH_HOUR, floor_div(F.col(ts_col), HOUR))


def collect_hour_partitions(df: DataFrame) -> set[int]:
    """Collect the distinct hourly partition values."""
    return {row[EPOCH_HOUR] for row in df.select(EPOCH_HOUR).distinct().collect()}


def build_date_filter(dates: Collection[date | None]) -> Column:
    """Build a predicate that prunes a scan to the given date partitions."""
    return is_one_of(
        F.col(DATE).cast("string"), [day and day.isoformat() for day in dates]
    )


def filter_departures_since(df: DataFrame, since: int) -> DataFrame:
    """Return rows with `dep_ts` at or after `since`, pruning any earlier date partitions."""
    recent = df.filter(F.col("dep_ts") >= since)
    if DATE not in df.columns:
        return recent
    return recent.filter(F.col(DATE) >= utc_date(F.lit(since).cast("long")))


def filter_latest_partitions(df: DataFrame, now: int) -> DataFrame:
    """Return a subset of `df` that includes the latest departure.

    Try widening lookbacks from `now` on a date-partitioned table, and fall back to all rows.
    """
    for days in _LOOKBACK_DAYS if DATE in df.columns else ():
        if not (recent := filter_departures_since(df, now - days * DAY)).isEmpty():
            return recent
    return df


def get_history_before(df: DataFrame, since: int, depth: int) -> DataFrame:
    """Return rows before `since`, including the last `depth` for each pair active from then on.

    If the table is not partitioned by date, return all rows before `since`.
    """
    is_history = F.col("dep_ts") < since
    lacks_history = (F.count_if(is_history) < depth) & (F.count_if(~is_history) > 0)
    for days in _LOOKBACK_DAYS if DATE in df.columns else ():
        recent = filter_departures_since(df, since - days * DAY)
        if (
            recent.groupBy(*PAIR_KEY)
            .agg(lacks_history.alias("lacking"))
            .filter("lacking")
            .isEmpty()
        ):
            return recent.filter(is_history)
    return df.filter(is_history)
