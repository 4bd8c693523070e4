"""Incremental refresh of a stored metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbeat.headways.metrics import METRIC_KEYS, headway_metrics
from railbeat.headways.rolling import PER_PAIR
from railbeat.model import PAIR_KEY
from railbeat.operators.joins import join_null_safe, never_broadcast
from railbeat.operators.sizing import spread, task_count_for_rows
from railbeat.operators.skew import HotKeys
from railbeat.sources.dated import (
    DATE,
    collect_date_partitions,
    build_date_filter,
    with_date_partition,
)
from railbeat.sources.folders import materialize
from railbeat.sources.tables import VersionedTable

_PAIR_DAY_KEY = [*PAIR_KEY, DATE]
_OLD_HEADWAY_COL = "old_headway_mins"


def _find_days_to_refresh(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return each station-route pair's `stale` days and the lookback days they depend on.

    A day is stale if it receives new rows or starts within `PER_PAIR.depth` rows of the end of a
    day that does.
    """
    days = (
        stored.select(*_PAIR_DAY_KEY, F.lit(False).alias("new"))
        .unionByName(new_rows.select(*_PAIR_DAY_KEY, F.lit(True).alias("new")))
        .groupBy(_PAIR_DAY_KEY)
        .agg(F.count("*").alias("rows"), F.max("new").alias("new"))
    )
    asc_window = Window.partitionBy(*PAIR_KEY).orderBy(DATE)
    desc_window = Window.partitionBy(*PAIR_KEY).orderBy(F.desc(DATE))
    end = F.col("end")
    start = F.col("end") - F.col("rows")
    rows_since_new = start - F.max(F.when(F.col("new"), end)).over(asc_window)
    rows_until_stale = F.min(F.when(F.col("stale"), start)).over(desc_window) - end
    return (
        days.withColumn("end", F.sum("rows").over(asc_window))
        .withColumn("stale", rows_since_new < PER_PAIR.depth)
        .withColumn("needed", rows_until_stale < PER_PAIR.depth)
        .filter("needed")
        .select(*_PAIR_DAY_KEY, "stale")
    )


def refresh_metrics(table: VersionedTable, departures: DataFrame) -> DataFrame:
    """Refresh a date-partitioned metrics table with new departures and return its contents.

    Rows may arrive arbitrarily late; only the affected days are recomputed and rewritten. Rows
    already in the table are skipped, so the refresh is idempotent. `added_in` and `measured_in`
    record the commits that added and last computed each row, and `old_headway_mins` holds its
    previous headway.
    """
    commit = F.lit(table.next_commit())
    insert_columns = {
        "added_in": commit,
        "measured_in": commit,
        _OLD_HEADWAY_COL: F.lit(None).cast("double"),
    }
    incoming = with_date_partition(departures.select(*METRIC_KEYS)).withColumns(
        insert_columns
    )
    if not table.exists():
        return table.replace(headway_metrics(incoming))

    stored = table.read()
    existing = stored.filter(build_date_filter(collect_date_partitions(incoming)))
    num_tasks = task_count_for_rows(existing.count() + incoming.count())
    incoming, existing = (
        spread(df, num_tasks, "row_id") for df in (incoming, existing)
    )
    new_rows = materialize(
        incoming.join(never_broadcast(existing), "row_id", "left_anti")
    )
    days = materialize(_find_days_to_refresh(stored, new_rows))
    stale_by_date = dict(days.groupBy(DATE).agg(F.max("stale")).collect())
    if not stale_by_date:
        return stored

    update_columns = {"measured_in": commit, _OLD_HEADWAY_COL: F.col("headway_mins")}
    candidates = (
        stored.filter(build_date_filter(stale_by_date))
        .withColumns(update_columns)
        .select(new_rows.columns)
    )
    to_recompute = join_null_safe(candidates, days, _PAIR_DAY_KEY, "left_semi").union(
        new_rows
    )
    recomputed = headway_metrics(
        to_recompute, hot=HotKeys.find(candidates.union(new_rows), PAIR_KEY)
    )

    stale_days = days.filter("stale")
    to_rewrite = stored.filter(
        build_date_filter([day for day, stale in stale_by_date.items() if stale])
    )
    updated = join_null_safe(recomputed, stale_days, _PAIR_DAY_KEY, "left_semi")
    unaffected = join_null_safe(to_rewrite, stale_days, _PAIR_DAY_KEY, "left_anti")
    # Repartition the unaffected rows too, because the write sorts every task's rows by date.
    unaffected = spread(unaffected, task_count_for_rows(to_rewrite.count()), "row_id")
    return table.replace(updated.unionByName(unaffected))


def read_with_refresh_changes(table: VersionedTable) -> DataFrame:
    """Read the table with `is_new` and `old_headway_mins` describing the latest refresh.

    The first commit is the initial load and does not count as a refresh.
    """
    commit = max(table.last_commit(), 1)
    was_recomputed = F.col("measured_in") == commit
    old_headway = F.when(was_recomputed, F.col(_OLD_HEADWAY_COL)).otherwise(
        F.col("headway_mins")
    )
    return table.read().withColumns(
        {"is_new": F.col("added_in") == commit, _OLD_HEADWAY_COL: old_headway}
    )
