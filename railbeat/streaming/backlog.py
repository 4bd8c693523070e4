"""Run a streaming job over a stored table, for backfills or testing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, inf
from uuid import uuid4

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.model import PAIR_KEY, RECORD_KEY
from railbeat.operators.sizing import estimate_task_count
from railbeat.sources.folders import Folder
from railbeat.sources.inputs import (
    batch_bytes,
    read_table,
    repartition_if_small,
    stream_table,
    get_table_bytes,
)
from railbeat.streaming.jobs import StreamJob

# Jobs cache and sort each micro-batch, so limit replay batches to this many tasks per core.
_BATCH_TASKS_PER_CORE = 4

# Each open file uses a few MB. At this many periods, a task falls back to sorting remaining rows.
_MAX_OPEN_PERIODS = 128


def estimate_batch_count(spark: SparkSession, data_dir: str, table: str) -> int:
    """Estimate the number of micro-batches from the table size, with a minimum of two."""
    return max(ceil(get_table_bytes(spark, data_dir, table) / batch_bytes(spark)), 2)


def compute_period_boundaries(
    df: DataFrame, arrival_col: str, num_periods: int
) -> list[int]:
    """Return the epoch seconds that split `arrival_col` into periods with similar row counts."""
    seconds_df = df.select(F.unix_seconds(arrival_col).alias("second"))
    probabilities = [i / num_periods for i in range(1, num_periods)]
    quantiles = (
        seconds_df.approxQuantile("second", probabilities, 0.05 / num_periods)
        if probabilities
        else []
    )
    return sorted({int(quantile) + 1 for quantile in quantiles})


def _with_period(
    df: DataFrame, arrival_col: str, boundaries: Sequence[int]
) -> DataFrame:
    if not boundaries:
        return df.withColumn("period", F.lit(0))
    bucketizer = Bucketizer(
        splits=[-inf, *boundaries, inf], inputCol="_second", outputCol="period"
    )
    return bucketizer.transform(
        df.withColumn("_second", F.unix_seconds(arrival_col))
    ).drop("_second")


def _write_unsorted(df: DataFrame, path: str, rows_per_file: int) -> None:
    """Write Parquet partitioned by `period`, using concurrent file writers to avoid a sort.

    Concurrent writers can only be enabled per session, which would affect writes in other threads.
    The write therefore runs in an isolated session with a copy of the caller's config.
    """
    spark = df.sparkSession
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        write_session.conf.set(key, value)
    write_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_PERIODS
    )
    view_name = f"backlog_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        view_df = write_session.table(
            f"{write_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        view_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            "period"
        ).parquet(path)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _write_period_files(
    df: DataFrame, period: Column, pending_dir: Folder, tasks: int
) -> None:
    """Write one partition directory per period, or a single empty one if the input is empty.

    Scan tasks are sized by compressed bytes, so they can read too many rows to sort or shuffle in
    memory. Input that spans multiple `tasks` is therefore written unsorted, in files small enough
    for a downstream task to read whole.
    """
    staging_dir = pending_dir.draft()
    bucketed_df = df.withColumn("period", period)
    if tasks > 1:
        num_files = max(
            tasks,
            _BATCH_TASKS_PER_CORE * pending_dir.spark.sparkContext.defaultParallelism,
        )
        _write_unsorted(bucketed_df, staging_dir.path, ceil(df.count() / num_files))
    else:
        bucketed_df.write.partitionBy("period").parquet(staging_dir.path)
    if not staging_dir.values("period"):
        df.drop("period").write.parquet((staging_dir / "period=0").path)
    staging_dir.publish_as(pending_dir)


def replay(
    df: DataFrame,
    period: Column,
    job: StreamJob,
    restart_midway: bool = False,
    tasks: int | None = None,
) -> None:
    """Replay `df` through a job, one micro-batch per integer `period` value, in ascending order.

    Periods are staged in the job's directory, so calling this again resumes an interrupted replay.
    `restart_midway` simulates an interruption by stopping and resuming the job once. In a
    workspace, which later applications cannot resume, the staged files are deleted on exit.
    `tasks` is the input size in tasks, and is estimated from `df` if omitted.
    """
    replay_dir = Folder(job.spark, f"{job.path}/replay")
    pending_dir = replay_dir / "waiting"
    source_dir = replay_dir / "arrived"
    if not pending_dir.exists():
        _write_period_files(df, period, pending_dir, tasks or estimate_task_count(df))
    source_dir.make()
    replay_dir.remove_at_exit()
    schema = df.drop("period").schema
    reader = job.spark.readStream.schema(schema).option("recursiveFileLookup", "true")

    def process_periods(periods: Sequence[str]) -> None:
        query = job.start(reader.parquet(source_dir.path), every="0 seconds")
        try:
            query.processAllAvailable()
            for value in periods:
                (pending_dir / f"period={value}").publish_as(source_dir / value)
                query.processAllAvailable()
        finally:
            query.stop()

    pending_periods = sorted(pending_dir.values("period"), key=int)
    restart_index = len(pending_periods) // 2 if restart_midway else 0
    if restart_index:
        process_periods(pending_periods[:restart_index])
    process_periods(pending_periods[restart_index:])


@dataclass(frozen=True)
class Backlog:
    """A streaming source over an input table's `columns`, with `arrival` as the ordering column."""

    table: str
    columns: Sequence[str]
    arrival: str
    holds_json: bool = False

    def in_any_order(
        self, job: StreamJob, data_dir: str, num_batches: int | None = None
    ) -> None:
        """Stream the table's files directly, or replay in arrival order if `num_batches` is set."""
        if num_batches:
            self.in_arrival_order(job, data_dir, num_batches)
        else:
            stream_df = stream_table(job.spark, data_dir, self.table)
            job.start(self._shaped(stream_df, data_dir)).awaitTermination()

    def in_arrival_order(
        self,
        job: StreamJob,
        data_dir: str,
        num_batches: int | None = None,
        restart_midway: bool = False,
    ) -> None:
        """Replay the table in arrival order. `num_batches` defaults to a size-based estimate."""
        df = read_table(job.spark, data_dir, self.table).select(*self.columns)
        num_tasks = estimate_task_count(df)
        tasks_per_batch = (
            _BATCH_TASKS_PER_CORE * job.spark.sparkContext.defaultParallelism
        )
        default_batches = max(
            estimate_batch_count(job.spark, data_dir, self.table),
            ceil(num_tasks / tasks_per_batch),
        )
        boundaries = compute_period_boundaries(
            df, self.arrival, num_batches or default_batches
        )
        df = _with_period(
            df if num_tasks > 1 else self._shaped(df, data_dir),
            self.arrival,
            boundaries,
        )
        replay(df, F.col("period").cast("int"), job, restart_midway, num_tasks)

    def _shaped(self, df: DataFrame, data_dir: str) -> DataFrame:
        df = df.select(*self.columns)
        return repartition_if_small(df, data_dir, self.table) if self.holds_json else df


TOPIC = Backlog(
    "snapshot_messages",
    (*RECORD_KEY, "broker_ts", "msg_value"),
    arrival="broker_ts",
    holds_json=True,
)
DEPARTURES = Backlog(
    "departures", ("row_id", *PAIR_KEY, "dep_ts", "ingest_ts"), arrival="ingest_ts"
)
