"""Base classes for streaming jobs that append to a sink or process micro-batches."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from railbeat.sources.folders import Folder, cached

# On local disk, the default checkpoint file manager spawns several processes per file and writes
# checksums in addition to the file system's own.
_LOCAL_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_WRITER_FILE = "writer.json"

# Serialize query startup so that one query cannot inherit another's temporary defaults.
_QUERY_START_LOCK = Lock()


@contextmanager
def _apply_query_defaults(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a starting query inherits them.

    Use one shuffle partition per core, because Spark cannot coalesce small partitions of state or
    cached data, and each partition adds files in every micro-batch.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    if Folder(spark, checkpoint).is_local():
        defaults |= _LOCAL_CHECKPOINT_CONFIG
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming query that stores its tables, and by default its checkpoint, under `path`."""

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, path: str, checkpoint: str | None = None
    ) -> None:
        self.spark, self.path = spark, path
        self.checkpoint = checkpoint or f"{path}/checkpoint"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which also determine source column pruning."""

    @abstractmethod
    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the prepared stream."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        `every` is the trigger interval, e.g. "30 seconds". If unset, the job stops once caught up.
        """
        writer = self.prepare(stream_df).writeStream.option(
            "checkpointLocation", self.checkpoint
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _QUERY_START_LOCK, _apply_query_defaults(self.spark, self.checkpoint):
            return self.attach_sink(
                writer.trigger(**trigger).outputMode(self.output_mode)
            ).start()


class AppendSinkJob(StreamJob):
    """Append a transformed stream to any Spark sink, by default Parquet files at `table_path`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        transform: Callable[[DataFrame], DataFrame],
        sink: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.table_path = f"{path}/table"
        self.transform, self.sink = transform, sink
        self.options = options or {"path": self.table_path}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.transform(stream_df)

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format(self.sink).options(**self.options)


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch as a DataFrame using `foreachBatch`.

    A batch writes to every table under one commit number and reads state only from earlier commits.
    Retries are therefore idempotent: they see the same state and run only the missing writes.
    Keeping state in tables allows partial aggregation before the shuffle, whereas a per-key state
    function would receive all rows for the busiest station at once.

    Batch IDs restart at 0 for each checkpoint, so the job records which checkpoint owns its tables.
    """

    @abstractmethod
    def process(self, batch_df: DataFrame, commit: int) -> None:
        """Process one micro-batch of the prepared stream."""

    def take_over(self) -> int:
        """Return the first commit for a checkpoint that replaces another. Raises by default."""
        raise RuntimeError(f"the tables in {self.path} belong to another checkpoint")

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        get_first_commit = cache(self._first_commit)
        return writer.foreachBatch(
            lambda df, batch_id: self._handle(df, get_first_commit() + batch_id)
        )

    def _handle(self, batch_df: DataFrame, commit: int) -> None:
        self.process(batch_df, commit)

    def _first_commit(self) -> int:
        """Return the commit number for batch 0, registering the query as the writer if new."""
        query_id = json.loads(
            Folder(self.spark, self.checkpoint).read_text("metadata")
        )["id"]
        writers_dir = Folder(self.spark, f"{self.path}/writers")
        generation_dirs = [
            writers_dir / f"turn={i}"
            for i in range(len(writers_dir.values("turn")) + 1)
        ]
        registered_writers = [
            json.loads(folder.read_text(_WRITER_FILE))
            for folder in generation_dirs[:-1]
        ]
        if registered_writers and registered_writers[-1]["query"] == query_id:
            return registered_writers[-1]["first_commit"]
        if any(writer["query"] == query_id for writer in registered_writers):
            raise RuntimeError(
                f"a newer checkpoint has taken over the tables in {self.path}"
            )

        first_commit = self.take_over() if registered_writers else 0
        staging_dir = generation_dirs[-1].draft()
        staging_dir.write_text(
            _WRITER_FILE, json.dumps({"query": query_id, "first_commit": first_commit})
        )
        staging_dir.publish_as(generation_dirs[-1])
        return first_commit


class AggregatingJob(MicroBatchJob):
    """A job whose micro-batches contain the updated groups of a streaming aggregation.

    Spark commits aggregation state only when a batch is evaluated, so every batch is fully
    materialized, even a retried one whose writes have all completed.
    """

    output_mode = "update"

    def _handle(self, batch_df: DataFrame, commit: int) -> None:
        with cached(batch_df):
            batch_df.count()
            self.process(batch_df, commit)
