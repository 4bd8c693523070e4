"""Main ingestion job: stream snapshot messages into the archive, departures and metrics tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railbeat.feed.messages import flatten, raw_archive
from railbeat.headways.metrics import numbered_metrics
from railbeat.headways.rolling import RollingConfig
from railbeat.model import PAIR_KEY, SUBWAY_SUFFIXES
from railbeat.sources.folders import cached
from railbeat.sources.tables import AppendTable
from railbeat.store import Store
from railbeat.streaming.jobs import MicroBatchJob


class Ingest(MicroBatchJob):
    """Append each micro-batch of topic records to the store at `path`.

    All three tables share one query and checkpoint, which keeps them consistent, and any write
    error fails the query. A query with a new checkpoint appends everything it reads to the store,
    after which the old checkpoint is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str | None = None,
        suffixes: Sequence[str] = SUBWAY_SUFFIXES,
    ) -> None:
        super().__init__(spark, path, checkpoint)
        self.store = Store(spark, path, suffixes)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return raw_archive(stream_df)

    def process(self, batch_df: DataFrame, commit: int) -> None:
        self.store.add(batch_df, commit)

    def take_over(self) -> int:
        return self.store.settle()


class PerBatchMetrics(MicroBatchJob):
    """Compute metrics for each micro-batch independently, without storing its departures.

    `labels` are additional grouping columns, which are included in the output.
    """

    def __init__(
        self, spark: SparkSession, path: str, labels: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path)
        self.labels = labels
        self.rolling = RollingConfig(by=(*labels, *PAIR_KEY))
        self.metrics = AppendTable(spark, f"{path}/metrics")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return flatten(stream_df, keep=self.labels).select(
            *self.rolling.by, "dep_ts", "snapshot_ts"
        )

    def process(self, batch_df: DataFrame, commit: int) -> None:
        with cached(batch_df):
            self.metrics.append(numbered_metrics(batch_df, self.rolling), commit)
