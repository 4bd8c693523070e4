"""Readers for the corpus tables, each stored at `<data_dir>/<name>.parquet`.

- `documents`: `doc_id`, `text` and any metadata columns.
- `labels`: `doc_id` and 0/1 `quality` and `toxic` labels, for a subset of the documents.
- `benchmark`: `item_id` and `text` of the test items that must be excluded from training.
- `embeddings`: `vec_id`, `embedding` and `label`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.sources.inputs import repartition_if_small, table_path

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns.

    Also caps Arrow batches at 4 MB for the session, unless a limit is already set. Both the JVM and
    the Python workers hold several off-heap copies of a batch, and larger batches are no faster.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "4m")
    return spark.read.parquet(table_path(data_dir, name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across cores if the file is too small to split."""
    return repartition_if_small(
        table(spark, data_dir, "documents"), data_dir, "documents"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold`; false for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
