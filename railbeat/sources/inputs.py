"""Schemas and readers for the input tables.

Each table is stored at `<data_dir>/<name>.parquet` as a single file, a directory of files, or a
partitioned directory like the one the ingest job writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railbeat.sources.dated import DATE
from railbeat.sources.folders import Folder

SCHEMAS = {
    "departures": """
        row_id BIGINT, payload_uri STRING, payload_time BIGINT, snapshot_ts BIGINT,
        station_uri STRING, stop_uri STRING, route_uri STRING, route_name STRING,
        dep_ts BIGINT, shape STRING, ingest_ts TIMESTAMP""",
    "snapshot_messages": """
        partition_id BIGINT, msg_offset BIGINT, broker_ts TIMESTAMP,
        msg_key BINARY, msg_value BINARY""",
    "feed_polls": """
        poll_id BIGINT, station_uri STRING, polled_at TIMESTAMP, status_code INT, body STRING""",
    "raw_snapshots": "archive_id BIGINT, raw_json STRING, ingest_ts TIMESTAMP",
    "report_requests": """
        request_id BIGINT, requested_at TIMESTAMP, endpoint STRING,
        station_arg STRING, route_arg STRING, lookback_min INT, threshold_min INT,
        z_limit DOUBLE, gap_factor DOUBLE, top_n INT""",
    "incident_reports": """
        report_id BIGINT, station_uri STRING, route_uri STRING,
        start_ts BIGINT, end_ts BIGINT, cause STRING""",
}

_SMALL_BYTES_PER_CORE = 4 << 20
_BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name`."""
    return f"{data_dir}/{name}.parquet"


def get_table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of the table's files in bytes."""
    return Folder(spark, table_path(data_dir, name)).size()


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes per micro-batch, sized for about two tasks per core."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table's declared columns, plus the date partition column if present."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    schema_columns = [field.split()[0] for field in SCHEMAS[name].split(",")]
    return df.select(
        [column for column in (*schema_columns, DATE) if column in df.columns]
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table's existing files, oldest first, then new files as they arrive."""
    options = {"maxBytesPerTrigger": batch_bytes(spark), "recursiveFileLookup": True}
    # The file source accepts a directory or a glob, and only a glob can also match a single file.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(glob_pattern)
    )


def repartition_if_small(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a small table to spread JSON parsing across all cores.

    JSON compresses so well that a file too small to split can take seconds to parse. Larger
    tables keep their input partitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        get_table_bytes(df.sparkSession, data_dir, name) < cores * _SMALL_BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small else df
