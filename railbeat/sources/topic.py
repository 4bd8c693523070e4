"""I/O for the snapshot message topic, backed by Kafka or a directory of Parquet files.

Both streaming sources use the `snapshot_messages` schema. Kafka requires Spark's
`spark-sql-kafka` connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.sources.inputs import SCHEMAS

Options = Mapping[str, str] | None

# This is a live feed, so start at the latest offsets and do not fail on expired records.
_CONSUMER_DEFAULTS = {"startingOffsets": "latest", "failOnDataLoss": "false"}
_PRODUCER_DEFAULTS = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}


def rename_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the `snapshot_messages` schema."""
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Select the `key` and `value` columns expected by the Kafka sink."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, options: Options = None
) -> DataFrame:
    """Stream records from a Kafka topic, passing `options` to the connector."""
    connection_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
    }
    reader_options = {**_CONSUMER_DEFAULTS, **connection_options, **(options or {})}
    return rename_kafka_columns(spark.readStream.load(format="kafka", **reader_options))


def build_producer_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Build Kafka sink options. Delivery is at-least-once: a retried task may send duplicates."""
    return {
        **_PRODUCER_DEFAULTS,
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
    }


def read_folder_stream(
    spark: SparkSession, path: str, options: Options = None
) -> DataFrame:
    """Stream records from Parquet files discovered recursively under `path`."""
    reader = spark.readStream.schema(SCHEMAS["snapshot_messages"])
    return reader.options(recursiveFileLookup="true", **(options or {})).parquet(path)
