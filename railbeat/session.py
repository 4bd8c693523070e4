"""Spark sessions tuned for the jobs. These settings do not affect job results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.app.name": "railbeat",
    # Capturing an expression's call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Series blocks are small, so a task can hold many before using sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
}

_LOCAL_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+UseParallelGC "
        "-XX:ReservedCodeCacheSize=512m"
    ),
    # Departures compress so well that a few megabytes are enough to keep all cores busy.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def cluster_session() -> SparkSession:
    """Get or create the session for a job run by `spark-submit`, which sets the cluster config."""
    return SparkSession.builder.config(map=_COMMON_CONFIG).getOrCreate()


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session; `settings` override the defaults."""
    resource_config = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    config = {**_COMMON_CONFIG, **_LOCAL_CONFIG, **resource_config, **(settings or {})}
    return (
        SparkSession.builder.master(f"local[{cores}]").config(map=config).getOrCreate()
    )
