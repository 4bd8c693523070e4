"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from railbeat.session import local_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session whose time zone is neither UTC nor the network's; results must not depend on it."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Asia/Kolkata",
        # Checksum files would double the number of small files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # On so few rows, the JVM's optimising JIT compiler takes more time than it saves.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map dataset names to input directories: the provided scale factors, edge cases and empty tables."""
    data_root = os.environ["TEST_DATA_DIR"]
    return {
        **{scale: f"{data_root}/{scale}" for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": awkward.write_tables(
            tmp_path_factory.mktemp("awkward"), awkward.tables()
        ),
        "empty": awkward.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
