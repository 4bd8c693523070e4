"""Hadoop file system helpers and temporary workspaces for jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Isolates this process's workspaces from those of other processes.
_PROCESS_SUBDIR = f"railbeat/{uuid.uuid4().hex}"


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._location)

    def is_local(self) -> bool:
        """Return whether the directory is on a local rather than a distributed file system."""
        return self._files.getUri().getScheme() == "file"

    def make(self) -> None:
        """Create the directory and its parents."""
        self._files.mkdirs(self._location)

    def size(self) -> int:
        """Return the total size of the directory's contents in bytes."""
        return self._files.getContentSummary(self._location).getLength()

    def values(self, key: str) -> list[str]:
        """List the values of `key=value` subdirectories; empty if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return [
            name.removeprefix(f"{key}=") for name in names if name.startswith(f"{key}=")
        ]

    def draft(self) -> Folder:
        """Return a unique sibling staging location that is hidden from Spark's readers."""
        return Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )

    def publish_as(self, target: Folder) -> None:
        """Atomically rename the directory to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit if it is in one of this process's workspaces."""
        if f"/{_PROCESS_SUBDIR}/" in self.path:
            self._files.deleteOnExit(self._location)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in the directory."""
        stream = self._files.create(self._location.suffix(f"/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from the directory."""
        stream = self._files.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share: `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="railbeat-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique workspace path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/{_PROCESS_SUBDIR}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a shared Parquet table to truncate lineage and survive executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning. It is kept until the
    application exits.
    """
    spark = rows.sparkSession
    staging_dir = Folder(spark, new_workspace_path(spark, "stage"))
    rows.write.parquet(staging_dir.path)
    staging_dir.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(staging_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a reused DataFrame, such as a micro-batch, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
