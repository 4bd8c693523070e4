"""Output tables with atomic, idempotent writes.

A table is a directory of numbered commits: `commit=0`, `commit=1` and so on. Each is written to a
hidden staging directory and renamed into place when complete. Existing commits are skipped, so
replaying a micro-batch is a no-op, and nothing is ever overwritten or deleted.
Like a streaming checkpoint, a table requires atomic renames and a single writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railbeat.sources.folders import Folder, cached

_COMMIT = "commit"
_MANIFEST = "_manifest.json"

# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
_ROW_INDEX_BITS = 33


class _Table:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self.file_format = file_format

    def commits(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        return sorted(map(int, self.folder.values(_COMMIT)))

    def last_commit(self, before: int | None = None) -> int | None:
        """Return the latest commit number (below `before`, if given), or None if there is none."""
        if before is not None and self.has(before - 1):
            return before - 1
        return max(
            (n for n in self.commits() if before is None or n < before), default=None
        )

    def exists(self, before: int | None = None) -> bool:
        """Return whether the table has any commit (numbered below `before`, if given)."""
        return self.last_commit(before) is not None

    def has(self, commit: int) -> bool:
        """Return whether the given commit has completed."""
        return self._folder_of(commit).exists()

    def next_commit(self) -> int:
        """Return the default number for the next commit."""
        return max(self.commits(), default=-1) + 1

    def _folder_of(self, commit: int) -> Folder:
        return self.folder / f"{_COMMIT}={commit}"

    def _write(
        self,
        df: DataFrame,
        commit: int | None,
        retained_partitions: Mapping[str, int],
        **metadata: int,
    ) -> int:
        commit = self.next_commit() if commit is None else commit
        commit_dir = self._folder_of(commit)
        if not commit_dir.exists():
            staging_dir = commit_dir.draft()
            df.write.save(
                staging_dir.path, self.file_format, partitionBy=self.partition_by
            )
            written_partitions = (
                staging_dir.values(self.partition_by) if self.partition_by else []
            )
            partitions = {
                **retained_partitions,
                **dict.fromkeys(written_partitions, commit),
            }
            manifest = {
                "schema": df.schema.jsonValue(),
                "partitions": partitions,
                **metadata,
            }
            staging_dir.write_text(_MANIFEST, json.dumps(manifest))
            staging_dir.publish_as(commit_dir)
        return commit

    def _manifest(self, commit: int | None) -> dict:
        if commit is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return json.loads(self.folder.read_text(f"{_COMMIT}={commit}/{_MANIFEST}"))

    def _load(self, manifest: dict, paths: list[str]) -> DataFrame:
        reader = self.folder.spark.read.option("basePath", self.folder.path)
        schema = StructType.fromJson(manifest["schema"])
        return reader.load(paths, self.file_format, schema).drop(_COMMIT)


class AppendTable(_Table):
    """An append-only table whose directory can be read directly with `spark.read`."""

    def append(self, df: DataFrame, commit: int | None = None) -> DataFrame:
        """Append `df` as `commit`, unless that commit exists, and return the commit's rows."""
        return self.read_commit(self._write(df, commit, {}))

    def read(self) -> DataFrame:
        """Read the rows of all commits."""
        return self._load(self._manifest(self.last_commit()), [self.folder.path])

    def read_commit(self, commit: int) -> DataFrame:
        """Read the rows added by a single commit."""
        return self._load(self._manifest(commit), [self._folder_of(commit).path])

    def append_with_ids(
        self, df: DataFrame, id_col: str, commit: int | None = None
    ) -> DataFrame:
        """Like `append`, but add consecutive IDs in `id_col` that continue the table's sequence."""
        commit = self.next_commit() if commit is None else commit
        if self.has(commit):
            return self.read_commit(commit)
        partition_id = F.shiftright(id_col, _ROW_INDEX_BITS)
        row_index = F.col(id_col) % (1 << _ROW_INDEX_BITS)
        with cached(
            df.withColumn(id_col, F.monotonically_increasing_id())
        ) as indexed_df:
            sizes = dict(indexed_df.groupBy(partition_id).count().collect())
            ordered_sizes = (
                sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)
            )
            *offsets, next_id = accumulate(
                ordered_sizes, initial=self._next_id(id_col, commit)
            )
            offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})")[
                partition_id
            ]
            self._write(
                indexed_df.withColumn(id_col, offset + row_index),
                commit,
                {},
                next_id=next_id,
            )
        return self.read_commit(commit)

    def _next_id(self, id_col: str, commit: int) -> int:
        """Return the next ID from the previous commit's manifest.

        Fall back to the maximum ID plus one if that commit's rows supplied their own IDs.
        """
        previous_commit = self.last_commit(before=commit)
        next_id = (
            1
            if previous_commit is None
            else self._manifest(previous_commit).get("next_id")
        )
        return next_id or (self.read().agg(F.max(id_col)).first()[0] or 0) + 1


class VersionedTable(_Table):
    """A table where each commit replaces all rows or, if partitioned, the partitions it writes."""

    def partitions(self, before: int | None = None) -> dict[str, int]:
        """Map each partition value to the commit that contains its rows."""
        commit = self.last_commit(before) if self.partition_by else None
        return {} if commit is None else self._manifest(commit)["partitions"]

    def write(
        self, df: DataFrame, commit: int | None = None, clear: Collection[str] = ()
    ) -> int:
        """Write a new version, unless `commit` exists, and return its number.

        `clear` lists partitions whose existing rows are dropped even if `df` has no rows for them.
        """
        retained_partitions = {
            value: n
            for value, n in self.partitions(commit).items()
            if value not in clear
        }
        return self._write(df, commit, retained_partitions)

    def replace(
        self, df: DataFrame, commit: int | None = None, clear: Collection[str] = ()
    ) -> DataFrame:
        """Like `write`, but return the table as of that version."""
        return self.read(before=self.write(df, commit, clear) + 1)

    def read(
        self, before: int | None = None, only: Collection | None = None
    ) -> DataFrame:
        """Read the current version, or the latest version before commit number `before`.

        `only` restricts the read to the given partition values and skips file listing for the rest.
        """
        manifest = self._manifest(commit := self.last_commit(before))
        selected_partitions = (
            manifest["partitions"] if only is None else set(map(str, only))
        )
        paths = [
            f"{self.folder.path}/{_COMMIT}={source_commit}/{self.partition_by}={value}"
            for value, source_commit in manifest["partitions"].items()
            if value in selected_partitions
        ]
        return self._load(
            manifest, paths if self.partition_by else [self._folder_of(commit).path]
        )

    def superseded(self) -> list[str]:
        """List commit directories unreferenced by the last two versions, for retention cleanup."""
        commits = self.commits()
        referenced = set(commits[-2:]).union(
            *(self.partitions(n + 1).values() for n in commits[-2:])
        )
        return [
            self._folder_of(commit).path
            for commit in commits
            if commit not in referenced
        ]


def union_with_stored(
    df: DataFrame, table: VersionedTable, before: int, only: Collection | None = None
) -> DataFrame:
    """Union `df` with the version of `table` preceding commit `before`, if there is one.

    `only` restricts which partitions are read. The result has the columns of `df`, with nulls for
    any that are missing from the table.
    """
    if not table.exists(before):
        return df
    stored_df = table.read(before, only)
    return df.unionByName(stored_df, allowMissingColumns=True).select(df.columns)
