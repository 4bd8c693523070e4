"""Helpers for comparing Spark results row by row with expected rows or DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from railbeat.sources.inputs import SCHEMAS, table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@dataclass(frozen=True)
class Result:
    """A job's output schema and rows, and the directory of its input tables."""

    data_dir: str
    dtypes: list[tuple[str, str]]
    rows: list[Row]

    @classmethod
    def of(cls, df: DataFrame, data_dir: str) -> Result:
        """Collect a job's result."""
        return cls(data_dir, df.dtypes, df.collect())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a connection with a view for each table in `data_dir`, single-file or commit-partitioned."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "commit=*" / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files), hive_partitioning=False).create_view(
                name
            )
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` against the tables in `data_dir` and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first and floats last, since their trailing digits may differ."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: Result, sql: str) -> None:
    """Assert that `result` has the same schema and rows as `sql` run against the same tables."""
    with connect_duckdb(result.data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(result.rows, expected.fetchall())
