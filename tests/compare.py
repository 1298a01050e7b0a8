"""Helpers for comparing Spark results against DuckDB."""

from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote

import duckdb
import pytest
from pyspark.sql import DataFrame

from feedlake.schemas import TABLES


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_scanned_rows(df: DataFrame, *columns) -> list[tuple]:
    """Apply ``collect_tuples`` to all rows in the Parquet files that the query plan scans."""
    return collect_tuples(
        df.sparkSession.read.parquet(*map(unquote, df.inputFiles())), *columns
    )


def _sort_key(row: dict) -> str:
    non_floats = (value for value in row.values() if not isinstance(value, float))
    return repr(
        [
            value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value
            for value in non_floats
        ]
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns match in order and rows match in any order, allowing for float rounding."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert list(actual_row) == list(expected_row)
        assert actual_row == {
            name: pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for name, value in expected_row.items()
        }
    assert len(actual) == len(expected)
