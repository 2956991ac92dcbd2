"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "varchar[]": "array<string>",
}


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``directory``."""
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(directory: str, sql: str) -> list[tuple]:
    with connect_duckdb(directory) as connection:
        return connection.sql(sql).fetchall()


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows by their non-float values so that rounding errors cannot affect the order."""
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        _sort_rows(
            [
                tuple(row)
                for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
            ]
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result_df: DataFrame, directory: str, sql: str) -> None:
    """Assert that ``result_df`` has the same schema and rows as ``sql`` returns in DuckDB."""
    with connect_duckdb(directory) as connection:
        relation = connection.sql(sql)
        spark_types = [
            _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype)
            for dtype in (str(t).lower() for t in relation.types)
        ]
        expected_dtypes = list(zip(relation.columns, spark_types))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} is not {expected_dtypes}"
        assert_same_rows(result_df, relation.fetchall())
