"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from matflow.queries.equivalent_sql import equivalent_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def select(data_dir: str, query: str, *view_names: str) -> list[tuple]:
    """Run `query` in DuckDB, with the named reference queries registered as views."""
    connection = connect_duckdb(data_dir)
    for name in view_names:
        connection.execute(f"CREATE VIEW {name} AS {equivalent_sql(name)}")
    return connection.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small relative tolerance for doubles."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            (index, value)
            for index, value in enumerate(row)
            if isinstance(value, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-13)
        return left == right

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"\n{left}\nshould be\n{right}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `actual_df` has the same column names, types and rows as `query` run on the tables in `data_dir`."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(collect_rows(actual_df), expected.fetchall())
