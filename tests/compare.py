"""Helpers for comparing Spark results with DuckDB results."""

import math
from pathlib import Path

import duckdb

from lapsewatch.schema import TABLES

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the shop tables loaded and any other Parquet files registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE TABLE {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem not in TABLES:
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, allowing for floating-point summation error."""

    def sort_key(row):
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
        return left == right

    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(map(tuple, actual), key=sort_key),
        sorted(map(tuple, expected), key=sort_key),
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same schema and rows as the DuckDB query, and return the collected rows."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(rows := df.collect(), expected.fetchall())
    return rows
