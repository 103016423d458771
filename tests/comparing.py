"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "varchar[]": "array<string>",
    "varchar": "string",
    "integer": "int",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for differences in summation order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        matches = [
            (
                math.isclose(a, b, rel_tol=1e-12)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        duckdb_schema = [
            (name, str(dtype).lower())
            for name, dtype, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
        ]
        assert df.dtypes == [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_schema
        ]
        assert_rows(df, connection.sql(sql).fetchall())
