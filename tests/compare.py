"""Helpers for comparing Spark results with DuckDB and pure Python reference results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from clickmart.sql_definitions import sql_definition

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement that may use the common table expressions of `clickstream.sql`."""
    return (
        connect(data_dir)
        .execute(f"WITH {sql_definition('clickstream')} {statement}")
        .fetchall()
    )


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the SQL definition `name`."""
    connection = connect(data_dir)
    expected = connection.sql(sql_definition(name))
    expected_dtypes = [
        (column, _SPARK_TYPES[str(dtype)])
        for column, dtype in zip(expected.columns, expected.types)
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"got {actual.dtypes}, expected {expected_dtypes}"
    assert_rows(actual, expected.fetchall())


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
