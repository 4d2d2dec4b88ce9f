"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Maps DuckDB types to Spark types. DuckDB widens integer sums to HUGEINT.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "HUGEINT": "bigint",
    "DOUBLE": "double",
    "DECIMAL": "decimal",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect the values of one column as a list."""
    return df.select(column_name).toArrow()[column_name].to_pylist()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def assert_same_multiset(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists have the same rows and duplicate counts, ignoring order."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_multiset(to_tuples(actual.toArrow()), to_tuples(expected.toArrow()))


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match DuckDB's result for ``sql`` on ``data_dir``."""
    with connect(data_dir) as connection:
        result = connection.execute(sql)
        assert [(name, dtype.partition("(")[0]) for name, dtype in actual.dtypes] == [
            (name, _SPARK_TYPES[str(dtype).partition("(")[0]])
            for name, dtype, *_ in result.description
        ]
        assert_same_multiset(to_tuples(actual.toArrow()), result.fetchall())
