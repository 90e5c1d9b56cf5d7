"""Helpers for normalizing and comparing query results."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa

from editpulse.sources.capture import TABLE_SCHEMAS


def run_sql(data_dir, statement) -> pa.Table:
    """Run DuckDB SQL against the tables of a capture."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(statement))


def collect_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, preserving order, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row):
    def to_comparable(value):
        return (
            value is None,
            value.timestamp() if isinstance(value, datetime) else value,
        )

    # Use floats only as a tiebreaker, since rounding errors must not determine the order.
    return [
        to_comparable(0 if isinstance(value, float) else value) for value in row
    ], str(row)


def collect_sorted_rows(result) -> list[tuple]:
    """Collect the rows of a result in ascending order, nulls last."""
    return sorted(
        result if isinstance(result, list) else collect_rows(result), key=_sort_key
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that both tables have the same column names, types and rows."""
    assert actual.schema.names == expected.schema.names, actual.schema
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(actual, expected)


def list_parquet_files(directory) -> set[str]:
    """List Parquet files recursively. Spark gives every file it writes a unique name."""
    return {str(path) for path in directory.rglob("*.parquet")}
