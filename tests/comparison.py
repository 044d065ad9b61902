"""Helpers to compare Spark and DuckDB results, ignoring row order and floating-point error."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from rubricate.sources.schemas import TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(query, data_dir))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-6
) -> None:
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert actual_row == expected_row or _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        normalized = [v.timestamp() if isinstance(v, datetime) else v for v in row]
        floats = [round(v, 4) for v in row if isinstance(v, float)]
        return repr(
            [n for n, v in zip(normalized, row) if not isinstance(v, float)]
        ), repr(floats)

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _close(list(actual.items()), list(expected.items()), tolerance)
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected
