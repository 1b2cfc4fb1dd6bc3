"""Helpers for comparing query results regardless of row order."""

import math

import duckdb
import pyarrow as pa

from wellcycle.schema import TABLE_SCHEMAS


def run_duckdb(folder, sql):
    """Run a DuckDB query against the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            # Use a table rather than a view: Parquet statistics omit NaN, so DuckDB would optimize on wrong bounds.
            if name in sql:
                connection.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM '{folder}/{name}.parquet'"
                )
        return pa.table(connection.sql(sql))


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(a, b, tolerance):
    if a == b:
        return True
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return False


def as_dicts(table):
    """Convert a DataFrame or Arrow table to a list of dicts. Lists are returned unchanged."""
    if isinstance(table, list):
        return table
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def assert_same_rows(actual, expected, tolerance=1e-8):
    actual, expected = as_dicts(actual), as_dicts(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    approx_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float | list)
    }
    sort_columns = [name for name in actual[0] if name not in approx_columns]
    if len({tuple(row[name] for name in sort_columns) for row in expected}) < len(
        expected
    ):
        sort_columns += sorted(approx_columns)

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: _sort_key([row[name] for name in sort_columns])
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert (
            not mismatches
        ), f"at {[expected_row[name] for name in sort_columns if name not in approx_columns]}"


def assert_matches_sql(result, folder, sql, tolerance=1e-8):
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    actual = result.toArrow()
    expected = run_duckdb(folder, sql)
    assert actual.schema.names == expected.schema.names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected, tolerance)


def _normalize_type(dtype):
    return [_normalize_type(dtype.value_type)] if pa.types.is_list(dtype) else dtype
