"""Helpers for comparing results regardless of row order."""

import duckdb
import pytest

from fleetpulse.definitions import get_sql_definition
from tests.support.rows import TABLE_SCHEMAS


def sort_rows(rows):
    """Return rows as sorted tuples, using a null-safe key that tolerates float rounding errors."""

    def sort_key(row):
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(exact_values), [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(result_df, expected):
    """Assert that a DataFrame contains exactly the expected rows, including duplicates."""
    actual = sort_rows(result_df.collect())
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, 1e-9, nan_ok=True) if type(v) is float else v
                for v in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir, sql):
    """Run SQL in DuckDB against the tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_matches_sql_definition(result_df, query, data_dir):
    """Assert that a DataFrame matches the result of the query's SQL definition on ``data_dir``."""
    expected = run_sql(data_dir, get_sql_definition(query))
    columns = result_df.columns
    assert not expected or set(expected[0]) == set(
        columns
    ), f"unexpected columns {columns}"
    assert_rows(result_df, [[row[name] for name in columns] for row in expected])
