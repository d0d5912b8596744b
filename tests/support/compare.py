"""Helpers for evaluating column expressions and comparing query results."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F


def evaluate_column_function(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples, sorted deterministically by value."""
    return sorted((tuple(row) for row in df.collect()), key=_row_sort_key)


def assert_rows_equal(df, expected):
    """Assert that the DataFrame's rows equal ``expected`` in any order, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, 1e-9, nan_ok=True) if type(v) is float else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns
    assert_rows_equal(df, expected_rows)
