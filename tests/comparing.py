"""Assertions that compare job output with expected rows or a SQL query, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB with every table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column contains none.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        else:
            assert left.equals(right), f"values differ in {field.name}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame matches the result of running ``sql`` in DuckDB."""
    assert_tables_equal(actual.toArrow(), run_sql(sql, data_dir))


def _sort_key(row: tuple) -> list:
    values = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in values]


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match the expected tuples, within floating-point tolerance."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    assert actual_rows == [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-11) if isinstance(v, float) else v
            for v in row
        )
        for row in sorted(expected, key=_sort_key)
    ]
