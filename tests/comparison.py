"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from ledgerhound.sources.dataset import TABLES, get_table_path

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = get_table_path(data_dir, name)
        files = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.read_parquet(files).create_view(name)
    return connection


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect and sort the rows of a DataFrame, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and values match, allowing rounding error in doubles."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in relation.types]
        columns = list(
            zip(relation.columns, [SPARK_TYPES.get(dtype, dtype) for dtype in dtypes])
        )
        expected = sort_rows(relation.fetchall())
    assert df.dtypes == columns
    actual = collect_sorted_rows(df)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row
    assert len(actual) == len(expected)
