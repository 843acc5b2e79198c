"""Helpers for comparing results and for building small inputs."""

import math
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from starwright.operators.skew import MIN_SLICE_ROWS_SETTING

# Treat every table as large, so that tests exercise the salting and slicing code paths used at cluster scale.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_ROWS_SETTING: "20",
}

# The extracts that jobs are tested against, mapped to their Spark session config overrides.
EXTRACT_SETTINGS = {
    "shop": {},
    "odd": {"spark.sql.session.timeZone": "America/New_York"},
    "odd_as_if_large": LARGE_DATA_SETTINGS,
    "empty": {},
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


@contextmanager
def settings(spark, values):
    """Override Spark session config within a ``with`` block, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@cache
def duck(folder):
    """Return a cached DuckDB connection with a view for each table in an extract."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def sort_rows(rows):
    """Return the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def rows_of(df, *columns):
    """Collect and sort a DataFrame's rows, optionally selecting a subset of columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_column(df, column):
    """Collect a column's values, preserving the DataFrame's row order."""
    return [row[column] for row in df.collect()]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_stored_rows(folder):
    """Count the rows in all Parquet files under a directory, including rows not live in the current snapshot."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def list_scratch_folders(spark):
    """Return the starwright scratch directories in the session's checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("starwright-*"))


def assert_matches_sql(df, sql, folder):
    """Assert that the DataFrame's columns, types and rows match the result of the DuckDB query on the extract."""
    expected = duck(folder).sql(sql)
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == list(
        zip(
            expected.columns,
            (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types),
        )
    )
    actual_rows = rows_of(df)
    expected_rows = sort_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def assert_count_within_tolerance(count, expected):
    """Assert that a random count is within five standard deviations of its expected value, plus a small margin."""
    assert abs(count - expected) <= 3 + 5 * math.sqrt(expected)
