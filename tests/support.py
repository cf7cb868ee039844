"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import math
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from ratewright.operators.frames import create_local_df
from ratewright.schemas import LANDING_SCHEMA, PROPERTY_LIST_SCHEMA
from ratewright.session import run_concurrently
from tests.awkward_tables import SCHEMAS

LOADED_AT = dt.datetime(2024, 4, 1, 5)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_SPARK_TYPES["VARCHAR[]"] = "array<string>"


def march_date(day):
    """Return the date for a day number, where 1 is 2024-03-01; it may fall outside March."""
    return dt.date(2024, 2, 29) + dt.timedelta(day)


def make_landing_df(spark, *observations, band="1N"):
    """Build a landing DataFrame from (vendor, property, day of March, rate) tuples."""
    rows = [
        (vendor, code, march_date(day), band, Decimal(str(rate)), LOADED_AT)
        for vendor, code, day, rate in observations
    ]
    return create_local_df(spark, rows, LANDING_SCHEMA)


def make_property_list_df(spark, *properties):
    """Build a property list DataFrame from (code, name, market, rooms) tuples."""
    rows = [
        (line_no, code, name, market, market, rooms)
        for line_no, (code, name, market, rooms) in enumerate(properties, start=1)
    ]
    return create_local_df(spark, rows, PROPERTY_LIST_SCHEMA)


def make_df(spark, schema_ddl, *rows):
    """Build a DataFrame from a DDL schema string and row tuples."""
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def write_files(directory, files):
    """Write a mapping of file names to lines into a directory and return the directory path."""
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    directory.mkdir(exist_ok=True)
    return str(directory)


@contextmanager
def dying_in(owner, method):
    """Simulate an application crash when ``method`` is called, and assert that the block fails."""
    with patch.object(owner, method, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def read_stored_rows(data_dir, table):
    """Read a Parquet table's rows as tuples, without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB over the tables in ``data_dir`` and return the relation."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{Path(data_dir) / table}.parquet'"
        )
    return connection.sql(statement)


def assert_query_matches_sql(spark, query, statement, *data_dirs):
    """Run ``assert_matches_sql`` on each directory concurrently, in separate Spark sessions."""

    def compare(data_dir):
        assert_matches_sql(query(spark.newSession(), data_dir), data_dir, statement)

    run_concurrently(spark, *(partial(compare, data_dir) for data_dir in data_dirs))


def assert_matches_sql(df, data_dir, statement):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result."""
    expected = run_sql(data_dir, statement)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual, expected = (
        sorted(
            rows if isinstance(rows, list) else collect_tuples(rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    actual_counts = Counter(map(_row_sort_key, actual))
    expected_counts = Counter(map(_row_sort_key, expected))
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"
    for row, expected_row in zip(actual, expected, strict=True):
        float_pairs = (
            (a, b)
            for a, b in zip(row, expected_row, strict=True)
            if isinstance(a, float)
        )
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in float_pairs
        ), (row, expected_row)


def _row_sort_key(row):
    def format_value(value):
        if isinstance(value, float):
            return "~"
        return f"{value:.4f}" if isinstance(value, Decimal) else repr(value)

    return ", ".join(map(format_value, row))
