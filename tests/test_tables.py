"""Tests for table replace, upsert and append operations, including failed writes."""

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from ratewright.filesystem import Location
from ratewright.operators import frames
from ratewright.schemas import DATE, INT, TEXT, schema
from ratewright.sinks.keyed import KeyedTable
from ratewright.sinks.periods import DatePartitioner
from ratewright.sinks.tables import AppendLog
from tests.support import assert_same_rows, dying_in, make_df, march_date

TABLE_SCHEMA = schema(code=TEXT, day=DATE, price=INT)
FEBRUARY = march_date(-3)
MARCH = march_date(10)
APRIL = march_date(40)


@pytest.fixture(params=["month", "day"])
def table(spark, tmp_path, request):
    path = str(tmp_path / "a table")
    return KeyedTable(
        spark,
        path,
        TABLE_SCHEMA,
        ["code", "day"],
        DatePartitioner("day", request.param),
    )


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, TABLE_SCHEMA.toDDL(), *values)


def list_data_files(table, period):
    return set(Path(table.path).glob(f"*={period}*/*.parquet"))


def test_table_is_empty_before_first_write(table):
    assert not table.exists()
    assert table.read().schema == TABLE_SCHEMA
    assert table.read().isEmpty()
    assert table.latest_day() is None


def test_upsert_overwrites_matching_keys_and_rewrites_only_affected_partitions(
    table, rows
):
    unchanged_rows = [
        ("a", FEBRUARY, 1),
        ("a", march_date(2), 2),
        ("b", MARCH, 3),
        ("a", march_date(20), 4),
    ]
    table.upsert(rows(*unchanged_rows, ("a", MARCH, 5)))
    february_files = list_data_files(table, 202402)
    batch = [("a", MARCH, 6), ("c", MARCH, 7), ("a", APRIL, 8)]
    for _ in range(2):
        table.upsert(rows(*batch))
        assert_same_rows(table.read(), unchanged_rows + batch)
    assert february_files
    assert list_data_files(table, 202402) == february_files
    assert table.latest_day() == APRIL


def test_insert_does_not_rewrite_existing_files(table, rows):
    for price in (1, 2):
        table.upsert(rows(("a", MARCH, price)))
    files_before = set(table.read().inputFiles())
    table.insert(rows(("b", MARCH, 3), ("b", APRIL, 4)))
    assert files_before < set(table.read().inputFiles())
    assert_same_rows(table.read(), [("a", MARCH, 2), ("b", MARCH, 3), ("b", APRIL, 4)])


def test_large_batch_keys_are_not_broadcast(table, rows, monkeypatch, capsys):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 1)
    table.upsert(rows(("a", MARCH, 1), ("b", MARCH, 2)))
    matched_df = table.read_matching(rows(("b", MARCH, 0), ("c", MARCH, 0)))
    assert_same_rows(matched_df, [("b", MARCH, 2)])
    matched_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_upsert_key_matching_is_null_safe(table, rows):
    table.upsert(rows((None, None, 1), (None, MARCH, 2), ("a", None, 3)))
    table.upsert(rows((None, None, 4), (None, MARCH, 5)))
    assert_same_rows(table.read(), [(None, None, 4), (None, MARCH, 5), ("a", None, 3)])


def test_upsert_keeps_existing_row_with_higher_precedence(table, rows):
    table.upsert(rows(("a", MARCH, 5), ("a", MARCH, 1), ("b", MARCH, 5)), col("price"))
    table.upsert(rows(("a", MARCH, 4), ("b", MARCH, 7), ("b", MARCH, 6)), col("price"))
    assert_same_rows(table.read(), [("a", MARCH, 5), ("b", MARCH, 7)])


def test_replace_removes_all_existing_rows(table, rows):
    batches = (
        [("a", FEBRUARY, 1), ("a", MARCH, 1)],
        [("b", MARCH, 2)],
        [("c", APRIL, 3)],
        [],
    )
    for batch in batches:
        table.replace(rows(*batch))
        assert_same_rows(table.read(), batch)
    table.upsert(rows(("d", FEBRUARY, 4)))
    assert_same_rows(table.read(), [("d", FEBRUARY, 4)])


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_failed_write_leaves_table_unchanged(table, rows, write):
    table.upsert(rows(("a", MARCH, 1)))
    with dying_in(KeyedTable, "_commit"):
        write(table, rows(("a", MARCH, 2), ("a", APRIL, 2)))
    assert_same_rows(table.read(), [("a", MARCH, 1)])
    write(table, rows(("a", MARCH, 3)))
    assert_same_rows(table.read(), [("a", MARCH, 3)])
    assert table.version() == 2


def test_reads_have_snapshot_isolation(table, rows):
    table.upsert(rows(("a", MARCH, 1)))
    snapshot_df = table.read()
    table.upsert(rows(("a", MARCH, 2)))
    assert_same_rows(snapshot_df, [("a", MARCH, 1)])


def test_reading_recent_rows_prunes_earlier_partitions(table, rows):
    table.replace(
        rows(("a", FEBRUARY, 1), ("a", MARCH - dt.timedelta(1), 2), ("a", MARCH, 3))
    )
    for recent_df in (
        table.read(since=MARCH),
        table.read_matching(rows(("a", MARCH, 0))),
    ):
        assert_same_rows(recent_df, [("a", MARCH, 3)])
        assert not any("=202402" in file for file in recent_df.inputFiles())


def test_empty_batch_increments_version_without_changing_data_files(table, rows):
    table.upsert(rows(("a", MARCH, 1)))
    files_before = list_data_files(table, 2024)
    for version in range(2, 10):
        table.upsert(rows())
        assert table.version() == version
    assert list_data_files(table, 2024) == files_before
    assert_same_rows(table.read(), [("a", MARCH, 1)])


def test_read_rejects_mismatched_partition_grain(table, rows):
    table.upsert(rows(("a", MARCH, 1)))
    grain = table.partitions.grain
    with pytest.raises(ValueError, match=f"partitioned by {grain}"):
        replace(
            table,
            partitions=DatePartitioner("day", "day" if grain == "month" else "month"),
        ).read()


def test_append_is_idempotent_per_entry_id(spark, tmp_path, rows):
    log = AppendLog(spark, str(tmp_path / "log"), TABLE_SCHEMA)
    row = ("a", MARCH, 1)
    assert log.read().isEmpty()
    assert not log.holds("first")
    for entry_id in ("first", "second", "first"):
        log.append(rows(row, row), entry_id)
    assert log.holds("first")
    assert_same_rows(log.read(), [row] * 4)


def test_failed_append_is_not_visible_to_readers(spark, tmp_path, rows):
    log = AppendLog(spark, str(tmp_path / "a 100% log"), TABLE_SCHEMA)
    log.append(rows(("a", MARCH, 1)), "first")
    with dying_in(Location, "create"):
        log.append(rows(("b", MARCH, 2)), "second")
    assert not log.holds("second")
    assert_same_rows(log.read(), [("a", MARCH, 1)])


def test_append_rejects_path_traversal_in_entry_id(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="may hold only"):
        AppendLog(spark, str(tmp_path / "log"), TABLE_SCHEMA).append(
            rows(), "x/../../other"
        )
