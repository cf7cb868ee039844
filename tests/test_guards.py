"""Tests for warehouse integrity: write locking, landing constraints, live views and safe exports."""

import datetime as dt
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, lit, nullif, rand

from ratewright.filesystem import Location
from ratewright.functions.dates import timestamp_literal
from ratewright.plans import aliases, models
from ratewright.plans.build import build_marts
from ratewright.plans.export import export_marts
from ratewright.plans.ingest import ingest
from ratewright.plans.refresh import refresh_fact
from ratewright.sinks.claims import WriteLock
from ratewright.sinks.keyed import ConstraintError, KeyedTable
from ratewright.sinks.versions import ConcurrentWriteError
from ratewright.sinks.warehouse import Warehouse
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    dying_in,
    make_landing_df,
    make_property_list_df,
    collect_tuples,
    write_files,
)

HEADER = "property_code,rate_date,duration_band,rate_usd"
CORRECTION = {"feed_corrections.csv": [HEADER, "P1,2024-03-01,1N,75"]}


def fail_on_read(df):
    """Return a DataFrame that fails any Spark job evaluating its rows."""
    return df.filter(assert_true(rand() > 1, "deliberate failure").isNull())


def test_corrections_do_not_rewrite_other_vendor_partitions(spark, warehouse, tmp_path):
    warehouse.landing.upsert(
        make_landing_df(spark, ("ALDER", "P1", 1, 70), ("a/b=c", "P1", 1, 71))
    )
    other_vendor_files = set(warehouse.landing.read().inputFiles())
    warehouse.landing.upsert(
        make_landing_df(spark, ("DOGWOOD", "P1", 1, 72), ("DOGWOOD", "P2", 1, 73))
    )
    ingest(warehouse, write_files(tmp_path / "in", CORRECTION))
    assert len(other_vendor_files) == 2 and other_vendor_files < set(
        warehouse.landing.read().inputFiles()
    )
    assert sorted(row.rate_usd for row in warehouse.landing.read().collect()) == [
        70,
        71,
        73,
        75,
    ]


@pytest.mark.parametrize(
    "write", [KeyedTable.upsert, KeyedTable.replace, KeyedTable.insert]
)
def test_landing_rejects_duplicate_keys_and_nulls(spark, warehouse, write):
    valid_df = make_landing_df(spark, ("A", "P2", 1, 50))
    with pytest.raises(ConstraintError, match="repeated keys: 1"):
        write(
            warehouse.landing,
            make_landing_df(spark, ("A", "P1", 1, 100), ("A", "P1", 1, 200)),
        )
    with pytest.raises(ConstraintError, match="rows with a null: 1"):
        write(
            warehouse.landing,
            valid_df.withColumn("rate_usd", nullif("rate_usd", lit(50))),
        )
    assert not warehouse.landing.exists()
    write(warehouse.landing, valid_df)
    assert_same_rows(warehouse.landing.read(), valid_df)


def test_concurrent_upsert_is_rejected(spark, warehouse):
    first_df, second_df = (
        make_landing_df(spark, ("A", code, 1, 100)) for code in ("P1", "P2")
    )
    original_commit = KeyedTable._commit

    def commit_after_concurrent_upsert(*args):
        with pytest.raises(ConcurrentWriteError):
            Warehouse.at(spark, warehouse.path).landing.upsert(second_df)
        original_commit(*args)

    with patch.object(KeyedTable, "_commit", commit_after_concurrent_upsert):
        warehouse.landing.upsert(first_df)
    warehouse.landing.upsert(second_df)
    assert_same_rows(warehouse.landing.read(), first_df.union(second_df))


def test_stale_write_lock_blocks_ingest_until_unlocked(spark, warehouse, tmp_path):
    delivery = write_files(tmp_path / "in", CORRECTION)
    with WriteLock(Location(spark, warehouse.path)).held():
        with pytest.raises(ConcurrentWriteError, match="unlock"):
            ingest(warehouse, delivery)
        assert not warehouse.landing.exists()
        warehouse.unlock()
        ingest(warehouse, delivery)
    assert warehouse.landing.read().count() == 1


def test_views_reflect_landing_updates_and_failed_overwrites_preserve_data(
    spark, warehouse, tmp_path
):
    warehouse.landing.upsert(make_landing_df(spark, ("A", "P1", 1, 100)))
    build_marts(
        warehouse, properties=make_property_list_df(spark, ("P1", "Bay Inn", "M", 1))
    )
    for day in (3, 5):
        Warehouse.at(spark, warehouse.path).landing.upsert(
            make_landing_df(spark, ("A", "P1", day, 100))
        )
    views = "staging", "daily_rates_filled", "fct_daily_rates"
    assert [spark.table(name).count() for name in views] == [3, 5, 1]

    export_dir = tmp_path / "exports"
    export_marts(warehouse, str(export_dir))
    refresh_fact(warehouse)
    assert spark.table("fct_daily_rates").count() == 5
    with pytest.raises(Exception, match="deliberate failure"):
        warehouse.dim_property.replace(fail_on_read(warehouse.dim_property.read()))
    failing_read = patch.object(
        KeyedTable, "read", return_value=fail_on_read(warehouse.fact.read())
    )
    with failing_read, pytest.raises(Exception, match="deliberate failure"):
        export_marts(warehouse, str(export_dir))
    assert spark.table("dim_property").count() == 1
    assert pq.read_table(export_dir / "fct_daily_rates").num_rows == 1
    assert {path.name for path in Path(export_dir).iterdir()} == warehouse.marts.keys()


def test_merge_aliases_is_restartable_and_idempotent(spark, warehouse):
    properties_df = make_property_list_df(
        spark, *((code, "Inn", "M", 1) for code in ("P1", "P2", "p2"))
    )
    ambiguous_row = ("A", "P-2", 1, 5)
    canonical_row = ("A", "P1", 1, 10)
    min_alias_row = ("A", "P 1", 2, 21)
    rows = [
        ambiguous_row,
        canonical_row,
        ("A", "p1", 1, 11),
        min_alias_row,
        ("A", "p1", 2, 22),
        ("A", "P1", 3, 30),
    ]
    next_day = timestamp_literal(LOADED_AT + dt.timedelta(1))
    latest_df = make_landing_df(spark, ("A", "p1", 3, 31)).withColumn(
        "loaded_at", next_day
    )
    warehouse.landing.upsert(make_landing_df(spark, *rows).union(latest_df))
    refresh_fact(warehouse)

    with dying_in(aliases, "_repair_series"):
        aliases.merge_aliases(warehouse, properties_df)
    assert_same_rows(
        aliases.merge_aliases(warehouse, properties_df), [("p1", "P1"), ("P 1", "P1")]
    )
    merged = sorted(
        collect_tuples(warehouse.landing.read().select("property_code", "rate_usd"))
    )
    assert merged == [("P-2", 5), ("P1", 10), ("P1", 21), ("P1", 31)]
    assert_same_rows(
        warehouse.fact.read(), models.fct_daily_rates(warehouse.landing.read())
    )
    assert aliases.merge_aliases(warehouse, properties_df).isEmpty()
    assert {row.alias_code for row in warehouse.code_aliases.read().collect()} == {
        "p1",
        "P 1",
    }
