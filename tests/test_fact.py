"""Tests for rate blending, gap filling and incremental refresh of the fact table."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from ratewright.functions.dates import to_date_key, timestamp_literal
from ratewright.plans import models, refresh
from ratewright.sinks.keyed import KeyedTable
from ratewright.sinks.warehouse import Warehouse
from ratewright.sources.tables import read_landing
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    dying_in,
    make_landing_df,
    march_date,
    collect_tuples,
)

HISTORICAL_OBSERVATIONS = [("A", "P1", -9, 100), ("A", "P1", 5, 110)]
# After loading HISTORICAL_OBSERVATIONS, the lookback cutoff is day -2 (in February).
# To test the boundary, one late rate falls the day before the cutoff and one falls on it.
LATE_OBSERVATIONS = [
    ("A", "P1", -3, 120),
    ("A", "P2", -2, 50),
    ("A", "P3", -20, 30),
    ("A", "P1", 7, 130),
]


def read_stored_rates(warehouse, property_code, days, column="filled_rate"):
    fact_df = warehouse.fact.read(audit=True).filter(
        f"property_code = '{property_code}'"
    )
    values_by_date_key = dict(fact_df.select("date_key", column).collect())
    return [values_by_date_key.get(to_date_key(march_date(day))) for day in days]


def test_blends_vendors_by_median_and_forward_fills_gaps_with_flag_and_age(spark):
    landing_df = make_landing_df(
        spark,
        *[("A", "P1", 1, 100), ("B", "P1", 1, 104), ("C", "P1", 1, 300)],
        *[("A", "P1", 4, "110.01"), ("B", "P1", 4, "110.02")],
        *[("A", "P2", 3, 80), ("D", "P2", 5, "82.50")],
    )
    assert sorted(
        collect_tuples(models.daily_rates_filled(landing_df).drop("duration_band"))
    ) == [
        ("P1", march_date(1), 104, 104, False, 0, 3),
        ("P1", march_date(2), None, 104, True, 1, 0),
        ("P1", march_date(3), None, 104, True, 2, 0),
        ("P1", march_date(4), Decimal("110.01"), Decimal("110.01"), False, 0, 2),
        ("P1", march_date(5), None, Decimal("110.01"), True, 1, 0),
        ("P2", march_date(3), 80, 80, False, 0, 1),
        ("P2", march_date(4), None, 80, True, 1, 0),
        ("P2", march_date(5), 82.5, 82.5, False, 0, 1),
    ]


@pytest.mark.parametrize("day", [-200, -33, 1, 200])
def test_fact_built_since_a_date_uses_full_history(spark, awkward, day):
    landing_df = read_landing(spark, awkward)
    expected = models.fct_daily_rates(landing_df).filter(
        f"date_key >= {to_date_key(march_date(day))}"
    )
    assert_same_rows(
        models.fct_daily_rates(landing_df, since=march_date(day)), expected
    )


def test_lookback_cutoff_is_relative_to_latest_fact_date():
    assert refresh.lookback_cutoff(march_date(5)) == march_date(-2)
    assert refresh.lookback_cutoff(None) == dt.date(1899, 12, 25)
    with pytest.raises(ValueError, match="negative"):
        refresh.lookback_cutoff(march_date(5), -1)


@pytest.mark.parametrize("grain", ["month", "day"])
def test_refresh_rewrites_only_dates_on_or_after_cutoff(spark, tmp_path, grain):
    warehouse = Warehouse.at(spark, str(tmp_path), grain)
    refresh.refresh_fact(warehouse, make_landing_df(spark, *HISTORICAL_OBSERVATIONS))
    refresh.refresh_fact(
        warehouse, make_landing_df(spark, *HISTORICAL_OBSERVATIONS, *LATE_OBSERVATIONS)
    )
    assert read_stored_rates(warehouse, "P1", [-9, -3, -2, 5, 7]) == [
        100,
        100,
        120,
        110,
        130,
    ]
    assert read_stored_rates(warehouse, "P2", [-3, -2, 7]) == [None, 50, 50]
    assert read_stored_rates(warehouse, "P3", [-3, -2], "days_since_observation") == [
        None,
        18,
    ]


@pytest.mark.parametrize("setting", [{"lookback_days": 25}, {"full_refresh": True}])
def test_longer_lookback_or_full_refresh_removes_drift(spark, warehouse, setting):
    landing_df = make_landing_df(spark, *HISTORICAL_OBSERVATIONS, *LATE_OBSERVATIONS)
    refresh.refresh_fact(warehouse, make_landing_df(spark, *HISTORICAL_OBSERVATIONS))
    assert not refresh.find_drift(warehouse.fact.read(), landing_df).isEmpty()
    refresh.refresh_fact(warehouse, landing_df, **setting)
    assert refresh.find_drift(warehouse.fact.read(), landing_df).isEmpty()


def test_retried_refresh_reuses_cutoff_and_run_number(spark, warehouse):
    landing_df = make_landing_df(
        spark, *HISTORICAL_OBSERVATIONS, *LATE_OBSERVATIONS, ("A", "P1", 45, 140)
    )
    refresh.refresh_fact(warehouse, make_landing_df(spark, *HISTORICAL_OBSERVATIONS))
    with dying_in(KeyedTable, "_commit"):
        refresh.refresh_fact(warehouse, landing_df)
    refresh.refresh_fact(warehouse, landing_df)
    assert read_stored_rates(warehouse, "P1", [-3, -2, 45], "run_no") == [1, 2, 2]


def test_refresh_skips_unchanged_partitions_before_cutoff(spark, tmp_path):
    warehouse = Warehouse.at(spark, str(tmp_path), "day")
    historical_rows = [
        *HISTORICAL_OBSERVATIONS,
        ("A", "P4", -9, 40),
        ("B", "P4", -9, 50),
        ("A", "P5", -30, 10),
    ]
    late_rows = [*LATE_OBSERVATIONS, ("B", "P5", -30, 20), ("A", "P4", -25, 1)]
    warehouse.landing.upsert(make_landing_df(spark, *historical_rows))
    refresh.refresh_fact(warehouse)
    warehouse.landing.upsert(make_landing_df(spark, *late_rows))
    unchanged_files = list(
        Path(warehouse.landing.path).glob(f"*={to_date_key(march_date(-9))}*/*.parquet")
    )
    for file in unchanged_files:
        file.write_bytes(b"deliberately unreadable")
    refresh.refresh_fact(warehouse)
    expected = models.fct_daily_rates(
        make_landing_df(spark, *historical_rows, *late_rows), since=march_date(-2)
    )
    assert len(unchanged_files) == 2
    assert_same_rows(warehouse.fact.read(since=march_date(-2)), expected)


def test_late_arriving_rows_are_included_across_refreshes_with_varying_lookback(
    spark, warehouse
):
    batches = (
        HISTORICAL_OBSERVATIONS,
        LATE_OBSERVATIONS,
        [("A", "P1", 45, 1)],
        [],
        [("A", "P2", 46, 2)],
    )
    for batch, lookback_days in zip(batches, [7, 7, 7, 3, 60], strict=True):
        cutoff = refresh.lookback_cutoff(warehouse.fact.latest_day(), lookback_days)
        warehouse.landing.upsert(make_landing_df(spark, *batch))
        refresh.refresh_fact(warehouse, lookback_days=lookback_days)
        expected = models.fct_daily_rates(warehouse.landing.read(), since=cutoff)
        assert_same_rows(warehouse.fact.read(since=cutoff), expected)


def test_repair_matches_full_rebuild(spark, warehouse):
    warehouse.landing.upsert(
        make_landing_df(spark, *HISTORICAL_OBSERVATIONS, ("A", "P4", 2, 40))
    )
    refresh.refresh_fact(warehouse, warehouse.landing.read())
    next_day = LOADED_AT + dt.timedelta(1)
    late_df = make_landing_df(spark, *LATE_OBSERVATIONS).withColumn(
        "loaded_at", timestamp_literal(next_day)
    )
    warehouse.landing.upsert(late_df)
    refresh.repair_since(warehouse, next_day)
    assert_same_rows(
        warehouse.fact.read(), models.fct_daily_rates(warehouse.landing.read())
    )
    assert read_stored_rates(warehouse, "P4", [5, 6], "run_no") == [1, 2]


def test_repair_does_not_forward_fill_over_unprocessed_observations(spark, warehouse):
    refresh.refresh_fact(warehouse, make_landing_df(spark, *HISTORICAL_OBSERVATIONS))
    warehouse.landing.upsert(
        make_landing_df(spark, *HISTORICAL_OBSERVATIONS, ("A", "P1", 30, 140))
    )
    refresh.repair_since(warehouse, LOADED_AT + dt.timedelta(1))
    assert read_stored_rates(warehouse, "P1", [29, 30]) == [110, 140]


def test_backfill_propagates_correction_to_forward_filled_days(spark, warehouse):
    correction_df = make_landing_df(spark, ("A", "P1", -9, 99))
    with pytest.raises(FileNotFoundError):
        refresh.backfill(warehouse, correction_df)
    warehouse.landing.upsert(make_landing_df(spark, *HISTORICAL_OBSERVATIONS))
    refresh.refresh_fact(warehouse, warehouse.landing.read())
    changes_df = refresh.backfill(warehouse, correction_df)
    assert (
        collect_tuples(changes_df.select("old_filled_rate", "filled_rate"))
        == [(100, 99)] * 14
    )
    assert_same_rows(
        warehouse.fact.read(), models.fct_daily_rates(warehouse.landing.read())
    )
