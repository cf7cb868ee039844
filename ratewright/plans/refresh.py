"""Incremental fact table updates: lookback window refreshes and targeted repairs."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, least, lit, struct, when

from ratewright.functions.dates import date_literal, to_date_key, timestamp_literal
from ratewright.operators.frames import union_all
from ratewright.plans import models
from ratewright.schemas import (
    FACT_SCHEMA,
    FACT_CELL_KEY,
    FACT_KEY,
    FACT_MEASURES,
    SERIES_KEY,
)
from ratewright.scratch import materialize, stored
from ratewright.session import run_concurrently
from ratewright.sinks.warehouse import Warehouse, exclusive
from ratewright.sizing import is_large, repartition_if_large

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 7
# Fallback for the latest date when the fact table is empty.
EMPTY_FACT_DATE = dt.date(1900, 1, 1)
# Task size multiplier for history scans. These tasks keep only the latest vendor rates per series
# and do not sort, so covering more days per task reduces the number of shuffled rows.
_HISTORY_TASK_FACTOR = 8


def lookback_cutoff(
    latest_date: dt.date | None, lookback_days: int = LOOKBACK_DAYS
) -> dt.date:
    """Return the first date a refresh rewrites, relative to the latest fact date, not today."""
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    return dt.date.fromordinal(
        max((latest_date or EMPTY_FACT_DATE).toordinal() - lookback_days, 1)
    )


@exclusive
def refresh_fact(
    warehouse: Warehouse,
    landing: DataFrame | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> None:
    """Build the fact table from ``landing``: in full on the first run, then incrementally.

    Rows on or after the lookback cutoff are upserted. Earlier rows are left unchanged, even if
    late-arriving data affects them; see ``find_drift`` and ``backfill``. A failed refresh leaves
    the table unchanged, so a retry uses the same cutoff and ``run_no``.

    If ``landing`` is omitted, the warehouse's landing table is used. Its partitions before the
    cutoff are then read only if they were written since the last refresh.
    """
    fact = warehouse.fact
    source_df = landing
    metadata = {}
    if landing is None:
        source_df = warehouse.landing.read()
        metadata = {"landing_version": warehouse.landing.version()}
    if full_refresh or not fact.exists():
        log.info("building the whole fact")
        fact.replace(
            with_run_no(warehouse, models.fct_daily_rates(source_df)), metadata
        )
        return
    cutoff = lookback_cutoff(fact.latest_day(), lookback_days)
    log.info("refreshing the fact from %s on", cutoff)
    changed_periods = _changed_periods(warehouse, cutoff) if landing is None else None
    if changed_periods is None:
        fact_df = models.fct_daily_rates(source_df, cutoff)
    else:
        source_df = warehouse.landing.read_periods(changed_periods)
        fact_df = _build_incremental_window(warehouse, cutoff, changed_periods)
    with stored(
        warehouse.spark, fact_df, "window", source_df.count() // _HISTORY_TASK_FACTOR
    ) as window_df:
        fact.upsert(
            with_run_no(warehouse, window_df),
            note=metadata | {"current_from": str(cutoff)},
        )


@exclusive
def repair_fact(warehouse: Warehouse, landed: DataFrame) -> None:
    """Sync the fact table with the landing table after the ``landed`` rows were upserted.

    No lookback limit applies. If the fact table was correct before, it now matches a full rebuild.
    """
    if not warehouse.fact.exists():
        refresh_fact(warehouse)
        return
    recomputed_df, row_count = _recompute_affected_rows(warehouse, landed)
    with stored(warehouse.spark, recomputed_df, "repairs", row_count) as repairs_df:
        warehouse.fact.upsert(with_run_no(warehouse, repairs_df))


@exclusive
def repair_since(warehouse: Warehouse, loaded_since: dt.datetime) -> None:
    """Run ``repair_fact`` on rates loaded since a timestamp or dated after the latest fact date."""
    is_pending = col("loaded_at") >= timestamp_literal(loaded_since)
    is_pending |= col("rate_date") > date_literal(
        warehouse.fact.latest_day() or dt.date.min
    )
    repair_fact(warehouse, warehouse.landing.read().filter(is_pending))


@exclusive
def backfill(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Upsert ``corrections`` of any age and repair the fact table, including forward-filled days.

    Returns the inserted or updated fact rows, with their ``old_filled_rate``.
    """
    fact = warehouse.fact
    if not fact.exists():
        raise FileNotFoundError(
            f"{fact.path} has not been built, so there is nothing to repair"
        )
    with stored(warehouse.spark, corrections, "corrections") as corrections_df:
        warehouse.landing.upsert(corrections_df)
        existing_df = fact.read(since=_min_rate_date(corrections_df))
        recomputed_df, row_count = _recompute_affected_rows(warehouse, corrections_df)
        diff_df = _find_changed_rows(existing_df, recomputed_df)
        old_filled_rate = col("stored.filled_rate").alias("old_filled_rate")
        changed_df = diff_df.select(*FACT_SCHEMA.names, old_filled_rate)
        updates_df = materialize(changed_df, "fact-changes", row_count)
    fact.upsert(with_run_no(warehouse, updates_df))
    return updates_df


def find_drift(stored_fact: DataFrame, landing: DataFrame) -> DataFrame:
    """Return the rows that a full rebuild would insert (``missing``) or update (``changed``)."""
    return _find_changed_rows(stored_fact, models.fct_daily_rates(landing)).select(
        *FACT_KEY,
        when(col("stored").isNull(), "missing")
        .otherwise("changed")
        .alias("difference"),
        col("stored.filled_rate").alias("stored_rate"),
        col("filled_rate").alias("rebuilt_rate"),
        col("stored.vendor_count").alias("stored_vendors"),
        col("vendor_count").alias("rebuilt_vendors"),
    )


def with_run_no(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add a ``run_no`` column holding the fact table's next version number."""
    return df.withColumn("run_no", lit(warehouse.fact.version() + 1))


def _changed_periods(warehouse: Warehouse, cutoff: dt.date) -> set[int] | None:
    """Return the landing partitions written since fact rows from ``cutoff`` on were refreshed.

    Returns ``None`` if those rows cannot be reused: they were built from another source, precede
    the last refresh's cutoff, or may depend on rates that have since been deleted.
    """
    metadata = warehouse.fact.snapshot().note
    landing_snapshot = warehouse.landing.snapshot()
    processed_version = metadata.get("landing_version", -1)
    if processed_version < landing_snapshot.shrunk_at or metadata.get(
        "current_from", ""
    ) > str(cutoff):
        return None
    return landing_snapshot.periods(written_after=processed_version)


def _build_incremental_window(
    warehouse: Warehouse, cutoff: dt.date, changed_periods: set[int]
) -> DataFrame:
    """Build fact rows from ``cutoff`` on, using that day's stored rows for unchanged history."""
    landing = warehouse.landing
    start_date = date_literal(cutoff)
    # A blended rate can be reused as a vendor rate: the median of a single value is that value.
    seed_df = _get_blended_rates_as_of(warehouse, cutoff).withColumnRenamed(
        "observed_rate", "rate_usd"
    )
    seed_df = seed_df.filter(~landing.partitions.period().isin(list(changed_periods)))
    late_df = models.get_latest_vendor_rates(
        landing.read_periods(changed_periods).filter(col("rate_date") < start_date)
    )
    recent_df = landing.read(since=cutoff)
    rates_df = union_all(
        [recent_df, late_df, seed_df.filter(col("rate_date") < start_date)]
    )
    end_date = date_literal(landing.latest_day())
    blended_df = models.blend_rates(
        rates_df, row_count=models.estimate_effective_row_count(recent_df, start_date)
    )
    return models.to_fact_rows(
        models.forward_fill_blended_rates(blended_df, end_date, start_date)
    )


def _get_blended_rates_as_of(warehouse: Warehouse, as_of_date: dt.date) -> DataFrame:
    """Read each series' latest blended rate on or before ``as_of_date`` from the fact table."""
    age_days = col("days_since_observation").cast("int")
    return (
        warehouse.fact.read_periods([warehouse.fact.partitions.period_of(as_of_date)])
        .filter(col("date_key") == to_date_key(as_of_date))
        .select(
            *SERIES_KEY,
            date_sub(date_literal(as_of_date), age_days).alias("rate_date"),
            col("filled_rate").alias("observed_rate"),
            "vendor_count",
        )
    )


def _min_rate_date(landed: DataFrame) -> dt.date | None:
    return landed.agg(F.min("rate_date")).first()[0]


def _find_changed_rows(fact_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return new or changed rows of ``rebuilt_df``, with the existing measures in ``stored``."""
    existing_df = fact_df.select(*FACT_KEY, struct(*FACT_MEASURES).alias("stored"))
    is_unchanged = col("stored").eqNullSafe(struct(*FACT_MEASURES))
    row_count = fact_df.count()
    rebuilt_df, existing_df = (
        repartition_if_large(df, FACT_CELL_KEY, row_count)
        for df in (rebuilt_df, existing_df)
    )
    return rebuilt_df.join(existing_df, list(FACT_CELL_KEY), "left").filter(
        ~is_unchanged
    )


def _recompute_affected_rows(
    warehouse: Warehouse, landed: DataFrame
) -> tuple[DataFrame, int]:
    """Rebuild affected series from their earliest affected date and extend the rest to new dates.

    Returns the fact rows and the estimated number of input rates.
    """
    max_landing_date, max_fact_date, min_landed_date, landed_count = run_concurrently(
        warehouse.spark,
        warehouse.landing.latest_day,
        warehouse.fact.latest_day,
        lambda: _min_rate_date(landed),
        landed.count,
    )
    end_date = date_literal(max_landing_date)
    first_new_date = date_add(date_literal(max_fact_date), 1)

    affected_df = landed.groupBy(*SERIES_KEY).agg(
        least(F.min("rate_date"), first_new_date).alias("since")
    )
    landing = warehouse.landing.read()
    start_date = least(date_literal(min_landed_date), first_new_date)
    row_count = models.estimate_effective_row_count(landing, start_date)
    if is_large(warehouse.spark, landed_count):
        # Too large to broadcast. A shuffle hash join avoids sorting the history.
        affected_df = affected_df.hint("shuffle_hash")
    history_df = models.get_effective_rows(landing, start_date).join(
        affected_df, list(SERIES_KEY), "left_semi"
    )
    blended_df = models.blend_rates(history_df, row_count=row_count).join(
        affected_df, list(SERIES_KEY)
    )
    rebuilt_df = models.to_fact_rows(
        models.forward_fill_blended_rates(blended_df, end_date, col("since"))
    )
    if max_fact_date is None:
        return rebuilt_df, row_count

    # Unaffected series can be forward-filled from the fact table's latest date.
    unaffected_df = _get_blended_rates_as_of(warehouse, max_fact_date).join(
        affected_df, list(SERIES_KEY), "left_anti"
    )
    extended_df = models.to_fact_rows(
        models.forward_fill_blended_rates(unaffected_df, end_date, first_new_date)
    )
    return rebuilt_df.unionByName(extended_df), row_count
