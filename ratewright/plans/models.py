"""Star schema models, defined as DataFrame transformations."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofweek,
    max_by,
    month,
    quarter,
    when,
    year,
)

from ratewright.functions.dates import date_key, date_literal, is_weekend, month_key
from ratewright.functions.money import floor_midpoint, from_cents, to_cents
from ratewright.operators.frames import create_local_df
from ratewright.operators.latest import keep_latest_per_key
from ratewright.operators.medians import median_bounds_by_sorting
from ratewright.operators.series import (
    expand_and_forward_fill,
    date_spine,
    densify,
    first_day,
    max_date_subquery,
)
from ratewright.schemas import (
    BAND_LABELS,
    CELL_KEY,
    DIM_DATE_SCHEMA,
    DIM_DURATION_BAND_SCHEMA,
    FACT_SCHEMA,
    LANDING_SCHEMA,
    LONG,
    VENDOR_CELL_KEY,
    ONE_NIGHT_BAND,
    PROPERTIES_SCHEMA,
    SERIES_KEY,
)
from ratewright.sizing import partitioned

# Minimum room counts for the Large and Mid size tiers.
LARGE_TIER_MIN_ROOMS = 300
MID_TIER_MIN_ROOMS = 150

PROPERTY_PARTITION_KEYS = ("property_code",)


def stage_landing(landing: DataFrame) -> DataFrame:
    """Select the landing schema's columns and cast them to their declared types."""
    return landing.select(*staging_columns())


def staging_columns() -> list[Column]:
    return [col(field.name).cast(field.dataType) for field in LANDING_SCHEMA]


def blend_rates_in_cents(
    landing: DataFrame,
    partition_by: Sequence[str] = SERIES_KEY,
    row_count: int | None = None,
) -> DataFrame:
    """Return the median vendor rate in whole ``cents`` and the ``vendor_count`` per observed cell.

    This is the only shuffle in the daily fact. The result is partitioned by ``partition_by`` and
    sorted by cell, so downstream windows, aggregations and joins on those columns need no further
    shuffle. Landing is unique per vendor and cell, so a series has at most vendors * days rows.

    The partition count scales with the input, which is counted unless an approximate
    ``row_count`` is given.
    """
    rates = landing.select(*CELL_KEY, to_cents(col("rate_usd")).alias("cents"))
    rates = partitioned(
        rates, partition_by, landing.count() if row_count is None else row_count
    )
    return median_bounds_by_sorting(rates, CELL_KEY, "cents").select(
        *CELL_KEY,
        floor_midpoint(col("low"), col("high")).alias("cents"),
        col("row_count").alias("vendor_count"),
    )


def blend_rates(
    landing: DataFrame,
    partition_by: Sequence[str] = SERIES_KEY,
    row_count: int | None = None,
) -> DataFrame:
    """Return the median vendor rate, floored to the cent, and the vendor count per observed cell.

    Unlike the mean, the median is robust to an outlier from a single vendor.
    """
    observed_rate = from_cents(col("cents")).alias("observed_rate")
    blended_rates = blend_rates_in_cents(landing, partition_by, row_count)
    return blended_rates.select(*CELL_KEY, observed_rate, "vendor_count")


def blend_one_night_cents(landing: DataFrame) -> DataFrame:
    """Apply ``blend_rates_in_cents`` to the one-night band, a proxy for property price level."""
    return blend_rates_in_cents(
        landing.filter(col("duration_band") == ONE_NIGHT_BAND), PROPERTY_PARTITION_KEYS
    )


def forward_fill_cents(
    landing: DataFrame, partition_by: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return each cell's forward-filled ``cents`` and their ``age`` for downstream calculations."""
    blended_rates = blend_rates_in_cents(landing, partition_by).drop("vendor_count")
    return expand_and_forward_fill(
        blended_rates, SERIES_KEY, "rate_date", max_date_subquery(landing, "rate_date")
    )


def build_dense_grid(landing: DataFrame) -> DataFrame:
    """Expand every observed series to the table's full date range, leaving missing rates null."""
    start = first_day(landing, "rate_date")
    end = max_date_subquery(landing, "rate_date")
    grid = densify(blend_rates(landing), SERIES_KEY, "rate_date", start, end)
    return grid.fillna({"vendor_count": 0})


def forward_fill_blended_rates(
    blended_rates: DataFrame, end: Column, since: Column | None = None
) -> DataFrame:
    """Forward-fill blended rates to ``end``, adding a gap-fill flag and days since observation."""
    is_observed = col("age") == 0
    return expand_and_forward_fill(
        blended_rates, SERIES_KEY, "rate_date", end, since
    ).select(
        *CELL_KEY,
        when(is_observed, col("observed_rate")).alias("observed_rate"),
        col("observed_rate").alias("filled_rate"),
        (~is_observed).alias("is_gap_filled"),
        col("age").cast(LONG).alias("days_since_observation"),
        when(is_observed, col("vendor_count")).otherwise(0).alias("vendor_count"),
    )


def get_latest_vendor_rates(landing: DataFrame) -> DataFrame:
    """Return each vendor's latest rate per series, including all rows of the series' last date."""
    return landing.groupBy(*SERIES_KEY, "vendor_code").agg(
        F.max("rate_date").alias("rate_date"),
        max_by("rate_usd", "rate_date").alias("rate_usd"),
    )


def get_effective_rows(landing: DataFrame, since: Column) -> DataFrame:
    """Return the rows from ``since`` onward plus each vendor's latest earlier rate per series.

    These are enough to compute the daily rates from ``since`` onward. The remaining history is
    dropped before the shuffle, without sorting.
    """
    is_recent = col("rate_date") >= since
    rates = landing.select(*VENDOR_CELL_KEY, "rate_usd")
    return rates.filter(is_recent).unionByName(
        get_latest_vendor_rates(rates.filter(~is_recent))
    )


def estimate_effective_row_count(landing: DataFrame, since: Column) -> int:
    """Estimate the size of ``get_effective_rows``, assuming as many earlier rows as recent ones."""
    return 2 * landing.filter(col("rate_date") >= since).count()


def daily_rates_filled(landing: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Forward-fill each series daily from its first observation to the table's latest date.

    With ``since``, return only dates from then onward; their values still reflect all history.
    """
    end = max_date_subquery(landing, "rate_date")
    if since is None:
        return forward_fill_blended_rates(blend_rates(landing), end)
    start = date_literal(since)
    blended_rates = blend_rates(
        get_effective_rows(landing, start),
        row_count=estimate_effective_row_count(landing, start),
    )
    return forward_fill_blended_rates(blended_rates, end, start)


def to_fact_rows(filled_rates: DataFrame) -> DataFrame:
    """Add the date dimension key to filled daily rates and select the fact columns."""
    return filled_rates.withColumn("date_key", date_key(col("rate_date"))).select(
        *FACT_SCHEMA.names
    )


def fct_daily_rates(landing: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Build the daily fact from landing, optionally limited to dates from ``since`` onward."""
    return to_fact_rows(daily_rates_filled(landing, since))


def dim_date(landing: DataFrame) -> DataFrame:
    """Build the date dimension over landing's date range. Weeks start on Sunday (day 0)."""
    rate_date = col("rate_date")
    calendar = date_spine(landing, "rate_date").select(
        date_key(rate_date).alias("date_key"),
        rate_date.alias("date_actual"),
        year(rate_date).alias("year"),
        quarter(rate_date).alias("quarter"),
        month(rate_date).alias("month"),
        date_format(rate_date, "MMMM").alias("month_name"),
        (dayofweek(rate_date) - 1).alias("day_of_week"),
        date_format(rate_date, "EEEE").alias("day_name"),
        is_weekend(rate_date).alias("is_weekend"),
        month_key(rate_date).alias("year_month_key"),
    )
    return calendar.to(DIM_DATE_SCHEMA)


def size_tier(rooms: Column) -> Column:
    """Classify a room count as Large, Mid or Small. A null count is Small."""
    return (
        when(rooms >= LARGE_TIER_MIN_ROOMS, "Large")
        .when(rooms >= MID_TIER_MIN_ROOMS, "Mid")
        .otherwise("Small")
    )


def dim_property(properties: DataFrame) -> DataFrame:
    """Add a size tier to each property record, keeping duplicates for the data quality checks."""
    return properties.select(
        *PROPERTIES_SCHEMA.names, size_tier(col("rooms")).alias("size_tier")
    )


def dim_duration_band(spark: SparkSession) -> DataFrame:
    """Return the four length-of-stay bands with their labels and sort order."""
    bands = [
        (*band_and_label, sort_order)
        for sort_order, band_and_label in enumerate(BAND_LABELS.items(), start=1)
    ]
    return create_local_df(spark, bands, DIM_DURATION_BAND_SCHEMA).coalesce(1)


def get_current_properties(property_list: DataFrame) -> DataFrame:
    """Return the last record for each non-null property code, so joins to it cannot fan out."""
    with_code = property_list.filter(col("property_code").isNotNull())
    return keep_latest_per_key(with_code, PROPERTY_PARTITION_KEYS, col("line_no")).drop(
        "line_no"
    )
