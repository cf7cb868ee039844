"""Entry points that run each report with default settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.analytics import (
    competitors,
    gaps,
    markets,
    quotes,
    rates,
    sketches,
    vendors,
)
from ratewright.plans import validation
from ratewright.scratch import materialize
from ratewright.sources.feeds import ISO_FEED, read_normalised
from ratewright.sources.tables import read_landing, read_property_list


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill each vendor's rates to one row per day."""
    return gaps.fill_per_vendor(read_landing(spark, folder))


def gap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run of consecutive forward-filled days."""
    return gaps.gap_runs(read_landing(spark, folder))


def stale_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' current rate and its age."""
    return gaps.series_freshness(read_landing(spark, folder))


def daily_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of forward-filled fact rows per day."""
    return gaps.daily_fill_rates(read_landing(spark, folder))


def fill_error_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error of forward-filled rates by age."""
    return gaps.fill_error_by_age(read_landing(spark, folder))


def outlier_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Find landing rates that are outliers within their series."""
    return rates.outlier_rates(read_landing(spark, folder))


def weekend_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekend and weekday rates per series."""
    return rates.weekend_premium(read_landing(spark, folder))


def stay_length_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the four duration bands into columns per property and day."""
    return rates.stay_length_rates(read_landing(spark, folder))


def rolling_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling means and ranges of the forward-filled series."""
    return rates.rolling_rates(read_landing(spark, folder))


def top_rate_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest week-over-week changes per day and band."""
    return rates.top_rate_movers(read_landing(spark, folder))


def rate_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each series into periods with a stable price level."""
    return rates.rate_level_shifts(read_landing(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the arrival delay of each vendor's rows."""
    return vendors.late_arrival_profile(read_landing(spark, folder))


def vendor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vendor's daily coverage."""
    return vendors.vendor_coverage(read_landing(spark, folder))


def vendor_pair_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each pair of vendors on the cells that both report."""
    return vendors.vendor_pair_agreement(read_landing(spark, folder))


def vendor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each vendor with its peers by week."""
    return vendors.vendor_drift(read_landing(spark, folder))


def vendor_leave_one_out(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the impact of excluding each vendor from the fact table."""
    return vendors.vendor_leave_one_out(read_landing(spark, folder))


def quote_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return price versions with their validity periods."""
    return quotes.quote_history(_read_quotes(spark, folder))


def lead_time_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stay's latest price as of 0, 3 and 7 days before the stay."""
    return quotes.lead_time_rates(_read_quotes(spark, folder))


def market_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's daily rate per band."""
    return markets.market_daily_rates(*_read_landing_and_properties(spark, folder))


def market_peak_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of days on which a market's rates are well above its baseline."""
    return markets.market_peak_periods(*_read_landing_and_properties(spark, folder))


def market_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each property's daily rank and rate index in its market."""
    return markets.market_position(*_read_landing_and_properties(spark, folder))


def market_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a like-for-like price index per market."""
    return markets.market_price_index(*_read_landing_and_properties(spark, folder))


def star_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the star schema with subtotals."""
    return markets.star_rollup(*_read_landing_and_properties(spark, folder))


def closest_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each property's five most correlated competitors."""
    return competitors.closest_competitors(*_read_landing_and_properties(spark, folder))


def competitor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each market's properties into groups with correlated rates."""
    return competitors.competitor_groups(*_read_landing_and_properties(spark, folder))


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate rate quantiles per vendor, band and month."""
    return sketches.rate_quantiles(read_landing(spark, folder))


def approx_distinct_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct stays and properties per period from materialized daily sketches."""
    daily_summaries_df = materialize(
        sketches.daily_shop_summaries(_read_quotes(spark, folder)), "daily-summaries"
    )
    return sketches.estimate_distinct_by_period(daily_summaries_df)


def approx_vendor_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the coverage overlap for each pair of vendors."""
    return sketches.vendor_overlap(read_landing(spark, folder))


def approx_hot_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter properties among the timestamped feed's valid rows."""
    return sketches.find_hot_properties(
        validation.filter_valid_rows(read_normalised(spark, folder, ISO_FEED))
    )


def _read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return validation.quotes(ISO_FEED.read_table(spark, folder))


def _read_landing_and_properties(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_landing(spark, folder), read_property_list(spark, folder)
