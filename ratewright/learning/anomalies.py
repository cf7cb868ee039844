"""Anomaly scores for landing rates, used to prioritise outliers for manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    dense_rank,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    size,
    sort_array,
    weekday,
    when,
)

from ratewright.analytics.vendors import with_peer_rate
from ratewright.functions.money import from_cents
from ratewright.operators.medians import array_median_bounds
from ratewright.plans.models import get_current_properties
from ratewright.schemas import LANDING_KEY, SERIES_KEY
from ratewright.scratch import materialize
from ratewright.session import run_concurrently

# Observations beyond the first at which a weekday, market or vendor effect gets half weight.
_SHRINKAGE_HALF_WEIGHT = 2
# Number of observed days on each side used to estimate a series' rolling level.
_NEIGHBOURING_DAYS = 7
# Converts median absolute deviation to standard deviation for normally distributed noise.
_MAD_TO_SIGMA = 1.4826
# Lower bound on the standard deviation of a series or vendor, in log space.
_MIN_SIGMA = 0.01
# Non-positive rates have no logarithm, so they are scored as this many cents.
_FLOOR_CENTS = 0.1


def anomaly_scores(landing: DataFrame, property_list: DataFrame) -> DataFrame:
    """Return each landing row with its ``expected_rate`` and three robust z-scores.

    ``history_score`` compares the rate with the value expected from its series, weekday and market.
    ``peer_score`` compares it with the other vendors after correcting for vendor bias, and is null
    if there are none. Both are signed. ``anomaly_score`` is the smaller absolute value, so neither
    a price change confirmed by other vendors nor a normal rate with an outlier peer scores highly.
    """
    rates = materialize(_seasonal_residuals(landing, property_list), "residuals")
    market_deviations, vendor_stats = run_concurrently(
        rates.sparkSession,
        lambda: materialize(_daily_market_deviations(rates), "market-moves"),
        lambda: materialize(_vendor_bias_and_noise(rates), "vendor-habits"),
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    log_error = col("surprise")
    market_adjusted = rates.join(
        market_deviations, ["market_code", "rate_date"], "left"
    ).withColumn("own_move", col("residual") - coalesce("market_move", lit(0.0)))
    scored = (
        _with_rolling_level(market_adjusted.repartition(*SERIES_KEY))
        .withColumn("surprise", col("own_move") - col("level"))
        .withColumn(
            "history_score",
            log_error / _robust_sigma(F.median(F.abs(log_error)).over(series_window)),
        )
        .join(vendor_stats, "vendor_code")
        .withColumn("peer_score", (col("peer_gap") - col("offset")) / col("noise"))
    )
    return scored.select(
        *LANDING_KEY,
        from_cents(col("cents")).alias("rate_usd"),
        (exp(_log(col("cents")) - log_error) / 100).alias("expected_rate"),
        "history_score",
        "peer_score",
        least(F.abs("history_score"), F.abs("peer_score")).alias("anomaly_score"),
    )


def _with_rolling_level(df: DataFrame) -> DataFrame:
    """Add ``level``, the rolling median of ``own_move``, excluding the current day."""
    day_no = dense_rank().over(Window.partitionBy(*SERIES_KEY).orderBy("rate_date"))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day_no")
    frames = series_window.rangeBetween(
        -_NEIGHBOURING_DAYS, -1
    ), series_window.rangeBetween(1, _NEIGHBOURING_DAYS)
    neighbour_values = sort_array(
        concat(*(collect_list("own_move").over(frame) for frame in frames))
    )
    low, high = array_median_bounds(col("around"))
    return (
        df.withColumn("day_no", day_no)
        .withColumn("around", neighbour_values)
        .withColumn("level", coalesce((low + high) / 2, lit(0.0)))
        .drop("day_no", "around")
    )


def _seasonal_residuals(landing: DataFrame, property_list: DataFrame) -> DataFrame:
    """Return each row's log residuals against its weekday-adjusted series median and its peers."""
    log_cents = _log(col("cents"))
    weekday_window = Window.partitionBy(*SERIES_KEY, weekday("rate_date"))
    series_median = F.median(log_cents).over(Window.partitionBy(*SERIES_KEY))
    day_count = size(collect_set("rate_date").over(weekday_window))
    weekday_effect = (
        F.median(log_cents).over(weekday_window) - series_median
    ) * _shrinkage_weight(day_count)
    markets = get_current_properties(property_list).select(
        "property_code", "market_code"
    )
    return (
        with_peer_rate(landing)
        .withColumn("residual", log_cents - series_median - weekday_effect)
        .join(markets, "property_code", "left")
        .select(
            *LANDING_KEY,
            "market_code",
            "cents",
            "residual",
            (log_cents - _log(col("peer_cents"))).alias("peer_gap"),
        )
    )


def _daily_market_deviations(rates: DataFrame) -> DataFrame:
    """Return the median of the properties' mean residuals per market and day, with shrinkage."""
    return (
        rates.filter(col("market_code").isNotNull())
        .groupBy("market_code", "rate_date", "property_code")
        .agg(avg("residual").alias("move"))
        .groupBy("market_code", "rate_date")
        .agg(
            (percentile_approx("move", 0.5) * _shrinkage_weight(count("*"))).alias(
                "market_move"
            )
        )
    )


def _vendor_bias_and_noise(rates: DataFrame) -> DataFrame:
    """Estimate each vendor's bias (``offset``) and spread (``noise``) relative to its peers."""
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    return (
        rates.groupBy("vendor_code")
        .agg(
            percentile_approx("peer_gap", [0.25, 0.5, 0.75], 1000).alias("quartiles"),
            _shrinkage_weight(count("peer_gap")).alias("trust"),
        )
        .select(
            "vendor_code",
            (median * col("trust")).alias("offset"),
            _robust_sigma((q3 - q1) / 2).alias("noise"),
        )
    )


def _shrinkage_weight(sample_size: Column) -> Column:
    """Return a weight rising from 0 for one observation, which may be the anomaly, towards 1."""
    dof_squared = F.pow(sample_size - 1, 2)
    return dof_squared / (dof_squared + _SHRINKAGE_HALF_WEIGHT**2)


def _log(cents: Column) -> Column:
    return log(when(cents <= 0, _FLOOR_CENTS).otherwise(cents))


def _robust_sigma(median_deviation: Column) -> Column:
    return greatest(median_deviation * _MAD_TO_SIGMA, lit(_MIN_SIGMA))
