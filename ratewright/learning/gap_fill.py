"""Impute rates for unobserved days more accurately than a forward fill."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    datediff,
    desc,
    exp,
    last,
    lit,
    median,
    right,
    struct,
    try_divide,
    unix_date,
    when,
)

from ratewright.functions.money import from_cents
from ratewright.learning.seasonality import with_weekday_effect
from ratewright.plans.models import PROPERTY_PARTITION_KEYS, forward_fill_cents
from ratewright.schemas import CELL_KEY, SERIES_KEY

_HOLDOUT_INTERVAL_DAYS = 10


def estimate_gaps(daily_df: DataFrame) -> DataFrame:
    """Return the cells with null ``cents``, adding ``carried_rate`` and ``estimated_rate``.

    If other bands of the property were observed that day, their mean deviation is applied to the
    series' level. Otherwise the level is interpolated between the neighbouring observations. The
    weekday effect is then added back. Days before a series' first observation are excluded.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    property_day_window = Window.partitionBy("property_code", "rate_date")
    level = col("level")
    observation = when(level.isNotNull(), struct("rate_date", "level"))

    def last_non_null(value: Column, order_by: Column) -> Column:
        running_window = series_window.orderBy(order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return last(value, ignorenulls=True).over(running_window)

    windowed_df = (
        with_weekday_effect(daily_df)
        .withColumn("after", last_non_null(observation, desc("rate_date")))
        .withColumn("deviation", level - avg(level).over(series_window))
        .withColumn("property_move", avg("deviation").over(property_day_window))
        .withColumn("before", last_non_null(observation, asc("rate_date")))
        .withColumn("carried", last_non_null(col("cents"), asc("rate_date")))
        .withColumn(
            "band_level", median(level - col("property_move")).over(series_window)
        )
    )
    interpolation_weight = try_divide(
        datediff("rate_date", "before.rate_date"),
        datediff("after.rate_date", "before.rate_date"),
    )
    estimated_level = coalesce(
        col("band_level") + col("property_move"),
        col("before.level")
        + interpolation_weight * (col("after.level") - col("before.level")),
        col("before.level"),
    )
    estimated_cents = coalesce(
        exp(estimated_level + col("weekday_effect")), col("carried")
    )
    return windowed_df.filter(
        col("cents").isNull() & col("carried").isNotNull()
    ).select(
        *(name for name in daily_df.columns if name != "cents"),
        from_cents(col("carried")).alias("carried_rate"),
        (estimated_cents / 100).alias("estimated_rate"),
    )


def is_held_out() -> Column:
    """Flag every tenth day of a property as holdout, with an offset derived from its code."""
    day_offset = F.ascii(right("property_code", lit(1)))
    return (unix_date("rate_date") + day_offset) % _HOLDOUT_INTERVAL_DAYS == 0


def backtest_gap_fill(landing: DataFrame) -> DataFrame:
    """Impute real gaps and holdout days. Holdout rows also include their ``actual_rate``."""
    is_observed = col("age") == 0
    cents = col("cents")
    daily_df = forward_fill_cents(landing, PROPERTY_PARTITION_KEYS).select(
        *CELL_KEY,
        when(is_observed & ~is_held_out(), cents).alias("cents"),
        when(is_observed & is_held_out(), from_cents(cents)).alias("actual_rate"),
    )
    return estimate_gaps(daily_df).select(
        *CELL_KEY, "carried_rate", "actual_rate", "estimated_rate"
    )
