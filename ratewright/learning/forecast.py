"""Forecast each series from its recent level and its property's weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    desc,
    exp,
    explode,
    first,
    get,
    lit,
    max_by,
    median,
    row_number,
    sequence,
    when,
)

from ratewright.functions.dates import date_literal
from ratewright.functions.money import from_cents
from ratewright.learning.seasonality import with_weekday_effect
from ratewright.plans.models import (
    PROPERTY_PARTITION_KEYS,
    blend_rates,
    blend_rates_in_cents,
)
from ratewright.schemas import CELL_KEY, SERIES_KEY

HORIZON_DAYS = 14
# Lookback windows, in observations; the level is the mean of their medians. The short window
# tracks a repricing, while the long one dampens temporary spikes such as an ongoing festival.
_SMOOTHING_DAYS = (3, 14)


def forecast(
    landing: DataFrame, origin: Column, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each series' ``forecast_rate`` for the days after ``origin`` from rows up to that date.

    Series with no recent positive rate fall back to ``carried_rate``, the latest blended rate.
    """
    history_df = blend_rates_in_cents(
        landing.filter(col("rate_date") <= origin), PROPERTY_PARTITION_KEYS
    )
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("rate_date"))
    unbounded_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_levels = [
        median(when(col("recency") <= lookback, col("level")))
        for lookback in _SMOOTHING_DAYS
    ]
    weekday_effects = (
        F.max(when(F.weekday("rate_date") == weekday, col("weekday_effect"))).over(
            unbounded_window
        )
        for weekday in range(7)
    )
    daily_df = with_weekday_effect(history_df).withColumns(
        {
            "recency": row_number().over(recency_window),
            "effects": array(*weekday_effects),
        }
    )
    # The median aggregation re-sorts its input, so filter to the required rows first.
    recent_df = daily_df.filter(col("recency") <= max(_SMOOTHING_DAYS))
    fitted_df = recent_df.groupBy(*SERIES_KEY).agg(
        from_cents(max_by("cents", "rate_date")).alias("carried_rate"),
        (sum(median_levels) / len(median_levels)).alias("level"),
        first("effects").alias("effects"),
    )
    step = explode(sequence(lit(1), lit(horizon_days)))
    future_df = fitted_df.withColumn("step", step).withColumn(
        "rate_date", date_add(origin, "step")
    )
    weekday_effect = coalesce(get("effects", F.weekday("rate_date")), lit(0.0))
    rate = coalesce(
        exp(col("level") + weekday_effect) / 100, col("carried_rate").cast("double")
    )
    return future_df.select(*CELL_KEY, "carried_rate", rate.alias("forecast_rate"))


def outlook(landing: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the days after the table's latest date using its full history."""
    return forecast(landing, _latest_date(landing), horizon_days)


def backtest_forecast(
    landing: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the last ``horizon_days`` from earlier rows and join ``actual_rate`` where observed."""
    origin = date_sub(_latest_date(landing), horizon_days)
    actual_df = blend_rates(
        landing.filter(col("rate_date") > origin), partition_by=CELL_KEY
    )
    return (
        forecast(landing, origin, horizon_days)
        .join(actual_df, list(CELL_KEY), "left")
        .select(
            *CELL_KEY,
            "carried_rate",
            col("observed_rate").alias("actual_rate"),
            "forecast_rate"
        )
    )


def _latest_date(landing: DataFrame) -> Column:
    """Return the maximum ``rate_date`` as a literal to enable predicate pushdown."""
    return date_literal(landing.agg(F.max("rate_date")).first()[0])
