"""Decompose rates into weekly seasonality and level, in log space so that both are relative."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lit, log, median, weekday

from ratewright.schemas import SERIES_KEY


def with_weekday_effect(daily_df: DataFrame) -> DataFrame:
    """Decompose the log of each cell's ``cents`` into ``weekday_effect`` and ``level``.

    The effect is the weekday's median deviation from a centered 7-day moving average, across all
    of a property's bands, so it is robust to festivals and outliers. Rows with null or non-positive
    ``cents`` get the effect but a null level. Input partitioned by property needs no shuffle.
    """
    log_cents = col("_log_cents")
    # Only SQL supports a range frame directly on a date, which avoids re-sorting ordered rows.
    moving_avg = expr(
        f"avg(_log_cents) OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY rate_date"
        " RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)"
    )
    weekday_window = Window.partitionBy("property_code", weekday("rate_date"))
    return (
        daily_df.withColumn("_log_cents", log("cents"))
        .withColumn("_swing", log_cents - moving_avg)
        .withColumn(
            "weekday_effect", coalesce(median("_swing").over(weekday_window), lit(0.0))
        )
        .withColumn("level", log_cents - col("weekday_effect"))
        .drop("_log_cents", "_swing")
    )
