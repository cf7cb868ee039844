"""Reports on each property's rates over time and by length of stay."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lag,
    least,
    lit,
    median,
    row_number,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import DecimalType

from ratewright.functions.dates import date_key, is_weekend
from ratewright.functions.money import from_cents, to_cents
from ratewright.operators.segmentation import segment_by_change_points
from ratewright.plans.models import (
    PROPERTY_PARTITION_KEYS,
    blend_rates_in_cents,
    forward_fill_cents,
)
from ratewright.schemas import BANDS, CELL_KEY, LANDING_KEY, LONG, SERIES_KEY

BAND_COLUMNS = dict(
    zip(BANDS, ("rate_1n", "rate_2_3n", "rate_4_6n", "rate_7n"), strict=True)
)

_HALF_CENT_DECIMAL = DecimalType(10, 3)
_QUARTER_CENT_DECIMAL = DecimalType(12, 4)


def outlier_rates(landing: DataFrame, spreads: int = 10) -> DataFrame:
    """Return rows more than ``spreads`` median absolute deviations from their series' median."""
    series_window = Window.partitionBy(*SERIES_KEY)
    abs_deviation = F.abs(col("cents") - col("median"))
    return (
        landing.select(*LANDING_KEY, to_cents(col("rate_usd")).alias("cents"))
        .withColumn("median", median("cents").over(series_window))
        .withColumn("spread", median(abs_deviation).over(series_window))
        .filter(abs_deviation > spreads * col("spread"))
        .select(
            *LANDING_KEY,
            from_cents(col("cents")).alias("rate_usd"),
            from_cents(col("median"), _QUARTER_CENT_DECIMAL).alias("series_median"),
            from_cents(col("spread"), _QUARTER_CENT_DECIMAL).alias("series_spread"),
        )
    )


def weekend_premium(landing: DataFrame) -> DataFrame:
    """Compare each series' median observed blended rate on weekends and weekdays."""
    weekend = is_weekend(col("rate_date"))
    weekend_cents = median(when(weekend, col("cents")))
    weekday_cents = median(when(~weekend, col("cents")))
    return (
        blend_rates_in_cents(landing)
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(weekend).alias("weekend_days"),
            count_if(~weekend).alias("weekday_days"),
            from_cents(weekend_cents, _HALF_CENT_DECIMAL).alias("weekend_rate"),
            from_cents(weekday_cents, _HALF_CENT_DECIMAL).alias("weekday_rate"),
            try_divide(weekend_cents, weekday_cents).alias("premium_ratio"),
        )
    )


def stay_length_rates(landing: DataFrame) -> DataFrame:
    """Pivot the four duration bands into columns per property and day.

    ``is_inverted`` flags rows where a longer stay has a higher nightly rate than a shorter one.
    """
    band = col("duration_band")
    pivot_exprs = (
        F.max(when(band == code, col("cents"))).alias(name)
        for code, name in BAND_COLUMNS.items()
    )
    pivoted_df = (
        forward_fill_cents(landing, PROPERTY_PARTITION_KEYS)
        .filter(band.isin(*BANDS))
        .groupBy("property_code", "rate_date")
        .agg(*pivot_exprs, count_if(col("age") > 0).cast("int").alias("filled_bands"))
    )
    rate_cols = list(BAND_COLUMNS.values())
    inversions = (
        col(longer) > col(shorter) for shorter, longer in combinations(rate_cols, 2)
    )
    return pivoted_df.select(
        "property_code",
        "rate_date",
        *(from_cents(col(name)).alias(name) for name in rate_cols),
        "filled_bands",
        try_divide(rate_cols[-1], rate_cols[0]).alias("long_stay_ratio"),
        greatest(lit(False), *inversions).alias("is_inverted"),
    )


def rolling_rates(landing: DataFrame) -> DataFrame:
    """Compute rolling 7- and 28-day statistics for each day of the forward-filled series."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("rate_date")
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    four_day_window = date_window.rowsBetween(-3, 0)
    # Spark re-evaluates a sliding window frame for every row. Differencing cumulative sums and
    # combining the min/max of four-day blocks gives the same results with far less work.
    daily_df = forward_fill_cents(landing).select(
        *CELL_KEY,
        "cents",
        row_number().over(date_window).alias("day_no"),
        F.sum("cents").over(cumulative_window).alias("cents_so_far"),
        count_if(col("age") == 0).over(cumulative_window).alias("observed_so_far"),
        F.min("cents").over(four_day_window).alias("block_low"),
        F.max("cents").over(four_day_window).alias("block_high"),
    )

    def rolling_sum(cumulative_col: str, window_days: int) -> Column:
        return col(cumulative_col) - lag(cumulative_col, window_days, 0).over(
            date_window
        )

    def rolling_mean(window_days: int) -> Column:
        return rolling_sum("cents_so_far", window_days) / (
            100 * least("day_no", lit(window_days))
        )

    def get_lagged_blocks(block_col: str) -> list[Column]:
        return [
            col(block_col),
            *(lag(block_col, offset).over(date_window) for offset in range(4, 28, 4)),
        ]

    return daily_df.select(
        date_key(col("rate_date")).alias("date_key"),
        *SERIES_KEY,
        rolling_mean(7).alias("mean_7d"),
        rolling_mean(28).alias("mean_28d"),
        from_cents(least(*get_lagged_blocks("block_low"))).alias("low_28d"),
        from_cents(greatest(*get_lagged_blocks("block_high"))).alias("high_28d"),
        rolling_sum("observed_so_far", 28).alias("observed_28d"),
        from_cents(lag("cents", 7).over(date_window)).alias("week_ago_rate"),
    )


def top_rate_movers(landing: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` largest week-over-week changes per day and band.

    Only blended rates observed exactly seven days apart are compared.
    """
    week_ago_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(unix_date("rate_date"))
        .rangeBetween(-7, -7)
    )
    change = col("cents") - col("week_ago_cents")
    rank_window = Window.partitionBy("rate_date", "duration_band").orderBy(
        F.abs(change).desc(), "property_code"
    )
    observed_rate = from_cents(col("cents"))
    week_ago_rate = from_cents(col("week_ago_cents"))
    return (
        blend_rates_in_cents(landing)
        .withColumn("week_ago_cents", F.max("cents").over(week_ago_window))
        .filter(change != 0)
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(col("mover_rank") <= top)
        .select(
            "rate_date",
            "duration_band",
            "mover_rank",
            "property_code",
            observed_rate.alias("observed_rate"),
            week_ago_rate.alias("week_ago_rate"),
            (observed_rate - week_ago_rate).alias("rate_change"),
        )
    )


def rate_level_shifts(
    landing: DataFrame, min_days: int = 14, min_gain: int = 2
) -> DataFrame:
    """Segment each series into periods of stable price using change point detection.

    Segment boundaries mark lasting price changes. A segment needs at least ``min_days`` observed
    days, and a split must reduce the total deviation of the blended rates from their segment
    medians by more than ``min_gain`` times the series' typical nightly rate.
    """
    blended_df = blend_rates_in_cents(landing)
    segments_df = segment_by_change_points(
        blended_df, SERIES_KEY, "rate_date", "cents", min_days, min_gain
    )
    return segments_df.select(
        *SERIES_KEY,
        col("first_day").alias("start_date"),
        col("last_day").alias("end_date"),
        col("length").cast(LONG).alias("observed_days"),
        from_cents(col("median"), _HALF_CENT_DECIMAL).alias("level_rate"),
    )
