"""Reports on gaps in the daily series and on the staleness and error of forward-filled rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    lag,
    lead,
    sort_array,
    when,
)

from ratewright.functions.dates import month_key
from ratewright.functions.money import floor_midpoint, from_cents, to_cents
from ratewright.operators.medians import median_bounds_by_counting, array_median_bounds
from ratewright.operators.series import (
    expand_and_forward_fill,
    max_date_subquery,
    with_span_days,
)
from ratewright.plans.models import (
    blend_rates_in_cents,
    forward_fill_cents,
    get_latest_vendor_rates,
)
from ratewright.schemas import LANDING_KEY, LONG, SERIES_KEY

# A rate forward-filled for more than this many days is stale.
MAX_AGE_DAYS = 7


def fill_per_vendor(landing: DataFrame) -> DataFrame:
    """Forward-fill each vendor's rates to the table's max date, for comparison on any date."""
    rates_df = landing.select(*LANDING_KEY, "rate_usd")
    end_date = max_date_subquery(landing, "rate_date")
    filled_df = expand_and_forward_fill(
        rates_df, [*SERIES_KEY, "vendor_code"], "rate_date", end_date
    )
    return filled_df.select(
        *LANDING_KEY,
        when(col("age") == 0, col("rate_usd")).alias("rate_usd"),
        col("rate_usd").alias("filled_rate"),
        col("age").cast(LONG).alias("days_since_observation"),
    )


def gap_runs(landing: DataFrame) -> DataFrame:
    """Return each run of forward-filled days with the blended rates before and after it.

    ``next_rate`` is null if the gap is still open.
    """
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("rate_date")
    blended_df = blend_rates_in_cents(landing).withColumn(
        "next_cents", lead("cents").over(date_window)
    )
    spans_df = with_span_days(
        blended_df, SERIES_KEY, "rate_date", max_date_subquery(landing, "rate_date")
    )
    gap_days = col("span_days") - 1
    return spans_df.filter(gap_days > 0).select(
        *SERIES_KEY,
        date_add("rate_date", 1).alias("gap_start"),
        date_add("rate_date", gap_days).alias("gap_end"),
        gap_days.cast(LONG).alias("gap_days"),
        from_cents(col("cents")).alias("carried_rate"),
        from_cents(col("next_cents")).alias("next_rate"),
    )


def series_freshness(landing: DataFrame, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Return each series' date range, latest rate and vendors, and a staleness flag.

    Only aggregates are shuffled: a bitmask of observed days per month and each vendor's latest rate.
    """
    day_bit = expr("shiftleft(1L, dayofmonth(rate_date))")
    coverage_df = (
        landing.groupBy(*SERIES_KEY, month_key(col("rate_date")))
        .agg(F.min("rate_date").alias("first_date"), bit_or(day_bit).alias("days"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("first_date").alias("first_date"),
            F.sum(bit_count("days")).alias("observed_days"),
        )
    )
    latest_df = (
        get_latest_vendor_rates(landing)
        .withColumn(
            "last_date", F.max("rate_date").over(Window.partitionBy(*SERIES_KEY))
        )
        .filter(col("rate_date") == col("last_date"))
        .groupBy(*SERIES_KEY, "last_date")
        .agg(
            sort_array(collect_list(to_cents(col("rate_usd")))).alias("rates"),
            sort_array(collect_list("vendor_code")).alias("last_vendors"),
        )
    )
    age = datediff(max_date_subquery(landing, "rate_date"), "last_date").cast(LONG)
    return coverage_df.join(latest_df, list(SERIES_KEY)).select(
        *SERIES_KEY,
        "first_date",
        "last_date",
        "observed_days",
        from_cents(floor_midpoint(*array_median_bounds(col("rates")))).alias(
            "current_rate"
        ),
        "last_vendors",
        age.alias("days_since_observation"),
        (age > max_age_days).alias("is_stale"),
    )


def daily_fill_rates(landing: DataFrame, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Compute the share of forward-filled fact rows and the age of rates per day and band."""
    age = col("age")
    return (
        forward_fill_cents(landing)
        .groupBy("rate_date", "duration_band")
        .agg(
            count("*").alias("series"),
            count_if(age > 0).alias("filled_series"),
            count_if(age > max_age_days).alias("stale_series"),
            (count_if(age > 0) / count("*")).alias("filled_share"),
            avg(age).alias("mean_age"),
        )
    )


def fill_error_by_age(landing: DataFrame) -> DataFrame:
    """Compute the mean and median absolute forward-fill error per band and age in days.

    The error is the difference in dollars between a blended rate and the next observed one.
    """
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("rate_date")
    error = col("error")
    errors_df = blend_rates_in_cents(landing).select(
        "duration_band",
        datediff("rate_date", lag("rate_date").over(date_window))
        .cast(LONG)
        .alias("age_days"),
        F.abs(col("cents") - lag("cents").over(date_window)).alias("error"),
    )
    group_keys = ["duration_band", "age_days"]
    return median_bounds_by_counting(
        errors_df.filter(error.isNotNull()), group_keys, error, {"total": error}
    ).select(
        *group_keys,
        col("row_count").alias("pair_count"),
        (col("total") / col("row_count") / 100).alias("mean_error"),
        ((col("low") + col("high")) / 200).alias("median_error"),
    )
