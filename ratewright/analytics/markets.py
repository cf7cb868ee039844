"""Market-level rate reports.

The forward-filled series are partitioned by property, so joining the listings shuffles only the
listings. Market sizes can be heavily skewed, so medians are computed from counts per price and
large markets are ranked in price buckets.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    floor,
    grouping_id,
    lag,
    lit,
    log,
    median,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from ratewright.functions.dates import date_key, month_key
from ratewright.functions.money import floor_midpoint, from_cents
from ratewright.operators.medians import median_bounds_by_counting
from ratewright.operators.ranking import rank_in_groups, rank_by_range_partition
from ratewright.operators.series import (
    expand_and_forward_fill,
    max_date_subquery,
    merge_intervals,
)
from ratewright.plans.models import (
    PROPERTY_PARTITION_KEYS,
    blend_rates_in_cents,
    forward_fill_cents,
    get_current_properties,
    size_tier,
)
from ratewright.schemas import LONG, SERIES_KEY

# Maximum number of properties from one market to rank in a single task.
MAX_ROWS_PER_RANK_WINDOW = 100_000

_MARKET_DAY_KEYS = ("market_code", "duration_band", "rate_date")


def market_members(property_list: DataFrame) -> DataFrame:
    """Return ``market_code`` and ``rooms`` for each current property with a non-null market."""
    members_df = get_current_properties(property_list).filter(
        col("market_code").isNotNull()
    )
    return members_df.select("property_code", "market_code", "rooms")


def market_daily_rates(landing: DataFrame, property_list: DataFrame) -> DataFrame:
    """Compute median and room-weighted rates and observation counts per market, band and day."""
    cents = col("cents")
    rooms = when(col("rooms") > 0, col("rooms").cast("double"))
    sum_exprs = {
        "observed": (col("age") == 0).cast(LONG),
        "weight": rooms,
        "weighted": rooms * cents,
    }
    daily_df = _daily_rates_with_market(landing, property_list)
    return median_bounds_by_counting(
        daily_df, _MARKET_DAY_KEYS, cents, sum_exprs, landing.count()
    ).select(
        *_MARKET_DAY_KEYS,
        col("row_count").alias("properties"),
        col("observed").alias("observed_properties"),
        from_cents(floor_midpoint(col("low"), col("high"))).alias("median_rate"),
        (col("weighted") / col("weight") / 100).alias("room_weighted_rate"),
    )


def market_peak_periods(
    landing: DataFrame, property_list: DataFrame, factor: Decimal = Decimal("1.15")
) -> DataFrame:
    """Find runs of days on which a market's median rate exceeds ``factor`` times its baseline.

    The baseline is the median of the daily medians for that market and band.
    """
    market_band_keys = _MARKET_DAY_KEYS[:2]
    daily_df = _daily_rates_with_market(landing, property_list)
    median_bounds_df = median_bounds_by_counting(
        daily_df, _MARKET_DAY_KEYS, col("cents"), value_count=landing.count()
    )
    peaks_df = (
        median_bounds_df.withColumn("cents", floor_midpoint(col("low"), col("high")))
        .withColumn(
            "usual", floor(median("cents").over(Window.partitionBy(*market_band_keys)))
        )
        .filter(col("cents") > col("usual") * factor)
        .withColumns({"start_date": col("rate_date"), "end_date": col("rate_date")})
    )
    return merge_intervals(
        peaks_df,
        market_band_keys,
        "start_date",
        "end_date",
        lit(1),
        count("*").alias("peak_days"),
        from_cents(F.max("cents")).alias("top_rate"),
        from_cents(F.max("usual")).alias("usual_rate"),
    )


def market_position(
    landing: DataFrame,
    property_list: DataFrame,
    max_ranked_together: int = MAX_ROWS_PER_RANK_WINDOW,
) -> DataFrame:
    """Compute each property's daily price rank in its market and ratio to the competitor mean."""
    daily_df = _daily_rates_with_market(landing, property_list).drop("rooms", "age")
    market_sizes_df = (
        market_members(property_list)
        .groupBy("market_code")
        .agg(count("*").alias("size"))
    )
    large_markets_df = market_sizes_df.filter(col("size") > max_ranked_together)
    if large_markets_df.isEmpty():
        ranked_df = rank_in_groups(daily_df, _MARKET_DAY_KEYS, "cents")
    else:
        # Log prices span a range of about 1; larger markets split it into narrower buckets.
        price_bucket = floor(log("cents") * col("size") / max_ranked_together)
        with_size_df = daily_df.join(large_markets_df, "market_code", "left")
        ranked_df = rank_by_range_partition(
            with_size_df, _MARKET_DAY_KEYS, "cents", coalesce(price_bucket, lit(0))
        )

    competitor_count = col("group_rows") - 1
    mean_cents = try_divide(col("group_sum") - col("cents"), competitor_count)
    return ranked_df.select(
        date_key(col("rate_date")).alias("date_key"),
        *SERIES_KEY,
        "market_code",
        from_cents(col("cents")).alias("filled_rate"),
        competitor_count.alias("competitors"),
        col("rank").alias("price_rank"),
        (mean_cents / 100).alias("competitor_mean"),
        try_divide("cents", mean_cents).alias("rate_index"),
    )


def market_price_index(landing: DataFrame, property_list: DataFrame) -> DataFrame:
    """Compute a chained price index (base 100) per market.

    Each daily factor uses only series priced on both that day and the previous one, so the index
    does not jump when a new property or band appears.
    """
    log_cents = log("cents")
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("rate_date")
    blended_df = blend_rates_in_cents(landing, PROPERTY_PARTITION_KEYS).withColumn(
        "log_step", log_cents - log(lag("cents").over(date_window))
    )
    filled_df = expand_and_forward_fill(
        blended_df, SERIES_KEY, "rate_date", max_date_subquery(landing, "rate_date")
    )
    log_ratio = when(col("age") == 0, col("log_step")).when(col("cents") > 0, 0.0)
    factors_df = (
        filled_df.join(market_members(property_list), "property_code")
        .groupBy("market_code", "rate_date")
        .agg(
            count(log_ratio).alias("matched_series"),
            coalesce(avg(log_ratio), lit(0.0)).alias("log_factor"),
        )
    )
    cumulative_window = Window.partitionBy("market_code").orderBy("rate_date")
    return factors_df.select(
        "market_code",
        "rate_date",
        "matched_series",
        exp("log_factor").alias("daily_factor"),
        (100 * exp(F.sum("log_factor").over(cumulative_window))).alias("price_index"),
    )


def star_rollup(landing: DataFrame, property_list: DataFrame) -> DataFrame:
    """Roll up the fact table by month, band, market and size tier, with subtotals per ``depth``.

    Daily rows are pre-aggregated per series and month because the rollup multiplies its input rows.
    """
    rollup_cols = ("year_month_key", "duration_band", "market_code", "size_tier")
    monthly_df = (
        forward_fill_cents(landing, PROPERTY_PARTITION_KEYS)
        .groupBy(*SERIES_KEY, month_key(col("rate_date")).alias("year_month_key"))
        .agg(
            count("*").alias("days"),
            count_if(col("age") > 0).alias("filled_days"),
            F.sum("cents").cast(DecimalType(20, 0)).alias("cents"),
        )
    )
    properties_df = get_current_properties(property_list).withColumn(
        "size_tier", size_tier(col("rooms"))
    )
    measures = {
        "fact_rows": F.sum("days"),
        "gap_filled_rows": F.sum("filled_days"),
        "properties": count_distinct("property_code"),
        "mean_rate": F.sum("cents").cast("double") / F.sum("days") / 100,
    }
    depth = len(rollup_cols) - bit_count(grouping_id())
    return (
        monthly_df.join(properties_df, "property_code", "left")
        .rollup(*rollup_cols)
        .agg(
            depth.alias("depth"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("depth", *rollup_cols, *measures)
    )


def _daily_rates_with_market(landing: DataFrame, property_list: DataFrame) -> DataFrame:
    return forward_fill_cents(landing, PROPERTY_PARTITION_KEYS).join(
        market_members(property_list), "property_code"
    )
