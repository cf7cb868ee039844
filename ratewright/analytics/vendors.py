"""Vendor coverage, contribution and agreement metrics.

Landing can be heavily skewed towards one vendor, so rows are compared within each cell
(``CELL_KEY``) and partially aggregated before they are shuffled by vendor.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    log,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from ratewright.functions.dates import week_start
from ratewright.functions.money import floor_midpoint, from_cents, to_cents
from ratewright.operators.medians import (
    median_bounds_by_counting,
    median_bounds_by_bucketing,
    array_median_bounds,
    array_median_bounds_excluding,
)
from ratewright.operators.series import (
    densify,
    first_day,
    max_date_subquery,
    with_span_days,
)
from ratewright.plans.refresh import LOOKBACK_DAYS
from ratewright.schemas import CELL_KEY, DATE, LONG, MONEY_TOTAL, SERIES_KEY
from ratewright.scratch import materialize

# Gives the first pass of the median ratio calculation a bucket width of about 0.006%.
_RATIO_BUCKETS_PER_LOG_UNIT = 2**14


def late_arrival_profile(
    landing: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each vendor's arrival lag distribution in days, for sizing the refresh lookback."""
    lag_days = (
        datediff(col("loaded_at").cast(DATE), "rate_date").cast(LONG).alias("lag_days")
    )
    vendor_window = Window.partitionBy("vendor_code")
    cumulative_share = F.sum("row_count").over(
        vendor_window.orderBy("lag_days")
    ) / F.sum("row_count").over(vendor_window)
    return (
        landing.groupBy("vendor_code", lag_days)
        .agg(count("*").alias("row_count"))
        .withColumn("cumulative_share", cumulative_share)
        .withColumn("beyond_lookback", col("lag_days") > lookback_days)
    )


def vendor_coverage(landing: DataFrame) -> DataFrame:
    """Return the cell count, exclusive cell count and coverage per vendor and calendar day."""
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("vendor_code")
    offers = (
        landing.select("vendor_code", *CELL_KEY)
        .repartition("property_code", "rate_date")
        .withColumns(
            {
                "is_first": lag("vendor_code").over(cell_window).isNull(),
                "is_last": lead("vendor_code").over(cell_window).isNull(),
            }
        )
    )
    per_property = offers.groupBy("vendor_code", "rate_date", "property_code").agg(
        count("*").alias("cells"),
        lit(1).alias("properties"),
        count_if(col("is_first") & col("is_last")).alias("sole_cells"),
        # Count each cell under its first vendor only, so the daily sum is the distinct cell count.
        count_if("is_first").alias("credited"),
    )
    count_columns = ["cells", "properties", "sole_cells", "credited"]
    per_day = per_property.groupBy("vendor_code", "rate_date").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    start = first_day(landing, "rate_date")
    end = max_date_subquery(landing, "rate_date")
    total_cells = F.sum("credited").over(Window.partitionBy("rate_date"))
    return (
        densify(per_day, ["vendor_code"], "rate_date", start, end)
        .fillna(0, count_columns)
        .withColumn("coverage", try_divide("cells", total_cells))
        .drop("credited")
    )


def vendor_pair_agreement(landing: DataFrame) -> DataFrame:
    """Compare each vendor pair on shared cells: how often each is higher, and the dollar gap.

    A cell has at most one offer per vendor regardless of table size. Gaps are counted by value in
    the task that generates them, so the exploded pairs are never shuffled.
    """
    offer = struct("vendor_code", "cents")
    cells = (
        _select_vendor_rates(landing)
        .groupBy(*CELL_KEY)
        .agg(sort_array(collect_list(offer)).alias("offers"))
    )
    remaining_offers = F.slice("offers", col("place") + 2, size("offers"))
    gaps = (
        cells.select("offers", posexplode("offers").alias("place", "a"))
        .select("a", explode(remaining_offers).alias("b"))
        .select(
            col("a.vendor_code").alias("vendor_a"),
            col("b.vendor_code").alias("vendor_b"),
            (col("a.cents") - col("b.cents")).alias("gap"),
        )
    )
    gap = col("gap")
    pair_keys = ["vendor_a", "vendor_b"]
    sums = {
        "a_higher": (gap > 0).cast(LONG),
        "b_higher": (gap < 0).cast(LONG),
        "total": F.abs(gap),
    }
    return median_bounds_by_counting(gaps, pair_keys, F.abs(gap), sums).select(
        *pair_keys,
        col("row_count").alias("shared_cells"),
        "a_higher",
        "b_higher",
        (col("total") / col("row_count") / 100).alias("mean_gap"),
        ((col("low") + col("high")) / 200).alias("median_gap"),
    )


def with_peer_rate(landing: DataFrame) -> DataFrame:
    """Return each row's ``cents`` and ``peer_cents``, the median of its cell's other vendors."""
    low, high = array_median_bounds_excluding(col("cell_cents"), col("place"))
    return _rank_within_cell(landing).select(
        "vendor_code", *CELL_KEY, "cents", ((low + high) / 2).alias("peer_cents")
    )


def vendor_drift(landing: DataFrame) -> DataFrame:
    """Compare each vendor's positive rates with the other vendors' median, by week."""
    ratios = with_peer_rate(landing.filter(col("rate_usd") > 0)).select(
        "vendor_code",
        week_start(col("rate_date")).alias("week_start"),
        (col("cents") / col("peer_cents")).alias("ratio"),
    )
    ratio = col("ratio")
    keys = ["vendor_code", "week_start"]
    return median_bounds_by_bucketing(
        materialize(ratios.filter(ratio.isNotNull()), "peer-ratios"),
        keys,
        ratio,
        bucket=floor(log(ratio) * _RATIO_BUCKETS_PER_LOG_UNIT),
        sums={
            "above_peers": (ratio > 1).cast(LONG),
            "below_peers": (ratio < 1).cast(LONG),
        },
    ).select(
        *keys,
        col("row_count").alias("compared"),
        "above_peers",
        "below_peers",
        ((col("low") + col("high")) / 2).alias("median_ratio"),
    )


def vendor_leave_one_out(landing: DataFrame) -> DataFrame:
    """Measure how the daily fact table would change if each vendor were excluded.

    The fact table is never built. Excluding a vendor affects only the cells it reports and the
    days forward-filled from them, so each landing row is weighted by its cell's ``span_days``.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("rate_date")
    offer = struct("cents", "vendor_code")
    cells = (
        _select_vendor_rates(landing)
        .groupBy(*CELL_KEY)
        .agg(sort_array(collect_list(offer)).alias("offers"))
        .withColumn("blend", floor_midpoint(*array_median_bounds(col("offers.cents"))))
        .withColumn("blend_before", lag("blend").over(series_window))
        .withColumn("vendors_before", lag("offers.vendor_code").over(series_window))
    )
    offers = with_span_days(
        cells, SERIES_KEY, "rate_date", max_date_subquery(landing, "rate_date")
    ).select("*", posexplode("offers.vendor_code").alias("place", "vendor_code"))
    was_absent = ~array_contains("vendors_before", col("vendor_code"))
    vendor_window = Window.partitionBy(*SERIES_KEY, "vendor_code").orderBy("rate_date")
    latest_peer_blend = coalesce("others_blend", when(was_absent, col("blend_before")))
    leave_one_out = offers.withColumn(
        "others_blend",
        floor_midpoint(
            *array_median_bounds_excluding(col("offers.cents"), col("place"))
        ),
    ).withColumn(
        "fallback",
        last(latest_peer_blend, True).over(
            vendor_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )

    span_days = col("span_days")
    is_lost = col("fallback").isNull()
    abs_change = coalesce(F.abs(col("fallback") - col("blend")), lit(0))
    return leave_one_out.groupBy("vendor_code").agg(
        F.sum(when(is_lost, span_days).otherwise(0)).alias("rows_lost"),
        count_if(col("others_blend").isNull() & ~is_lost).alias("rows_newly_filled"),
        F.sum(when(abs_change > 0, span_days).otherwise(0)).alias("rows_changed"),
        from_cents(F.sum(abs_change * span_days), MONEY_TOTAL).alias("total_change"),
    )


def _select_vendor_rates(landing: DataFrame) -> DataFrame:
    cents = to_cents(col("rate_usd")).alias("cents")
    return landing.select("vendor_code", *CELL_KEY, cents).repartition(*SERIES_KEY)


def _rank_within_cell(landing: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(*CELL_KEY).orderBy("cents")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _select_vendor_rates(landing).withColumns(
        {
            "cell_cents": collect_list("cents").over(unbounded_window),
            "place": row_number().over(rank_window) - 1,
        }
    )
