"""Approximate aggregations using mergeable, bounded-size sketches. Input rows are not shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from ratewright.functions.dates import month_key, week_start
from ratewright.functions.money import from_cents, to_cents
from ratewright.schemas import CELL_KEY, DATE

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of a quantile is at most 1/2000.
_QUANTILE_ACCURACY = 2000
# 2**15 registers give a 16 KB sketch with a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# The error of a frequent-items count is at most 3.5/32768 of the total row count, about 0.01%.
_MAX_ITEMS_TRACKED = 20_000
_MERGE_SALT_BUCKETS = 64


def rate_quantiles(landing: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th rate percentiles per vendor, band and month."""
    group_keys = ["vendor_code", "duration_band", "year_month_key"]
    estimates = percentile_approx(
        to_cents(col("rate_usd")), list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        landing.withColumn("year_month_key", month_key(col("rate_date")))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            *(
                from_cents(estimates[index]).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def daily_shop_summaries(quotes_df: DataFrame) -> DataFrame:
    """Compute the quote count and HLL sketches of cells and properties per ``shop_date``."""
    return quotes_df.groupBy(col("shop_time").cast(DATE).alias("shop_date")).agg(
        count("*").alias("quote_count"),
        hll_sketch_agg(xxhash64(*CELL_KEY), _HLL_LG_CONFIG_K).alias("cells"),
        hll_sketch_agg(xxhash64("property_code"), _HLL_LG_CONFIG_K).alias("properties"),
    )


def estimate_distinct_by_period(daily_summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct cells and properties per day, week and month by merging daily sketches."""
    shop_date = col("shop_date")
    period_starts = create_map(
        lit("day"),
        shop_date,
        lit("week"),
        week_start(shop_date),
        lit("month"),
        trunc(shop_date, "month"),
    )
    return (
        daily_summaries_df.select(
            "*", explode(period_starts).alias("period_kind", "period_start")
        )
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("quote_count").alias("quote_count"),
            hll_sketch_estimate(hll_union_agg("cells")).alias("cells"),
            hll_sketch_estimate(hll_union_agg("properties")).alias("properties"),
        )
    )


def vendor_overlap(landing: DataFrame) -> DataFrame:
    """Estimate the union size and Jaccard similarity of each vendor pair's cells."""
    partial_sketches_df = landing.groupBy("vendor_code", _merge_salt()).agg(
        count("*").alias("cells"),
        hll_sketch_agg(xxhash64(*CELL_KEY), _HLL_LG_CONFIG_K + 1).alias("sketch"),
    )
    vendor_sketches_df = partial_sketches_df.groupBy("vendor_code").agg(
        F.sum("cells").alias("cells"), hll_union_agg("sketch").alias("sketch")
    )
    vendor_array_df = vendor_sketches_df.agg(
        sort_array(collect_list(struct("*"))).alias("vendors")
    )
    remaining_vendors = F.slice("vendors", col("place") + 2, size("vendors"))
    pairs_df = vendor_array_df.select(
        "vendors", posexplode("vendors").alias("place", "a")
    ).select("a", explode(remaining_vendors).alias("b"))
    cells_a = col("a.cells")
    cells_b = col("b.cells")
    union_estimate = hll_sketch_estimate(hll_union("a.sketch", "b.sketch"))
    # Clamp the estimate to the bounds implied by the exact counts so the overlap stays in [0, 1].
    union_size = least(greatest(union_estimate, cells_a, cells_b), cells_a + cells_b)
    return pairs_df.select(
        col("a.vendor_code").alias("vendor_a"),
        col("b.vendor_code").alias("vendor_b"),
        cells_a.alias("cells_a"),
        cells_b.alias("cells_b"),
        union_size.alias("union_cells"),
        ((cells_a + cells_b - union_size) / union_size).alias("overlap"),
    )


def find_hot_properties(df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find properties with roughly ``min_share`` of the rows or more (heavy hitters) in one pass.

    The threshold is 75% of ``min_share``, so sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    if min_share - threshold < 3 / _MAX_ITEMS_TRACKED:
        raise ValueError(f"a share of {min_share} is within the error of the sketch")
    partial_sketches_df = df.groupBy(_merge_salt()).agg(
        count("*").alias("row_count"),
        expr(f"approx_top_k_accumulate(property_code, {_MAX_ITEMS_TRACKED})").alias(
            "sketch"
        ),
    )
    # Group by a constant: unlike a global aggregate, this returns no rows for empty input.
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        F.sum("row_count").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED})").alias("sketch"),
    )
    frequent_items = expr(f"approx_top_k_estimate(sketch, {_MAX_ITEMS_TRACKED})")
    return (
        merged_df.select(
            "total_rows", inline(frequent_items).alias("property_code", "row_estimate")
        )
        .filter(col("row_estimate") >= threshold * col("total_rows"))
        .select("property_code", "row_estimate", "total_rows")
    )


def _merge_salt() -> Column:
    """Return a salt key for two-stage aggregation, so no single task merges every sketch."""
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("merge_group")
