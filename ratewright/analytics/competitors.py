"""Competitive sets: properties in the same market with correlated one-night rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    struct,
    unix_date,
)

from ratewright.analytics.markets import market_members
from ratewright.operators.components import connected_components
from ratewright.operators.correlation import (
    BLOCK_SIZE,
    summarise_correlation_graph,
    find_top_correlated,
)
from ratewright.operators.frames import join_aggregate
from ratewright.plans.models import blend_one_night_cents
from ratewright.scratch import materialize

MIN_SHARED_DAYS = 28


def closest_competitors(
    landing: DataFrame,
    property_list: DataFrame,
    top: int = 5,
    min_shared_days: int = MIN_SHARED_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each property's ``top`` competitors by correlation of observed blended rates."""
    series_df = _one_night_rate_series(landing, property_list)
    eligible_df = series_df.filter(size("days") >= min_shared_days)
    return find_top_correlated(eligible_df, top, min_shared_days, block_size).select(
        col("member").alias("property_code"),
        col("rank").alias("competitor_rank"),
        col("partner").alias("competitor_code"),
        col("group").alias("market_code"),
        "shared_days",
        "correlation",
    )


def competitor_groups(
    landing: DataFrame,
    property_list: DataFrame,
    min_correlation: float = 0.9,
    min_shared_days: int = MIN_SHARED_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group properties into connected components of the rate correlation graph.

    Each group is identified by its smallest property code.
    """
    series_df = _one_night_rate_series(landing, property_list)
    graph_summary_df = materialize(
        summarise_correlation_graph(
            series_df, min_correlation, min_shared_days, block_size
        ),
        "links",
    )
    components_df = connected_components(
        graph_summary_df, "member", "anchor"
    ).withColumnRenamed("node", "member")
    members_df = (
        graph_summary_df.groupBy("member")
        .agg(F.min("group").alias("market_code"), F.sum("links").alias("links"))
        .join(components_df, "member", "left")
        .withColumn("root", coalesce("root", "member"))
    )
    non_root_counts_df = components_df.groupBy("root").agg(
        count("*").alias("followers")
    )
    return join_aggregate(members_df, non_root_counts_df, ["root"], "left").select(
        col("member").alias("property_code"),
        "market_code",
        col("root").alias("group_code"),
        (coalesce("followers", lit(0)) + 1).alias("group_size"),
        "links",
    )


def _one_night_rate_series(landing: DataFrame, property_list: DataFrame) -> DataFrame:
    point = struct(unix_date("rate_date").alias("day"), "cents")
    return (
        blend_one_night_cents(landing)
        .groupBy("property_code")
        .agg(collect_list(point).alias("points"))
        .join(market_members(property_list), "property_code")
        .select(
            col("market_code").alias("group"),
            col("property_code").alias("member"),
            col("points.day").alias("days"),
            col("points.cents").alias("values"),
        )
    )
