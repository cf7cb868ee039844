"""Ranking rows within groups. Both operators add ``rank``, ``group_rows`` and ``group_sum``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rank

from ratewright.operators.frames import join_aggregate


def rank_in_groups(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank rows in groups that are known to fit in one task. Equal values share a rank."""
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        rank().over(value_window).cast("long").alias("rank"),
        count("*").over(full_window).alias("group_rows"),
        F.sum(value_col).over(full_window).alias("group_sum"),
    )


def rank_by_range_partition(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Rank rows in groups of any size. Keys and values must not be null, and ``df`` is read twice.

    ``bucket`` splits a group into ascending ranges of ``value_col``. Distinct values are ranked
    within their bucket, offset by the row count of all lower buckets, and joined back to the rows.
    Windows run only over aggregates, so any number of rows may tie.
    """
    bucket_keys = [*keys, "_slice"]
    value_counts_df = df.groupBy(*keys, bucket.alias("_slice"), value_col).agg(
        count("*").alias("_ties")
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_slice")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = (
        value_counts_df.groupBy(*bucket_keys)
        .agg(
            F.sum("_ties").alias("_rows"),
            F.sum(col("_ties") * col(value_col)).alias("_sum"),
        )
        .select(
            *bucket_keys,
            (F.sum("_rows").over(bucket_window) - col("_rows")).alias("_below"),
            F.sum("_rows").over(full_window).alias("group_rows"),
            F.sum("_sum").over(full_window).alias("group_sum"),
        )
    )
    offset_in_bucket = F.sum("_ties").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    ) - col("_ties")
    value_ranks_df = value_counts_df.join(totals_df, bucket_keys).select(
        *keys,
        value_col,
        (col("_below") + offset_in_bucket + 1).alias("rank"),
        "group_rows",
        "group_sum",
    )
    ranked_df = join_aggregate(df, value_ranks_df, [*keys, value_col])
    return ranked_df.select(*df.columns, "rank", "group_rows", "group_sum")
