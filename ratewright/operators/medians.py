"""Exact medians, with one method for each shape of group.

Each operator returns ``low`` and ``high``, the two middle values, which are equal for an odd count.
How they are averaged and rounded is up to the caller. Values must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lead, row_number, shiftright, when

from ratewright.operators.frames import join_null_safe
from ratewright.scratch import materialize
from ratewright.sizing import repartition_if_large


def median_bounds_by_sorting(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """For many small groups: the keys, ``row_count``, ``low`` and ``high``.

    The result stays sorted by ``keys``, so a window along the last key needs no further sort.
    """
    by_value = Window.partitionBy(*keys).orderBy(value)
    whole = by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rows.select(
        *keys,
        col(value).alias("low"),
        lead(value).over(by_value).alias("_next"),
        row_number().over(by_value).alias("_rank"),
        count("*").over(whole).alias("row_count"),
    )
    size = col("row_count")
    high = when(size % 2 == 1, col("low")).otherwise(col("_next"))
    return ranked.filter(col("_rank") == shiftright(size + 1, 1)).select(
        *keys, "row_count", "low", high.alias("high")
    )


def median_bounds_by_counting(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    sums: Mapping[str, Column] | None = None,
    value_count: int = 0,
) -> DataFrame:
    """For groups of any size over a bounded domain, such as cents.

    Rows are counted per distinct value before the shuffle, so the work for a group is bounded by
    the domain and stops growing with its rows. Returns the keys, ``row_count``, ``low``, ``high``
    and the group total of each of ``sums``.

    Where groups are so many that counting saves little, give ``value_count``, about how many
    distinct values they hold between them. Both shuffles are then sized for that.
    """
    sums = sums or {}
    valued = repartition_if_large(
        rows.withColumn("_value", value), [*keys, "_value"], value_count
    )
    histogram = valued.groupBy(*keys, "_value").agg(
        count("*").alias("_rows"),
        *(F.sum(term).alias(name) for name, term in sums.items()),
    )
    by_value = Window.partitionBy(*keys).orderBy("_value")
    so_far = by_value.rowsBetween(Window.unboundedPreceding, 0)
    whole = by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    past_half = 2 * F.sum("_rows").over(so_far) - F.sum("_rows").over(whole)
    return (
        repartition_if_large(histogram, keys, value_count)
        .withColumn("_past_half", past_half)
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("row_count"),
            F.min(when(col("_past_half") >= 0, col("_value"))).alias("low"),
            F.min(when(col("_past_half") > 0, col("_value"))).alias("high"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )


def median_bounds_by_bucketing(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    bucket: Column,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """For large groups of doubles that may all be different. ``rows`` is read twice.

    ``bucket`` is a coarse version of ``value`` in the same order. The first pass finds the buckets
    that hold the middle. The second treats all values outside them as minus or plus infinity,
    which leaves the middle where it is and only those buckets' values to be sorted.
    """
    middle = median_bounds_by_counting(rows, keys, bucket).select(
        *keys, col("low").alias("_low_bucket"), col("high").alias("_high_bucket")
    )
    clamped = (
        when(bucket < col("_low_bucket"), float("-inf"))
        .when(bucket > col("_high_bucket"), float("inf"))
        .otherwise(value)
    )
    # Stored, the buckets have a known size, and a few groups' are joined without a shuffle.
    placed = join_null_safe(rows, materialize(middle, "middle-buckets"), keys, "inner")
    return median_bounds_by_counting(placed, keys, clamped, sums)


def array_median_bounds_excluding(
    ordered: Column, index: Column
) -> tuple[Column, Column]:
    """The two middle values of a sorted array less its element ``index``; null without others."""

    def remaining(position: Column) -> Column:
        return get(ordered, position + (position >= index).cast("int"))

    others = F.size(ordered) - 1
    return remaining(shiftright(others - 1, 1)), remaining(shiftright(others, 1))


def array_median_bounds(ordered: Column) -> tuple[Column, Column]:
    """The two middle values of a sorted array."""
    size = F.size(ordered)
    return get(ordered, shiftright(size - 1, 1)), get(ordered, shiftright(size, 1))
