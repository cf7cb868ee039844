"""Daily time series in long format: date spines, dense grids and forward fill.

A series has at most one row per day, so its window partition is bounded by the date range rather
than the table size. Missing days are generated from the preceding observation, so the data is
never joined to a calendar table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)


def first_day(df: DataFrame, date_col: str) -> Column:
    """Return the earliest date in the table as a scalar subquery."""
    return df.agg(F.min(date_col)).scalar()


def max_date_subquery(df: DataFrame, date_col: str) -> Column:
    """Return the latest date in the table as a scalar subquery."""
    return df.agg(F.max(date_col)).scalar()


def date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return every date from the table's earliest to its latest, inclusive; empty if it has none."""
    bounds_df = df.agg(
        F.min(date_col).alias("first"),
        datediff(F.max(date_col), F.min(date_col)).alias("length"),
    )
    offsets_df = bounds_df.select(
        "first", explode(sequence(lit(0), "length")).alias("step")
    )
    return offsets_df.select(date_add("first", "step").alias(date_col))


def with_span_days(
    observed_df: DataFrame, keys: Sequence[str], date_col: str, end: Column
) -> DataFrame:
    """Add ``span_days``: the days until the series' next row, or through ``end`` for its last row."""
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    span_days = coalesce(datediff("_next", date_col), datediff(end, date_col) + 1)
    return (
        observed_df.withColumn("_next", next_date)
        .withColumn("span_days", span_days)
        .drop("_next")
    )


def expand_and_forward_fill(
    observed_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    end: Column,
    since: Column | None = None,
) -> DataFrame:
    """Repeat each row daily until the series' next row or ``end``, adding its ``age`` in days.

    Dates before ``since`` are not generated, but an earlier row can still be filled forward.
    """
    first_age = lit(0) if since is None else greatest(datediff(since, date_col), lit(0))
    spans_df = with_span_days(observed_df, keys, date_col, end).withColumn(
        "_first_age", first_age
    )
    ages = when(
        col("_first_age") < col("span_days"),
        sequence("_first_age", col("span_days") - 1),
    )
    exploded_df = spans_df.select(*observed_df.columns, explode(ages).alias("age"))
    return exploded_df.withColumn(date_col, date_add(date_col, "age"))


def densify(
    observed_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start: Column,
    end: Column,
) -> DataFrame:
    """Return one row per series and date from ``start`` to ``end``, with nulls on missing dates.

    All observations must fall within these bounds.
    """
    is_first_row = (
        lag(date_col).over(Window.partitionBy(*keys).orderBy(date_col)).isNull()
    )
    spans_df = with_span_days(
        observed_df.withColumn("_opens", is_first_row), keys, date_col, end
    ).withColumn(
        "_first_step", when(col("_opens"), datediff(start, date_col)).otherwise(0)
    )
    exploded_df = spans_df.withColumn(
        "_step", explode(sequence("_first_step", col("span_days") - 1))
    )
    value_cols = [name for name in observed_df.columns if name not in (*keys, date_col)]
    return exploded_df.select(
        *keys,
        date_add(date_col, "_step").alias(date_col),
        *(when(col("_step") == 0, col(name)).alias(name) for name in value_cols),
    )


def forward_fill_grid(
    grid_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Forward fill existing rows, adding the filled value as ``output_col`` and its ``age`` in days.

    Both are null before the series' first non-null ``value_col``.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_observed_date = F.max(when(col(value_col).isNotNull(), col(date_col))).over(
        running_window
    )
    return grid_df.withColumns(
        {
            output_col: last(value_col, ignorenulls=True).over(running_window),
            "age": datediff(date_col, last_observed_date),
        }
    )


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
    *aggregates: Column,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    Returns the keys, the bounds of each merged interval and ``aggregates`` over its source rows.
    Pre-aggregate the input to one row per key and time slot to bound the window partition size.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_id = count_if("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        intervals_df.withColumn("_opens", col(start_col) > previous_max_end + max_gap)
        .withColumn("_run", interval_id)
        .groupBy(*keys, "_run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates,
        )
        .drop("_run")
    )
