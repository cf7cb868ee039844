"""Deduplication and previous-value lookups by arrival order, with support for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, max_by, row_number, when


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Return the latest row for each key by ``order_by``, treating nulls as earliest.

    Spark also applies the rank limit before the shuffle, so each task shuffles one row per key.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        *(column.desc() for column in order_by)
    )
    ranked_df = df.withColumn("_rank", row_number().over(latest_first))
    return ranked_df.filter(col("_rank") == 1).drop("_rank")


def is_latest_per_key(keys: Sequence[str], *order_by: Column) -> Column:
    """Flag the row ``keep_latest_per_key`` would keep. Cheaper, but only for few rows per key."""
    return lead(lit(True)).over(Window.partitionBy(*keys).orderBy(*order_by)).isNull()


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the ``value_col`` of the key's previous row by ``order_col``.

    Pass a ``chunk`` that is non-decreasing in ``order_col`` to split each key across tasks. The lag
    is computed within each chunk, and a chunk's first row takes the last value of the key's
    previous chunk. In that case keys must not be null, and ``df`` is read twice.
    """
    if chunk is None:
        return df.withColumn(
            output_col,
            lag(value_col).over(Window.partitionBy(*keys).orderBy(order_col)),
        )
    chunked_df = df.withColumn("_chunk", chunk)
    chunk_keys = [*keys, "_chunk"]
    carryover_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(max_by(value_col, order_col).alias("_closing"))
        .select(
            *chunk_keys,
            lag("_closing")
            .over(Window.partitionBy(*keys).orderBy("_chunk"))
            .alias("_opening"),
        )
        .filter(col("_opening").isNotNull())
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(order_col)
    previous_value = when(
        row_number().over(chunk_window) == 1, col("_opening")
    ).otherwise(lag(value_col).over(chunk_window))
    return chunked_df.join(carryover_df, chunk_keys, "left").select(
        *df.columns, previous_value.alias(output_col)
    )
