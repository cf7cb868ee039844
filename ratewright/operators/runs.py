"""Runs of consecutive equal values (gaps and islands), as in a slowly changing dimension.

Both operators expect at most one row per key and ``order_col``, with no nulls. They return one row
per run: the keys, ``run_no`` (1-based), the value, ``run_rows``, and the ``order_col`` bounds
``starts`` and ``ends``. ``ends`` is the start of the next run, or null for the last run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)


def find_value_runs(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Find runs when each key's rows are known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes_df = df.withColumns(
        {
            "_row_no": row_number().over(window),
            "_rows": count("*").over(full_window),
            "_repeats": lag(value_col).over(window).eqNullSafe(col(value_col)),
        }
    ).filter(~col("_repeats"))
    next_change_row_no = coalesce(lead("_row_no").over(window), col("_rows") + 1)
    return changes_df.select(
        *keys,
        row_number().over(window).alias("run_no"),
        value_col,
        col(order_col).alias("starts"),
        lead(order_col).over(window).alias("ends"),
        (next_change_row_no - col("_row_no")).alias("run_rows"),
    )


def find_value_runs_chunked(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, chunk: Column
) -> DataFrame:
    """Find runs for keys with any number of rows. ``df`` is read twice.

    ``chunk`` must be non-decreasing in ``order_col``. Runs are found within each chunk. Only one
    summary row per chunk is shuffled by key, to number the runs and merge those that span chunks.
    """
    chunk_keys = [*keys, "_chunk"]
    chunk_runs_df = find_value_runs(
        df.withColumn("_chunk", chunk), chunk_keys, order_col, value_col
    )
    continuation_rows = when(col("ends").isNull(), col("_overhang")).otherwise(0)
    return (
        chunk_runs_df.join(
            _resolve_chunk_boundaries(chunk_runs_df, keys, value_col), chunk_keys
        )
        .filter(col("run_no") > col("_continued"))
        .select(
            *keys,
            (col("run_no") + col("_run_offset")).cast("int").alias("run_no"),
            value_col,
            "starts",
            coalesce("ends", "_next_start").alias("ends"),
            (col("run_rows") + continuation_rows).alias("run_rows"),
        )
    )


def _resolve_chunk_boundaries(
    chunk_runs_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return whether each chunk's first run continues an earlier one, and where its last run ends."""
    chunks_df = chunk_runs_df.groupBy(*keys, "_chunk").agg(
        count("*").alias("runs"),
        F.sum("run_rows").alias("rows"),
        min_by(struct(value_col, "starts", "ends", "run_rows"), "run_no").alias("head"),
        max_by(value_col, "run_no").alias("closing"),
    )
    asc_window = Window.partitionBy(*keys).orderBy("_chunk")
    desc_window = Window.partitionBy(*keys).orderBy(desc("_chunk"))
    first_run = col("head")
    flagged_df = chunks_df.withColumns(
        {
            "_continued": lag("closing")
            .over(asc_window)
            .eqNullSafe(first_run[value_col])
            .cast("int"),
            "rows_left": F.sum("rows").over(desc_window),
        }
    )

    def build_change_struct(run_start: Column, remaining_rows: Column) -> Column:
        return struct(run_start.alias("starts"), remaining_rows.alias("rows_left"))

    continued = col("_continued")
    remaining_rows = col("rows_left")
    first_change = when(
        continued == 0, build_change_struct(first_run["starts"], remaining_rows)
    ).when(
        col("runs") > 1,
        build_change_struct(first_run["ends"], remaining_rows - first_run["run_rows"]),
    )
    next_change = F.min(first_change).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return flagged_df.withColumn("next", next_change).select(
        *keys,
        "_chunk",
        "_continued",
        (F.sum(col("runs") - continued).over(asc_window) - col("runs")).alias(
            "_run_offset"
        ),
        col("next.starts").alias("_next_start"),
        (remaining_rows - col("rows") - coalesce("next.rows_left", lit(0))).alias(
            "_overhang"
        ),
    )
