"""Deterministic sampling that depends only on row values, not on partitioning or file layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ratewright.operators.frames import join_null_safe, measure_and_apply_join_hint
from ratewright.scratch import materialize

_FRACTION_BITS = 52


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum, uniformly and without replacement.

    Adds ``draw_no`` and ``stratum_rows``. Each row gets an exponentially distributed arrival time
    derived from its hash, and the earliest rows are selected. Duplicate rows share a hash, so they
    are counted first and only the first ``sample_size`` order statistics of their independent times
    are generated: for n duplicates, the gap after the i-th time is exponential with rate n - i.

    Sampling runs on the hashes only. Full rows are then joined back for the selected hashes.
    """
    null_flags = (col(name).isNull() for name in df.columns)
    hashed_df = df.withColumn("_hash", xxhash64(lit(seed), *df.columns, *null_flags))
    hash_counts_df = hashed_df.groupBy(*strata, "_hash").agg(
        count("*").alias("_copies")
    )
    num_candidates = least("_copies", lit(sample_size))
    candidates_df = hash_counts_df.withColumn(
        "_copy", explode(sequence(lit(0), num_candidates - 1))
    )

    def add_exponential_gap(acc: Column, step: Column) -> Column:
        random_bits = shiftrightunsigned(xxhash64("_hash", step), 64 - _FRACTION_BITS)
        return acc - log((random_bits + 0.5) / 2**_FRACTION_BITS) / (
            col("_copies") - step
        )

    arrivals_df = candidates_df.withColumn(
        "_time", aggregate(sequence(lit(0), "_copy"), lit(0.0), add_exponential_gap)
    )
    arrival_window = Window.partitionBy(*strata).orderBy("_time", "_hash", "_copy")
    ranked_df = arrivals_df.withColumn("draw_no", row_number().over(arrival_window))
    stratum_sizes_df = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    selected_df = join_null_safe(
        ranked_df.filter(col("draw_no") <= sample_size),
        stratum_sizes_df,
        strata,
        "inner",
    )
    selected_df = measure_and_apply_join_hint(
        materialize(selected_df.drop("_copies", "_copy", "_time"), "draws")
    )

    join_keys = [*strata, "_hash"]
    value_cols = [name for name in df.columns if name not in strata]
    matched_df = join_null_safe(hashed_df, selected_df, join_keys, "inner")
    grouped_by_draw = matched_df.groupBy(*strata, "draw_no", "stratum_rows")
    return (
        grouped_by_draw.agg(F.min(struct(*value_cols)).alias("_row"))
        .select("*", "_row.*")
        .drop("_row")
    )
