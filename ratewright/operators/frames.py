"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_TEXT_BYTES = 32 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small local relation that has a known size and is read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        # The filter tells the optimiser that the relation is empty, so it can eliminate joins to it.
        return spark.createDataFrame([], schema).where(lit(False))
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left join with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def apply_join_hint(rows: DataFrame, row_count: int, text_bytes: int) -> DataFrame:
    """Hint a broadcast join if the row count and text size are small, otherwise a sort-merge join.

    Spark's own estimate uses file size, which ignores filters and compression of around 100x.
    """
    can_broadcast = (
        row_count <= MAX_BROADCAST_ROWS and text_bytes <= MAX_BROADCAST_TEXT_BYTES
    )
    return rows.hint("broadcast" if can_broadcast else "merge")


def measure_and_apply_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Scan a materialized table to measure its size, then call ``apply_join_hint``."""
    row_text = concat_ws(
        "", *(name for name, dtype in materialized_df.dtypes if dtype == "string")
    )
    row_count, text_bytes = materialized_df.agg(
        count("*"), F.sum(octet_length(row_text))
    ).first()
    return apply_join_hint(materialized_df, row_count, text_bytes or 0)


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on ``keys`` so that Spark can split skewed keys across tasks.

    AQE handles skew only if both sides come directly from a shuffle. An aggregate is already
    partitioned by its keys and would skip that shuffle, so a rebalance hint forces one.
    """
    return rows.join(aggregate_df.hint("rebalance"), list(keys), how)


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Apply ``rows.where(condition)`` without predicate pushdown, for expensive derived columns.

    Catalyst pushes a filter below the projection that computes its inputs, so each field is parsed
    once per reference and again for the output. A generator is not pushed down.
    """
    return rows.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")
