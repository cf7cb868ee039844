"""Task sizing by row count, so that memory per task does not grow with the table.

Spark sizes tasks by compressed bytes. Rate data is 10 to 30 times larger in a sort or aggregation
than in a shuffle or file, so default-sized tasks would use gigabytes of memory or spill to disk.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from ratewright.session import changed_settings

ROWS_PER_TASK = 500_000
# Approximate shuffle size of ROWS_PER_TASK rows. AQE coalesces partitions up to this size.
TASK_SIZE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10m"}


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the smallest multiple of the core count that keeps tasks within ``ROWS_PER_TASK``."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(ceil(row_count / (ROWS_PER_TASK * num_cores)), 1) * num_cores


def is_large(spark: SparkSession, row_count: int) -> bool:
    """Return whether the rows need more than one task per core. If not, prefer Spark's defaults."""
    return row_count > ROWS_PER_TASK * spark.sparkContext.defaultParallelism


def partitioned(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by ``keys`` into partitions of bounded size, given an estimated ``row_count``."""
    if is_large(rows.sparkSession, row_count):
        return rows.repartition(task_count(rows.sparkSession, row_count), *keys)
    return rows.repartition(*keys)


def repartition_if_large(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition large inputs before a join or aggregation; otherwise let Spark plan the shuffle."""
    return (
        partitioned(rows, keys, row_count)
        if is_large(rows.sparkSession, row_count)
        else rows
    )


def sized_tasks(
    spark: SparkSession, row_count: int, scans: bool = False
) -> AbstractContextManager:
    """Return a context that sizes one action's shuffles, and optionally scans, for ``row_count``.

    Large actions run one at a time, so the block must not wait for another thread.
    """
    if not is_large(spark, row_count):
        return nullcontext()
    num_tasks = task_count(spark, row_count)
    shuffle_partitions = max(
        num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = TASK_SIZE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(shuffle_partitions)
    }
    if scans:
        settings["spark.sql.files.minPartitionNum"] = str(num_tasks)
    return changed_settings(spark, settings)
