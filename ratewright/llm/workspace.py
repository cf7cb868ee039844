"""Checkpoint the intermediate tables of a multi-step job to the cluster's shared storage.

A checkpointed step survives executor loss, so its upstream shuffle files are deleted immediately.
Peak shuffle disk usage is therefore that of the largest step rather than the sum of all steps.
A step that is still too large runs in several passes, each shuffling a subset of the keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from ratewright.filesystem import Location, OwnedDirectory
from ratewright.scratch import create_scratch_folder
from ratewright.session import changed_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PARQUET_OPTIONS = {
    # Keep row groups small: rows can be several megabytes, and readers buffer a whole row group.
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 2,
    # Hash and text columns have too high a cardinality to benefit from dictionary encoding.
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def checkpoint_to_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` to a scratch table that is kept until the application ends."""
    return _store(rows, create_scratch_folder(rows.sparkSession, label))


def split_by_key(rows: DataFrame, key: str, num_passes: int) -> list[DataFrame]:
    """Hash-partition ``rows`` on the long column ``key`` into one DataFrame per pass."""
    if num_passes == 1:
        return [rows]
    return [
        rows.filter(pmod(xxhash64(key), lit(num_passes)) == i)
        for i in range(num_passes)
    ]


class Workspace:
    """Context manager for scratch tables, which are deleted when released or on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, OwnedDirectory] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        return self.store_passes([rows], label)

    def store_passes(self, passes: Sequence[DataFrame], label: str) -> DataFrame:
        """Append each pass to one table, deleting its shuffle files before the next pass starts."""
        folder = create_scratch_folder(passes[0].sparkSession, label)
        for pass_df in passes:
            table = _store(pass_df, folder)
        self._folders[table] = folder
        return table

    def combined(self, passes: Sequence[DataFrame], label: str) -> DataFrame:
        """Like ``store_passes``, but return a single pass as is. For data read once per pass."""
        return self.store_passes(passes, label) if len(passes) > 1 else passes[0]

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            self._folders.pop(table).remove()

    def keep_only(self, *tables: DataFrame) -> None:
        self.release(*(self._folders.keys() - tables))


def _store(rows: DataFrame, folder: Location) -> DataFrame:
    with changed_settings(folder.spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.mode("append").options(**_PARQUET_OPTIONS).parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
