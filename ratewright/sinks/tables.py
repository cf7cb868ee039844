"""Plain Parquet tables with overwrite or append semantics."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.filesystem import Location
from ratewright.operators.frames import create_local_df
from ratewright.sinks.versions import VersionLog
from ratewright.sinks.views import refresh_views

_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class OverwriteTable:
    """A table that is fully overwritten on each write. Reading it before the first write fails.

    Versions alternate between two folders, so a failed write leaves the previous one readable.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return self._versions.count() > 0

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self._folder(self._versions.count())
        )

    def replace(self, rows: DataFrame) -> None:
        version = self._versions.count()
        _overwrite(self._folder(version + 1), rows, self.schema)
        self._versions.add({}, after=version)
        refresh_views(self.spark, self.path)

    @property
    def _versions(self) -> VersionLog:
        return VersionLog(Location(self.spark, f"{self.path}/_versions"))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}"


@dataclass(frozen=True)
class AppendLog:
    """An append-only table, empty until first written. Appends are idempotent per entry ID."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the rows of all completed appends."""
        markers = Location(self.spark, self.path).glob(f"*/{_COMPLETE_MARKER}")
        if entry_paths := sorted(
            marker.removesuffix(_COMPLETE_MARKER) for marker in markers
        ):
            return self.spark.read.schema(self.schema).parquet(*entry_paths)
        return create_local_df(self.spark, [], self.schema)

    def append(self, rows: DataFrame, entry_id: str) -> None:
        """Append rows, overwriting the output of any earlier attempt with the same ID."""
        entry_dir = self._entry(entry_id)
        _overwrite(entry_dir.path, rows, self.schema)
        (entry_dir / _COMPLETE_MARKER).create("")
        refresh_views(self.spark, self.path)

    def holds(self, entry_id: str) -> bool:
        """Return whether an append with this ID has completed."""
        return (self._entry(entry_id) / _COMPLETE_MARKER).exists()

    def _entry(self, entry_id: str) -> Location:
        if not re.fullmatch(r"[\w.-]+", entry_id):
            raise ValueError(
                f"{entry_id!r} may hold only letters, digits, '_', '.' and '-'"
            )
        return Location(self.spark, f"{self.path}/entry-{entry_id}")


def _overwrite(path: str, rows: DataFrame, schema: StructType) -> None:
    rows.select(*schema.names).to(schema).write.mode("overwrite").parquet(path)
