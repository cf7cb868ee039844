"""The warehouse's table definitions and storage layout."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import wraps
from typing import Concatenate, ParamSpec, TypeVar

from pyspark.sql import SparkSession

from ratewright import schemas
from ratewright.filesystem import Location
from ratewright.scratch import create_scratch_folder
from ratewright.sinks.claims import WriteLock
from ratewright.sinks.keyed import KeyedTable
from ratewright.sinks.periods import DatePartitioner, DateKeyPartitioner, Grain
from ratewright.sinks.tables import AppendLog, OverwriteTable

# Lineage columns: the stream line a landing row came from, and the run that last wrote a fact row.
_LANDING_AUDIT_SCHEMA = schemas.schema(source_file=schemas.TEXT, line_no=schemas.LONG)
_FACT_AUDIT_SCHEMA = schemas.schema(run_no=schemas.INT)

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")


@dataclass(frozen=True)
class Warehouse:
    """Handles to the warehouse tables. Any process can read them; only one at a time may write."""

    spark: SparkSession
    path: str
    landing: KeyedTable
    quarantine: AppendLog
    properties: OverwriteTable
    dim_date: OverwriteTable
    dim_property: OverwriteTable
    dim_duration_band: OverwriteTable
    fact: KeyedTable
    check_history: AppendLog
    code_aliases: AppendLog
    is_claimed: bool = False

    @classmethod
    def at(cls, spark: SparkSession, path: str, grain: Grain = "month") -> "Warehouse":
        """Open the warehouse at ``path``. Nothing is created until a job writes.

        ``grain`` sets the partitioning of the landing and fact tables. Choose ``"day"`` once daily
        volume is enough to produce full-size files.
        """
        raw_path, marts_path, audit_path = (
            f"{path}/{layer}" for layer in ("raw", "marts", "audit")
        )
        return cls(
            spark,
            str(path),
            landing=KeyedTable(
                spark,
                f"{raw_path}/rate_observations",
                schemas.LANDING_SCHEMA,
                schemas.VENDOR_CELL_KEY,
                DatePartitioner("rate_date", grain),
                _LANDING_AUDIT_SCHEMA,
                split_by="vendor_code",
                required=(*schemas.VENDOR_CELL_KEY, "rate_usd"),
                few_valued=("duration_band",),
            ),
            quarantine=AppendLog(
                spark, f"{raw_path}/quarantine", schemas.QUARANTINE_SCHEMA
            ),
            properties=OverwriteTable(
                spark, f"{raw_path}/properties", schemas.PROPERTY_LIST_SCHEMA
            ),
            dim_date=OverwriteTable(
                spark, f"{marts_path}/dim_date", schemas.DIM_DATE_SCHEMA
            ),
            dim_property=OverwriteTable(
                spark, f"{marts_path}/dim_property", schemas.DIM_PROPERTY_SCHEMA
            ),
            dim_duration_band=OverwriteTable(
                spark,
                f"{marts_path}/dim_duration_band",
                schemas.DIM_DURATION_BAND_SCHEMA,
            ),
            fact=KeyedTable(
                spark,
                f"{marts_path}/fct_daily_rates",
                schemas.FACT_SCHEMA,
                schemas.FACT_CELL_KEY,
                DateKeyPartitioner("date_key", grain),
                _FACT_AUDIT_SCHEMA,
            ),
            check_history=AppendLog(
                spark, f"{audit_path}/check_history", schemas.CHECK_HISTORY_SCHEMA
            ),
            code_aliases=AppendLog(
                spark, f"{audit_path}/code_aliases", schemas.CODE_ALIASES_SCHEMA
            ),
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, deleted on application exit."""
        return cls.at(spark, create_scratch_folder(spark, "warehouse").path)

    @property
    def marts(self) -> dict[str, OverwriteTable | KeyedTable]:
        """The star schema tables, keyed by model name."""
        return {
            "dim_date": self.dim_date,
            "dim_property": self.dim_property,
            "dim_duration_band": self.dim_duration_band,
            "fct_daily_rates": self.fact,
        }

    @contextmanager
    def claimed(self) -> Iterator["Warehouse"]:
        """Hold the write lock for a block, yielding a handle through which nested jobs share it.

        Raises ``ConcurrentWriteError`` if any other handle, in any process, holds the lock.
        """
        if self.is_claimed:
            yield self
            return
        with WriteLock(Location(self.spark, self.path)).held():
            yield replace(self, is_claimed=True)

    def unlock(self) -> None:
        """Force-release the locks left by a killed writer. First confirm that it has stopped."""
        for lock in (
            self.landing.claim,
            self.fact.claim,
            WriteLock(Location(self.spark, self.path)),
        ):
            lock.revoke()


def exclusive(
    job: Callable[Concatenate[Warehouse, _Arguments], _Result],
) -> Callable[Concatenate[Warehouse, _Arguments], _Result]:
    """Decorate a job to hold the warehouse write lock from before its first read until it ends."""

    @wraps(job)
    def wrapper(
        warehouse: Warehouse, *args: _Arguments.args, **kwargs: _Arguments.kwargs
    ) -> _Result:
        with warehouse.claimed() as locked_warehouse:
            return job(locked_warehouse, *args, **kwargs)

    return wrapper
