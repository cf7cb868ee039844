"""The end-to-end nightly job: ingest vendor files, then build, check and export the star schema."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratewright.filesystem import Location
from ratewright.plans.build import BuildResult, build_marts
from ratewright.plans.export import export_marts
from ratewright.plans.ingest import PROPERTY_FILE, ingest, load_properties
from ratewright.plans.refresh import LOOKBACK_DAYS
from ratewright.session import run_concurrently
from ratewright.sinks.warehouse import Warehouse, exclusive
from ratewright.sources.feeds import FEEDS, Feed


@dataclass(frozen=True)
class RunReport:
    """Load statistics per file, the build with its check results, and counts per export."""

    loads: DataFrame
    build: BuildResult
    exports: DataFrame


@exclusive
def run_all(
    warehouse: Warehouse,
    feed_folder: str,
    export_folder: str,
    *,
    force: bool = False,
    loaded_at: dt.datetime | None = None,
    run_id: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> RunReport:
    """Ingest a delivery, build or refresh the marts, and export them.

    The property file is required only on the first run. Unless ``force`` is set, a failed data
    quality check raises ``ChecksFailedError`` and leaves the previous exports in place.
    """
    property_file = Location(warehouse.spark, feed_folder) / PROPERTY_FILE
    load_tasks = [lambda: ingest(warehouse, feed_folder, loaded_at, run_id, feeds)]
    if property_file.exists() or not warehouse.properties.exists():
        load_tasks.append(lambda: load_properties(warehouse, property_file.path))
    load_stats, *_ = run_concurrently(warehouse.spark, *load_tasks)

    build = build_marts(
        warehouse, force=force, lookback_days=lookback_days, full_refresh=full_refresh
    )
    if not force:
        build.raise_on_failure()
    return RunReport(load_stats, build, export_marts(warehouse, export_folder))
