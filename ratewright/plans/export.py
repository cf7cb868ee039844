"""Export the star schema for consumers without warehouse access."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from ratewright.filesystem import Location, OwnedDirectory
from ratewright.functions.dates import utc_now
from ratewright.operators.frames import create_local_df
from ratewright.schemas import INT, LONG, TEXT, schema
from ratewright.session import run_concurrently
from ratewright.sinks.warehouse import Warehouse, exclusive

log = logging.getLogger(__name__)

EXPORT_REPORT_SCHEMA = schema(table_name=TEXT, row_count=LONG, column_count=INT)


@exclusive
def export_marts(warehouse: Warehouse, export_folder: str) -> DataFrame:
    """Export each mart to a plain Parquet folder of the same name, replacing any previous export.

    Exports have no partition or audit columns and need no shuffle. The returned counts are read
    back from the written files. All marts are fully staged before any export is replaced, so a
    failed write does not affect consumers. Previous exports are archived under ``_superseded``.
    """
    spark = warehouse.spark
    if missing_marts := [
        name for name, table in warehouse.marts.items() if not table.exists()
    ]:
        raise FileNotFoundError(
            f"{warehouse.path} has no {', '.join(missing_marts)}; build it first"
        )
    marts = {name: table.read() for name, table in warehouse.marts.items()}
    target_dir = Location(spark, export_folder)
    staging_dir = OwnedDirectory(target_dir, "_drafts")

    def stage_mart(name: str) -> tuple[str, int, int]:
        marts[name].write.parquet((staging_dir / name).path)
        written = spark.read.parquet((staging_dir / name).path)
        return name, written.count(), len(written.columns)

    try:
        report = run_concurrently(spark, *(partial(stage_mart, name) for name in marts))
        archive_dir = target_dir / f"_superseded/{utc_now():%Y%m%dT%H%M%S.%f}"
        for name, row_count, _ in report:
            if (target_dir / name).exists():
                archive_dir.make_folder()
                (target_dir / name).move_to(archive_dir / name)
            (staging_dir / name).move_to(target_dir / name)
            log.info("exported %d rows to %s", row_count, (target_dir / name).path)
    finally:
        staging_dir.remove()
    return create_local_df(spark, report, EXPORT_REPORT_SCHEMA)
