"""Materialize intermediate results in the shared checkpoint folder to survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ratewright.filesystem import Location, OwnedDirectory
from ratewright.sizing import sized_tasks

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], OwnedDirectory] = {}
_lock = threading.Lock()


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedDirectory:
    """Create an empty shared folder that is removed when the application exits."""
    root = shared_root(spark)
    app_key = (spark.sparkContext.applicationId, root)
    with _lock:
        if app_key not in _application_folders:
            folder = OwnedDirectory(Location(spark, root), "ratewright")
            folder.remove_at_exit()
            _application_folders[app_key] = folder
    return OwnedDirectory(_application_folders[app_key], label)


def store_in(folder: Location, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to an empty folder as Parquet and read them back to truncate the lineage."""
    rows.write.mode("append").parquet(folder.path, compression="zstd")
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, label: str, row_count: int = 0) -> DataFrame:
    """Compute ``rows`` once into a table that has size statistics and survives executor loss.

    ``row_count`` is the estimated number of rows scanned and shuffled, used to size the tasks.
    """
    folder = create_scratch_folder(rows.sparkSession, label)
    with sized_tasks(rows.sparkSession, row_count, scans=True):
        return store_in(folder, rows)


@contextmanager
def stored(
    spark: SparkSession, rows: DataFrame, label: str, row_count: int = 0
) -> Iterator[DataFrame]:
    """Context manager version of ``materialize`` that deletes the copy on exit.

    The copy is read through ``spark``, which detaches a micro-batch from its streaming session.
    ``row_count`` is the estimated number of rows scanned and shuffled, used to size the tasks.
    """
    folder = create_scratch_folder(spark, label)
    try:
        with sized_tasks(rows.sparkSession, row_count, scans=True):
            materialized_df = store_in(folder, rows)
        yield materialized_df
    finally:
        folder.remove()
