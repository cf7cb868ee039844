"""Temporary views that are refreshed when their tables change.

Reading a table gives a snapshot of its files, and so does a view over that read. A view registered
here is recreated whenever its session commits to the table.
"""

import threading
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ratewright.filesystem import Location

_View = tuple[str | None, Callable[[], DataFrame]]

_registered_views: WeakKeyDictionary[SparkSession, dict[str, _View]] = (
    WeakKeyDictionary()
)
_lock = threading.Lock()


def register_view(
    name: str, read_fn: Callable[[], DataFrame], table_path: str | None
) -> DataFrame:
    """Register ``read_fn()`` as a temp view, refreshed on each commit to ``table_path`` if given."""
    df = read_fn()
    spark = df.sparkSession
    with _lock:
        table_uri = table_path and Location(spark, table_path).uri()
        _registered_views.setdefault(spark, {})[name] = table_uri, read_fn
        df.createOrReplaceTempView(name)
    return df


def refresh_views(spark: SparkSession, table_path: str) -> None:
    """Recreate the session's registered views over a table."""
    table_uri = Location(spark, table_path).uri()
    with _lock:
        for name, (source_uri, read_fn) in _registered_views.get(spark, {}).items():
            if source_uri == table_uri:
                read_fn().createOrReplaceTempView(name)
