"""Ingest a delivery: upsert valid rows into landing and quarantine rejected rows."""

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    max_by,
    struct,
    when,
)

from ratewright import sizing
from ratewright.filesystem import Location
from ratewright.functions.dates import timestamp_literal, utc_now
from ratewright.operators.frames import create_local_df, union_all
from ratewright.plans.changes import count_changes
from ratewright.plans.validation import is_valid, raw_record, validate
from ratewright.schemas import (
    BANDS,
    INT,
    LONG,
    VENDOR_CELL_KEY,
    PROPERTIES_SCHEMA,
    TEXT,
    schema,
)
from ratewright.scratch import materialize, stored
from ratewright.session import run_concurrently
from ratewright.sinks.warehouse import Warehouse, exclusive
from ratewright.sources.feeds import FEEDS, Feed, feed_rank
from ratewright.sources.files import read_csv

log = logging.getLogger(__name__)

PROPERTY_FILE = "property_list.csv"
LOAD_STATS_SCHEMA = schema(
    source_file=TEXT,
    vendor_code=TEXT,
    rows_read=LONG,
    upserted=LONG,
    quarantined=LONG,
    superseded=LONG,
)
# Low estimates of row size, uncompressed and compressed. AQE coalesces undersized partitions.
_BYTES_PER_ROW = 20
_BYTES_PER_COMPRESSED_ROW = 10
_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")


@exclusive
def ingest(
    warehouse: Warehouse,
    feed_folder: str,
    loaded_at: dt.datetime | None = None,
    run_id: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Load the ``feeds`` found in a folder and return one ``LOAD_STATS_SCHEMA`` row per file.

    The first load creates the landing and quarantine tables. Missing files are skipped and unknown
    files are never opened. For each landing key, the last valid row by feed order and line number
    overwrites the stored rate, regardless of its age. If any file is unreadable, nothing is
    written. To retry a failed load, pass the same ``run_id`` so its rejects are not duplicated.
    Raises ``ConcurrentWriteError`` if another job is writing to the warehouse.
    """
    spark = warehouse.spark
    if not (available_feeds := _find_available_feeds(spark, feed_folder, feeds)):
        log.warning("no feed files in %s", feed_folder)
        return create_local_df(spark, [], LOAD_STATS_SCHEMA)

    rows = validate_and_deduplicate_feeds(
        spark, available_feeds, lambda feed: feed.read_file(spark, feed_folder)
    )
    folder = Location(spark, feed_folder)
    estimated_rows = sum(
        _estimate_row_count(folder / feed.file_name) for feed in available_feeds
    )
    with stored(spark, rows, "digest", estimated_rows) as deduplicated:
        write_task = partial(
            land, warehouse, deduplicated, run_id or uuid.uuid4().hex, loaded_at
        )
        _, count_rows = run_concurrently(
            spark, write_task, count_outcomes(deduplicated).collect
        )

    counts_by_file = {source_file: counts for source_file, *counts in count_rows}
    stats = [
        (feed.name, feed.vendor, *counts_by_file.get(feed.name, [0] * 4))
        for feed in available_feeds
    ]
    for file_stats in stats:
        log.info(
            "%s (%s): %d read, %d upserted, %d quarantined, %d superseded", *file_stats
        )
    return create_local_df(spark, stats, LOAD_STATS_SCHEMA)


def preview_ingest(
    warehouse: Warehouse, feed_folder: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Dry-run ``ingest``: count each file's changes to landing without modifying the warehouse."""
    spark = warehouse.spark
    if not (available_feeds := _find_available_feeds(spark, feed_folder, feeds)):
        raise FileNotFoundError(f"no feed files in {feed_folder}")
    deduplicated = validate_and_deduplicate_feeds(
        spark, available_feeds, lambda feed: feed.read_file(spark, feed_folder)
    )
    batch = materialize(deduplicated, "digest").filter("lands")
    return count_changes(batch, warehouse.landing.read_matching(batch))


def validate_and_deduplicate_feeds(
    spark: SparkSession, feeds: Sequence[Feed], read_feed: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Apply ``validate_and_deduplicate_rows`` to the raw rows of ``feeds``, in processing order.

    Only files from the same vendor can share a key, so the shuffle for cross-file deduplication
    is needed only for vendors with multiple files.
    """
    feeds_by_vendor: dict[str, list[Feed]] = {}
    for feed in feeds:
        feeds_by_vendor.setdefault(feed.vendor, []).append(feed)

    def process_vendor(vendor_feeds: list[Feed]) -> DataFrame:
        rows = union_all(feed.normalise(read_feed(feed)) for feed in vendor_feeds)
        return validate_and_deduplicate_rows(
            rows,
            feed_rank(vendor_feeds) if len(vendor_feeds) > 1 else None,
            with_lines=False,
        )

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(process_vendor, vendor_feeds)
                for vendor_feeds in feeds_by_vendor.values()
            ),
        )
    )


def validate_and_deduplicate_rows(
    normalised: DataFrame, file_order: Column | None = None, with_lines: bool = True
) -> DataFrame:
    """Validate rows and keep, per file, every rejected row and the last valid row for each key.

    Once materialized, the result supplies landing, the quarantine and the load statistics, so the
    input is parsed only once. Partial aggregation collapses any number of duplicates before the
    shuffle; ``copies`` counts them. ``lands`` is true for a valid row unless a later file by
    ``file_order`` has the same key. ``line_no`` is kept only if ``with_lines`` is set, which
    increases the shuffle size.

    Duration bands are pivoted into one row per property and day, so their shared key is shuffled
    only once. Each rejected row stays separate and uses the first band's columns.
    """
    is_rejected = ~is_valid()
    band = col("duration_band")
    day_key = [
        "property_code",
        "rate_date",
        "vendor_code",
        "reason_code",
        "rejected_line",
    ]
    band_indices = range(len(BANDS))
    band_index_cases = (
        when(band == BANDS[band_index], band_index) for band_index in band_indices
    )
    validated = validate(normalised).withColumns(
        {
            "place": coalesce(when(is_rejected, 0), *band_index_cases),
            "raw_record": when(is_rejected, raw_record()),
            "rejected_line": when(is_rejected, col("line_no")),
            "rejected_band": when(is_rejected, band),
        }
    )

    def line_no_for_band(band_index: int) -> Column:
        return when(col("place") == band_index, col("line_no"))

    aggregations = {
        "rate_usd": lambda band_index: max_by("rate_usd", line_no_for_band(band_index)),
        "copies": lambda band_index: count_if(col("place") == band_index),
    }
    if with_lines:
        aggregations["line_no"] = lambda band_index: F.max(line_no_for_band(band_index))

    def build_band_struct(band_index: int) -> Column:
        should_upsert = is_valid()
        row_count = col(f"copies_{band_index}")
        if file_order is not None:
            latest_file_first = Window.partitionBy(*day_key).orderBy(file_order.desc())
            current_and_later_files = latest_file_first.rowsBetween(
                Window.unboundedPreceding, 0
            )
            should_upsert &= F.sum(row_count).over(current_and_later_files) == row_count
        band_struct = struct(
            when(is_rejected, col("rejected_band"))
            .otherwise(BANDS[band_index])
            .alias("duration_band"),
            *(col(f"{name}_{band_index}").alias(name) for name in aggregations),
            should_upsert.alias("lands"),
        )
        return when(row_count > 0, band_struct)

    pivoted = validated.groupBy(
        *day_key, "source_file", "raw_record", "rejected_band"
    ).agg(
        *(
            agg_fn(band_index).alias(f"{name}_{band_index}")
            for name, agg_fn in aggregations.items()
            for band_index in band_indices
        )
    )
    pivoted = pivoted.withColumn("offers", array(*map(build_band_struct, band_indices)))
    unpivoted = pivoted.select("*", inline("offers")).filter(col("copies").isNotNull())
    return unpivoted.select(
        *VENDOR_CELL_KEY,
        "source_file",
        "reason_code",
        "raw_record",
        *aggregations,
        "lands",
    )


@exclusive
def land(
    warehouse: Warehouse,
    digest: DataFrame,
    run_id: str,
    loaded_at: dt.datetime | None = None,
    precedence: Sequence[Column] = (),
) -> None:
    """Write validated, deduplicated rows to the quarantine and landing tables idempotently.

    ``digest`` is the materialized output of ``validate_and_deduplicate_rows``.

    With ``precedence``, each rate is stored with its source file and line number, and a stored
    rate that sorts later is not overwritten. Use this for feeds that advance independently.
    """
    timestamped = digest.withColumn(
        "loaded_at", timestamp_literal(loaded_at or utc_now())
    )
    rates = timestamped.filter("lands")
    if not precedence:
        rates = rates.drop(*warehouse.landing.audit.names)
    run_concurrently(
        warehouse.spark,
        partial(_write_quarantine, warehouse, timestamped.filter(~is_valid()), run_id),
        partial(warehouse.landing.upsert, rates, *precedence, presumed_unique=True),
    )


def count_outcomes(digest: DataFrame) -> DataFrame:
    """Count each file's rows by outcome. A key present in two files counts as upserted in both."""
    return digest.groupBy("source_file").agg(
        F.sum("copies").alias("rows_read"),
        count_if(is_valid()).alias("upserted"),
        count_if(~is_valid()).alias("quarantined"),
        F.sum(col("copies") - 1).alias("superseded"),
    )


@exclusive
def load_properties(warehouse: Warehouse, path: str) -> None:
    """Overwrite the property table with the contents of a CSV file.

    Strings are kept verbatim, so codes keep their leading zeros. Duplicates and nulls are left for
    the data quality checks; ``line_no`` lets reports select the last record for each code. A
    non-integer room count fails the load before the table is modified.
    """
    properties = read_csv(warehouse.spark, path, PROPERTIES_SCHEMA.names)
    rooms = col("rooms").try_cast(INT)
    invalid_room_count = properties.agg(
        F.min(when(rooms.isNull(), col("rooms")))
    ).first()[0]
    if invalid_room_count is not None:
        raise ValueError(
            f"{path} has a room count that is not an integer: {invalid_room_count!r}"
        )
    warehouse.properties.replace(properties.withColumn("rooms", rooms))


def _write_quarantine(warehouse: Warehouse, rejects: DataFrame, run_id: str) -> None:
    """Append rejects to the quarantine, rebalancing small batches to avoid a tiny file per task.

    Large batches are written without a shuffle: rebalancing makes each task sort its whole input,
    which can be millions of rows for a broken feed.
    """
    if rejects.count() <= sizing.ROWS_PER_TASK:
        rejects = rejects.hint("rebalance")
    warehouse.quarantine.append(rejects, run_id)


def _find_available_feeds(
    spark: SparkSession, folder: str, feeds: Sequence[Feed]
) -> list[Feed]:
    return [
        feed for feed in feeds if (Location(spark, folder) / feed.file_name).exists()
    ]


def _estimate_row_count(file: Location) -> int:
    return sum(
        size
        // (
            _BYTES_PER_COMPRESSED_ROW
            if name.endswith(_COMPRESSED_EXTENSIONS)
            else _BYTES_PER_ROW
        )
        for name, size in file.file_sizes().items()
    )
