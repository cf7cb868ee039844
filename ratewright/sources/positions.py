"""Track each scanned row's position in its delivery, regardless of Spark's input splits."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    shiftleft,
    shiftright,
    url_decode,
    when,
)

from ratewright.operators.frames import create_local_df
from ratewright.schemas import LONG, TEXT, schema

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33
_SLOT_BITS = 29


def scanned_file_name() -> Column:
    """Return the percent-decoded name of a scanned row's source file."""
    encoded = col("_metadata.file_name")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def with_line_no(scan_df: DataFrame, part_sizes: dict[str, int]) -> DataFrame:
    """Add ``line_no`` without a shuffle, ordered by split offset and then by row index in the task.

    ``part_sizes`` maps file names to sizes, in order. Byte offsets are bucketed into slots, few
    enough to share one long with the row index yet much smaller than a split (190 KB for 100 TB).
    """
    slot_bytes = (sum(part_sizes.values()) >> _SLOT_BITS) + 1
    indexed_df = scan_df.withColumns(
        {
            "_part": scanned_file_name(),
            "_slot": expr(f"_metadata.file_block_start div {slot_bytes}"),
            "_row": monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1),
        }
    )
    slot = col("_slot")
    if len(part_sizes) > 1:
        offsets = accumulate(
            (size // slot_bytes + 1 for size in part_sizes.values()), initial=0
        )
        offsets_schema = schema(_part=TEXT, _first_slot=LONG)
        offsets_df = create_local_df(
            scan_df.sparkSession, zip(part_sizes, offsets), offsets_schema
        )
        # A broadcast join avoids a shuffle, so each split's rows stay together and in order.
        indexed_df = indexed_df.join(broadcast(offsets_df), "_part")
        slot += col("_first_slot")
    line_no = shiftleft(slot, _ROW_BITS) + col("_row")
    return indexed_df.withColumn("line_no", line_no).drop(
        "_part", "_slot", "_row", "_first_slot"
    )


def get_split_id(line_no: Column) -> Column:
    """Return the ID of a row's input split. IDs increase across the delivery."""
    return shiftright(line_no, _ROW_BITS)
