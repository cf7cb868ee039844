"""Shuffle billions of small records as packed blocks, with one Spark row per destination partition.

Spark's per-row time and disk overhead is too high for records of only a few bytes. Blocks use a
byte-plane layout: the first byte of every record, then the second byte and so on. This lets shuffle
compression remove the high-order bytes that the records have in common.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from ratewright.llm.arrays import ColumnArrays, run_start_mask, sort_order

SHUFFLE_BLOCK_SCHEMA = "destination long, records binary"

# Maps each field of a record to its integer dtype.
RecordLayout = dict[str, type]

# Destination partitions are hashed to tasks, so load is balanced only if they outnumber the tasks.
_PARTITIONS_PER_TASK = 2


def choose_partition_count(spark: SparkSession, min_partitions: int) -> int:
    """Return at least ``min_partitions``, to bound partition size, and enough to balance all tasks."""
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min_partitions, _PARTITIONS_PER_TASK * n_tasks)


def pack_records(records: ColumnArrays, layout: RecordLayout) -> bytes:
    return _to_byte_planes(records, layout).tobytes()


def unpack_records(buffers: Iterable[bytes], layout: RecordLayout) -> ColumnArrays:
    """Deserialize and concatenate buffers produced by ``pack_records``, preserving order."""
    record_size = _record_size(layout)
    blocks = [
        np.frombuffer(buffer, np.uint8).reshape(record_size, len(buffer) // record_size)
        for buffer in buffers
    ]
    planes = np.concatenate([np.empty((record_size, 0), np.uint8), *blocks], axis=1)
    records = {name: np.zeros(planes.shape[1], dtype) for name, dtype in layout.items()}
    targets = (
        target for values in records.values() for target in _byte_columns(values)
    )
    for target, plane in zip(targets, planes):
        if np.count_nonzero(plane):
            target[:] = plane
    return records


def send(
    records: ColumnArrays, layout: RecordLayout, destinations: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one ``SHUFFLE_BLOCK_SCHEMA`` row per destination, preserving their order."""
    order = sort_order([destinations])
    planes = _to_byte_planes({name: records[name][order] for name in layout}, layout)
    destinations = destinations[order]
    starts = np.flatnonzero(run_start_mask(destinations))
    blocks = (
        planes[:, start:end].copy().tobytes()
        for start, end in pairwise([*starts.tolist(), len(order)])
    )
    return pa.record_batch(
        {
            "destination": pa.array(destinations[starts], pa.int64()),
            "records": pa.array(blocks, pa.binary()),
        }
    )


def read_shuffle_blocks(blocks: pa.Table, layout: RecordLayout) -> ColumnArrays:
    """Unpack all records from a table with ``SHUFFLE_BLOCK_SCHEMA``."""
    return unpack_records((block.as_buffer() for block in blocks["records"]), layout)


def _to_byte_planes(records: ColumnArrays, layout: RecordLayout) -> np.ndarray:
    """Return a matrix whose n-th row holds the n-th byte of every record."""
    fields = [
        np.ascontiguousarray(records[name], dtype) for name, dtype in layout.items()
    ]
    planes = np.zeros((_record_size(layout), len(fields[0])), np.uint8)
    plane_iter = iter(planes)
    for values in fields:
        used_bytes = np.bitwise_or.reduce(values, keepdims=True).view(np.uint8)
        for source, is_used, plane in zip(
            _byte_columns(values), used_bytes, plane_iter
        ):
            if is_used:
                plane[:] = source
    return planes


def _byte_columns(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(len(values), values.itemsize).T


def _record_size(layout: RecordLayout) -> int:
    return sum(np.dtype(dtype).itemsize for dtype in layout.values())
