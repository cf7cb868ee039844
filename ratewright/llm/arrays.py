"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Records in columnar form: one array per field.
ColumnArrays = dict[str, np.ndarray]

# An odd multiplier for polynomial hashes: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Assumed per-row overhead on top of the text size, so that slices of short rows are bounded too.
_ROW_OVERHEAD_BYTES = 64


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so ``column`` holds at most ``max_bytes``, excluding each slice's first row."""
    for batch in batches:
        for start, stop in slice_bounds(batch[column], max_bytes):
            yield batch.slice(start, stop - start)


def slice_bounds(values: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` bounds that split a string or binary array into similar-sized slices."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    if len(end_offsets):
        num_slices = -(-end_offsets[-1] // max_bytes)
        starts = np.flatnonzero(
            run_start_mask((end_offsets - 1) * num_slices // end_offsets[-1])
        )
        yield from pairwise([*starts.tolist(), len(end_offsets)])


def coalesce_chunks(
    chunks: Iterable[ColumnArrays], min_rows: int
) -> Iterator[ColumnArrays]:
    """Combine chunks so that each has at least ``min_rows`` records, except possibly the last."""

    def concat_buffered() -> ColumnArrays:
        return {
            name: np.concatenate([chunk[name] for chunk in buffered])
            for name in buffered[0]
        }

    buffered, row_count = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        row_count += min(map(len, chunk.values()))
        if row_count >= min_rows:
            yield concat_buffered()
            buffered, row_count = [], 0
    if row_count:
        yield concat_buffered()


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the last one's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def take_records(records: ColumnArrays, indexer: np.ndarray) -> ColumnArrays:
    return {name: values[indexer] for name, values in records.items()}


def item_lengths(items: Sequence) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sort_order(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the stable argsort of rows of integers, with the first column most significant."""
    return _radix_argsort(_pack_radix_digits(columns))


def dense_ranks(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's dense rank under ``sort_order``. Equal rows share a rank."""
    digits = _pack_radix_digits(columns)
    order = _radix_argsort(digits)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = (
        np.cumsum(np.any([run_start_mask(digit[order]) for digit in digits], axis=0))
        - 1
    )
    return ranks


def _pack_radix_digits(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Pack the columns' significant bits into 64-bit words, reserving space for the row index."""
    row_count = len(columns[0])
    digit_bits = 64 - row_count.bit_length()
    digits = [np.zeros(row_count, np.uint64)]
    free_bits = digit_bits
    for column in columns if row_count else ():
        deltas = (
            (column - column.min())
            .view(f"u{column.itemsize}")
            .astype(np.uint64, copy=False)
        )
        remaining_bits = int(deltas.max()).bit_length()
        while remaining_bits:
            if not free_bits:
                digits.append(np.zeros(row_count, np.uint64))
                free_bits = digit_bits
            num_bits = min(remaining_bits, free_bits)
            remaining_bits = remaining_bits - num_bits
            free_bits = free_bits - num_bits
            digits[-1] <<= num_bits
            digits[-1] |= (deltas >> remaining_bits) & ((1 << num_bits) - 1)
    return digits


def _radix_argsort(digits: list[np.ndarray]) -> np.ndarray:
    """Run an LSD radix sort. Sorting values packed with their row index is faster than argsort."""
    row_indices = np.arange(len(digits[0]), dtype=np.uint64)
    index_bits = len(row_indices).bit_length()
    order = slice(None)
    for digit in reversed(digits):
        packed = digit[order] << index_bits | row_indices
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = (
            packed.view(np.int64)
            if digit is digits[-1]
            else order[packed.view(np.int64)]
        )
    return order
