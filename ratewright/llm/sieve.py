"""Filter hashed records down to the few whose key occurs more than once in a corpus.

Deduplication generates a record for every band, span or anchor, and most of them have no match.
Records are packed into shuffle blocks and hash-partitioned by key, and only those with a match are
passed downstream.

A key that repeats within one task's chunk is already known to be a duplicate. To avoid skew from
hot keys, its records go to a partition salted per chunk. Only one marker record, flagged as
``witness``, goes to the key's unsalted partition, so that records from other chunks still match.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from ratewright.llm.arrays import (
    ColumnArrays,
    coalesce_chunks,
    run_start_mask,
    sort_order,
    take_records,
)
from ratewright.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    RecordLayout,
    read_shuffle_blocks,
    send,
    choose_partition_count,
)

_RECORDS_PER_CHUNK = 1 << 18
_RECORDS_PER_PARTITION = 1 << 18


@dataclass(frozen=True)
class Sieve:
    """Approximate filter that keeps records with duplicate keys.

    ``extract`` converts rows to records with ``key``, a well-mixed unsigned hash, and ``fields``.

    Keys are truncated according to the record count, so the false positive rate is at most 1 in
    16,000 at any scale. Callers must verify the matches. Rows are sorted by ``order`` within each
    partition so that a retried task produces the same chunks.
    """

    extract: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnArrays]]
    fields: RecordLayout
    order: Sequence[str]
    share: int = 0
    shares: int = 1

    def in_passes(self, num_passes: int) -> list["Sieve"]:
        """Split into filters that each shuffle one key shard and together find the same records."""
        return [
            replace(self, share=pass_index, shares=num_passes)
            for pass_index in range(num_passes)
        ]

    def shared(self, df: DataFrame, expected_records: int) -> DataFrame:
        """Return the ``key`` and ``fields`` of every record with a duplicate key."""
        dtypes = {"key": np.int64} | self.fields
        schema = pa.schema(
            (name, pa.from_numpy_dtype(dtype)) for name, dtype in dtypes.items()
        )
        return self._by_home(df, expected_records).applyInArrow(
            lambda blocks: pa.table(self._sift(blocks), schema),
            from_arrow_schema(schema),
        )

    def forward_shared(
        self,
        df: DataFrame,
        expected_records: int,
        pack_blocks: Callable[[ColumnArrays], pa.RecordBatch],
    ) -> DataFrame:
        """Like ``shared``, but convert records to ``SHUFFLE_BLOCK_SCHEMA`` with ``pack_blocks``."""
        return self._by_home(df, expected_records).applyInArrow(
            lambda blocks: pa.table(pack_blocks(self._sift(blocks))),
            SHUFFLE_BLOCK_SCHEMA,
        )

    @property
    def _layout(self) -> RecordLayout:
        return {"key": np.int64, **self.fields, "witness": np.bool}

    def _by_home(self, df: DataFrame, expected_records: int) -> GroupedData:
        num_partitions = choose_partition_count(
            df.sparkSession, expected_records // _RECORDS_PER_PARTITION
        )

        def partition_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_chunks(
                self._own_share(batches, num_partitions), _RECORDS_PER_CHUNK
            ):
                yield self._parcels(chunk, num_partitions)

        blocks = df.sortWithinPartitions(*self.order).mapInArrow(
            partition_records, SHUFFLE_BLOCK_SCHEMA
        )
        return blocks.groupBy("destination")

    def _own_share(
        self, batches: Iterator[pa.RecordBatch], homes: int
    ) -> Iterator[ColumnArrays]:
        for records in self.extract(batches):
            if self.shares > 1:
                in_shard = (
                    _hash_to_partition(records["key"], homes) % self.shares
                    == self.share
                )
                records = take_records(records, np.flatnonzero(in_shard))
            yield records

    def _parcels(self, chunk: ColumnArrays, homes: int) -> pa.RecordBatch:
        """Pack a chunk into shuffle blocks for ``homes`` partitions.

        A truncated key holds the partition ID in its high 32 bits and the low 32 bits of the hash
        in the rest.
        """
        hashes = chunk["key"]
        keys = ((_hash_to_partition(hashes, homes) << 32) | (hashes & 0xFFFFFFFF)).view(
            np.int64
        )
        duplicate_indices, marker_indices = _find_duplicate_keys(keys)
        records = {
            name: np.concatenate([values, values[marker_indices]])
            for name, values in (chunk | {"key": keys}).items()
        }
        records["witness"] = np.repeat([False, True], [len(keys), len(marker_indices)])
        destinations = records["key"] >> 32
        salt = sum(map(xxh3_64_intdigest, chunk.values())) % homes
        destinations[duplicate_indices] = (
            destinations[duplicate_indices] + salt
        ) % homes
        return send(records, self._layout, destinations)

    def _sift(self, blocks: pa.Table) -> ColumnArrays:
        records = read_shuffle_blocks(blocks, self._layout)
        duplicate_indices, _ = _find_duplicate_keys(records["key"])
        return take_records(
            records, duplicate_indices[~records.pop("witness")[duplicate_indices]]
        )


def _hash_to_partition(hashes: np.ndarray, homes: int) -> np.ndarray:
    return (hashes >> 32) * homes >> 32


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all indices of duplicate keys, and one representative index per duplicate key."""
    order = sort_order([keys])
    is_first = run_start_mask(keys[order])
    is_last = np.append(is_first[1:], True)
    return order[~(is_first & is_last)], order[is_first & ~is_last]
