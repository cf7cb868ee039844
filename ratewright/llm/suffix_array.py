"""Distributed suffix sorting of many byte strings, using the difference cover modulo 3.

The algorithm is DC3 from Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction"
(2006), truncated at the depth needed to find repeats of a given length:

1. Sort the symbol triples at the sampled positions (those not divisible by 3) and give each a
   lexicographic name, an integer that preserves their order.
2. Recurse on the string of names, which ranks the sampled suffixes.
3. Merge in the other suffixes. Any two positions are both sampled after a shift of at most 2, so a
   few symbols and one rank decide their order.
4. Suffixes that are adjacent in the result and have equal prefixes are the repeats.

Strings are packed into blocks. Every sort is a sample sort: each block's records are partitioned by
key range, one task sorts each range, and the names are shuffled back to their blocks. A level whose
symbols span ``unit`` bytes (1, 3, 9 and so on) addresses them by their byte position in the block,
so no reduced string is built.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length

from ratewright.llm.arrays import (
    ColumnArrays,
    to_bytes_list,
    dense_ranks,
    item_lengths,
    offsets,
    run_start_mask,
    slice_batches,
    sort_order,
    take_records,
)
from ratewright.llm.documents import DOC_KEY
from ratewright.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    RecordLayout,
    pack_records,
    read_shuffle_blocks,
    send,
    choose_partition_count,
    unpack_records,
)
from ratewright.llm.workspace import Workspace, split_by_key

_BLOCK_BYTES = 1 << 20
_SUFFIXES_PER_RANGE = 1 << 18
# These two limits bound the size of the collected sample and of the broadcast splitters.
_MAX_RANGES = 1 << 18
_SAMPLES_PER_RANGE = 16

_NAME_LAYOUT = {"name": np.int64}
_POSITION_LAYOUT = {"position": np.int32}


def find_repeated_spans(
    workspace: Workspace,
    strings: DataFrame,
    length: int,
    suffixes_per_pass: int | None = None,
) -> DataFrame:
    """Find spans whose ``length``-byte substrings also occur in a string with a lower ``doc_id``.

    ``strings`` is a table in ``workspace`` with the binary ``text``, its ``doc_id`` and a
    ``variant``; this function releases it. The result has ``doc_id``, ``variant`` and the ``start``
    and ``stop`` offsets of each run of repeats. It depends on tables in ``workspace``.

    If ``suffixes_per_pass`` is set, each sort runs in passes, shuffling only the key ranges for
    about that many suffixes at a time.
    """
    blocks = workspace.store(_split_into_blocks(strings, length), "blocks")
    workspace.release(strings)
    suffixes = blocks.agg(F.sum("suffixes")).first()[0] or 0
    n_passes = suffixes // suffixes_per_pass + 1 if suffixes_per_pass else 1
    splitters = strings.sparkSession.sparkContext.broadcast(
        _sample_splitters(blocks, suffixes, length)
    )
    sort_steps = _plan_sort_steps(unit=1, depth=length)
    for n_steps, sort_step in enumerate(sort_steps[:-1], start=1):
        required_columns = {
            column for later_step in sort_steps[n_steps:] for column in later_step.needs
        }
        unused_columns = {
            earlier_step.column for earlier_step in sort_steps[:n_steps]
        } - required_columns
        named_blocks = _with_names(
            workspace, blocks, sort_step, splitters, unused_columns, n_passes
        )
        workspace.release(blocks)
        blocks = named_blocks
    return _repeats(workspace, blocks, sort_steps[-1], splitters, n_passes)


def _names_column(unit: int, width: int) -> str:
    return f"names_{unit}_{width}"


class _Block:
    """Concatenated whole strings, with the names that earlier sorts assigned to their positions."""

    def __init__(self, row: dict):
        self.row = row
        self.sizes = self.per_string("sizes")
        self.bounds = offsets(self.sizes)

    @cached_property
    def text(self) -> np.ndarray:
        return np.frombuffer(self.row["text"], np.uint8)

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Block"]:
        for batch in batches:
            for index in range(len(batch)):
                yield cls(batch.slice(index, 1).to_pylist()[0])

    def positions(self, unit: int, width: int) -> np.ndarray:
        """Return the positions of level ``unit`` whose next ``width`` bytes lie within one string."""
        sample_mask = np.ones(1, bool)
        while len(sample_mask) < unit:
            sample_mask = np.concatenate(
                [np.zeros_like(sample_mask), sample_mask, sample_mask]
            )
        size = len(self.text)
        in_bounds = np.arange(width, size + width) <= np.repeat(
            self.bounds[1:], self.sizes
        )
        return np.flatnonzero(in_bounds & np.tile(sample_mask, size // unit + 1)[:size])

    def prefixes(self, positions: np.ndarray, width: int) -> np.ndarray:
        count = max(len(self.text) - width + 1, 0)
        return np.ndarray(count, f"S{width}", self.text, strides=1)[positions]

    def symbols(self, unit: int) -> np.ndarray:
        """Return a level's symbols by position. A 3-byte symbol's name is its integer value."""
        if unit > 3:
            return self.names(unit, unit)
        text_u32 = self.text.astype(np.uint32)
        return (
            self.text
            if unit == 1
            else text_u32[:-2] << 16 | text_u32[1:-1] << 8 | text_u32[2:]
        )

    def names(self, unit: int, width: int) -> np.ndarray:
        stored = unpack_records([self.row[_names_column(unit, width)]], _NAME_LAYOUT)
        names = np.zeros(len(self.text), np.int64)
        names[self.positions(unit, width)] = stored["name"]
        return names

    def per_string(self, column: str) -> np.ndarray:
        return np.frombuffer(self.row[column], np.int64)


@dataclass(frozen=True)
class _SortStep:
    """Sorts the positions of level ``unit`` by their next ``depth`` symbols of ``step`` bytes."""

    unit: int
    step: int
    depth: int

    @property
    def width(self) -> int:
        return self.step * self.depth

    @property
    def column(self) -> str:
        return _names_column(self.unit, self.width)

    @property
    def needs(self) -> list[str]:
        return [_names_column(self.step, self.step)]

    @property
    def carried(self) -> list[int]:
        """Indices of the prefix symbols included in each shuffle record."""
        return list(range(self.depth))

    @property
    def layout(self) -> RecordLayout:
        symbol_dtype = {1: np.uint8, 3: np.uint32}.get(self.step, np.int64)
        symbol_fields = {f"symbol_{index}": symbol_dtype for index in self.carried}
        return {"block": np.int64} | _POSITION_LAYOUT | symbol_fields

    def records(self, block: _Block, positions: np.ndarray) -> ColumnArrays:
        symbols = block.symbols(self.step)
        return {
            "block": np.full(len(positions), block.row["block"]),
            "position": positions,
            **{
                f"symbol_{index}": symbols[index * self.step :][positions]
                for index in self.carried
            },
        }

    def ranks(self, records: ColumnArrays) -> np.ndarray:
        """Rank the records by prefix. Equal prefixes get equal ranks."""
        return dense_ranks([records[f"symbol_{index}"] for index in self.carried])


class _MergeStep(_SortStep):
    """Produces the ``_SortStep`` order from sampled suffix ranks and the symbols on either side."""

    @cached_property
    def ranked_depth(self) -> int:
        """Number of symbols a sampled suffix's rank covers: whole triples that fit after any shift."""
        return (self.depth - 2) // 3 * 3

    @property
    def needs(self) -> list[str]:
        return [
            *super().needs,
            _names_column(3 * self.step, self.ranked_depth * self.step),
        ]

    @property
    def carried(self) -> list[int]:
        return [0, 1, *range(self.ranked_depth, self.depth)]

    @property
    def layout(self) -> RecordLayout:
        return super().layout | {"near_rank": np.int64, "far_rank": np.int64}

    def records(self, block: _Block, positions: np.ndarray) -> ColumnArrays:
        """Build records that include the ranks of the two sampled suffixes among shifts 0, 1 and 2."""
        ranks = block.names(3 * self.step, self.ranked_depth * self.step)
        residues = self._residues(positions)
        return super().records(block, positions) | {
            "near_rank": ranks[positions + self.step * (residues == 0)],
            "far_rank": ranks[positions + self.step * (2 - (residues == 1))],
        }

    def ranks(self, records: ColumnArrays) -> np.ndarray:
        """Rank each suffix by summing the number of smaller suffixes in each residue class."""
        residues = self._residues(records["position"])
        class_indices = [np.flatnonzero(residues == residue) for residue in range(3)]
        keys = {
            name: records[name] for name in self.layout.keys() - {"block", "position"}
        }
        class_records = [take_records(keys, indices) for indices in class_indices]
        smaller_counts = [{}, {}, {}]
        for shift, pair in enumerate([(1, 2), (0, 1), (0, 2)]):
            pair_keys = [
                self._key(class_records[residue], residue, shift) for residue in pair
            ]
            merged_ranks = dense_ranks(
                [np.concatenate(columns) for columns in zip(*pair_keys)]
            )
            class_ranks = dict(
                zip(pair, np.split(merged_ranks, [len(class_indices[pair[0]])]))
            )
            for counted_residue in pair:
                cumulative_counts = offsets(
                    np.bincount(
                        class_ranks[counted_residue], minlength=len(merged_ranks)
                    )
                )
                for residue in pair:
                    smaller_counts[residue][counted_residue] = cumulative_counts[
                        class_ranks[residue]
                    ]
        ranks = np.empty(len(residues), np.int64)
        for indices, counts in zip(class_indices, smaller_counts):
            ranks[indices] = sum(counts.values())
        return ranks

    def _key(self, records: ColumnArrays, residue: int, shift: int) -> list[np.ndarray]:
        """Build the sort key: leading symbols, the suffix rank at ``shift``, then trailing symbols."""
        symbols = [records[f"symbol_{index}"] for index in self.carried]
        near_shift = 1 if residue == 0 else 0
        rank = records["near_rank" if shift == near_shift else "far_rank"]
        return [*symbols[:shift], rank, *symbols[2 + shift :]]

    def _residues(self, positions: np.ndarray) -> np.ndarray:
        return positions // self.step - 3 * (positions // (3 * self.step))


def _plan_sort_steps(unit: int, depth: int) -> list[_SortStep]:
    """Return the steps that sort a level's suffixes by their first ``depth`` symbols."""
    if depth < 5:
        return [_SortStep(unit, unit, depth)]
    merge_step = _MergeStep(unit, unit, depth)
    triple_steps = [_SortStep(3 * unit, unit, 3)] if unit > 1 else []
    return [
        *triple_steps,
        *_plan_sort_steps(3 * unit, merge_step.ranked_depth // 3),
        merge_step,
    ]


def _split_into_blocks(strings: DataFrame, length: int) -> DataFrame:
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BLOCK_BYTES):
            texts = to_bytes_list(batch["text"])
            sizes = item_lengths(texts)
            block = {
                "text": b"".join(texts),
                "sizes": sizes.tobytes(),
                **{name: batch[name].to_numpy().tobytes() for name in DOC_KEY},
                "suffixes": int((sizes - length + 1).sum()),
            }
            yield pa.RecordBatch.from_pylist([block])

    eligible_strings = strings.select(*DOC_KEY, "text").filter(
        octet_length("text") >= length
    )
    blocks = eligible_strings.mapInArrow(
        build_blocks,
        "text binary, sizes binary, doc_id binary, variant binary, suffixes long",
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _sample_splitters(blocks: DataFrame, suffixes: int, length: int) -> np.ndarray:
    """Sample sorted prefixes that partition the suffixes into key ranges of similar size."""
    n_ranges = min(
        choose_partition_count(blocks.sparkSession, suffixes // _SUFFIXES_PER_RANGE),
        _MAX_RANGES,
    )
    stride = suffixes // (n_ranges * _SAMPLES_PER_RANGE) + 1

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _Block.each(batches):
            positions = block.positions(1, length)
            rng = np.random.default_rng(block.row["block"])
            sampled_positions = rng.choice(
                positions, rng.binomial(len(positions), 1 / stride)
            )
            yield pa.record_batch(
                {"prefixes": [block.prefixes(sampled_positions, length).tobytes()]}
            )

    sample = b"".join(
        row.prefixes
        for row in blocks.mapInArrow(sample_prefixes, "prefixes binary").collect()
    )
    return np.sort(np.frombuffer(sample, f"S{length}"))[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _find_key_ranges(
    block: _Block, positions: np.ndarray, width: int, splitters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key range of each position's prefix, and whether it equals that range's splitter.

    Any prefix frequent enough to skew a range is among the splitters, so the second result flags
    the hot keys. Most prefixes are assigned by comparing only their first 8 bytes as an integer.
    """
    lower_bounds = np.concatenate([[b""], splitters]).astype(f"S{width}")
    bound_keys, prefix_keys = (
        prefixes.astype("S8").view(">u8").astype(np.uint64)
        for prefixes in (lower_bounds, block.prefixes(positions, min(width, 8)))
    )
    key_ranges = bound_keys.searchsorted(prefix_keys, side="right") - 1
    is_hot = bound_keys[key_ranges] == prefix_keys
    tie_indices = np.flatnonzero(is_hot)
    prefixes = block.prefixes(positions[tie_indices], width)
    key_ranges[tie_indices] = lower_bounds.searchsorted(prefixes, side="right") - 1
    is_hot[tie_indices] = lower_bounds[key_ranges[tie_indices]] == prefixes
    return key_ranges, is_hot


def _map_reduce_by_key_range(
    blocks: DataFrame,
    sort_step: _SortStep,
    splitters: Broadcast,
    n_passes: int,
    map_fn: Callable[[_Block, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch],
    reduce_fn: Callable[[pa.Table], pa.Table],
) -> list[DataFrame]:
    """Apply ``map_fn`` per block and ``reduce_fn`` per key range. Return one DataFrame per pass."""

    def map_pass(
        pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in _Block.each(batches):
            positions = block.positions(sort_step.unit, sort_step.width)
            key_ranges, is_hot = _find_key_ranges(
                block, positions, sort_step.width, splitters.value
            )
            selected = np.flatnonzero(key_ranges % n_passes == pass_index)
            yield map_fn(
                block, positions[selected], key_ranges[selected], is_hot[selected]
            )

    mapped_dfs = (
        blocks.mapInArrow(partial(map_pass, i), SHUFFLE_BLOCK_SCHEMA)
        for i in range(n_passes)
    )
    return [
        df.groupBy("destination").applyInArrow(reduce_fn, SHUFFLE_BLOCK_SCHEMA)
        for df in mapped_dfs
    ]


def _with_names(
    workspace: Workspace,
    blocks: DataFrame,
    sort_step: _SortStep,
    splitters: Broadcast,
    unused_columns: set[str],
    n_passes: int,
) -> DataFrame:
    """Run a sort step and store the blocks with its names added and ``unused_columns`` dropped.

    A name holds the key range in its high 32 bits and the rank within that range in its low bits.
    """

    def partition_records(
        block: _Block, positions: np.ndarray, key_ranges: np.ndarray, is_hot: np.ndarray
    ) -> pa.RecordBatch:
        return send(
            sort_step.records(block, positions[~is_hot]),
            sort_step.layout,
            key_ranges[~is_hot],
        )

    def assign_names(shuffled: pa.Table) -> pa.Table:
        records = read_shuffle_blocks(shuffled, sort_step.layout)
        records["name"] = (
            (shuffled["destination"][0].as_py() << 32) + 1 + sort_step.ranks(records)
        )
        return pa.table(
            send(records, _POSITION_LAYOUT | _NAME_LAYOUT, records["block"])
        )

    def append_names(row: pa.Table, shuffled: pa.Table) -> pa.Table:
        block = _Block(row.to_pylist()[0])
        records = read_shuffle_blocks(shuffled, _POSITION_LAYOUT | _NAME_LAYOUT)
        names = np.zeros(len(block.text), np.int64)
        names[records["position"]] = records["name"]
        positions = block.positions(sort_step.unit, sort_step.width)
        # Prefixes equal to a splitter skipped the shuffle, since they always sort first in their range.
        hot_positions = positions[names[positions] == 0]
        names[hot_positions] = (
            _find_key_ranges(block, hot_positions, sort_step.width, splitters.value)[0]
            << 32
        )
        return row.append_column(
            sort_step.column,
            pa.array([pack_records({"name": names[positions]}, _NAME_LAYOUT)]),
        )

    def join_names(blocks_df: DataFrame, names_df: DataFrame) -> DataFrame:
        cogrouped = blocks_df.groupBy("block").cogroup(names_df.groupBy("destination"))
        return cogrouped.applyInArrow(
            append_names, f"{blocks_df.schema.toDDL()}, {sort_step.column} binary"
        )

    with Workspace() as scratch:
        names_df = scratch.combined(
            _map_reduce_by_key_range(
                blocks, sort_step, splitters, n_passes, partition_records, assign_names
            ),
            "names",
        )
        block_splits = split_by_key(
            blocks.drop(sort_step.column, *unused_columns), "block", n_passes
        )
        named_splits = map(
            join_names, block_splits, split_by_key(names_df, "destination", n_passes)
        )
        return workspace.store_passes(list(named_splits), "blocks")


def _repeats(
    workspace: Workspace,
    blocks: DataFrame,
    sort_step: _SortStep,
    splitters: Broadcast,
    n_passes: int,
) -> DataFrame:
    """Run the final sort and return the spans of prefixes that also occur under a lower ``doc_id``."""
    layout = sort_step.layout | {"owner": np.int64}

    def partition_records(
        block: _Block, positions: np.ndarray, key_ranges: np.ndarray, is_hot: np.ndarray
    ) -> pa.RecordBatch:
        doc_ids = np.repeat(block.per_string("doc_id"), block.sizes)
        # To limit skew, compare hot prefixes per block and send only the lowest doc_id's to their range.
        send_to_range = ~is_hot
        send_to_range[is_hot] = ~_has_earlier_owner(
            key_ranges[is_hot], doc_ids[positions[is_hot]]
        )
        hot_destinations = np.full(is_hot.sum(), -1 - block.row["block"])
        positions = np.concatenate([positions[send_to_range], positions[is_hot]])
        records = sort_step.records(block, positions) | {"owner": doc_ids[positions]}
        return send(
            records,
            layout,
            np.concatenate([key_ranges[send_to_range], hot_destinations]),
        )

    def find_duplicates(shuffled: pa.Table) -> pa.Table:
        records = read_shuffle_blocks(shuffled, layout)
        is_duplicate = _has_earlier_owner(sort_step.ranks(records), records["owner"])
        duplicates = {"position": records["position"][is_duplicate]}
        return pa.table(
            send(duplicates, _POSITION_LAYOUT, records["block"][is_duplicate])
        )

    def build_spans(row: pa.Table, shuffled: pa.Table) -> pa.Table:
        block = _Block(row.to_pylist()[0])
        positions = np.sort(read_shuffle_blocks(shuffled, _POSITION_LAYOUT)["position"])
        is_run_start = run_start_mask(positions - np.arange(len(positions)))
        is_run_start |= np.isin(positions, block.bounds)
        starts = positions[is_run_start]
        stops = positions[np.roll(is_run_start, -1)] + sort_step.width
        string_indices = np.searchsorted(block.bounds, starts, side="right") - 1
        spans = {
            "start": starts - block.bounds[string_indices],
            "stop": stops - block.bounds[string_indices],
        }
        return pa.table(
            {name: block.per_string(name)[string_indices] for name in DOC_KEY} | spans
        )

    duplicates_df = workspace.combined(
        _map_reduce_by_key_range(
            blocks, sort_step, splitters, n_passes, partition_records, find_duplicates
        ),
        "found",
    )
    block_metadata = blocks.select("block", "sizes", *DOC_KEY)
    cogrouped = block_metadata.groupBy("block").cogroup(
        duplicates_df.groupBy("destination")
    )
    return cogrouped.applyInArrow(
        build_spans, "doc_id long, variant long, start long, stop long"
    )


def _has_earlier_owner(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag each suffix whose ``doc_id`` is greater than the minimum among suffixes of equal rank."""
    suffix_array = sort_order([ranks])
    is_run_start = run_start_mask(ranks[suffix_array])
    doc_ids = doc_ids[suffix_array]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))
    is_duplicate = np.zeros(len(ranks), bool)
    is_duplicate[suffix_array] = doc_ids > min_doc_ids[np.cumsum(is_run_start) - 1]
    return is_duplicate
