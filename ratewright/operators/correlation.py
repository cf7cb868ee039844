"""Exact pairwise correlations between the series of a group, using tiled matrix multiplication.

Series are missing different days, so no index can prune pairs exactly and all pairs in a group are
compared. The pairs are never materialized as rows. Each group is hash-partitioned into large blocks
to limit how often a series is shuffled. A task takes two blocks, multiplies their matrices
``block_size`` series at a time and returns only a summary whose size is linear in ``block_size``.
A large group is split into many evenly sized tasks.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SIZE = 1000
# Round correlations before comparing them so that floating-point error does not break ties.
DECIMALS = 9

_SLICES_PER_BLOCK = 8
_REPLICATED_ROWS_PER_TASK = 50_000
_MAX_EXACT_FLOAT_INT = 2.0**53
_CANCELLATION_TOLERANCE = 1e-4


def find_top_correlated(
    series_df: DataFrame, top_k: int, min_shared_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each ``member``'s ``top_k`` most correlated partners within its ``group``, ranked.

    ``series_df`` has one row per ``member``, with its ``group`` and the integer arrays ``days`` and
    ``values``. A pair needs at least ``min_shared_days`` days in common, over which neither series
    is constant. Ties are broken by ascending ``partner``.
    """

    def select_top_partners(tile: _Tile) -> pa.Table:
        orientations = [tile] if tile.is_diagonal else [tile, tile.transposed()]
        return pa.concat_tables(
            oriented.best_partners(top_k) for oriented in orientations
        )

    base_schema = "group string, member string, partner string, shared_days long"
    candidates_df = _map_tiles(
        series_df,
        min_shared_days,
        block_size,
        select_top_partners,
        f"{base_schema}, correlation double, rounded double",
    )
    rank_window = Window.partitionBy("member").orderBy(desc("rounded"), "partner")
    ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.where(col("rank") <= top_k).drop("rounded")


def summarise_correlation_graph(
    series_df: DataFrame,
    threshold: float,
    min_shared_days: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Summarise the graph whose edges connect members with a correlation of at least ``threshold``.

    Returns one row per tile and ``member``: ``links`` is its degree within the tile, and ``anchor``
    is the representative of its connected component within the tile. The member-anchor edges have
    the same connected components as the full graph.
    """

    def summarise_edges(tile: _Tile) -> pa.Table:
        return tile.link_summary(threshold)

    output_schema = "group string, member string, anchor string, links long"
    return _map_tiles(
        series_df, min_shared_days, block_size, summarise_edges, output_schema
    )


def _map_tiles(
    series_df: DataFrame,
    min_shared_days: int,
    block_size: int,
    summarise_tile: Callable[["_Tile"], pa.Table],
    output_schema: str,
) -> DataFrame:
    series_df = materialize(series_df, "series")
    group_sizes_df = series_df.groupBy("group").count()
    num_blocks = ceil(col("count") / (block_size * _SLICES_PER_BLOCK))
    groups_df = materialize(group_sizes_df.withColumn("blocks", num_blocks), "groups")
    # Each series is replicated once per block in its group, so input size underestimates the work.
    replicated_rows = groups_df.agg(F.sum(col("count") * col("blocks"))).first()[0] or 0
    num_partitions = max(
        replicated_rows // _REPLICATED_ROWS_PER_TASK,
        series_df.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned_df = series_df.join(groups_df, "group").repartition(
        num_partitions, "member"
    )
    replicated_df = repartitioned_df.select(
        *series_df.columns,
        pmod(xxhash64("member"), "blocks").alias("block"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("other_block"),
    )
    tiled_df = replicated_df.withColumns(
        {
            "upper": least("block", "other_block"),
            "lower": greatest("block", "other_block"),
        }
    )

    empty_table = to_arrow_schema(StructType.fromDDL(output_schema)).empty_table()

    def process_block_pair(members: pa.Table) -> pa.Table:
        tiles = (
            _Tile.of(*pair, min_shared_days)
            for pair in _iter_slice_pairs(members, block_size)
        )
        return pa.concat_tables([empty_table, *map(summarise_tile, tiles)])

    block_keys = ("group", "upper", "lower")
    return (
        tiled_df.repartition(num_partitions, *block_keys)
        .groupBy(*block_keys)
        .applyInArrow(process_block_pair, output_schema)
    )


def _iter_slice_pairs(
    members: pa.Table, slice_size: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Return sorted slice pairs covering each member pair across two blocks, or within one, once."""

    def slice_block(block_col: str) -> list[pa.Table]:
        block = members.filter(pc.equal(members["block"], members[block_col])).sort_by(
            "member"
        )
        return [
            block.slice(start, slice_size) for start in range(0, len(block), slice_size)
        ]

    if members["upper"][0] == members["lower"][0]:
        return combinations_with_replacement(slice_block("upper"), 2)
    return product(slice_block("upper"), slice_block("lower"))


@dataclass
class _Tile:
    """The ``rows`` by ``columns`` submatrix of the correlation matrix; NaN for ineligible pairs."""

    group: str
    rows: pa.Array
    columns: pa.Array
    is_diagonal: bool
    shared: np.ndarray
    correlation: np.ndarray

    @classmethod
    def of(cls, left: pa.Table, right: pa.Table, min_shared_days: int) -> "_Tile":
        is_diagonal = left is right
        members = left if is_diagonal else pa.concat_tables([left, right])
        names = members["member"].combine_chunks()
        values, mask = _build_centred_matrices(members)
        row_slice = slice(len(left))
        col_slice = slice(-len(right), None)
        shared_days, correlation = _pearson(
            values[row_slice],
            mask[row_slice],
            values[col_slice],
            mask[col_slice],
            min_shared_days,
        )
        if is_diagonal:
            np.fill_diagonal(correlation, np.nan)
        group = members["group"][0].as_py()
        return cls(
            group,
            names[row_slice],
            names[col_slice],
            is_diagonal,
            shared_days,
            correlation,
        )

    def transposed(self) -> "_Tile":
        return _Tile(
            self.group,
            self.columns,
            self.rows,
            False,
            self.shared.T,
            self.correlation.T,
        )

    def best_partners(self, top_k: int) -> pa.Table:
        rounded = np.round(self.correlation, DECIMALS)
        remaining = np.ascontiguousarray(np.nan_to_num(rounded, nan=-np.inf))
        selected = np.zeros(remaining.shape, dtype=bool)
        for _ in range(min(top_k, len(self.columns))):
            # Members are sorted and argmax returns the first maximum, so ties resolve by name.
            best_idx = np.arange(len(self.rows)), remaining.argmax(axis=1)
            selected[best_idx] |= remaining[best_idx] > -np.inf
            remaining[best_idx] = -np.inf
        row_idx, col_idx = np.nonzero(selected)
        return pa.table(
            {
                "group": pa.repeat(self.group, len(row_idx)),
                "member": self.rows.take(row_idx),
                "partner": self.columns.take(col_idx),
                "shared_days": self.shared[row_idx, col_idx].astype(np.int64),
                "correlation": self.correlation[row_idx, col_idx],
                "rounded": rounded[row_idx, col_idx],
            }
        )

    def link_summary(self, threshold: float) -> pa.Table:
        source, target = np.nonzero(np.round(self.correlation, DECIMALS) >= threshold)
        members = self.rows
        if not self.is_diagonal:
            members = pa.concat_arrays([self.rows, self.columns])
            target = target + len(self.rows)
            source, target = np.concatenate([source, target]), np.concatenate(
                [target, source]
            )
        return pa.table(
            {
                "group": pa.repeat(self.group, len(members)),
                "member": members,
                "anchor": members.take(_label_components(len(members), source, target)),
                "links": np.bincount(source, minlength=len(members)),
            }
        )


def _build_centred_matrices(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return member-by-day matrices: values minus the rounded series mean, and a presence mask."""
    days = members["days"].combine_chunks()
    member_idx = pc.list_parent_indices(days).to_numpy()
    unique_days, day_idx = np.unique(days.flatten().to_numpy(), return_inverse=True)
    observed = pc.list_flatten(members["values"]).to_numpy()
    rounded_means = np.rint(np.bincount(member_idx, observed) / np.bincount(member_idx))
    values, mask = np.zeros((2, len(members), len(unique_days)))
    values[member_idx, day_idx] = observed - rounded_means[member_idx]
    mask[member_idx, day_idx] = 1
    return values, mask


def _pearson(
    x: np.ndarray,
    mask_x: np.ndarray,
    y: np.ndarray,
    mask_y: np.ndarray,
    min_shared_days: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return shared day counts and correlations over those days for all ``x``, ``y`` row pairs."""
    shared_days = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    scaled_sq_x = shared_days * (x**2 @ mask_y.T)
    scaled_sq_y = shared_days * (mask_x @ (y**2).T)
    scaled_var_x = scaled_sq_x - sum_x**2
    scaled_var_y = scaled_sq_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (shared_days * (x @ y.T) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )
    correlation[
        (shared_days < min_shared_days) | (scaled_var_x <= 0) | (scaled_var_y <= 0)
    ] = np.nan

    # The sums are exact integers up to 2**53. Above that, recompute near-constant pairs
    # individually to avoid catastrophic cancellation.
    if (
        max(scaled_sq_x.max(initial=0), scaled_sq_y.max(initial=0))
        >= _MAX_EXACT_FLOAT_INT
    ):
        is_inexact = (np.maximum(scaled_sq_x, scaled_sq_y) >= _MAX_EXACT_FLOAT_INT) & (
            shared_days >= min_shared_days
        )
        has_cancellation = (scaled_var_x < _CANCELLATION_TOLERANCE * scaled_sq_x) | (
            scaled_var_y < _CANCELLATION_TOLERANCE * scaled_sq_y
        )
        for row, column in zip(*np.nonzero(is_inexact & has_cancellation), strict=True):
            shared_mask = mask_x[row] * mask_y[column] > 0
            pair = np.stack([x[row, shared_mask], y[column, shared_mask]])
            both_vary = np.ptp(pair, axis=1).all()
            correlation[row, column] = (
                np.corrcoef(pair - pair[:, :1])[0, 1] if both_vary else np.nan
            )
    return shared_days, np.clip(correlation, -1, 1)


def _label_components(
    num_nodes: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest index in its connected component. Edges must be symmetric."""
    labels = np.arange(num_nodes)
    while True:
        new_labels = labels.copy()
        np.minimum.at(new_labels, labels[source], labels[target])
        new_labels = new_labels[new_labels]
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
