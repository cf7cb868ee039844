"""Change point detection for level shifts in time series, using binary segmentation."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    get,
    posexplode,
    sort_array,
    struct,
)

from ratewright.operators.medians import array_median_bounds

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEVEL_BATCH_SIZE = 128


def segment_by_change_points(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    min_length: int,
    min_gain: int,
) -> DataFrame:
    """Split each integer series into segments at its level shifts.

    A segment's cost is the sum of absolute deviations from its median (L1 cost). It is split at the
    lowest-cost point, the earliest on ties, if both sides keep at least ``min_length`` values and
    the cost drops by more than ``min_gain`` times the absolute median of the whole series. Returns
    the keys and each segment's ``first_day``, ``last_day``, ``length`` and ``median``.

    A series has one row per day, so the size of its collected array is bounded by the date range.
    """

    @arrow_udf("array<int>")
    def find_boundaries(series: pa.Array) -> pa.Array:
        arrays = (np.asarray(entry.values, np.int64) for entry in series)
        boundaries = [
            _find_segment_boundaries(values, min_length, min_gain) for values in arrays
        ]
        return pa.array(boundaries, pa.list_(pa.int32()))

    points = col("_points")
    start = col("_start")
    stop = get("_boundaries", col("_index") + 1)
    segments_df = (
        df.groupBy(*keys)
        .agg(sort_array(collect_list(struct(date_col, value_col))).alias("_points"))
        .withColumn("_boundaries", find_boundaries(points[value_col]))
        .select("*", posexplode("_boundaries").alias("_index", "_start"))
        .filter(stop.isNotNull())
        .select(
            *keys,
            get(points, start)[date_col].alias("first_day"),
            get(points, stop - 1)[date_col].alias("last_day"),
            (stop - start).alias("length"),
            sort_array(F.slice(points[value_col], start + 1, stop - start)).alias(
                "_sorted"
            ),
        )
    )
    low, high = array_median_bounds(col("_sorted"))
    return segments_df.withColumn("median", (low + high) / 2).drop("_sorted")


def _find_segment_boundaries(
    values: np.ndarray, min_length: int, min_gain: int
) -> list[int]:
    """Return the start index of each segment, followed by the length of the series."""
    sorted_values = np.sort(values)
    doubled_threshold = min_gain * abs(
        sorted_values[(len(values) - 1) // 2] + sorted_values[len(values) // 2]
    )
    boundaries = [0, len(values)]
    pending = [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        if stop - start < 2 * min_length:
            continue
        costs = _compute_split_costs(values[start:stop])
        split_idx = min_length + int(
            costs[min_length : len(costs) - min_length].argmin()
        )
        if 2 * (costs[0] - costs[split_idx]) > doubled_threshold:
            boundaries.append(start + split_idx)
            pending += [(start, start + split_idx), (start + split_idx, stop)]
    return sorted(boundaries)


def _compute_split_costs(values: np.ndarray) -> np.ndarray:
    """Return the total cost of both sides for a split before each value and after the last.

    The median minimises the sum of absolute deviations, and one of the observed values always
    attains the same minimum. Each side's cost is therefore the minimum of that sum over all
    distinct values, computed with cumulative sums.
    """
    levels = np.unique(values)
    left_costs, right_costs = np.full((2, len(values) + 1), np.iinfo(np.int64).max)
    for batch in np.split(
        levels, range(_LEVEL_BATCH_SIZE, len(levels), _LEVEL_BATCH_SIZE)
    ):
        prefix_sums = np.zeros((len(batch), len(values) + 1), np.int64)
        np.cumsum(np.abs(values - batch[:, None]), axis=1, out=prefix_sums[:, 1:])
        left_costs = np.minimum(left_costs, prefix_sums.min(axis=0))
        right_costs = np.minimum(
            right_costs, (prefix_sums[:, -1:] - prefix_sums).min(axis=0)
        )
    return left_costs + right_costs
