"""Tests for generic operators against brute force on skewed data (one key has at least a third of the rows)."""

import random
from collections import Counter
from itertools import groupby, pairwise, product
from statistics import median_high, median_low

import pytest
from pyspark.sql.functions import col, count, floor, lit

from ratewright.operators import latest, medians, ranking, runs
from ratewright.operators.components import connected_components
from ratewright.operators.fuzzy import find_single_edit_pairs
from ratewright.operators.sampling import stratified_sample
from ratewright.operators.series import merge_intervals
from tests import plain
from tests.support import assert_same_rows, make_df, collect_tuples

_RANDOM = random.Random(3)
ROWS = [
    (
        _RANDOM.choice([0, _RANDOM.randrange(60)]),
        position,
        _RANDOM.choice([-7, 0, 0, 0, 0, 1, 2, 90]),
    )
    for position in range(400)
]
POINTS_BY_KEY = plain.grouped((key, (position, value)) for key, position, value in ROWS)
VALUES_BY_KEY = {
    key: [value for _, value in points] for key, points in POINTS_BY_KEY.items()
}


@pytest.fixture
def rows(spark):
    return make_df(spark, "key int, place int, value int", *ROWS).repartition(3)


def test_all_median_methods_return_same_bounds(rows):
    value = col("value")
    expected = [
        (key, len(v), median_low(v), median_high(v))
        for key, v in sorted(VALUES_BY_KEY.items())
    ]
    for bounds_df in (
        medians.median_bounds_by_sorting(rows, ["key"], "value"),
        medians.median_bounds_by_counting(rows, ["key"], value),
        medians.median_bounds_by_bucketing(
            rows, ["key"], value.cast("double"), floor(value / 5)
        ),
    ):
        assert sorted(collect_tuples(bounds_df)) == expected


def test_selects_latest_row_per_key(rows):
    expected = [(key, *points[-1]) for key, points in POINTS_BY_KEY.items()]
    assert_same_rows(latest.keep_latest_per_key(rows, ["key"], col("place")), expected)
    flagged_df = rows.withColumn(
        "last", latest.is_latest_per_key(["key"], col("place"))
    )
    assert_same_rows(flagged_df.filter("last").drop("last"), expected)


@pytest.mark.parametrize("width", [None, 1, 25])
def test_previous_value_crosses_chunk_boundaries(rows, width):
    expected = [
        (key, *point, previous[1])
        for key, points in POINTS_BY_KEY.items()
        for previous, point in pairwise([(None, None), *points])
    ]
    chunk = floor(col("place") / width) if width else None
    result_df = latest.with_previous_value(
        rows, ["key"], "place", "value", "previous", chunk
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("width", [None, 1, 4, 25])
def test_value_runs_are_merged_across_chunks(rows, width):
    expected = []
    for key, points in POINTS_BY_KEY.items():
        value_runs = [
            list(run) for _, run in groupby(points, key=lambda point: point[1])
        ]
        for run_number, (run, next_run) in enumerate(
            pairwise([*value_runs, [(None, None)]]), start=1
        ):
            (start, value), (end, _) = run[0], next_run[0]
            expected.append((key, run_number, value, start, end, len(run)))
    args = rows, ["key"], "place", "value"
    if width:
        result_df = runs.find_value_runs_chunked(*args, floor(col("place") / width))
    else:
        result_df = runs.find_value_runs(*args)
    assert_same_rows(result_df, expected)


def test_range_partitioned_rank_matches_whole_group_rank(rows):
    def compute_rank_stats(values, value):
        return sorted(values).index(value) + 1, len(values), sum(values)

    expected = [
        (key, position, value, *compute_rank_stats(VALUES_BY_KEY[key], value))
        for key, position, value in ROWS
    ]
    assert_same_rows(ranking.rank_in_groups(rows, ["key"], "value"), expected)
    range_ranked_df = ranking.rank_by_range_partition(
        rows, ["key"], "value", floor(col("value") / 2)
    )
    assert_same_rows(range_ranked_df, expected)


def test_merge_intervals_handles_nested_intervals(spark):
    intervals = [(1, 0, 20), (1, 2, 3), (1, 22, 22), (1, 25, 26), (2, 1, 1)]
    intervals_df = make_df(spark, "key int, first int, last int", *intervals)
    merged_df = merge_intervals(
        intervals_df, ["key"], "first", "last", lit(2), count("*")
    )
    assert_same_rows(merged_df, [(1, 0, 22, 3), (1, 25, 26, 1), (2, 1, 1, 1)])


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(5)
    edges = list(pairwise(rng.sample(range(70), 70)))
    edges += [(199, spoke) for spoke in range(100, 200)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    undirected_edges = set(map(frozenset, edges))
    roots = plain.label_components(
        range(300), lambda *endpoints: frozenset(endpoints) in undirected_edges
    )
    result_df = connected_components(
        make_df(spark, "a int, b int", *edges, (1, None)), "a", "b"
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_finds_string_pairs_at_edit_distance_one(spark):
    strings = [
        "".join(chars)
        for length in range(5)
        for chars in product("ab🏨", repeat=length)
    ]
    left_df = make_df(spark, "one string", *zip(strings))
    result_df = find_single_edit_pairs(left_df, "one", left_df.toDF("other"), "other")
    pairs = product(strings, repeat=2)
    assert_same_rows(
        result_df, [pair for pair in pairs if plain.edit_distance(*pair) == 1]
    )


def test_stratified_sample_gives_duplicate_rows_equal_probability(spark):
    values = ["common"] * 7 + ["rare", "other", None]
    df = make_df(spark, "stratum int, value string", *product(range(2000), values))
    sample_counts = Counter(
        row.value for row in stratified_sample(df, ["stratum"], 3, seed=1).collect()
    )
    assert sample_counts == pytest.approx(
        {"common": 4200, "rare": 600, "other": 600, None: 600}, abs=90
    )
