"""Tests that sketch estimates stay within their documented error bounds."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, when

from ratewright.analytics import queries, sketches
from ratewright.plans import validation
from ratewright.sources.feeds import ISO_FEED, read_normalised
from tests import plain
from tests.support import collect_tuples, read_stored_rows


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, tables):
    groups = plain.grouped(
        ((vendor, band, day.year * 100 + day.month), rate)
        for vendor, _, day, band, rate, _ in read_stored_rows(
            tables, "rate_observations"
        )
    )
    result = {
        row[:3]: row[3:]
        for row in collect_tuples(queries.approx_rate_quantiles(spark, tables))
    }
    assert result.keys() == groups.keys()
    for group, (row_count, *estimates) in result.items():
        rates = sorted(groups[group])
        assert row_count == len(rates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert estimate in rates
            assert bisect_left(rates, estimate) <= (quantile + 0.01) * row_count
            assert bisect_right(rates, estimate) >= (quantile - 0.01) * row_count


def test_daily_distinct_counts_roll_up_to_weeks_and_months(spark, tables):
    def get_periods(day):
        monday = day - dt.timedelta(day.weekday())
        return [("day", day), ("week", monday), ("month", day.replace(day=1))]

    keys_by_period = plain.grouped(
        (period, (quote.property_code, quote.duration_band, quote.rate_date))
        for quote in validation.quotes(ISO_FEED.read_table(spark, tables)).collect()
        for period in get_periods(quote.shop_time.date())
    )
    assert sorted(collect_tuples(queries.approx_distinct_cells(spark, tables))) == [
        (
            *period,
            len(keys),
            approx_count(len(set(keys))),
            approx_count(len({code for code, *_ in keys})),
        )
        for period, keys in sorted(keys_by_period.items())
    ]


def test_vendor_overlap(spark, tables):
    rows = read_stored_rows(tables, "rate_observations")
    keys_by_vendor = plain.grouped(
        (vendor, (code, day, band)) for vendor, code, day, band, *_ in rows
    )
    expected = []
    for pair in combinations(sorted(keys_by_vendor), 2):
        a, b = (set(keys_by_vendor[vendor]) for vendor in pair)
        jaccard = pytest.approx(len(a & b) / len(a | b), abs=0.03)
        expected.append((*pair, len(a), len(b), approx_count(len(a | b)), jaccard))
    assert (
        sorted(collect_tuples(queries.approx_vendor_overlap(spark, tables))) == expected
    )


def test_hot_properties(spark, tables):
    valid_df = validation.filter_valid_rows(read_normalised(spark, tables, ISO_FEED))
    assert_hot_property_counts(queries.approx_hot_properties(spark, tables), valid_df)


def test_hot_properties_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    hot_code = (
        when(row_id % 1000 == 0, -1)
        .when(row_id % 2100 == 1, -2)
        .when(row_id % 3 == 0, -3)
    )
    df = spark.range(300_000).select(
        hot_code.otherwise(row_id).cast("string").alias("property_code")
    )
    assert_hot_property_counts(sketches.find_hot_properties(df), df)


def assert_hot_property_counts(result_df, input_df):
    exact_counts = Counter(input_df.toArrow()["property_code"].to_pylist())
    total = exact_counts.total()
    reported = {code: counts for code, *counts in result_df.collect()}
    assert reported.keys() >= {
        code for code, count in exact_counts.items() if count >= total / 1000
    }
    for code, counts in reported.items():
        assert exact_counts[code] >= total / 2000
        assert counts == [pytest.approx(exact_counts[code], abs=total / 2000), total]
