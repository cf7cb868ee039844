"""Test queries against hand-calculated results on small synthetic datasets."""

import datetime as dt
from decimal import Decimal

import pytest

from ratewright.analytics import queries as analytics
from ratewright.plans import queries as plans
from ratewright.quality import queries as quality
from tests import awkward_tables
from tests.support import LOADED_AT, assert_same_rows, march_date


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, awkward_tables.write(tmp_path, tables))


def make_landing_rows(*observations):
    """Build one-night landing table rows from (vendor, property, day of March, rate) tuples."""
    return [
        (vendor, property_code, march_date(day), "1N", Decimal(rate), LOADED_AT)
        for vendor, property_code, day, rate in observations
    ]


def add_line_numbers(*rows):
    return [(line_no, *row) for line_no, row in enumerate(rows, start=1)]


def to_decimals(*amounts):
    return tuple(None if amount is None else Decimal(amount) for amount in amounts)


SINGLE_MARKET_PROPERTIES = add_line_numbers(
    ("P1", "Bay Inn", "M", "Bay", 300), ("P2", "Bay Lodge", "M", "Bay", 20)
)


def test_dim_date_includes_leap_day(run):
    assert_same_rows(
        run(
            plans.dim_date,
            rate_observations=make_landing_rows(("A", "P1", 0, 1), ("A", "P1", 3, 1)),
        ),
        [
            (
                20240229,
                march_date(0),
                2024,
                1,
                2,
                "February",
                4,
                "Thursday",
                False,
                202402,
            ),
            (20240301, march_date(1), 2024, 1, 3, "March", 5, "Friday", False, 202403),
            (20240302, march_date(2), 2024, 1, 3, "March", 6, "Saturday", True, 202403),
            (20240303, march_date(3), 2024, 1, 3, "March", 0, "Sunday", True, 202403),
        ],
    )


def test_late_corrections_prefers_base_over_landing_for_previous_rate(run):
    result_df = run(
        plans.late_corrections,
        rate_observations=make_landing_rows(
            ("DOGWOOD", "P1", 1, 70), ("DOGWOOD", "P2", 1, 60), ("ALDER", "P3", 1, 50)
        ),
        feed_base=add_line_numbers(
            ("P1", "2024-03-01", "1N", "80"), ("P2", "2024-03-01", "1N", "0")
        ),
        feed_corrections=add_line_numbers(
            ("P1", "2024-03-01", "1N", "1"),
            *((code, "2024-3-1", "1N", "75") for code in ("P1", "P2", "P3")),
        ),
    )
    assert_same_rows(
        result_df.select(
            "property_code",
            "replaced",
            "corrected_rate",
            "previous_rate",
            "rate_change",
        ),
        [
            ("P1", "base", *to_decimals(75, 80, -5)),
            ("P2", "landing", *to_decimals(75, 60, 15)),
            ("P3", "nothing", *to_decimals(75, None, None)),
        ],
    )


def test_upsert_change_log_classifies_inserted_changed_and_refreshed_rates(run):
    result_df = run(
        plans.upsert_change_log,
        rate_observations=make_landing_rows(
            ("BIRCH", "P1", 1, 90), ("BIRCH", "P2", 1, 80), ("ELM", "P3", 1, 9)
        ),
        feed_us=add_line_numbers(
            *((code, "3/1/2024", "1", "90", "USD") for code in ("P1", "P2", "P3"))
        ),
    )
    assert_same_rows(
        result_df.select(
            "property_code", "outcome", "old_rate", "new_rate", "old_loaded_at"
        ),
        [
            ("P1", "refreshed", *to_decimals(90, 90), LOADED_AT),
            ("P2", "changed", *to_decimals(80, 90), LOADED_AT),
            ("P3", "inserted", *to_decimals(None, 90), None),
        ],
    )


def test_dedupe_keeps_last_valid_line_regardless_of_shop_time(run):
    rates_and_hours = [("100", "12"), ("100.00", "11"), ("95", "10"), ("-1", "13")]
    feed_rows = add_line_numbers(
        *(
            ("P1", "2024-03-01", "1N", rate, f"2024-02-20T{hour}:00:00")
            for rate, hour in rates_and_hours
        )
    )
    expected = [("P1", "1N", march_date(1), 3, Decimal(95), 3, 2)]
    assert_same_rows(run(plans.dedupe_keep_last, feed_iso=feed_rows), expected)


def test_feed_profile_counts_raw_values(run):
    feed_rows = add_line_numbers(
        *(
            (code, None, "1N", "1")
            for code in ["b", "b", "NA", "NA", " ", "🏨🏨🏨", None]
        )
    )
    result_df = run(quality.feed_profile, feed_base=feed_rows).filter(
        "source_file = 'feed_base'"
    )
    assert_same_rows(
        result_df.filter("column_name IN ('property_code', 'rate_date')").drop(
            "source_file"
        ),
        [
            ("property_code", 7, 1, 1, 4, 3, "NA", 2),
            ("rate_date", 7, 7, 0, 0, None, None, 0),
        ],
    )


def test_quarantine_spikes_flags_counts_above_three_times_trailing_week_mean(run):
    quarantine_rows = [
        (
            "A",
            "feed",
            "record",
            "BAD_DATE",
            dt.datetime.combine(march_date(day), dt.time(5)),
        )
        for day in [1] * 7 + [8] * 3 + [9] * 2
    ]
    assert_same_rows(
        run(quality.quarantine_spikes, quarantine_log=quarantine_rows).drop(
            "vendor_code", "reason_code"
        ),
        [
            (march_date(1), 7, 0, False),
            (march_date(8), 3, 7, False),
            (march_date(9), 2, 3, True),
        ],
    )


def test_forward_fill_is_partitioned_by_vendor(run):
    rows = make_landing_rows(("A", "P1", 1, 10), ("B", "P1", 3, 20))
    result_df = run(analytics.forward_fill, rate_observations=rows)
    assert_same_rows(
        result_df.drop("property_code", "duration_band"),
        [
            ("A", march_date(1), *to_decimals(10, 10), 0),
            ("A", march_date(2), *to_decimals(None, 10), 1),
            ("A", march_date(3), *to_decimals(None, 10), 2),
            ("B", march_date(3), *to_decimals(20, 20), 0),
        ],
    )


def test_gap_runs_end_at_next_observation_or_max_date(run):
    rows = make_landing_rows(("A", "P1", 1, 10), ("A", "P1", 4, 20), ("A", "P2", 5, 30))
    assert_same_rows(
        run(analytics.gap_runs, rate_observations=rows),
        [
            ("P1", "1N", march_date(2), march_date(3), 2, *to_decimals(10, 20)),
            ("P1", "1N", march_date(5), march_date(5), 1, *to_decimals(20, None)),
        ],
    )


def test_rolling_rates_includes_forward_filled_days(run):
    rows = make_landing_rows(("A", "P1", 1, 10), ("A", "P1", 8, 66))
    result_df = run(analytics.rolling_rates, rate_observations=rows)
    assert_same_rows(
        result_df.filter("date_key >= 20240307").drop("property_code", "duration_band"),
        [
            (20240307, 10.0, 10.0, *to_decimals(10, 10), 1, None),
            (20240308, 18.0, 17.0, *to_decimals(10, 66), 2, Decimal(10)),
        ],
    )


def test_star_rollup_keeps_unmatched_properties(run):
    rows = make_landing_rows(("A", "P1", 1, 10), ("A", "P404", 2, 40))
    assert_same_rows(
        run(
            analytics.star_rollup,
            rate_observations=rows,
            property_list=SINGLE_MARKET_PROPERTIES,
        ),
        [
            (0, None, None, None, None, 3, 1, 2, 20.0),
            (1, 202403, None, None, None, 3, 1, 2, 20.0),
            (2, 202403, "1N", None, None, 3, 1, 2, 20.0),
            (3, 202403, "1N", "M", None, 2, 1, 1, 10.0),
            (3, 202403, "1N", None, None, 1, 0, 1, 40.0),
            (4, 202403, "1N", "M", "Large", 2, 1, 1, 10.0),
            (4, 202403, "1N", None, None, 1, 0, 1, 40.0),
        ],
    )


def test_vendor_drift_excludes_own_rate_from_peer_baseline(run):
    rows = make_landing_rows(
        ("A", "P1", 5, 100), ("B", "P1", 5, 100), ("C", "P1", 5, 150), ("C", "P2", 5, 9)
    )
    assert_same_rows(
        run(analytics.vendor_drift, rate_observations=rows),
        [
            ("A", march_date(4), 1, 0, 1, 0.8),
            ("B", march_date(4), 1, 0, 1, 0.8),
            ("C", march_date(4), 1, 1, 0, 1.5),
        ],
    )


def test_vendor_coverage_includes_outages_and_empty_days(run):
    rows = make_landing_rows(
        ("A", "P1", 1, 1), ("A", "P2", 1, 1), ("B", "P1", 1, 1), ("B", "P1", 3, 1)
    )
    assert_same_rows(
        run(analytics.vendor_coverage, rate_observations=rows),
        [
            *[("A", march_date(1), 2, 2, 1, 1.0), ("A", march_date(2), 0, 0, 0, None)],
            *[("A", march_date(3), 0, 0, 0, 0.0), ("B", march_date(1), 1, 1, 0, 0.5)],
            *[("B", march_date(2), 0, 0, 0, None), ("B", march_date(3), 1, 1, 1, 1.0)],
        ],
    )


def test_market_price_index_ignores_first_day_of_new_series(run):
    rows = make_landing_rows(
        ("A", "P1", 1, 10), ("A", "P1", 2, 20), ("A", "P2", 2, 500), ("A", "P1", 3, 80)
    )
    assert_same_rows(
        run(
            analytics.market_price_index,
            rate_observations=rows,
            property_list=SINGLE_MARKET_PROPERTIES,
        ),
        [
            ("M", march_date(1), 0, 1.0, 100.0),
            ("M", march_date(2), 1, 2.0, 200.0),
            ("M", march_date(3), 2, 2.0, 400.0),
        ],
    )


def test_market_peak_periods_requires_more_than_fifteen_percent_above_baseline(run):
    rates = [100, 115, 116, 130, 100, 100, 100]
    rows = make_landing_rows(
        *(("A", "P1", day, rate) for day, rate in enumerate(rates, start=1))
    )
    assert_same_rows(
        run(
            analytics.market_peak_periods,
            rate_observations=rows,
            property_list=SINGLE_MARKET_PROPERTIES,
        ),
        [("M", "1N", march_date(3), march_date(4), 2, *to_decimals(130, 100))],
    )
