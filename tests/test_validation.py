"""Tests for row validation and rejection reason codes. The invalid rows are synthetic."""

import pytest

from ratewright.operators.frames import create_local_df
from ratewright.plans.validation import raw_record, validate
from ratewright.sources.feeds import BASE_FEED, CENTS_FEED, US_FEED, parse_feed_list


def validate_record(spark, feed, *fields):
    raw_df = create_local_df(
        spark, [(1, *fields, *[None] * len(feed.extra_fields))], feed.schema
    )
    return tuple(
        validate(feed.normalise(raw_df)).select("reason_code", raw_record()).first()
    )


@pytest.mark.parametrize(
    ("fields", "reason"),
    [
        (("P1", "2024-03-01", "1N", "89.90"), None),
        ((" unlisted ", "2024-3-1", "7+N", "0.005"), None),
        ((None, "never", "9N", "free"), "MISSING_PROPERTY"),
        (("\t", "2024-03-01", "1N", "89.90"), "MISSING_PROPERTY"),
        (("P1", "03/01/2024", "9N", "free"), "BAD_DATE"),
        (("P1", "2024-03-01", "1n", "free"), "BAD_BAND"),
        (("P1", "2024-03-01", None, "89.90"), "BAD_BAND"),
        (("P1", "2024-03-01", "1N", "-3"), "NON_POSITIVE_RATE"),
        (("P1", "2024-03-01", "1N", "0.004"), "NON_POSITIVE_RATE"),
        (("P1", "2024-03-01", "1N", "10000000"), "NON_POSITIVE_RATE"),
    ],
)
def test_first_failed_rule_sets_reason_code(spark, fields, reason):
    assert validate_record(spark, BASE_FEED, *fields)[0] == reason


def test_raw_record_preserves_positions_of_null_fields(spark):
    assert (
        validate_record(spark, BASE_FEED, None, "2024-3-1", None, "free")[1]
        == "DOGWOOD||2024-3-1||"
    )


def test_us_feed_converts_dates_and_rejects_unknown_buckets(spark):
    converted = validate_record(spark, US_FEED, "P1", "3/1/2024", "7plus", "80")
    assert converted == (None, "BIRCH|P1|2024-03-01|7+N|80.00")
    unconverted = validate_record(spark, US_FEED, "P1", "3/1/2024", "1N", "-1")
    assert unconverted == ("BAD_BAND", "BIRCH|P1|2024-03-01||-1.00")


def test_null_markers_apply_only_to_csv_feeds(spark):
    assert (
        validate_record(spark, BASE_FEED, "N/A", "2024-03-01", "1N", "80")[0]
        == "MISSING_PROPERTY"
    )
    assert (
        validate_record(spark, CENTS_FEED, "N/A", "2024-03-01", "1N", "8000")[0] is None
    )


def test_configured_feed_inherits_conversions_from_template_feed(spark):
    entry = 'name = "fir", vendor = "FIR", like = "feed_us", fields = {rate_date = "stay.date"}'
    (feed,) = parse_feed_list(f"feed = [{{{entry}}}]")
    assert feed.file_name == "fir.csv"
    assert feed.required_fields == ["hotel_id", "stay.date", "los_bucket", "price"]
    assert validate_record(spark, feed, "P1", "3/1/2024", "1", "80") == (
        None,
        "FIR|P1|2024-03-01|1N|80.00",
    )


@pytest.mark.parametrize(
    "entries",
    [
        '{name = "a", like = "feed_us"}',
        '{name = "a", vendor = "V", like = "feed_xml"}',
        '{name = "a", vendor = "V", like = "feed_us", fields = {vendor = "seller"}}',
        '{name = "twice", vendor = "V", like = "feed_us"},' * 2,
    ],
)
def test_invalid_feed_list_is_rejected(entries):
    with pytest.raises(ValueError, match="feed"):
        parse_feed_list(f"feed = [{entries}]")
