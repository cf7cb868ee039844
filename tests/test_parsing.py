"""Tests for parsing vendor strings into typed values. Malformed values are synthetic."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ratewright.functions import dates, parsing
from ratewright.functions.money import floor_midpoint, from_cents, to_cents
from tests import plain
from tests.support import make_df

batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def check(spark, column_fn, expected, input_type="string"):
    input_df = make_df(spark, f"given {input_type}", *((value,) for value in expected))
    assert dict(input_df.select("given", column_fn(col("given"))).collect()) == expected


def test_parse_dollars_rounds_half_away_from_zero_and_rejects_invalid_values(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.004": "0",
        " +.5 ": "0.5",
        "5.": "5",
    }
    valid |= {"13140e-2": "131.4", "9999999.994": "9999999.99", "0" * 50 + "7": "7"}
    invalid = [
        None,
        "",
        "inf",
        "NaN",
        "12d",
        "$5",
        "1,204.50",
        "\t7",
        "7\n",
        "٣",
        "9999999.995",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    check(spark, parsing.parse_dollars, expected)


def test_parse_dollars_handles_extreme_exponents_without_expanding_them(spark):
    expected = {
        "1e-999999999": 0,
        "0e999999999": 0,
        "1e999999999": None,
        "1e-" + "9" * 400: 0,
    }
    check(spark, parsing.parse_dollars, expected | {"1" + "0" * 60 + "e-59": 10})


def test_parse_cents_avoids_double_rounding(spark):
    expected = {
        "12350": "123.50",
        "12350.5": "123.51",
        "0.4": "0",
        "100.49999999999999999": "1",
    }
    check(
        spark,
        parsing.parse_cents,
        {text: Decimal(value) for text, value in expected.items()},
    )


@batch_settings
@given(st.lists(st.text("00159.-+e ", max_size=6), min_size=100, max_size=200))
def test_money_parsing_matches_decimal_reference(spark, texts):
    check(
        spark, parsing.parse_dollars, {text: plain.parse_money(text) for text in texts}
    )
    check(
        spark,
        parsing.parse_cents,
        {text: plain.parse_money(text, 100) for text in texts},
    )


@batch_settings
@given(st.lists(st.integers(-999_999_999, 999_999_999), min_size=50, max_size=100))
def test_cents_conversion_round_trips(spark, cents):
    dollars_by_cents = {amount: Decimal(amount).scaleb(-2) for amount in cents}
    check(spark, from_cents, dollars_by_cents, "long")
    check(
        spark,
        to_cents,
        {dollars: amount for amount, dollars in dollars_by_cents.items()},
        "decimal(9,2)",
    )


def test_floor_midpoint_rounds_towards_negative_infinity(spark):
    check(
        spark,
        lambda low: floor_midpoint(low, low + 1),
        {11001: 11001, -2: -2, -1: -1},
        "long",
    )


def test_date_parsing_rejects_invalid_dates_and_trailing_text(spark):
    day = dt.date(2024, 3, 5)
    invalid = [
        None,
        "2024",
        "2023-02-29",
        "24-03-05",
        "2024-03-05 ",
        "2024-03-05T00:00:00",
    ]
    expected = dict.fromkeys(
        [*invalid, "2/30/2024", "3/5/24", "13/5/2024", "3/5/2024/1"]
    )
    check(
        spark, parsing.parse_iso_date, expected | {"2024-03-05": day, "2024-3-5": day}
    )
    check(spark, parsing.parse_us_date, expected | {"03/05/2024": day, "3/5/2024": day})


def test_parse_iso_time_accepts_time_in_dst_gap(spark):
    invalid = [
        "2024-03-10 02:30:00",
        "2024-03-10T24:00:00",
        "2024-03-10T23:59:60",
        "2024-03-10",
    ]
    expected = {"2024-03-10T02:30:00": dt.datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(
        invalid
    )
    check(spark, parsing.parse_iso_time, expected)


def test_is_blank_matches_unicode_whitespace(spark):
    blanks = dict.fromkeys([None, "", " ", "\t\n", "\u00a0\u3000"], True)
    check(spark, parsing.is_blank, blanks | {"\u200b": False, " x": False})


def test_date_key_conversion_round_trips(spark):
    keys_by_date = {dt.date(2024, 2, 29): 20240229, dt.date(1899, 12, 25): 18991225}
    check(spark, dates.date_key, keys_by_date, "date")
    check(
        spark,
        dates.date_from_key,
        {key: day for day, key in keys_by_date.items()},
        "int",
    )


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = dt.datetime.fromisoformat("2024-05-06T07:00+02:00")
    (actual,) = spark.range(1).select(dates.timestamp_literal(aware_datetime)).first()
    assert actual == dt.datetime(2024, 5, 6, 5)
