"""Parsers for vendor strings. Invalid values become null instead of raising an error.

Spark's casts are more permissive than the feed formats (``2024`` as a date, ``12d`` as a number),
so each cast is guarded by a regex for the exact format.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    replace,
    substr,
    substring_index,
    try_element_at,
    when,
)
from pyspark.sql.types import DecimalType

from ratewright.functions.money import from_cents
from ratewright.schemas import DATE, MONEY, TIMESTAMP

# Null markers that spreadsheets and DataFrame libraries write to CSV fields.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_BLANK = r"\A\p{IsWhite_Space}*+\z"
_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = rf"\A{_YEAR}-[0-9][0-9]?-[0-9][0-9]?\z"
_US_DATE = rf"\A[0-9][0-9]?/[0-9][0-9]?/{_YEAR}\z"
_ISO_TIME = rf"\A{_YEAR}-[0-9][0-9]-[0-9][0-9]T[0-9][0-9]:[0-9][0-9]:[0-9][0-9]\z"
_MANTISSA = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = _MANTISSA + r" *+\z"
_SCIENTIFIC_NUMBER = _MANTISSA + r"[eE]([+-]?[0-9]++) *+\z"
_ZERO_MANTISSA = r"\A[^1-9]*[eE]"


def is_blank(text: Column) -> Column:
    """Return true if ``text`` is null, empty or only Unicode whitespace. Never returns null."""
    return text.isNull() | text.rlike(_BLANK)


def strip_bom(line: Column) -> Column:
    """Remove the byte order mark, if present, from a file's first line."""
    return when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*MISSING_MARKERS), text)


def translate_code(text: Column, code_map: Mapping[str, str]) -> Column:
    """Look up ``text`` in ``code_map``, returning null if there is no exact match."""
    return try_element_at(
        map_from_arrays(lit(list(code_map)), lit([*code_map.values()])), text
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a year-month-day date, with or without zero padding."""
    return when(text.rlike(_ISO_DATE), text.try_cast(DATE))


def parse_us_date(text: Column) -> Column:
    """Parse a month/day/year date, with or without zero padding."""
    year = substring_index(text, "/", -1)
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    return when(text.rlike(_US_DATE), concat_ws("-", year, month_day).try_cast(DATE))


def parse_iso_time(text: Column) -> Column:
    """Parse a timestamp formatted exactly as yyyy-MM-ddTHH:mm:ss."""
    return when(text.rlike(_ISO_TIME), text.try_cast(TIMESTAMP))


def parse_dollars(text: Column) -> Column:
    """Parse dollars as ``MONEY``, rounding half away from zero to the cent; null on overflow."""
    return _parse_decimal(text, MONEY)


def parse_cents(text: Column) -> Column:
    """Parse an amount in cents as ``MONEY``, rounding only once."""
    return from_cents(_parse_decimal(text, DecimalType(MONEY.precision, 0)))


def _parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    # Short-circuit extreme exponents: casting 1e-999999999 would expand all of its digits.
    exponent = regexp_extract(text, _SCIENTIFIC_NUMBER, 1).try_cast("double")
    max_exponent = length(text) + decimal_type.precision
    return (
        when(text.rlike(_PLAIN_NUMBER), text.try_cast(decimal_type))
        .when(exponent.isNull(), lit(None).cast(decimal_type))
        .when(
            (exponent < -max_exponent) | text.rlike(_ZERO_MANTISSA),
            lit(0).cast(decimal_type),
        )
        .when(exponent <= max_exponent, text.try_cast(decimal_type))
    )
