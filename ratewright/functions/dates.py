"""Calendar keys and flags, independent of the session time zone and locale."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofmonth,
    lit,
    make_date,
    month,
    weekday,
    year,
)

from ratewright.schemas import DATE, TIMESTAMP


def month_key(day: Column) -> Column:
    """Return the month as a yyyyMM integer."""
    return year(day) * 100 + month(day)


def date_key(day: Column) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(day) * 100 + dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd integer to a date."""
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def to_date_key(day: dt.date) -> int:
    """Return the ``date_key`` of a Python date."""
    return day.year * 10000 + day.month * 100 + day.day


def is_weekend(day: Column) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(day) >= 5


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC)


def date_literal(day: dt.date | None) -> Column:
    """Return a date literal, or a typed null for ``None``."""
    return lit(day and day.isoformat()).cast(DATE)


def timestamp_literal(timestamp: dt.datetime) -> Column:
    """Return a UTC timestamp literal without a time zone. Naive input is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(dt.UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast(TIMESTAMP)
