"""Exact money arithmetic. Sums and medians use integer cents, which is far faster than decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import log, rint, shiftright
from pyspark.sql.types import DecimalType

from ratewright.schemas import MONEY


def to_cents(money: Column) -> Column:
    """Convert dollars to cents as a long. Nine digits fit in a double, so the result is exact."""
    return rint(money.cast("double") * 100).cast("long")


def from_cents(cents: Column, kind: DecimalType = MONEY) -> Column:
    """Convert cents to dollars, preserving fractional cents if the scale of ``kind`` allows."""
    return (
        cents.cast(DecimalType(kind.precision, kind.scale - 2)) * Decimal("0.01")
    ).cast(kind)


def floor_midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two integer cent amounts, rounded towards negative infinity."""
    return shiftright(low + high, 1)


def log_rate(money: Column) -> Column:
    """Return the natural log of a dollar amount, or null if it is not positive."""
    return log(money.cast("double"))
