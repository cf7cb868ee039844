"""Partitioning by month or day. A period is the integer yyyyMM or yyyyMMdd, or 0 for a null date."""

import datetime as dt
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from ratewright.functions.dates import (
    date_from_key,
    date_key,
    date_literal,
    to_date_key,
    month_key,
)
from ratewright.schemas import DATE, INT

Grain = Literal["month", "day"]


@dataclass(frozen=True)
class DatePartitioner:
    """Derives partition periods from a date or timestamp ``column``."""

    column: str
    grain: Grain = "month"

    def period(self) -> Column:
        key_fn = month_key if self.grain == "month" else date_key
        return coalesce(key_fn(col(self.column)), lit(0))

    def period_of(self, day: dt.date) -> int:
        return to_date_key(day) // 100 if self.grain == "month" else to_date_key(day)

    def is_before(self, day: dt.date) -> Column:
        """Compare the untransformed column with ``day``, allowing Parquet predicate pushdown."""
        return col(self.column) < date_literal(day)

    def as_date(self, value: Column) -> Column:
        return value.cast(DATE)


class DateKeyPartitioner(DatePartitioner):
    """Derives partition periods from a ``column`` of integer yyyyMMdd date keys."""

    def period(self) -> Column:
        key = coalesce(self.column, lit(0))
        return (key / 100).cast(INT) if self.grain == "month" else key

    def is_before(self, day: dt.date) -> Column:
        return col(self.column) < to_date_key(day)

    def as_date(self, value: Column) -> Column:
        return date_from_key(value)
