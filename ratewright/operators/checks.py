"""Data quality checks. Each returns its violations as a DataFrame and passes if there are none."""

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    grouping,
    inline,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
)

from ratewright.operators.frames import union_all

WHOLE_ROW = "*"


class Check(ABC):
    """A data quality rule for one table, reported under ``name`` and ``column``."""

    name: str
    column: str

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return the violations of this check in ``df``."""


class RowCheck(Check):
    """A check evaluated independently on each row. Its violations are the failing rows."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows. A null result counts as a pass."""

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column is not null. Empty strings pass."""

    column: str
    name = "not_null"

    def fails(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Positive(RowCheck):
    """Check that every non-null value is greater than zero."""

    column: str
    name = "positive_value"

    def fails(self) -> Column:
        return col(self.column) <= 0


@dataclass(frozen=True)
class UniqueCombination(Check):
    """Check that ``columns`` form a unique composite key, treating nulls as equal.

    Reports each duplicate key with its count ``n``.
    """

    columns: Sequence[str]
    name = "unique_combination"
    column = WHOLE_ROW

    def violations(self, df: DataFrame) -> DataFrame:
        return _count_by_columns(df, *self.columns).filter(col("n") > 1)


class UniqueDenseKey(UniqueCombination):
    """``UniqueCombination`` for keys ending in a mostly consecutive integer, such as a day number.

    Each block of 64 values is aggregated into one bitmask before the shuffle. If every mask has as
    many set bits as rows, there are no duplicates; only otherwise are the full keys shuffled.
    """

    def violations(self, df: DataFrame) -> DataFrame:
        *prefix_cols, dense_col = self.columns
        bitmask = bit_or(expr(f"shiftleft(1L, `{dense_col}` & 63)"))
        blocks_df = df.groupBy(*prefix_cols, shiftright(dense_col, 6)).agg(
            F.count("*").eqNullSafe(bit_count(bitmask)).alias("distinct")
        )
        may_have_duplicates = not blocks_df.filter(~col("distinct")).isEmpty()
        return super().violations(df.filter(lit(may_have_duplicates)))


class ValueCheck(Check):
    """A check that can be evaluated from the row count per distinct value. Nulls always pass."""

    def looked_up(self, value_counts: DataFrame) -> DataFrame:
        """Enrich the distinct values with any lookup columns that ``tally`` needs."""
        return value_counts

    @abstractmethod
    def tally(self) -> Column:
        """Return the violation count for a value that occurs in ``n`` rows."""


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Check that non-null values are unique. Reports each duplicate value with its count ``n``."""

    column: str
    name = "unique"

    def violations(self, df: DataFrame) -> DataFrame:
        non_null_df = df.filter(col(self.column).isNotNull())
        return UniqueCombination([self.column]).violations(non_null_df)

    def tally(self) -> Column:
        return when(col("n") > 1, 1)


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Check that non-null values are in ``values``. Reports each other one with its count ``n``."""

    column: str
    values: Sequence[str]
    name = "accepted_values"

    def violations(self, df: DataFrame) -> DataFrame:
        return _count_by_columns(
            df.filter(~col(self.column).isin(*self.values)), self.column
        )

    def tally(self) -> Column:
        return when(~col(self.column).isin(*self.values), 1)


@dataclass(frozen=True)
class Relationship(ValueCheck):
    """Check referential integrity: every non-null value exists in the same column of ``parent``.

    Reports the orphan rows.
    """

    column: str
    parent: DataFrame
    name = "relationships"

    def violations(self, df: DataFrame) -> DataFrame:
        non_null_df = df.filter(col(self.column).isNotNull())
        orphans_df = non_null_df.join(
            self.parent.select(self.column), self.column, "left_anti"
        )
        return orphans_df.select(*df.columns)

    def looked_up(self, value_counts: DataFrame) -> DataFrame:
        keys = self.parent.select(
            col(self.column).alias(f"parent_{self.column}")
        ).distinct()
        return value_counts.join(
            keys, col(self.column) == col(f"parent_{self.column}"), "left"
        )

    def tally(self) -> Column:
        return when(col(f"parent_{self.column}").isNull(), col("n"))


def tag_check_violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per failed check, with ``check_name`` and ``column_name``.

    All checks are evaluated in a single scan.
    """
    failures = array(
        *(when(check.fails(), struct(*_check_label_columns(check))) for check in checks)
    )
    invalid_df = df.filter(reduce(operator.or_, (check.fails() for check in checks)))
    return invalid_df.select("*", inline(array_compact(failures)))


def count_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: ``check_name``, ``column_name``, ``violations`` and ``passed``.

    Row checks and value checks share a single scan; every other check scans ``df`` separately.
    """
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    value_checks = [check for check in checks if isinstance(check, ValueCheck)]
    counts = [
        check.violations(df).agg(
            *_check_label_columns(check), F.count("*").alias("violations")
        )
        for check in checks
        if not isinstance(check, RowCheck | ValueCheck)
    ]
    if row_checks or value_checks:
        counts.append(_count_violations_single_pass(df, row_checks, value_checks))
    return union_all(counts).withColumn("passed", col("violations") == 0)


def _count_violations_single_pass(
    df: DataFrame, row_checks: Sequence[RowCheck], value_checks: Sequence[ValueCheck]
) -> DataFrame:
    """Aggregate with one grouping set per value-checked column, then evaluate all checks on it."""
    columns = list(dict.fromkeys(check.column for check in value_checks))
    grouped = df.groupBy(*columns)
    is_first_grouping_set = lit(True)
    if len(columns) > 1:
        grouped = df.groupingSets([[column] for column in columns], *columns)
        is_first_grouping_set = grouping(columns[0]) == 0
    failure_counts = (
        when(is_first_grouping_set, count_if(check.fails())).alias(f"failing_{i}")
        for i, check in enumerate(row_checks)
    )
    value_counts = grouped.agg(F.count("*").alias("n"), *failure_counts)
    for check in value_checks:
        value_counts = check.looked_up(value_counts)

    counts = [(check, col(f"failing_{i}")) for i, check in enumerate(row_checks)]
    counts += [
        (check, when(isnotnull(check.column), check.tally())) for check in value_checks
    ]
    result_structs = (
        struct(
            *_check_label_columns(check),
            coalesce(F.sum(count), lit(0)).alias("violations"),
        )
        for check, count in counts
    )
    return value_counts.agg(array(*result_structs).alias("lines")).select(
        inline("lines")
    )


def _check_label_columns(check: Check) -> list[Column]:
    return [lit(check.name).alias("check_name"), lit(check.column).alias("column_name")]


def _count_by_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("n"))
