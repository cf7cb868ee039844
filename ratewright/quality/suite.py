"""Data quality checks for the landing, staging and mart models."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, substring_index, when

from ratewright.operators.checks import (
    WHOLE_ROW,
    AcceptedValues,
    Check,
    NotNull,
    Positive,
    Relationship,
    RowCheck,
    Unique,
    UniqueDenseKey,
    count_violations,
)
from ratewright.plans.models import staging_columns
from ratewright.schemas import BANDS, FACT_CELL_KEY, FACT_KEY

DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_property": "property_code",
    "dim_duration_band": "duration_band",
}


@dataclass(frozen=True)
class GapFillConsistency(RowCheck):
    """Check that gap-filled rows have no vendors or observed rate, and other rows have one."""

    name = "gap_fill_consistency"
    column = WHOLE_ROW

    def fails(self) -> Column:
        is_filled = col("is_gap_filled")
        has_rate = col("observed_rate").isNotNull()
        return when(is_filled, has_rate | (col("vendor_count") > 0)).when(
            ~is_filled, ~has_rate
        )


@dataclass(frozen=True)
class CheckSuite:
    """Runs the declared checks on ``models``, a mapping of model name to DataFrame."""

    models: Mapping[str, DataFrame]

    def checks(self, model: str) -> list[Check]:
        """Return the checks declared for a model."""
        band_check = AcceptedValues("duration_band", BANDS)
        if model == "landing":
            return [
                *map(NotNull, ("vendor_code", "property_code", "rate_date", "rate_usd"))
            ]
        if model == "staging":
            return [NotNull("rate_usd"), Positive("rate_usd"), band_check]
        if model == "fct_daily_rates":
            return [
                UniqueDenseKey(FACT_CELL_KEY),
                *map(NotNull, FACT_KEY),
                *(
                    Relationship(key, self.models[name])
                    for name, key in DIMENSION_KEYS.items()
                ),
                band_check,
                NotNull("filled_rate"),
                Positive("filled_rate"),
                GapFillConsistency(),
            ]
        key = DIMENSION_KEYS[model]
        market_checks = [NotNull("market_code")] if model == "dim_property" else []
        return [Unique(key), NotNull(key), *market_checks]

    def report(self, model: str) -> DataFrame:
        """Return one row per check of a model, with its number of ``violations``."""
        counts_df = count_violations(self.models[model], self.checks(model))
        return counts_df.select(lit(model).alias("model"), "*")

    def input_report(self) -> DataFrame:
        """Return the combined landing and staging ``report``, computed in a single scan."""
        combined_df = self.models["landing"].select(
            struct("*").alias("landing"), *staging_columns()
        )
        landing_checks = [
            replace(check, column=f"landing.{check.column}")
            for check in self.checks("landing")
        ]
        counts_df = count_violations(
            combined_df, [*landing_checks, *self.checks("staging")]
        )
        column_name = col("column_name")
        model = when(column_name.startswith("landing."), "landing").otherwise("staging")
        report_df = counts_df.select(model.alias("model"), "*")
        return report_df.withColumn(
            "column_name", substring_index(column_name, ".", -1)
        )

    def violations(
        self, model: str, check_name: str, column_name: str = WHOLE_ROW
    ) -> DataFrame:
        """Return the rows or values that violate the given check."""
        checks_by_key = {
            (check.name, check.column): check for check in self.checks(model)
        }
        return checks_by_key[check_name, column_name].violations(self.models[model])
