"""Backtests annotated with their evaluation metrics.

A scored backtest stores its holdout metrics in the metadata of its last column, the prediction.
The metadata is persisted in Parquet and can be read with ``get_metrics``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ratewright.learning.correction_risk import backtest_correction_risk
from ratewright.learning.evaluation import median_absolute_errors, area_under_roc
from ratewright.learning.forecast import backtest_forecast
from ratewright.learning.gap_fill import backtest_gap_fill
from ratewright.learning.listing_rates import backtest_listing_rates
from ratewright.operators.frames import create_local_df
from ratewright.schemas import DOUBLE, TEXT, schema
from ratewright.scratch import materialize

ACCURACY_SCHEMA = schema(model=TEXT, figure=TEXT, value=DOUBLE)


def scored_forecast(landing: DataFrame) -> DataFrame:
    results = materialize(backtest_forecast(landing), "forecast")
    return _with_error_metrics(results, results, "forecast_rate", "carried_rate")


def scored_gap_fill(landing: DataFrame) -> DataFrame:
    results = materialize(backtest_gap_fill(landing), "gap-fill")
    return _with_error_metrics(results, results, "estimated_rate", "carried_rate")


def scored_listing_rates(landing: DataFrame, property_list: DataFrame) -> DataFrame:
    results = materialize(
        backtest_listing_rates(landing, property_list), "listing-rates"
    )
    return _with_error_metrics(results, results.filter("is_test"), "predicted_rate")


def scored_correction_risk(base: DataFrame, corrections: DataFrame) -> DataFrame:
    results = materialize(
        backtest_correction_risk(base, corrections), "correction-risk"
    )
    auc = area_under_roc(results, "was_corrected", "risk")
    return _with_metrics(results, {"area_under_roc": auc})


def get_metrics(backtest: DataFrame) -> dict[str, float]:
    """Return a scored backtest's metrics by name, omitting any that could not be computed."""
    return backtest.schema[-1].metadata


def build_accuracy_table(backtests: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model and metric, given scored backtests keyed by model name."""
    rows = [
        (model, *metric)
        for model, df in backtests.items()
        for metric in get_metrics(df).items()
    ]
    return create_local_df(
        next(iter(backtests.values())).sparkSession, rows, ACCURACY_SCHEMA
    )


def rate_model_accuracy(landing: DataFrame, property_list: DataFrame) -> DataFrame:
    """Return the median absolute errors, in dollars, of the rate prediction models."""
    return build_accuracy_table(
        {
            "rate_forecast": scored_forecast(landing),
            "learned_gap_fill": scored_gap_fill(landing),
            "new_property_rates": scored_listing_rates(landing, property_list),
        }
    )


def _with_error_metrics(
    results: DataFrame, holdout: DataFrame, *prediction_columns: str
) -> DataFrame:
    errors = median_absolute_errors(holdout, "actual_rate", *prediction_columns)
    return _with_metrics(
        results, {f"{name}_median_error": errors[name] for name in errors}
    )


def _with_metrics(results: DataFrame, metrics: Mapping[str, float | None]) -> DataFrame:
    non_null_metrics = {
        name: value for name, value in metrics.items() if value is not None
    }
    return results.withMetadata(results.columns[-1], non_null_metrics)
