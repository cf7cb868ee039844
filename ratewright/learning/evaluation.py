"""Metrics for evaluating predictions on holdout data."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx


def median_absolute_errors(
    df: DataFrame, actual_col: str, *prediction_cols: str
) -> dict[str, float | None]:
    """Return each prediction's approximate median absolute error, or ``None`` without actuals."""

    def median_error(prediction_col: str) -> Column:
        abs_error = F.abs(
            col(prediction_col).cast("double") - col(actual_col).cast("double")
        )
        return percentile_approx(abs_error, 0.5).alias(prediction_col)

    return df.agg(*map(median_error, prediction_cols)).first().asDict()


def area_under_roc(df: DataFrame, label_col: str, probability_col: str) -> float | None:
    """Return the area under the ROC curve, or ``None`` unless both classes are present."""
    if df.select(label_col).distinct().count() < 2:
        return None
    labelled_df = df.withColumn("label", col(label_col).cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        labelled_df
    )
