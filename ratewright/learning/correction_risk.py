"""Predict which vendor rates will later be corrected."""

from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    date_sub,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    max_by,
    rint,
    sequence,
    transform,
    weekday,
)

from ratewright.functions.dates import date_literal
from ratewright.functions.money import to_cents
from ratewright.learning.seasonality import with_weekday_effect
from ratewright.operators.frames import union_all
from ratewright.schemas import BANDS, CELL_KEY, SERIES_KEY
from ratewright.scratch import materialize

TEST_DAYS = 21

# Log deviations are binned into 2% buckets, clipped to this many buckets on either side of zero.
_DEVIATION_BUCKET_WIDTH = 0.02
_MAX_DEVIATION_BUCKET = 8
# Cardinality of each categorical feature. Categories are indexed from 0.
_FEATURE_CARDINALITIES = {
    "band": len(BANDS),
    "weekday": 7,
    "from_neighbours": 2 * _MAX_DEVIATION_BUCKET + 1,
    "from_other_bands": 2 * _MAX_DEVIATION_BUCKET + 1,
}
# Prior strength: at this many expected corrections, a property's history and the model weigh equally.
_PROPERTY_PRIOR = 3.0


def build_correction_examples(
    base_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Return the features and ``was_corrected`` label for each cell of the valid base rows.

    Features are derived from ``base_df`` only: band, weekday, and the rate's deviation from the
    surrounding days and from the property's other bands on the same day.
    """
    combined_df = union_all(
        [
            base_df.select(*CELL_KEY, "rate_usd", "line_no"),
            corrections_df.select(*CELL_KEY),
        ]
    )
    cells_df = combined_df.groupBy(*CELL_KEY).agg(
        to_cents(max_by("rate_usd", "line_no")).alias("cents"),
        bool_or(col("line_no").isNull()).alias("was_corrected"),
    )
    daily_df = with_weekday_effect(
        cells_df.filter(col("cents").isNotNull()).repartition("property_code")
    )
    centered_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("rate_date").rowsBetween(-2, 2)
    )
    deviation = col("deviation")
    mean_deviation = avg(deviation).over(
        Window.partitionBy("property_code", "rate_date")
    )
    band_index = array_position(lit(list(BANDS)), col("duration_band")) - 1
    return daily_df.withColumn(
        "deviation", col("level") - avg("level").over(centered_window)
    ).select(
        *CELL_KEY,
        "was_corrected",
        band_index.cast("int").alias("band"),
        weekday("rate_date").alias("weekday"),
        _bucketize_deviation(deviation).alias("from_neighbours"),
        _bucketize_deviation(deviation - mean_deviation).alias("from_other_bands"),
    )


def predict_correction_risk(train_df: DataFrame, examples_df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` and add the correction probability to ``examples_df`` as ``risk``.

    The odds from a logistic regression on the features are scaled by each property's smoothed
    ratio of observed to expected corrections.
    """
    odds = exp(_fit_log_odds(train_df))
    property_factor = (count_if("was_corrected") + _PROPERTY_PRIOR) / (
        F.sum(odds / (1 + odds)) + _PROPERTY_PRIOR
    )
    factors_df = train_df.groupBy("property_code").agg(property_factor.alias("habit"))
    adjusted_odds = odds * coalesce("habit", lit(1.0))
    return examples_df.join(factors_df, "property_code", "left").select(
        *examples_df.columns, (adjusted_odds / (1 + adjusted_odds)).alias("risk")
    )


def backtest_correction_risk(
    base_df: DataFrame, corrections_df: DataFrame, test_days: int = TEST_DAYS
) -> DataFrame:
    """Score the examples from the last ``test_days`` with a model trained on earlier dates."""
    row_count = base_df.count() + corrections_df.count()
    examples_df = materialize(
        build_correction_examples(base_df, corrections_df),
        "correction-cases",
        row_count,
    )
    max_date = examples_df.agg(F.max("rate_date")).first()[0]
    is_test = col("rate_date") > date_sub(date_literal(max_date), test_days)
    scored_df = predict_correction_risk(
        examples_df.filter(~is_test), examples_df.filter(is_test)
    )
    return scored_df.select(*CELL_KEY, "was_corrected", "risk")


def _bucketize_deviation(deviation: Column) -> Column:
    bucket = rint(deviation / _DEVIATION_BUCKET_WIDTH).cast("int")
    return (
        least(greatest(bucket, lit(-_MAX_DEVIATION_BUCKET)), lit(_MAX_DEVIATION_BUCKET))
        + _MAX_DEVIATION_BUCKET
    )


def _fit_log_odds(train_df: DataFrame) -> Column:
    # Aggregate identical examples into weighted rows so the solver iterates over a bounded table.
    label = col("was_corrected").cast("double").alias("label")
    counts_df = materialize(
        train_df.groupBy(*_FEATURE_CARDINALITIES, label).count(), "correction-counts"
    )
    positives, total = counts_df.agg(
        F.sum(col("label") * col("count")), F.sum("count")
    ).first()
    if not total or positives in (0, total):
        return log(lit(((positives or 0) + 1) / ((total or 0) - (positives or 0) + 1)))

    one_hot_features = concat(
        *(_one_hot(col(name), size) for name, size in _FEATURE_CARDINALITIES.items())
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=5 / total,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    ).fit(counts_df.withColumn("features", array_to_vector(one_hot_features)))
    coefficients = iter(model.coefficients.toArray().tolist())
    feature_weights = {
        name: list(islice(coefficients, size))
        for name, size in _FEATURE_CARDINALITIES.items()
    }
    return model.intercept + sum(
        get(lit(weights), name) for name, weights in feature_weights.items()
    )


def _one_hot(value: Column, size: int) -> Column:
    indices = sequence(lit(0), lit(size - 1))
    return transform(indices, lambda index: (index == value).cast("double"))
