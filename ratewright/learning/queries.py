"""Queries that fit and evaluate the models on a folder of Parquet tables.

Each backtest result carries its holdout metrics; ``model_accuracy`` collects them in one table.
"""

from pyspark.sql import DataFrame, SparkSession

from ratewright.learning import accuracy, anomalies, consensus, trends, weekly_patterns
from ratewright.learning.forecast import outlook
from ratewright.plans.validation import filter_valid_rows
from ratewright.sources.feeds import BASE_FEED, CORRECTIONS_FEED, read_normalised
from ratewright.sources.tables import read_landing, read_property_list


def rate_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each series' price trend and weekend effect."""
    return trends.rate_trends(read_landing(spark, folder))


def vendor_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cell's consensus rate, weighting vendors by reliability."""
    return consensus.vendor_consensus(read_landing(spark, folder))


def weekly_pattern_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group properties into four clusters by weekly rate pattern."""
    return weekly_patterns.weekly_pattern_clusters(read_landing(spark, folder))


def rate_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for every row in the landing table."""
    return anomalies.anomaly_scores(
        read_landing(spark, folder), read_property_list(spark, folder)
    )


def rate_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series for the two weeks after the latest date in the landing table."""
    return outlook(read_landing(spark, folder))


def rate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the last two weeks, returning the forecast, forward-filled and actual rates."""
    return accuracy.scored_forecast(read_landing(spark, folder))


def learned_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute real gaps and holdout days, returning the estimated, forward-filled and actual rates."""
    return accuracy.scored_gap_fill(read_landing(spark, folder))


def new_property_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each listed property's median rate from its listing attributes."""
    properties_df = read_property_list(spark, folder)
    return accuracy.scored_listing_rates(read_landing(spark, folder), properties_df)


def correction_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the correction probability for each base rate in the last three weeks."""
    base_df = filter_valid_rows(read_normalised(spark, folder, BASE_FEED))
    corrections_df = filter_valid_rows(read_normalised(spark, folder, CORRECTIONS_FEED))
    return accuracy.scored_correction_risk(base_df, corrections_df)


def model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's accuracy metrics on its holdout set."""
    backtests = rate_forecast, learned_gap_fill, new_property_rates, correction_risk
    return accuracy.build_accuracy_table(
        {query.__name__: query(spark, folder) for query in backtests}
    )
