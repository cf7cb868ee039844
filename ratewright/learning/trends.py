"""Fit a linear regression per series, solved in closed form with aggregate functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    log,
    regr_sxx,
    regr_sxy,
    unix_date,
    when,
)

from ratewright.functions.dates import is_weekend
from ratewright.plans.models import blend_rates_in_cents
from ratewright.schemas import SERIES_KEY

_MIN_DAYS_PER_DAY_TYPE = 3


def rate_trends(landing: DataFrame) -> DataFrame:
    """Estimate each series' weekday rate at its last observation, weekly growth and weekend factor.

    Regressing the log blended rate on time and a weekend flag gives two parallel least-squares
    lines: the slope is pooled over both day types, and each line passes through its type's mean.
    """
    epoch_day = unix_date("rate_date").cast("double")
    log_rate = log(col("cents") / 100)
    day_type_stats_df = (
        blend_rates_in_cents(landing)
        .filter(col("cents") > 0)
        .groupBy(*SERIES_KEY, is_weekend(col("rate_date")).alias("weekend"))
        .agg(
            count("*").alias("days"),
            F.max(epoch_day).alias("last_day"),
            avg(epoch_day).alias("mean_day"),
            avg(log_rate).alias("mean_log"),
            regr_sxx(log_rate, epoch_day).alias("sxx"),
            regr_sxy(log_rate, epoch_day).alias("sxy"),
        )
        .filter(col("days") >= _MIN_DAYS_PER_DAY_TYPE)
    )
    slope = F.sum("sxy") / F.sum("sxx")

    def predict_at_last_day(is_day_type: Column) -> Column:
        mean_log, mean_day = (
            F.max(when(is_day_type, col(name))) for name in ("mean_log", "mean_day")
        )
        return mean_log + slope * (F.max("last_day") - mean_day)

    weekday_log_rate = predict_at_last_day(~col("weekend"))
    trends_df = day_type_stats_df.groupBy(*SERIES_KEY).agg(
        F.sum("days").alias("observed_days"),
        exp(weekday_log_rate).alias("base_rate"),
        exp(7 * slope).alias("weekly_growth"),
        exp(predict_at_last_day(col("weekend")) - weekday_log_rate).alias(
            "weekend_factor"
        ),
    )
    return trends_df.filter(col("weekend_factor").isNotNull())
