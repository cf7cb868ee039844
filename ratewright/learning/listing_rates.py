"""Predict the rate of a hotel with no vendor data yet from its name, market and size."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    median,
    regexp_extract_all,
    right,
    when,
)

from ratewright.functions.money import from_cents, log_rate
from ratewright.operators.frames import join_aggregate
from ratewright.plans.models import (
    MID_TIER_MIN_ROOMS,
    get_current_properties,
    blend_one_night_cents,
)
from ratewright.scratch import materialize

# Shrinkage priors for word and market effects, as pseudo-counts of properties with zero effect.
_WORD_PRIOR = 1.0
_MARKET_PRIOR = 0.5
_FIT_ITERATIONS = 2


def median_property_rates(landing: DataFrame) -> DataFrame:
    """Return each property's median one-night blended rate, floored to cents, as ``actual_rate``."""
    median_rate = from_cents(floor(median("cents"))).alias("actual_rate")
    return blend_one_night_cents(landing).groupBy("property_code").agg(median_rate)


def predict_from_listings(
    listings_df: DataFrame, num_word_features: int = 1024
) -> DataFrame:
    """Add ``predicted_rate`` to listings, training on those that have a ``known_rate``.

    The log rate is modelled as a ridge regression on name words and size, plus a market effect.
    The number of markets grows with the data, so their effects are kept in a lookup table, fitted
    alternately with the regression, instead of being encoded as features. All words are hashed
    into ``num_word_features`` buckets; the single-pass solver supports up to 4,095.
    """
    rooms = col("rooms")
    name_words = regexp_extract_all(lower("property_name"), lit(r"\p{L}+"), 0)
    prepared_df = listings_df.withColumns(
        {
            "words": coalesce(name_words, array().cast("array<string>")),
            "log_size": coalesce(log(rooms / MID_TIER_MIN_ROOMS), lit(0.0)),
            "log_rate": log_rate(col("known_rate")),
        }
    )
    prepared_df = materialize(prepared_df, "listings")
    has_label = col("log_rate").isNotNull()
    train_count, mean_log_rate, min_log_rate, max_log_rate, mean_rate = prepared_df.agg(
        *(agg_func("log_rate") for agg_func in (count, avg, F.min, F.max)),
        avg("known_rate")
    ).first()
    if not train_count or min_log_rate == max_log_rate:
        fallback_rate = lit(mean_rate).cast("double")
        return prepared_df.select(
            *listings_df.columns, fallback_rate.alias("predicted_rate")
        )

    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="word_flags",
        numFeatures=num_word_features,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=["word_flags", "log_size"], outputCol="features"
    )
    features_df = assembler.transform(hashing_tf.transform(prepared_df))
    ridge = LinearRegression(
        labelCol="beyond_market",
        predictionCol="own_effect",
        solver="normal",
        regParam=_WORD_PRIOR / train_count,
        standardization=False,
    )

    fitted_df = features_df.withColumn("own_effect", lit(mean_log_rate))
    for _ in range(_FIT_ITERATIONS):
        train_df = _with_market_effect(fitted_df).filter(has_label).drop("own_effect")
        target = col("log_rate") - col("market_effect")
        fitted_df = ridge.fit(train_df.withColumn("beyond_market", target)).transform(
            features_df
        )
    estimate = col("own_effect") + col("market_effect")
    clipped_estimate = least(greatest(estimate, lit(min_log_rate)), lit(max_log_rate))
    return _with_market_effect(fitted_df).select(
        *listings_df.columns, exp(clipped_estimate).alias("predicted_rate")
    )


def backtest_listing_rates(landing: DataFrame, properties_df: DataFrame) -> DataFrame:
    """Predict a rate for every listed property, holding out property codes ending in 0 or 5."""
    listings_df = (
        get_current_properties(properties_df)
        .join(median_property_rates(landing), "property_code", "left")
        .withColumn("is_test", right("property_code", lit(1)).isin("0", "5"))
        .withColumn("known_rate", when(~col("is_test"), col("actual_rate")))
    )
    return predict_from_listings(listings_df).select(
        "property_code", "is_test", "actual_rate", "predicted_rate"
    )


def _with_market_effect(fitted_df: DataFrame) -> DataFrame:
    residual = col("log_rate") - col("own_effect")
    market_effects_df = fitted_df.groupBy("market_code").agg(
        (F.sum(residual) / (count(residual) + _MARKET_PRIOR)).alias("market_effect")
    )
    return join_aggregate(fitted_df, market_effects_df, ["market_code"], "left").fillna(
        {"market_effect": 0.0}
    )
