"""Cluster properties by weekly rate pattern, e.g. to separate business and leisure hotels."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    transform,
    weekday,
)

from ratewright.plans.models import blend_one_night_cents
from ratewright.scratch import materialize
from ratewright.session import run_concurrently

_MIN_DAYS_PER_WEEKDAY = 3


def weekly_pattern_clusters(landing: DataFrame, clusters: int = 4) -> DataFrame:
    """Return each property's weekly ``profile`` and its assigned ``cluster_id``."""
    return cluster_profiles(weekly_profiles(landing), clusters)


def weekly_profiles(landing: DataFrame) -> DataFrame:
    """Return each property's median one-night rates, Monday to Sunday, normalised by their mean."""
    weekday_medians_df = (
        blend_one_night_cents(landing)
        .filter(col("cents") > 0)
        .groupBy("property_code", weekday("rate_date").alias("weekday"))
        .agg(F.median("cents").alias("median"), count("*").alias("days"))
        .filter(col("days") >= _MIN_DAYS_PER_WEEKDAY)
    )
    weekly_df = weekday_medians_df.groupBy("property_code").agg(
        sort_array(collect_list(struct("weekday", "median")))["median"].alias(
            "medians"
        ),
        avg("median").alias("mean"),
    )
    profile = transform("medians", lambda median: median / col("mean"))
    return weekly_df.filter(size("medians") == 7).select(
        "property_code", profile.alias("profile")
    )


def cluster_profiles(
    profiles_df: DataFrame, clusters: int, num_runs: int = 4
) -> DataFrame:
    """Add a ``cluster_id`` using the lowest-cost model from ``num_runs`` seeded k-means runs."""
    features_df = materialize(profiles_df, "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if features_df.isEmpty():
        return features_df.select(*profiles_df.columns, lit(0).alias("cluster_id"))
    estimators = (
        KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-6, predictionCol="cluster_id")
        for seed in range(num_runs)
    )
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
