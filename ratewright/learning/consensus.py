"""Consensus rates that weight each vendor by its agreement with the other vendors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, get, lit, nvl, when

from ratewright.functions.money import log_rate
from ratewright.schemas import CELL_KEY
from ratewright.scratch import materialize

ITERATIONS = 10
# Pivot up to this many vendors into columns, so that each iteration is a scan without a shuffle.
MAX_VENDOR_COLUMNS = 64

# Added to each vendor's mean log error so that no single vendor gets all the weight.
_ERROR_FLOOR = 0.01


def vendor_consensus(
    landing: DataFrame,
    iterations: int = ITERATIONS,
    max_vendor_columns: int = MAX_VENDOR_COLUMNS,
) -> DataFrame:
    """Return the reliability-weighted geometric mean of the positive rates in each cell.

    Weights start at 1. Each iteration sets a vendor's weight to the inverse of its mean absolute
    log error against the consensus, over the cells it shares with another vendor.
    """
    rates = landing.filter(col("rate_usd") > 0).select(
        "vendor_code", *CELL_KEY, log_rate(col("rate_usd")).alias("log_rate")
    )
    vendors = rates.select("vendor_code").distinct()
    vendor_codes = sorted(
        row.vendor_code for row in vendors.take(max_vendor_columns + 1)
    )
    if 0 < len(vendor_codes) <= max_vendor_columns:
        return _consensus_by_pivot(rates, vendor_codes, iterations)
    return _consensus_by_joins(rates, vendors, iterations)


def _reliability_weight(error: Column) -> Column:
    return coalesce(1 / (_ERROR_FLOOR + avg(error)), lit(1.0))


def _consensus_by_pivot(
    rates: DataFrame, vendor_codes: Sequence[str], iterations: int
) -> DataFrame:
    vendor_columns = [f"vendor_{index}" for index in range(len(vendor_codes))]
    pivot_exprs = (
        F.max(when(col("vendor_code") == vendor_code, col("log_rate"))).alias(name)
        for vendor_code, name in zip(vendor_codes, vendor_columns, strict=True)
    )
    pivoted = rates.groupBy(*CELL_KEY).agg(
        *pivot_exprs, count("*").alias("vendor_count")
    )
    cells = materialize(pivoted, "vendor-rates")

    rate_weight_pairs = [
        (col(name), get("weights", when(col(name).isNotNull(), index)))
        for index, name in enumerate(vendor_columns)
    ]
    total_weight = sum(nvl(weight, lit(0.0)) for _, weight in rate_weight_pairs)
    consensus = (
        sum(nvl(rate * weight, lit(0.0)) for rate, weight in rate_weight_pairs)
        / total_weight
    )
    weight_exprs = [
        _reliability_weight(F.abs(col(name) - col("consensus")))
        for name in vendor_columns
    ]

    shared_cells = cells.filter(col("vendor_count") > 1)
    weights = [1.0] * len(vendor_codes)
    for _ in range(iterations):
        scored = shared_cells.withColumn("weights", lit(weights)).withColumn(
            "consensus", consensus
        )
        weights = list(scored.agg(*weight_exprs).first())
    return cells.withColumn("weights", lit(weights)).select(
        *CELL_KEY,
        exp(consensus).alias("consensus_rate"),
        total_weight.alias("total_weight"),
        "vendor_count",
    )


def _consensus_by_joins(
    rates: DataFrame, vendors: DataFrame, iterations: int
) -> DataFrame:
    cell_window = Window.partitionBy(*CELL_KEY)
    weighted_sum = F.sum(col("weight") * col("log_rate"))
    total_weight = F.sum("weight")
    abs_deviation = F.abs(
        col("log_rate")
        - weighted_sum.over(cell_window) / total_weight.over(cell_window)
    )
    error = when(count("*").over(cell_window) > 1, abs_deviation)

    weights = vendors.withColumn("weight", lit(1.0))
    for _ in range(iterations):
        errors = rates.join(weights, "vendor_code").select(
            "vendor_code", error.alias("error")
        )
        updated_weights = errors.groupBy("vendor_code").agg(
            _reliability_weight(col("error")).alias("weight")
        )
        weights = materialize(updated_weights, "vendor-weights")
    return (
        rates.join(weights, "vendor_code")
        .groupBy(*CELL_KEY)
        .agg(
            exp(weighted_sum / total_weight).alias("consensus_rate"),
            total_weight.alias("total_weight"),
            count("*").alias("vendor_count"),
        )
    )
