"""Track how a batch of feed rows changes the existing rates."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when

from ratewright.functions.dates import timestamp_literal
from ratewright.operators.frames import measure_and_apply_join_hint, union_all
from ratewright.schemas import CELL_KEY, LANDING_KEY, VENDOR_CELL_KEY
from ratewright.scratch import materialize, stored
from ratewright.sinks.keyed import KeyedTable


def last_rates(valid_rows: DataFrame) -> DataFrame:
    """Return the ``rate_usd`` from the last line of each landing key in a single feed."""
    return valid_rows.groupBy(*LANDING_KEY).agg(
        max_by("rate_usd", "line_no").alias("rate_usd")
    )


def summarise_duplicates(valid_rows: DataFrame) -> DataFrame:
    """Return the last line and rate, ``copies`` and ``distinct_rates`` per cell of one feed."""
    per_rate = valid_rows.groupBy(*CELL_KEY, "rate_usd").agg(
        F.max("line_no").alias("line_no"), count("*").alias("copies")
    )
    return per_rate.groupBy(*CELL_KEY).agg(
        F.max("line_no").alias("line_no"),
        max_by("rate_usd", "line_no").alias("rate_usd"),
        F.sum("copies").alias("copies"),
        count("*").alias("distinct_rates"),
    )


def build_change_log(batch: DataFrame, landing: DataFrame) -> DataFrame:
    """Add an ``outcome`` (inserted, changed or refreshed) to a batch unique by landing key."""
    existing = landing.withColumnsRenamed(
        {"rate_usd": "old_rate", "loaded_at": "old_loaded_at"}
    )
    outcome = (
        when(col("old_rate").isNull(), "inserted")
        .when(col("old_rate") != col("new_rate"), "changed")
        .otherwise("refreshed")
    )
    joined = batch.withColumnRenamed("rate_usd", "new_rate").join(
        existing, list(VENDOR_CELL_KEY), "left"
    )
    return joined.withColumn("outcome", outcome)


def count_changes(batch: DataFrame, landing: DataFrame) -> DataFrame:
    """Count the change log outcomes per file and report each file's date range.

    This exposes a stale file that would undo corrections, or an outlier date that would extend
    every series.
    """
    outcomes = ("inserted", "changed", "refreshed")
    return (
        build_change_log(batch, landing)
        .groupBy("source_file", "vendor_code")
        .agg(
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in outcomes
            ),
            F.min("rate_date").alias("first_date"),
            F.max("rate_date").alias("last_date"),
        )
    )


def upsert_with_change_log(
    landing: KeyedTable, batch: DataFrame, loaded_at: dt.datetime
) -> DataFrame:
    """Upsert a batch with one rate per landing key and return the change log."""
    with stored(
        landing.spark, batch.select(*LANDING_KEY, "rate_usd"), "batch"
    ) as rates:
        # Materialize the old values first, since later writes will overwrite them.
        changes = materialize(
            build_change_log(rates, landing.read_matching(rates)), "change-log"
        )
        landing.upsert(rates.withColumn("loaded_at", timestamp_literal(loaded_at)))
    return changes.select(
        *LANDING_KEY, "outcome", "old_rate", "new_rate", "old_loaded_at"
    )


def trace_corrections(
    landing: DataFrame, base: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the corrected and previous rate for each cell that a single vendor corrects.

    The previous rate is the base feed's last valid rate, falling back to ``landing`` and then to
    null; ``replaced`` names its source. Corrections affect few cells, so the other two sources
    are filtered to those cells before aggregating.
    """
    corrections = materialize(
        corrections.select(*CELL_KEY, "line_no", "rate_usd"), "corrections"
    )
    corrected_keys = measure_and_apply_join_hint(corrections.select(*CELL_KEY))
    sources = {
        "landing": landing.join(corrected_keys, list(CELL_KEY), "left_semi").withColumn(
            "line_no", lit(0)
        ),
        "base": base.join(corrected_keys, list(CELL_KEY), "left_semi"),
        "correction": corrections,
    }
    combined = union_all(
        df.select(*CELL_KEY, "rate_usd", col("line_no").alias(f"{source}_line"))
        for source, df in sources.items()
    )

    def last_rate(source: str) -> Column:
        return max_by("rate_usd", f"{source}_line").alias(source)

    rates_by_cell = combined.groupBy(*CELL_KEY).agg(*map(last_rate, sources))
    previous_rate = coalesce("base", "landing")
    replaced_source = (
        when(col("base").isNotNull(), "base")
        .when(col("landing").isNotNull(), "landing")
        .otherwise("nothing")
    )
    return rates_by_cell.filter(col("correction").isNotNull()).select(
        *CELL_KEY,
        col("correction").alias("corrected_rate"),
        previous_rate.alias("previous_rate"),
        replaced_source.alias("replaced"),
        (col("correction") - previous_rate).alias("rate_change"),
    )
