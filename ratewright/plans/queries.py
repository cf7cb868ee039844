"""Run the ingest steps, models and jobs against a folder of Parquet tables.

The input folder is never modified. Queries that write data use a temporary warehouse.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratewright.functions.dates import date_literal, timestamp_literal
from ratewright.operators import series
from ratewright.operators.latest import keep_latest_per_key
from ratewright.plans import aliases, build, changes, export, ingest, models, refresh
from ratewright.plans.validation import filter_valid_rows, validate
from ratewright.schemas import CELL_KEY, LONG, VENDOR_CELL_KEY, SERIES_KEY
from ratewright.scratch import materialize, create_scratch_folder
from ratewright.session import run_concurrently
from ratewright.sinks.warehouse import Warehouse
from ratewright.sources.feeds import (
    BASE_FEED,
    CENTS_FEED,
    CORRECTIONS_FEED,
    FEEDS,
    ISO_FEED,
    US_FEED,
    feed_rank,
    read_normalised,
)
from ratewright.sources.tables import read_landing, read_property_list

# Default timestamps for replaying history: the earlier build and the feed load.
EARLIER_BUILD_TIME = dt.datetime(2024, 3, 4)
LOAD_TIME = dt.datetime(2024, 5, 6, 5)

STAR_JOIN_SQL = """
    SELECT date_key, property_code, duration_band, filled_rate, is_gap_filled,
           day_name, market_code, size_tier, band_label, sort_order
    FROM fct_daily_rates
    LEFT JOIN dim_date USING (date_key)
    LEFT JOIN dim_property USING (property_code)
    LEFT JOIN dim_duration_band USING (duration_band)
"""


def adapt_iso_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the ISO-timestamp feed to the common schema."""
    return read_normalised(spark, folder, ISO_FEED).drop("source_file")


def adapt_us_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the US-format feed to the common schema."""
    return read_normalised(spark, folder, US_FEED).drop("source_file")


def adapt_cents_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the cents feed to the common schema, converting rates to dollars."""
    return read_normalised(spark, folder, CENTS_FEED).drop("source_file")


def adapt_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the base and corrections feeds to the common schema, under one vendor code."""
    return read_normalised(spark, folder, BASE_FEED, CORRECTIONS_FEED)


def validate_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed rows of all feeds, with a reason code for each invalid row."""
    return validate(read_normalised(spark, folder, *FEEDS)).drop("date_text")


def validate_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row that loading all feeds would upsert for each key, with its file and line."""
    valid_rows = filter_valid_rows(read_normalised(spark, folder, *FEEDS))
    return keep_latest_per_key(
        valid_rows, VENDOR_CELL_KEY, feed_rank(FEEDS), col("line_no")
    )


def dedupe_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the ISO-timestamp feed, keeping the last valid row per key."""
    return changes.summarise_duplicates(
        filter_valid_rows(read_normalised(spark, folder, ISO_FEED))
    )


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each correction with the rate it replaces."""
    return changes.trace_corrections(
        read_landing(spark, folder).filter(
            col("vendor_code") == CORRECTIONS_FEED.vendor
        ),
        filter_valid_rows(read_normalised(spark, folder, BASE_FEED)),
        filter_valid_rows(read_normalised(spark, folder, CORRECTIONS_FEED)),
    )


def delivery_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Count the landing rows that each feed would insert, change or only refresh."""
    deduplicated = ingest.validate_and_deduplicate_feeds(
        spark, FEEDS, lambda feed: feed.read_table(spark, folder)
    )
    batch = materialize(deduplicated, "digest").filter("lands")
    return changes.count_changes(batch, read_landing(spark, folder))


def upsert_change_log(
    spark: SparkSession, folder: str, loaded_at: dt.datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the US-format feed and return the change log, with one row per key."""
    landing = Warehouse.temporary(spark).landing
    landing.replace(read_landing(spark, folder))
    batch = changes.last_rates(
        filter_valid_rows(read_normalised(spark, folder, US_FEED))
    )
    return changes.upsert_with_change_log(landing, batch, loaded_at)


def staging(spark: SparkSession, folder: str) -> DataFrame:
    """Return landing cast to its declared schema."""
    return models.stage_landing(read_landing(spark, folder))


def median_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median vendor rate per observed property, band and day."""
    return models.blend_rates(read_landing(spark, folder))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per day from the earliest to the latest date in landing."""
    return series.date_spine(read_landing(spark, folder), "rate_date")


def dense_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per series and day, leaving missing rates null."""
    return models.build_dense_grid(read_landing(spark, folder))


def staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Add forward-filled rates and their age to the dense grid, null before a series starts."""
    grid = dense_grid(spark, folder)
    filled = series.forward_fill_grid(
        grid, SERIES_KEY, "rate_date", "observed_rate", "filled_rate"
    )
    age = col("age").cast(LONG).alias("days_since_observation")
    return filled.select(*CELL_KEY, "observed_rate", "filled_rate", age)


def daily_rates_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gap-filled daily series by date."""
    return models.daily_rates_filled(read_landing(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension."""
    return models.dim_date(read_landing(spark, folder))


def dim_property(spark: SparkSession, folder: str) -> DataFrame:
    """Build the property dimension."""
    return models.dim_property(read_property_list(spark, folder))


def fct_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh of the daily fact table and read it back."""
    warehouse = Warehouse.temporary(spark)
    refresh.refresh_fact(warehouse, read_landing(spark, folder), full_refresh=True)
    return warehouse.fact.read()


def lookback_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the next refresh of an up-to-date fact table would rewrite."""
    landing = read_landing(spark, folder)
    latest_date = landing.agg(F.max("rate_date")).first()[0]
    return models.fct_daily_rates(landing, since=refresh.lookback_cutoff(latest_date))


def fct_incremental(
    spark: SparkSession,
    folder: str,
    earlier_build: dt.datetime = EARLIER_BUILD_TIME,
    lookback_days: int = refresh.LOOKBACK_DAYS,
) -> DataFrame:
    """Build the fact table as of ``earlier_build``, then refresh it incrementally from all rows."""
    warehouse = Warehouse.temporary(spark)
    landing = read_landing(spark, folder)
    refresh.refresh_fact(
        warehouse, landing.filter(col("loaded_at") < timestamp_literal(earlier_build))
    )
    refresh.refresh_fact(warehouse, landing, lookback_days)
    return warehouse.fact.read()


def incremental_drift(
    spark: SparkSession,
    folder: str,
    earlier_build: dt.datetime = EARLIER_BUILD_TIME,
    lookback_days: int = refresh.LOOKBACK_DAYS,
) -> DataFrame:
    """Return the changes that ``fct_incremental`` misses, to help tune the lookback window."""
    incremental_fact = fct_incremental(spark, folder, earlier_build, lookback_days)
    return refresh.find_drift(incremental_fact, read_landing(spark, folder))


def correction_backfill(
    spark: SparkSession, folder: str, loaded_at: dt.datetime = LOAD_TIME
) -> DataFrame:
    """Backfill corrections to previously loaded dates and return the changed fact rows."""
    warehouse = _create_warehouse_with_fact(spark, folder)
    corrections = changes.last_rates(
        filter_valid_rows(read_normalised(spark, folder, CORRECTIONS_FEED))
    )
    past_corrections = corrections.filter(
        col("rate_date") <= date_literal(warehouse.landing.latest_day())
    )
    return refresh.backfill(
        warehouse,
        past_corrections.withColumn("loaded_at", timestamp_literal(loaded_at)),
    )


def merge_property_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge misspelt property codes into their canonical codes and return the fact table."""
    warehouse = _create_warehouse_with_fact(spark, folder)
    aliases.merge_aliases(warehouse, read_property_list(spark, folder))
    return warehouse.fact.read()


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts and return the fact table joined to its dimensions."""
    _force_build(Warehouse.temporary(spark), folder)
    return spark.sql(STAR_JOIN_SQL)


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts and return the result of every data quality check."""
    return _force_build(Warehouse.temporary(spark), folder).check_report()


def export_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build and export the marts, and return each export's row and column counts."""
    warehouse = Warehouse.temporary(spark)
    _force_build(warehouse, folder)
    return export.export_marts(warehouse, create_scratch_folder(spark, "exports").path)


def _create_warehouse_with_fact(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    landing = read_landing(spark, folder)
    run_concurrently(
        spark,
        lambda: warehouse.landing.replace(landing),
        lambda: refresh.refresh_fact(warehouse, landing),
    )
    return warehouse


def _force_build(warehouse: Warehouse, folder: str) -> build.BuildResult:
    spark = warehouse.spark
    landing = read_landing(spark, folder)
    properties = read_property_list(spark, folder)
    return build.build_marts(warehouse, landing, properties, force=True)
