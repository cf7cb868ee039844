"""Data quality checks, profiles and cleanup reports over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratewright.operators import checks
from ratewright.operators.frames import union_all
from ratewright.operators.series import max_date_subquery
from ratewright.plans import models
from ratewright.quality import profiling, properties, quarantine
from ratewright.schemas import BANDS
from ratewright.scratch import materialize
from ratewright.sinks.warehouse import Warehouse
from ratewright.sources.feeds import (
    BASE_FEED,
    CENTS_FEED,
    CORRECTIONS_FEED,
    FEEDS,
    ISO_FEED,
    US_FEED,
    read_normalised,
)
from ratewright.sources.tables import (
    read_landing,
    read_property_list,
    read_quarantine,
    read_table,
)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find nulls in the required columns of the cents feed and the property list."""
    required_columns = {
        CENTS_FEED.name: CENTS_FEED.required_fields,
        "property_list": ["property_code", "market_code"],
    }
    return union_all(
        checks.tag_check_violations(
            read_table(spark, folder, table),
            [checks.NotNull(column) for column in columns],
        ).select(lit(table).alias("table_name"), "column_name", "line_no")
        for table, columns in required_columns.items()
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate property codes in the property list."""
    return checks.Unique("property_code").violations(read_property_list(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid duration bands in landing and in the CSV feeds that should use ``BANDS``."""
    tables = {
        "rate_observations": read_landing(spark, folder),
        **{
            feed.name: feed.read_table(spark, folder)
            for feed in (ISO_FEED, BASE_FEED, CORRECTIONS_FEED)
        },
    }
    band_check = checks.AcceptedValues("duration_band", BANDS)
    return union_all(
        band_check.violations(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact rows whose property is not listed. Only the orphaned series are built."""
    landing_df = read_landing(spark, folder)
    foreign_key_check = checks.Relationship(
        "property_code", read_property_list(spark, folder)
    )
    codes_df = landing_df.select("property_code").distinct()
    orphans_df = materialize(foreign_key_check.violations(codes_df), "orphans")
    blended_df = models.blend_rates(
        landing_df.join(orphans_df, "property_code", "left_semi")
    )
    return models.to_fact_rows(
        models.forward_fill_blended_rates(
            blended_df, max_date_subquery(landing_df, "rate_date")
        )
    )


def check_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed rows with a zero or negative rate, excluding unparseable rates."""
    return checks.Positive("rate_usd").violations(
        read_normalised(spark, folder, *FEEDS)
    )


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate composite keys in the timestamped feed, comparing raw values."""
    unique_key_check = checks.UniqueCombination(
        ["property_code", "rate_date", "duration_band"]
    )
    return unique_key_check.violations(ISO_FEED.read_table(spark, folder))


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw field of every feed."""
    dfs_by_file = {
        feed.name: feed.read_table(spark, folder).drop("line_no") for feed in FEEDS
    }
    return profiling.profile_fields(dfs_by_file)


def jsonl_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the top-level fields and value types in the JSON Lines files."""
    return profiling.profile_json_fields(read_table(spark, folder, "jsonl_drops"))


def foreign_currency_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows of the US-format feed that would be loaded as dollars without a USD label."""
    return profiling.find_foreign_currency_rates(US_FEED.read_table(spark, folder))


def quarantine_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily rejects per vendor and reason, and flag spikes."""
    return quarantine.reject_spikes(read_quarantine(spark, folder))


def quarantine_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess the quarantine into a temporary copy of landing and return the inserted rates."""
    landing_table = Warehouse.temporary(spark).landing
    landing_table.replace(read_landing(spark, folder))
    return quarantine.reprocess_quarantine(
        landing_table, read_quarantine(spark, folder)
    )


def audit_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return a reproducible sample of rejects per vendor and reason for manual review."""
    return quarantine.audit_sample(read_quarantine(spark, folder), seed=seed)


def orphan_code_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate property list matches for each unlisted code in landing."""
    return properties.match_orphan_codes(
        read_landing(spark, folder), read_property_list(spark, folder)
    )


def property_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the property list entries that refer to the same hotel."""
    return properties.identity_groups(read_property_list(spark, folder))
