"""Monitoring and reprocessing of quarantined records."""

import datetime as dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    split,
    struct,
    translate,
    trim,
    unix_date,
)

from ratewright.functions.dates import timestamp_literal, utc_now
from ratewright.functions.parsing import is_blank, parse_dollars, parse_us_date
from ratewright.operators.sampling import stratified_sample
from ratewright.plans.validation import (
    RECORD_FIELDS,
    RECORD_SEPARATOR,
    filter_valid_rows,
)
from ratewright.schemas import DATE, LANDING_KEY, VENDOR_CELL_KEY, TEXT
from ratewright.scratch import materialize
from ratewright.sinks.keyed import KeyedTable


def reject_spikes(
    quarantine: DataFrame, prior_days: int = 7, factor: int = 3
) -> DataFrame:
    """Count daily rejects per vendor and reason, and flag spikes.

    A spike exceeds ``factor`` times a non-zero daily mean over the preceding ``prior_days`` days.
    """
    group_keys = ("vendor_code", "reason_code")
    daily_df = (
        quarantine.filter(col("loaded_at").isNotNull())
        .groupBy(*group_keys, col("loaded_at").cast(DATE).alias("load_date"))
        .agg(count("*").alias("rejects"))
    )
    date_window = Window.partitionBy(*group_keys).orderBy(unix_date("load_date"))
    trailing_sum = coalesce(
        F.sum("rejects").over(date_window.rangeBetween(-prior_days, -1)), lit(0)
    )
    prior_rejects = col("prior_rejects")
    return daily_df.withColumn("prior_rejects", trailing_sum).withColumn(
        "is_spike",
        (prior_rejects > 0) & (prior_days * col("rejects") > factor * prior_rejects),
    )


def audit_sample(quarantine: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` rejects per vendor and reason, deterministically for a given seed."""
    return stratified_sample(quarantine, ["vendor_code", "reason_code"], size, seed)


def repair_records(quarantine: DataFrame) -> DataFrame:
    """Fix known format errors in quarantined records and return the latest valid rate per key.

    Handles month/day/year dates and bands that are lower case or padded with spaces.
    ``record_count`` is the number of valid repaired records for the landing key.
    """
    fields = split("raw_record", re.escape(RECORD_SEPARATOR))
    records_df = quarantine.select("loaded_at", fields.alias("parts"))
    vendor, property_code, date, band, rate = (
        get("parts", i) for i in range(len(RECORD_FIELDS))
    )
    repaired_df = records_df.filter(
        (F.size("parts") == len(RECORD_FIELDS)) & ~is_blank(vendor)
    ).select(
        "loaded_at",
        vendor.alias("vendor_code"),
        property_code.alias("property_code"),
        coalesce(parse_us_date(date).cast(TEXT), date).alias("rate_date"),
        translate(trim(band), "n", "N").alias("duration_band"),
        parse_dollars(rate).alias("rate_usd"),
    )
    return (
        filter_valid_rows(repaired_df)
        .groupBy(*LANDING_KEY)
        .agg(
            F.max(struct("loaded_at", "rate_usd"))["rate_usd"].alias("rate_usd"),
            count("*").alias("record_count"),
        )
    )


def reprocess_quarantine(
    landing: KeyedTable, quarantine: DataFrame, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Insert the repaired records whose key is not yet in ``landing``, and return them.

    Existing rates are never overwritten, so reprocessing is idempotent.
    """
    repaired_df = materialize(repair_records(quarantine), "repaired")
    new_records_df = repaired_df.join(
        landing.read_matching(repaired_df), list(VENDOR_CELL_KEY), "left_anti"
    )
    recovered_df = materialize(new_records_df.select(*repaired_df.columns), "recovered")
    landing.insert(
        recovered_df.withColumn("loaded_at", timestamp_literal(loaded_at or utc_now()))
    )
    return recovered_df
