"""Control totals over the landing and quarantine tables for post-load reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ratewright.operators.frames import create_local_df, union_all
from ratewright.schemas import MONEY_TOTAL, TEXT, schema
from ratewright.sources.feeds import FEEDS, Feed


def vendor_totals(
    landing: DataFrame, quarantine: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return each vendor's landing row count, rate total, oldest load time and reject count.

    Vendors in ``feeds`` that have delivered no data are included with zero totals.
    """
    vendors = [(feed.vendor,) for feed in feeds]
    expected_vendors_df = create_local_df(
        landing.sparkSession, vendors, schema(vendor_code=TEXT)
    )
    rejected_df = quarantine.select("vendor_code", lit(True).alias("rejected"))
    return (
        union_all([landing, rejected_df, expected_vendors_df])
        .groupBy("vendor_code")
        .agg(
            count("rate_usd").alias("landing_rows"),
            coalesce(F.sum("rate_usd"), lit(0)).cast(MONEY_TOTAL).alias("rate_total"),
            F.min("loaded_at").alias("oldest_load"),
            count("rejected").alias("quarantine_rows"),
        )
    )


def outcome_totals(landing: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count rows per vendor and ``outcome``: ``LANDED`` (with a rate total) or a reason code."""
    landed_df = landing.select(
        "vendor_code", lit("LANDED").alias("outcome"), "rate_usd"
    )
    rejected_df = quarantine.select("vendor_code", col("reason_code").alias("outcome"))
    rate_total = F.sum("rate_usd").cast(MONEY_TOTAL)
    return (
        union_all([landed_df, rejected_df])
        .groupBy("vendor_code", "outcome")
        .agg(count("*").alias("row_count"), rate_total.alias("rate_total"))
    )
