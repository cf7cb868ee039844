"""Type parsing and validation of normalised feed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from ratewright.functions.parsing import is_blank, parse_iso_date, parse_iso_time
from ratewright.operators.frames import filter_without_pushdown
from ratewright.schemas import BANDS, CELL_KEY, TEXT
from ratewright.sources.feeds import ISO_FEED

# Rejection reasons in priority order. A row is assigned the first one that applies.
REASON_CODES = ("MISSING_PROPERTY", "BAD_DATE", "BAD_BAND", "NON_POSITIVE_RATE")

# Field order and delimiter of a quarantined record.
RECORD_FIELDS = (
    "vendor_code",
    "property_code",
    "date_text",
    "duration_band",
    "rate_usd",
)
RECORD_SEPARATOR = "|"


def validate(normalised_df: DataFrame) -> DataFrame:
    """Parse ``rate_date``, keep the original as ``date_text``, and add ``reason_code``.

    ``reason_code`` is null for valid rows. Rows with an unlisted property are valid: they are
    loaded, and the foreign-key check reports them later.
    """
    typed_df = normalised_df.withColumns(
        {"date_text": col("rate_date"), "rate_date": parse_iso_date(col("rate_date"))}
    )
    reject_conditions = (
        is_blank(col("property_code")),
        col("rate_date").isNull(),
        col("duration_band").isNull() | ~col("duration_band").isin(*BANDS),
        col("rate_usd").isNull() | (col("rate_usd") <= 0),
    )
    reasons = (
        when(condition, reason)
        for condition, reason in zip(reject_conditions, REASON_CODES, strict=True)
    )
    return typed_df.withColumn("reason_code", coalesce(*reasons))


def is_valid() -> Column:
    """Return a predicate that is true for validated rows with a null ``reason_code``."""
    return col("reason_code").isNull()


def filter_valid_rows(normalised_df: DataFrame) -> DataFrame:
    """Return the rows that pass validation, with ``rate_date`` parsed."""
    return filter_without_pushdown(validate(normalised_df), is_valid()).select(
        *normalised_df.columns
    )


def raw_record() -> Column:
    """Serialise a validated row as a delimited quarantine record. Nulls become empty fields."""
    fields = (coalesce(col(name).cast(TEXT), lit("")) for name in RECORD_FIELDS)
    return concat_ws(RECORD_SEPARATOR, *fields)


def validate_timestamped_feed(raw_df: DataFrame) -> DataFrame:
    """Validate every row of the timestamped feed and add ``shop_time``, null if unparseable."""
    validated_df = validate(ISO_FEED.normalise(raw_df, keep=["shop_ts"]))
    return validated_df.withColumn("shop_time", parse_iso_time(col("shop_ts")))


def quotes(raw_df: DataFrame) -> DataFrame:
    """Return the valid rows of the timestamped feed that have a ``shop_time``."""
    quotes_df = filter_without_pushdown(
        validate_timestamped_feed(raw_df), is_valid() & col("shop_time").isNotNull()
    )
    return quotes_df.select("line_no", *CELL_KEY, "shop_time", "rate_usd")
