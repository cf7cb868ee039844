"""Vendor feed definitions and their mappings to the common schema.

To onboard a vendor, describe its file as a ``Feed`` or in a feed list, and pass it to the ingest.
"""

import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import StructType

from ratewright.functions import parsing
from ratewright.operators.frames import union_all
from ratewright.schemas import LONG, TEXT, schema
from ratewright.sources.files import read_csv, read_jsonl

# Maps the US vendor's length-of-stay buckets to duration bands.
US_STAY_BUCKETS = {"1": "1N", "2-3": "2-3N", "4-6": "4-6N", "7plus": "7+N"}


@dataclass(frozen=True)
class FieldMapping:
    """A source field in the vendor's file, with an optional conversion of its string value."""

    name: str
    convert: Callable[[Column], Column] | None = None

    def value(self) -> Column:
        raw_value = col(f"`{self.name}`")
        return self.convert(raw_value) if self.convert else raw_value


@dataclass(frozen=True)
class Feed:
    """The definition of one vendor file. The defaults describe a CSV file in the common schema.

    ``extra_fields`` are present in the source but not required to load a rate.
    """

    name: str
    vendor: str
    file_format: Literal["csv", "jsonl"] = "csv"
    property_code: FieldMapping = FieldMapping("property_code")
    rate_date: FieldMapping = FieldMapping("rate_date")
    duration_band: FieldMapping = FieldMapping("duration_band")
    rate_usd: FieldMapping = FieldMapping("rate_usd", parsing.parse_dollars)
    extra_fields: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.name}.{self.file_format}"

    @property
    def fields(self) -> dict[str, FieldMapping]:
        """The source field mapping for each column of the common schema."""
        return {
            column: field
            for column, field in vars(self).items()
            if isinstance(field, FieldMapping)
        }

    @property
    def required_fields(self) -> list[str]:
        return [field.name for field in self.fields.values()]

    @property
    def schema(self) -> StructType:
        """The schema of the feed's table or stream: ``line_no``, then its fields as strings."""
        field_names = [*self.required_fields, *self.extra_fields]
        return schema(line_no=LONG, **dict.fromkeys(field_names, TEXT))

    def read_file(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the raw rows of this feed's file from a delivery folder."""
        path = f"{folder}/{self.file_name}"
        if self.file_format == "jsonl":
            return read_jsonl(
                spark, path, self.required_fields, exact=[self.rate_usd.name]
            )
        return read_csv(spark, path, self.required_fields)

    def read_table(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the raw rows of this feed's Parquet table under ``folder``."""
        return spark.read.schema(self.schema).parquet(f"{folder}/{self.name}.parquet")

    def normalise(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Map every raw row to the common schema. The rate is parsed; the date stays a string."""
        if self.file_format == "csv":
            null_mappings = (
                FieldMapping(name, parsing.null_if_missing)
                for name in self.required_fields
            )
            raw_df = raw_df.withColumns(
                {field.name: field.value() for field in null_mappings}
            )
        return raw_df.select(
            lit(self.name).alias("source_file"),
            "line_no",
            lit(self.vendor).alias("vendor_code"),
            *(field.value().alias(column) for column, field in self.fields.items()),
            *keep,
        )


def _us_date_to_iso(text: Column) -> Column:
    return parsing.parse_us_date(text).cast(TEXT)


def _us_bucket_to_band(text: Column) -> Column:
    return parsing.translate_code(text, US_STAY_BUCKETS)


ISO_FEED = Feed("feed_iso", "ALDER", extra_fields=("shop_ts",))
US_FEED = Feed(
    "feed_us",
    "BIRCH",
    property_code=FieldMapping("hotel_id"),
    rate_date=FieldMapping("shop_date", _us_date_to_iso),
    duration_band=FieldMapping("los_bucket", _us_bucket_to_band),
    rate_usd=FieldMapping("price", parsing.parse_dollars),
    extra_fields=("currency",),
)
CENTS_FEED = Feed(
    "feed_cents",
    "CEDAR",
    "jsonl",
    property_code=FieldMapping("prop"),
    rate_date=FieldMapping("date"),
    duration_band=FieldMapping("band"),
    rate_usd=FieldMapping("rate_cents", parsing.parse_cents),
)
BASE_FEED = Feed("feed_base", "DOGWOOD")
CORRECTIONS_FEED = Feed("feed_corrections", "DOGWOOD")

# In processing order: if two feeds from a vendor share a key, the later feed takes precedence.
FEEDS = (ISO_FEED, US_FEED, CENTS_FEED, BASE_FEED, CORRECTIONS_FEED)


def parse_feed_list(text: str) -> list[Feed]:
    """Parse feeds from TOML in processing order, each using one of ``FEEDS`` as a template::

    [[feed]]
    name = "fir_rates"    # delivered as fir_rates.csv
    vendor = "FIR"
    like = "feed_us"
    fields = { property_code = "hotel" }    # only names that differ from the template
    """
    templates = {feed.name: feed for feed in FEEDS}
    feeds = []
    try:
        for entry in tomllib.loads(text)["feed"]:
            template = templates[entry["like"]]
            field_overrides = {
                column: replace(template.fields[column], name=source_name)
                for column, source_name in entry.get("fields", {}).items()
            }
            feeds.append(
                replace(
                    template,
                    name=entry["name"],
                    vendor=entry["vendor"],
                    **field_overrides,
                )
            )
    except KeyError as key:
        raise ValueError(f"{key} is missing from the feed list, or unknown") from None
    if len({feed.name for feed in feeds}) < len(feeds):
        raise ValueError("each feed needs a name of its own")
    return feeds


def feed_rank(feeds: Sequence[Feed]) -> Column:
    """Return the 1-based position of a row's ``source_file`` in the processing order."""
    return array_position(lit([feed.name for feed in feeds]), col("source_file"))


def read_normalised(spark: SparkSession, folder: str, *feeds: Feed) -> DataFrame:
    """Read, normalise and union the tables of the given feeds."""
    return union_all(feed.normalise(feed.read_table(spark, folder)) for feed in feeds)
