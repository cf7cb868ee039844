"""Profiling of raw vendor feeds to detect schema and data drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    struct,
    trim,
    upper,
    when,
)

from ratewright.functions.json_text import explode_members
from ratewright.functions.parsing import BYTE_ORDER_MARK, is_blank, strip_bom
from ratewright.operators.frames import create_local_df, union_all
from ratewright.plans.validation import filter_valid_rows
from ratewright.schemas import CELL_KEY, LONG, TEXT, schema
from ratewright.sources.feeds import US_FEED, Feed

# Upper-cased currency labels that vendors use for US dollars.
USD_CURRENCY_LABELS = ("USD", "US$")


def profile_fields(dfs_by_file: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics on the raw values of each ``source_file`` and string column.

    Each file is scanned once and pre-aggregated by distinct value before computing the statistics.
    """
    spark = next(iter(dfs_by_file.values())).sparkSession
    unpivoted_df = union_all(
        df.unpivot([], None, "column_name", "value").withColumn(
            "source_file", lit(name)
        )
        for name, df in dfs_by_file.items()
    )
    value_counts_df = unpivoted_df.groupBy("source_file", "column_name", "value").agg(
        count("*").alias("n")
    )
    # Add a zero-count placeholder per column so that empty files also appear in the profile.
    placeholders_df = create_local_df(
        spark,
        [
            (name, column, None, 0)
            for name, df in dfs_by_file.items()
            for column in df.columns
        ],
        schema(source_file=TEXT, column_name=TEXT, value=TEXT, n=LONG),
    )
    value, frequency = col("value"), col("n")
    is_not_null = value.isNotNull()
    most_frequent = F.min(
        when(is_not_null, struct((-frequency).alias("negated_count"), value))
    )
    return (
        value_counts_df.unionByName(placeholders_df)
        .groupBy("source_file", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(~is_not_null, frequency).otherwise(0)).alias("null_count"),
            F.sum(when(is_not_null & is_blank(value), frequency).otherwise(0)).alias(
                "blank_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["negated_count"], lit(0)).alias("top_count"),
        )
    )


def profile_json_fields(lines_df: DataFrame) -> DataFrame:
    """Return the frequency and first occurrence of each top-level JSON field and value type.

    As in the file readers, a byte order mark is ignored only at the start of a file.
    """
    line = col("line")
    has_bom = line.startswith(BYTE_ORDER_MARK)
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    leading_bom_df = lines_df.filter(has_bom).join(
        first_lines_df, ["file_name", "line_no"], "left_semi"
    )
    cleaned_df = lines_df.filter(~has_bom).unionByName(
        leading_bom_df.withColumn("line", strip_bom(line))
    )
    per_file_df = (
        explode_members(cleaned_df)
        .groupBy("member", "json_type", "file_name")
        .agg(count("*").alias("lines"), F.min("line_no").alias("first_line_no"))
    )
    return per_file_df.groupBy("member", "json_type").agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("file_count"),
        F.min("first_line_no").alias("first_line_no"),
        min_by("file_name", "first_line_no").alias("first_file"),
    )


def find_foreign_currency_rates(raw_df: DataFrame, feed: Feed = US_FEED) -> DataFrame:
    """Return the valid feed rows whose ``currency`` is missing or is not US dollars.

    Ingestion ignores that field, so these rates are loaded as if they were in dollars.
    """
    currency = upper(trim("currency"))
    non_usd_df = raw_df.filter(currency.isNull() | ~currency.isin(*USD_CURRENCY_LABELS))
    valid_df = filter_valid_rows(feed.normalise(non_usd_df, keep=["currency"]))
    return valid_df.select("line_no", *CELL_KEY, "rate_usd", "currency")
