"""Readers for the named Parquet tables in one directory, used as input to the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.schemas import LANDING_SCHEMA, PROPERTY_LIST_SCHEMA, QUARANTINE_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landing table, which has one rate per vendor, property, date and band."""
    return spark.read.schema(LANDING_SCHEMA).parquet(
        f"{folder}/rate_observations.parquet"
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows rejected by earlier loads."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(
        f"{folder}/quarantine_log.parquet"
    )


def read_property_list(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manually maintained property list, including each entry's ``line_no``."""
    return spark.read.schema(PROPERTY_LIST_SCHEMA).parquet(
        f"{folder}/property_list.parquet"
    )
