"""Readers for drop folders of small files, rejecting malformed files without failing the rest.

Spark's CSV reader applies one header to all files and tolerates invalid quoting, so files are read
as text lines. The first pass validates each file and the second reads the accepted ones. Files are
split across tasks as usual, and a file's lines are never collected into one group.
"""

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_repeat,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from ratewright.functions.json_text import with_parsed_record
from ratewright.functions.parsing import is_blank, null_if_missing, strip_bom
from ratewright.scratch import materialize
from ratewright.sources.feeds import Feed
from ratewright.sources.positions import scanned_file_name

log = logging.getLogger(__name__)

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


@dataclass(frozen=True)
class FolderScan:
    """The ``rows`` of accepted files, and the ``file_name`` and ``cause`` of ``refused`` ones."""

    rows: DataFrame
    refused: DataFrame

    def log_refusals(self) -> None:
        for file_name, reason in self.refused.toLocalIterator():
            log.warning("refused %s: %s", file_name, reason)


def select_file_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name``, ``split_start`` and ``line`` from a batch or streaming text scan."""
    return text_df.select(
        scanned_file_name().alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def line_position() -> Column:
    """Return a per-file sort key for ``select_file_lines`` rows. Compute it before any shuffle."""
    return struct("split_start", monotonically_increasing_id().alias("row"))


def scan_csv_folder(
    spark: SparkSession, folder: str, fields: Sequence[str]
) -> FolderScan:
    """Read ``fields`` as strings from CSV files that each have their own header.

    A file is rejected if its header lacks a field, or if a line has invalid quoting or more fields
    than the header. Missing-value markers and fields absent from a short line are read as null.
    """
    line = col("line")
    lines_df = select_file_lines(spark.read.text(folder)).filter(~is_blank(line))
    files_df = materialize(_inspect_csv_files(lines_df, fields), "csv-files")
    accepted_files_df = files_df.filter(col("cause").isNull())

    # Later lines identical to the header count as data, so restore all copies but the first.
    repeated_headers_df = accepted_files_df.filter(col("header_copies") > 1).withColumn(
        "line", explode(array_repeat("header", (col("header_copies") - 1).cast("int")))
    )
    data_df = (
        lines_df.join(accepted_files_df, "file_name")
        .filter(line != col("header"))
        .drop("split_start")
    )
    split_df = data_df.unionByName(repeated_headers_df).select(
        "file_name", "places", _split_csv(line).alias("cells")
    )
    fields_df = split_df.select(
        "file_name",
        *(
            _unquote(get("cells", col("places")[index])).alias(name)
            for index, name in enumerate(fields)
        ),
    )
    parsed_df = fields_df.withColumns(
        {name: null_if_missing(col(name)) for name in fields}
    )
    return FolderScan(
        parsed_df,
        files_df.filter(col("cause").isNotNull()).select("file_name", "cause"),
    )


def scan_jsonl_folder(spark: SparkSession, folder: str, feed: Feed) -> FolderScan:
    """Read and normalise JSON Lines files in ``feed``'s format, with the file as ``source_file``.

    A file is rejected if any non-blank line is not exactly one JSON object.
    """
    records_df = materialize(
        parse_jsonl(select_file_lines(spark.read.text(folder)), feed), "records"
    )
    file_stats_df = materialize(count_jsonl_lines(records_df), "jsonl-files")
    reason = format_string(
        "malformed JSON in %d of %d lines", "malformed_lines", "line_count"
    )
    rejected_files_df = file_stats_df.filter(col("malformed_lines") > 0).select(
        "file_name", reason.alias("cause")
    )
    return FolderScan(
        get_accepted_jsonl_rows(records_df, file_stats_df, feed), rejected_files_df
    )


def parse_jsonl(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``select_file_lines`` rows into ``file_name``, ``line_no``, ``is_blank``, ``record``."""
    numbered_df = lines_df.withColumn("line_no", line_position())
    return with_parsed_record(
        numbered_df, feed.required_fields, exact=[feed.rate_usd.name]
    ).select("file_name", "line_no", is_blank(col("line")).alias("is_blank"), "record")


def count_jsonl_lines(records_df: DataFrame) -> DataFrame:
    """Count the non-blank lines (``line_count``) and ``malformed_lines`` per ``file_name``."""
    is_non_blank = ~col("is_blank")
    return records_df.groupBy("file_name").agg(
        count_if(is_non_blank).alias("line_count"),
        count_if(is_non_blank & col("record").isNull()).alias("malformed_lines"),
    )


def get_accepted_jsonl_rows(
    records_df: DataFrame, file_stats_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the normalised rows of files that have no malformed lines."""
    rejected_files_df = file_stats_df.filter(col("malformed_lines") > 0)
    accepted_df = records_df.filter(~col("is_blank")).join(
        rejected_files_df, "file_name", "left_anti"
    )
    normalised_df = feed.normalise(
        accepted_df.select("file_name", "line_no", "record.*"), keep=["file_name"]
    )
    return normalised_df.withColumn("source_file", col("file_name")).drop("file_name")


def _inspect_csv_files(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Validate each CSV file and return one summary row per file.

    Rows hold the ``header``, its occurrence count (``header_copies``), the column indexes of
    ``fields`` (``places``) and the rejection reason, if any (``cause``).
    """
    line = col("line")
    # Only possible header lines get their own group, which keeps the groups per file few.
    is_header_candidate = reduce(
        operator.and_, (line.contains(name) for name in fields)
    )
    line_groups_df = (
        lines_df.withColumn("position", line_position())
        .groupBy("file_name", when(is_header_candidate, line).alias("candidate"))
        .agg(
            F.min(struct("position", "line")).alias("first"),
            count("*").alias("copies"),
            count_if(_has_invalid_quoting(line)).alias("misquoted"),
            F.max(size(_split_csv(strip_bom(line)))).alias("width"),
        )
    )
    file_stats_df = line_groups_df.groupBy("file_name").agg(
        F.min("first")["line"].alias("header"),
        min_by("copies", "first").alias("header_copies"),
        F.sum("misquoted").alias("misquoted"),
        F.max("width").alias("width"),
    )
    header = col("header")
    is_bom_false_positive = _has_invalid_quoting(header) & ~_has_invalid_quoting(
        strip_bom(header)
    )
    missing_fields = array_except(lit(list(fields)), "names")
    reason = (
        when(col("misquoted") > is_bom_false_positive.cast("int"), "badly quoted line")
        .when(
            size(missing_fields) > 0,
            concat(lit("no column "), array_join(missing_fields, ", ")),
        )
        .when(col("width") > size("names"), "line wider than the header")
    )
    field_indexes = array(
        *((array_position("names", name) - 1).cast("int") for name in fields)
    )
    header_names = transform(_split_csv(strip_bom(header)), _unquote)
    return file_stats_df.withColumn("names", header_names).select(
        "file_name",
        "header",
        "header_copies",
        field_indexes.alias("places"),
        reason.alias("cause"),
    )


def _has_invalid_quoting(line: Column) -> Column:
    return line.contains('"') & ~line.rlike(_CSV_LINE_PATTERN)


def _split_csv(line: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)
