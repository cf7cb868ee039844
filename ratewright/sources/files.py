"""Read a delivered file as string columns, preserving row order.

A large delivery may be a directory with the file's name, whose part files are ordered by name.
Each row gets a ``line_no`` that increases across the delivery regardless of Spark's input splits.
"""

import csv
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    from_csv,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    split,
    when,
)

from ratewright.filesystem import Location
from ratewright.functions.json_text import explode_members, with_parsed_record
from ratewright.functions.parsing import is_blank
from ratewright.sources.positions import scanned_file_name, with_line_no
from ratewright.sources.quoting import (
    MalformedFileError,
    ends_inside_quotes,
    populated_field_width,
    assemble_multiline_records,
)

_CSV_QUOTE_OPTIONS = {"escape": '"'}
_VISIBLE_CHAR_PATTERN = r"[^\x00-\x20]"


class MissingFieldError(ValueError):
    """Raised when a file is missing a field that its feed requires."""

    def __init__(self, path: str, fields: Sequence[str]):
        super().__init__(f"{path} has no {', '.join(fields)}")


def read_csv(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read ``line_no`` and ``fields`` from a CSV file, matching columns by exact header name.

    The file is validated eagerly. ``MalformedFileError`` is raised for an unclosed quote, for part
    files with different headers, and for a line with values beyond the last header column, whose
    fields have probably shifted. Fields missing from a short line are null.

    The file is read in parallel even if quoted fields contain line breaks, which are preserved.
    """
    part_sizes = Location(spark, path).file_sizes()
    is_first_split = col("_metadata.file_block_start") == 0
    lines = spark.read.text(path).select(
        scanned_file_name().alias("part"),
        when(is_first_split, monotonically_increasing_id()).alias("line_no"),
        col("value").alias("record"),
    )
    records = _drop_blank_records(lines)
    part_stats = _inspect_csv_parts(records, fields)
    if is_multiline := any(part.open_quotes for part in part_stats):
        records = assemble_multiline_records(
            _read_lines_with_terminators(spark, path, part_sizes), path
        )
        part_stats = _inspect_csv_parts(records := _drop_blank_records(records), fields)

    header = _resolve_common_header(part_stats, records, path, fields)
    csv_schema = ", ".join(f"c{i} string" for i in range(len(header)))
    if is_multiline:
        parsed = inline(array(from_csv("record", csv_schema, _CSV_QUOTE_OPTIONS)))
        is_header = col("line_no").isin([part.line_no for part in part_stats])
        rows = records.filter(~is_header).select("line_no", parsed)
    else:
        rows = with_line_no(
            spark.read.csv(path, csv_schema, header=True, **_CSV_QUOTE_OPTIONS),
            part_sizes,
        )
    return rows.select(
        "line_no", *(col(f"c{header.index(name)}").alias(name) for name in fields)
    )


def read_jsonl(
    spark: SparkSession, path: str, fields: Sequence[str], exact: Sequence[str] = ()
) -> DataFrame:
    """Read ``line_no`` and ``fields`` from a JSON Lines file, with values as strings or null if absent.

    Blank lines are skipped. The read fails on a malformed line or if a field is missing from every
    record. Numbers in ``exact`` fields keep their full precision.
    """
    lines = (
        spark.read.text(path)
        .withColumnRenamed("value", "line")
        .filter(~is_blank(col("line")))
    )
    _require_json_fields(lines, path, fields)
    records = with_parsed_record(
        with_line_no(lines, Location(spark, path).file_sizes()), fields, exact
    )
    error_message = concat(
        lit(f"{path} has a line that is not a JSON object: "), "line"
    )
    return records.filter(
        assert_true(col("record").isNotNull(), error_message).isNull()
    ).select("line_no", *(col("record")[name].alias(name) for name in fields))


def _drop_blank_records(records: DataFrame) -> DataFrame:
    record = col("record")
    return records.filter(record.contains(",") | record.rlike(_VISIBLE_CHAR_PATTERN))


def _read_lines_with_terminators(
    spark: SparkSession, path: str, part_sizes: dict[str, int]
) -> DataFrame:
    text = concat("value", lit("\n"))
    terminated_lines = when(
        text.contains("\r"), split(text, r"(?<=\r)(?!\n)")
    ).otherwise(array(text))
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata", explode(terminated_lines).alias("line")
    )
    return with_line_no(lines, part_sizes).select(
        scanned_file_name().alias("part"), "line_no", "line"
    )


def _inspect_csv_parts(records: DataFrame, fields: Sequence[str]) -> list[Row]:
    """Return each ``part``'s ``header``, its ``line_no``, the max ``width`` and an ``open_quotes`` flag.

    Only records that could be a complete header get their own group, which keeps cardinality low.
    """
    record = col("record")
    is_header_candidate = reduce(
        operator.and_, (record.contains(name) for name in fields)
    )
    candidate_stats = records.groupBy(
        "part", when(is_header_candidate, record).alias("candidate")
    ).agg(
        F.min("line_no").alias("line_no"),
        F.max(populated_field_width(record)).alias("width"),
        bool_or(ends_inside_quotes(record)).alias("open_quotes"),
    )
    part_stats = candidate_stats.groupBy("part").agg(
        min_by("candidate", "line_no").alias("header"),
        F.min("line_no").alias("line_no"),
        F.max("width").alias("width"),
        bool_or("open_quotes").alias("open_quotes"),
    )
    return sorted(part_stats.collect())


def _resolve_common_header(
    part_stats: list[Row], records: DataFrame, path: str, fields: Sequence[str]
) -> list[str]:
    """Validate and return the header shared by all part files. Empty parts are ignored."""
    header = None
    for part in part_stats:
        column_names = next(
            csv.reader([part.header or _first_record(records, part.part)])
        )
        if missing := [name for name in fields if name not in column_names]:
            raise MissingFieldError(path, missing)
        if column_names != (header := header or column_names):
            raise MalformedFileError(
                f"{path}: {part.part} has another header than the first part"
            )
        if part.width > len(header):
            raise MalformedFileError(
                f"{path}: {part.part} has a line wider than its header"
            )
    if header is None:
        raise MissingFieldError(path, fields)
    return header


def _first_record(records: DataFrame, part: str) -> str:
    return (
        records.filter(col("part") == part).agg(min_by("record", "line_no")).first()[0]
    )


def _require_json_fields(lines: DataFrame, path: str, fields: Sequence[str]) -> None:
    # Fast path: one complete record is enough, and a valid file has one in its first few lines.
    values = array(*(col("record")[name] for name in fields))
    complete_records = with_parsed_record(lines, fields).filter(
        size(array_compact(values)) == len(fields)
    )
    if not complete_records.isEmpty() or lines.isEmpty():
        return
    matching_members = explode_members(lines).filter(col("member").isin(*fields))
    present_fields = matching_members.agg(collect_set("member")).first()[0]
    if missing := [name for name in fields if name not in present_fields]:
        raise MissingFieldError(path, missing)
