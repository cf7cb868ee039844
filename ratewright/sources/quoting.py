"""Find CSV record boundaries in parallel when quoted fields may contain line breaks.

A quote is an opening quote only at the start of a field, so the one in ``55" TV`` is literal text.
Whether a line break is inside quotes depends on all preceding input. However, each split can be
summarised independently as a transition of that boolean state, and the transitions applied in order.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    struct,
    when,
)

from ratewright.operators.frames import create_local_df
from ratewright.schemas import LONG, schema
from ratewright.scratch import materialize
from ratewright.sources.positions import get_split_id

_FIELD_START_PATTERN = r"(?<![^,])"
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_MID_FIELD_CLOSING_QUOTE_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"[^,\r\n]'
# Sentinel start position for a record that began in an earlier split.
_EARLIER_SPLIT = -1


class MalformedFileError(ValueError):
    """Raised when a file cannot be read without losing or shifting values."""


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a record leaves a quoted field open."""
    return line.contains('"') & _mask_quoted_fields(line).rlike(
        f'{_FIELD_START_PATTERN}"'
    )


def populated_field_width(record: Column) -> Column:
    """Count the fields in a record, ignoring trailing empty fields."""
    masked = when(record.contains('"'), _mask_quoted_fields(record)).otherwise(record)
    trimmed = when(masked.endswith(","), rtrim(masked, lit(","))).otherwise(masked)
    return octet_length(trimmed) - octet_length(replace(trimmed, lit(","))) + 1


def assemble_multiline_records(lines: DataFrame, path: str) -> DataFrame:
    """Assemble lines into records, returning each ``record``, its ``part`` and first ``line_no``.

    ``lines`` is a scan of ``part``, ``line_no`` and ``line`` (with terminators) in which each split
    is still in order. It is read once. Lines are concatenated map-side, and only records that
    depend on earlier input are shuffled. A quote that is never closed, or is closed in the
    middle of a later field, indicates a truncated line and raises ``MalformedFileError``.
    """
    fragments = materialize(_build_record_fragments(lines), "lines")
    state_schema = schema(split=LONG, entry=LONG, earlier_start=LONG)
    start_states = create_local_df(
        lines.sparkSession,
        _resolve_split_start_states(_summarise_splits(fragments), path),
        state_schema,
    )
    resolved = fragments.join(broadcast(start_states), "split").withColumns(
        {
            name: expr(f"if(entry = 1, {name}_1, {name}_0)")
            for name in ("continues", "open")
        }
    )
    is_complete = col("continues").isNull() & ~col("open")
    record_start = when(col("continues") == _EARLIER_SPLIT, col("earlier_start"))
    record_start = coalesce(record_start, "continues", "line_no").alias("line_no")
    sorted_text = sort_array(collect_list(struct("line_no", "text")))["text"]
    merged = (
        resolved.filter(~is_complete)
        .groupBy("part", record_start)
        .agg(array_join(sorted_text, ""))
    )
    records = (
        resolved.filter(is_complete).select("part", "line_no", "text").union(merged)
    )
    return records.select("part", "line_no", rtrim("text", lit("\r\n")).alias("record"))


def _mask_quoted_fields(line: Column) -> Column:
    without_empty = regexp_replace(line, f'{_FIELD_START_PATTERN}""(?![^,])', "")
    return regexp_replace(
        without_empty, f'{_FIELD_START_PATTERN}"{_QUOTED_TEXT_PATTERN}"', "x"
    )


def _build_record_fragments(lines: DataFrame) -> DataFrame:
    """Concatenate into ``text`` the lines that share a record whatever their split's start state.

    Each split is parsed speculatively for both start states: outside quotes (0) and inside (1). For
    each state, a fragment has the start of the record it ``continues``, if any, whether it leaves a
    field ``open``, and whether it closes a quote in the middle of a field (``torn``).
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split = -1
        carry_over = [(False, 0), (True, 0)]
        for batch in filter(len, batches):
            line_metadata = batch.select(
                ["split", "line_no", "opens", "stays_open", "tears"]
            ).columns
            split, line_no, opens, stays_open, closes_mid_field = map(
                np.asarray, line_metadata
            )
            index = np.arange(len(batch))
            toggle_count = np.cumsum(opens & ~stays_open)
            is_new_split = split != np.append(last_split, split[:-1])
            last_split = split[-1]
            is_first, parses = is_new_split | (index == 0), []
            for start_state, (was_inside, prev_start) in enumerate(carry_over):
                initial_state = np.where(is_new_split, bool(start_state), was_inside)
                # Each line preserves the quote state, toggles it, or resets it to a fixed value.
                last_reset = np.maximum.accumulate(
                    index * (is_first | (opens == stays_open))
                )
                ends_inside = np.where(is_first & initial_state, stays_open, opens)[
                    last_reset
                ]
                ends_inside ^= (toggle_count - toggle_count[last_reset]) % 2 == 1
                begins_inside = np.where(
                    is_first, initial_state, np.roll(ends_inside, 1)
                )
                record_starts = np.where(
                    begins_inside,
                    np.where(is_new_split, _EARLIER_SPLIT, prev_start),
                    line_no,
                )
                record_starts = record_starts[
                    np.maximum.accumulate(index * (is_first | ~begins_inside))
                ]
                parses.append((begins_inside, ends_inside, record_starts))
            carry_over = [
                (ends_inside[-1], record_starts[-1])
                for _, ends_inside, record_starts in parses
            ]

            fragment_starts = np.flatnonzero(is_first | ~(parses[0][0] & parses[1][0]))
            offsets = np.append(fragment_starts, len(batch)).astype(np.int32)
            fragment_lines = pa.ListArray.from_arrays(offsets, batch["line"])
            columns = {
                name: batch[name].take(fragment_starts)
                for name in ("part", "split", "line_no")
            }
            columns["text"] = pc.binary_join(
                fragment_lines, pa.scalar("", batch["line"].type)
            )
            for start_state, (begins_inside, ends_inside, record_starts) in enumerate(
                parses
            ):
                columns[f"continues_{start_state}"] = pa.array(
                    record_starts[fragment_starts], mask=~begins_inside[fragment_starts]
                )
                columns[f"open_{start_state}"] = ends_inside[offsets[1:] - 1]
                columns[f"torn_{start_state}"] = np.logical_or.reduceat(
                    begins_inside & closes_mid_field, fragment_starts
                )
            yield pa.record_batch(columns)

    line = col("line")
    flagged_lines = lines.withColumns(
        {
            "split": get_split_id(col("line_no")),
            "opens": ends_inside_quotes(line),
            "stays_open": ~line.contains('"')
            | ends_inside_quotes(concat(lit('"'), line)),
            "tears": line.contains('"') & line.rlike(_MID_FIELD_CLOSING_QUOTE_PATTERN),
        }
    )
    state_fields = (
        f"continues_{n} long, open_{n} boolean, torn_{n} boolean" for n in (0, 1)
    )
    output_schema = ", ".join(
        ["part string, split long, line_no long, text string", *state_fields]
    )
    return flagged_lines.mapInArrow(parse_batches, output_schema)


def _summarise_splits(fragments: DataFrame) -> list[Row]:
    """Collect one row per split, in order, with its transition for each start state in ``readings``."""
    transitions = (
        struct(
            max_by(f"open_{start_state}", "line_no").alias("ends_open"),
            F.max(when(isnull(f"continues_{start_state}"), col("line_no"))).alias(
                "last_start"
            ),
            bool_or(f"torn_{start_state}").alias("torn"),
        )
        for start_state in (0, 1)
    )
    splits = fragments.groupBy("split", "part").agg(
        array(*transitions).alias("readings")
    )
    return sorted(splits.collect())


def _resolve_split_start_states(
    summaries: list[Row], path: str
) -> Iterator[tuple[int, int, int]]:
    """Yield each split's ID, whether it begins inside quotes, and the previous record's start."""
    for part, splits in groupby(summaries, lambda summary: summary.part):
        in_quotes = 0
        record_start = 0
        is_malformed = False
        for summary in splits:
            yield summary.split, in_quotes, record_start
            transition = summary.readings[in_quotes]
            in_quotes = int(transition.ends_open)
            record_start = max(record_start, transition.last_start or 0)
            is_malformed |= transition.torn
        if in_quotes or is_malformed:
            raise MalformedFileError(f"{path}: {part} has a quote that is never closed")
