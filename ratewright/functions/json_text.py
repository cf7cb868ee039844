"""Strict parsing of one JSON object per line with Spark's JSON parser.

``from_json`` ignores trailing content after the first value and may return partial results for a
malformed record. Each line is therefore wrapped in an envelope,
``{"e": [<line>, {"e": "<hash of line>"}]}``. The line is exactly one object only if the envelope is
not corrupt and its second element is the hash sentinel, which the line itself cannot contain.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    left,
    lit,
    map_keys,
    posexplode,
    regexp_replace,
    reverse,
    size,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from ratewright.schemas import TEXT, schema

_ENVELOPE_COLUMN = "_ratewright_envelope"
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NON_INTEGER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
)
_STRING_TAG = "s"


def with_parsed_record(
    lines: DataFrame, members: Sequence[str], exact: Sequence[str] = ()
) -> DataFrame:
    """Parse ``members`` of ``line`` into ``record``, a struct of strings.

    ``record`` is null unless the line is exactly one JSON object. Duplicate keys take the last
    value. Numbers in ``exact`` members keep full precision instead of being rounded to a double.
    """
    record_schema = schema(**dict.fromkeys([*members, _ENVELOPE_COLUMN], TEXT))
    record = col("record")
    for member in exact:
        record = record.withField(f"`{member}`", _extract_exact_value(member))
    return _with_parsed_object(lines, "record", col("line"), record_schema).withColumn(
        "record", record
    )


def explode_members(lines: DataFrame) -> DataFrame:
    """Explode each valid JSON object into one ``member``, ``json_type`` row per top-level key."""
    # The parser returns every value as a string, so tag JSON strings to distinguish "1" from 1.
    tagged_line = regexp_replace("line", _STRING_PATTERN, f'"{_STRING_TAG}$1"')
    objects = _with_parsed_object(lines, "_object", tagged_line, MapType(TEXT, TEXT))
    members = objects.select(
        *lines.columns,
        reverse(map_keys("_object")).alias("_names"),
        posexplode("_object").alias("_at", "_name", "_value"),
    )
    is_last_occurrence = array_position("_names", col("_name")) == size("_names") - col(
        "_at"
    )
    first_char = left("_value", lit(1))
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return members.filter(is_last_occurrence).select(
        *lines.columns,
        substr("_name", lit(2)).alias("member"),
        json_type.alias("json_type"),
    )


def _extract_exact_value(member: str) -> Column:
    """Return a member's value, reparsing non-integer numbers as strings to preserve precision."""
    line = col("line")
    value = col("record")[member]
    number_pattern = rf'("{re.escape(member)}"\s*:\s*)({_NON_INTEGER_PATTERN})'
    reparsed = from_json(
        regexp_replace(line, number_pattern, '$1"$2"'), schema(**{member: TEXT})
    )
    is_double = value.contains(".") & ~value.startswith("{") & ~value.startswith("[")
    return coalesce(when(is_double, reparsed[member]), value)


def _with_parsed_object(
    lines: DataFrame, output_column: str, line: Column, data_type: DataType
) -> DataFrame:
    prefix = f'{{"{_ENVELOPE_COLUMN}":'
    sentinel = xxhash64("line").cast(TEXT)
    wrapped = concat(lit(f"{prefix}["), line, lit(f',{prefix}"'), sentinel, lit('"}]}'))
    envelope_schema = schema(
        **{_ENVELOPE_COLUMN: ArrayType(data_type), _CORRUPT_RECORD_COLUMN: TEXT}
    )
    # Unpack with a generator so each line is parsed once, however often its members are referenced.
    parsed = lines.select(
        "*", inline(array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)))
    )
    is_valid = (
        col(_CORRUPT_RECORD_COLUMN).isNull()
        & (size(_ENVELOPE_COLUMN) == 2)
        & (get(_ENVELOPE_COLUMN, 1)[_ENVELOPE_COLUMN] == sentinel)
    )
    return parsed.select(
        *lines.columns, when(is_valid, get(_ENVELOPE_COLUMN, 0)).alias(output_column)
    )
