"""Strict parsers for untrusted strings. Malformed input returns null and never raises.

Spark's casts are lenient (``2025-1-5``, ``1e3`` and padded strings are all accepted), so each
parser validates the format first.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_like,
    regexp_replace,
    size,
    to_json,
    trim,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from bindery.functions.columns import ColumnLike, as_column, let
from bindery.functions.numbers import AMOUNT_TYPE

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::\d\d)?)"
# Randomly generated for each run so that input data cannot spoof the marker.
_END_MARKER = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}


def is_full_match(text: ColumnLike, pattern: str) -> Column:
    """Return true if the entire string matches the regular expression."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def _cast_if_matches(text: ColumnLike, pattern: str, data_type: str) -> Column:
    return when(is_full_match(text, pattern), as_column(text)).try_cast(data_type)


def parse_day(text: ColumnLike) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_instant(text: ColumnLike) -> Column:
    """Parse a timestamp with optional time, fraction and offset, defaulting to midnight and UTC."""
    text = as_column(text)
    with_offset = (
        when(is_full_match(text, _DATE_PATTERN + _TIME_PATTERN + _OFFSET_PATTERN), text)
        .when(
            is_full_match(text, _DATE_PATTERN + _TIME_PATTERN), concat(text, lit("Z"))
        )
        .when(is_full_match(text, _DATE_PATTERN), concat(text, lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp_ltz")


def parse_amount(text: ColumnLike) -> Column:
    """Trim and parse a signed decimal number, rounding half away from zero to cents."""
    return _cast_if_matches(trim(text), r"[+-]?\d+(?:\.\d+)?", AMOUNT_TYPE)


def repair_amount(text: ColumnLike) -> Column:
    """Parse an amount like :func:`parse_amount`, also accepting ``12,50`` and ``12.50 EUR``."""
    without_currency = regexp_replace(trim(text), r" [A-Z]{3}\z", "")
    return parse_amount(
        regexp_replace(without_currency, r"\A([^.,]*),([^.,]*)\z", "$1.$2")
    )


def parse_as(text: ColumnLike, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, provided the value fits the type without rounding."""
    match data_type:
        case StringType():
            return as_column(text)
        case DateType():
            return parse_day(text)
        case TimestampType():
            return parse_instant(text)
        case IntegerType() | LongType() | DecimalType(scale=0):
            return _cast_if_matches(text, r"-?\d+", data_type.simpleString())
        case DecimalType(scale=scale):
            return _cast_if_matches(
                text, rf"-?\d+(?:\.\d{{1,{scale}}})?", data_type.simpleString()
            )
    raise TypeError(f"cannot read text as {data_type.simpleString()}")


def parse_json_object(text: ColumnLike, fields: str) -> Column:
    """Parse exactly one complete JSON object into a struct with the given DDL ``fields``.

    Missing fields and fields of the wrong JSON type are null. ``from_json`` ignores trailing
    content after the object, so an end marker is appended to detect it. It also keeps parsing
    after errors, so any input it flags as corrupt must pass a strict parser as well.
    """
    suffix = lit(f',{{"_end":"{_END_MARKER}"}}]}}')
    wrapped = concat(lit('{"items":['), as_column(text), suffix)
    schema = f"items array<struct<{fields}, _end string>>, doubtful string"

    def extract_single_object(parsed: Column) -> Column:
        items = parsed["items"]
        corrupt_record = parsed["doubtful"]
        is_complete = (size(items) == 2) & (get(items, 1)["_end"] == _END_MARKER)
        is_well_formed = isnull(corrupt_record) | isnotnull(
            try_parse_json(corrupt_record)
        )
        return when(is_complete & is_well_formed, get(items, 0))

    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_single_object)


def parse_json_amount(value: ColumnLike) -> Column:
    """Convert a variant JSON number to an amount if it fits without rounding or overflow."""
    # A string keeps its quotes when serialized back to JSON, so it fails the cast.
    exact = to_json(value).try_cast("decimal(38,28)")
    rounded = exact.try_cast(AMOUNT_TYPE)
    return when(rounded == exact, rounded)
