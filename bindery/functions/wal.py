"""Parsers for PostgreSQL WAL lines in the text format of its logical decoding plugin.

A change record has one of these forms, where a value is ``null``, an unquoted token, or a
single-quoted string with quotes escaped as ``''``::

    table oltp.orders: INSERT: order_id[bigint]:7 order_status[text]:'NEW'
    table oltp.orders: UPDATE: old-key: <fields> new-tuple: <fields>
    table oltp.orders: DELETE: <fields>

The patterns use possessive quantifiers and never backtrack, so matching is linear in the line
length and quoted values that resemble the log syntax cannot be mistaken for it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    conv,
    get,
    length,
    lit,
    lpad,
    regexp_extract_all,
    replace,
    substr,
    substring_index,
    transform,
    when,
)

from bindery.functions.columns import ColumnLike
from bindery.functions.parsing import is_full_match

LSN_TYPE = "decimal(20,0)"

_NAME_PATTERN = r"\w++"
_TYPE_PATTERN = r"\[[^\]]*+\]"
_VALUE_PATTERN = r"'[^']*+(?:''[^']*+)*+'|[^ ']++"
_FIELD_PATTERN = rf"{_NAME_PATTERN}{_TYPE_PATTERN}:(?:{_VALUE_PATTERN})"
_FIELDS_PATTERN = rf"{_FIELD_PATTERN}(?: {_FIELD_PATTERN})*+"
_FIELD_PARTS_PATTERN = rf"({_NAME_PATTERN}){_TYPE_PATTERN}:({_VALUE_PATTERN})"
_HEADER_PATTERN = r"\Atable [^ ]++ "
_CHANGE_PATTERN = rf"{_HEADER_PATTERN}(?:INSERT:|DELETE:|UPDATE: old-key: ({_FIELDS_PATTERN}) new-tuple:) ({_FIELDS_PATTERN})\z"


def _group(text: ColumnLike, pattern: str, group_index: int) -> Column:
    return get(regexp_extract_all(text, lit(pattern), group_index), 0)


def log_position(lsn: ColumnLike) -> Column:
    """Convert an LSN of the form ``HI/LO`` to HI * 2^32 + LO; return 0 if it is malformed."""
    high = substring_index(lsn, "/", 1)
    low = lpad(substring_index(lsn, "/", -1), 8, "0")
    is_valid = is_full_match(lsn, r"\p{XDigit}{1,8}/\p{XDigit}{1,8}")
    return when(is_valid, conv(concat(high, low), 16, 10)).otherwise("0").cast(LSN_TYPE)


def parse_table_name(line: ColumnLike, schema: str) -> Column:
    """Extract the table name; return null unless the line refers to a table in ``schema``."""
    return _group(line, rf"\Atable {re.escape(schema)}\.({_NAME_PATTERN}): ", 1)


def operation(line: ColumnLike) -> Column:
    """Extract INSERT, UPDATE or DELETE; return null for a missing or unsupported operation."""
    return _group(line, rf"{_HEADER_PATTERN}(INSERT|UPDATE|DELETE):", 1)


def new_image(line: ColumnLike) -> Column:
    """Extract the inserted, updated or deleted row's fields; return null for a malformed line."""
    return _group(line, _CHANGE_PATTERN, 2)


def old_image(line: ColumnLike) -> Column:
    """Extract an update's before image; return an empty string for other well-formed changes."""
    return _group(line, _CHANGE_PATTERN, 1)


def parse_field_names(image: ColumnLike) -> Column:
    """Extract a row image's field names in their original order."""
    return regexp_extract_all(image, lit(_FIELD_PARTS_PATTERN), 1)


def parse_field_values(image: ColumnLike) -> Column:
    """Extract a row image's values as strings or nulls, in :func:`parse_field_names` order."""

    def unquote(token: Column) -> Column:
        inner = substr(token, lit(2), length(token) - 2)
        unescaped = replace(inner, lit("''"), lit("'"))
        return when(token.startswith("'"), unescaped).when(token != "null", token)

    return transform(regexp_extract_all(image, lit(_FIELD_PARTS_PATTERN), 2), unquote)


def get_field_value(
    names: ColumnLike, values: ColumnLike, name: Column | str
) -> Column:
    """Return the value of the first field called ``name``, or null if there is no such field."""
    return get(values, (array_position(names, name) - 1).cast("int"))
