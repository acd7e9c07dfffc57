"""DuckDB SQL equivalents of the string parsers, used to build the jobs' expected results."""

from __future__ import annotations


def day_sql(text: str) -> str:
    """Build SQL that parses a valid date in strict yyyy-MM-dd format."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'
        THEN try_cast({text} AS DATE) END"""


def instant_sql(text: str) -> str:
    """Build SQL that parses a timestamp with optional time, fractional seconds and UTC offset."""
    time_pattern = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""CASE
        WHEN {text} < '0001' THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d({time_pattern})?')
            THEN try_cast({text} AS TIMESTAMP) AT TIME ZONE 'UTC'
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d{time_pattern}(Z|[+-]\d\d(:\d\d)?)')
            THEN try_cast({text} AS TIMESTAMPTZ) END"""


def amount_sql(text: str) -> str:
    """Build SQL that parses a signed decimal number and rounds it to cents."""
    return rf"""CASE WHEN regexp_full_match(trim({text}, ' '), '[+-]?\d+(\.\d+)?')
        THEN try_cast(round(try_cast(trim({text}, ' ') AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2))
        END"""


def json_integer_sql(json_expr: str, path: str) -> str:
    """Build SQL that extracts the JSON value at ``path`` if it is a 64-bit integer."""
    return f"""CASE WHEN json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({json_expr}, '{path}') AS BIGINT) END"""


def json_object_sql(text: str) -> str:
    """Build SQL that returns the text if it is a single JSON object, otherwise an empty object."""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        THEN {text} ELSE '{{}}' END"""


def utc_day_sql(timestamp_expr: str) -> str:
    """Build SQL that returns the UTC date of a timestamp."""
    return f"CAST({timestamp_expr} AT TIME ZONE 'UTC' AS DATE)"
