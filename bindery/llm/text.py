"""Column expressions for text. Nulls are treated as empty strings."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size, translate

from bindery.functions.columns import ColumnLike

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_matches(text: ColumnLike, pattern: str = WORD_PATTERN) -> Column:
    """Extract the leftmost non-overlapping matches of ``pattern`` (words by default)."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def count_matches(text: ColumnLike, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches returned by :func:`extract_matches`."""
    return size(extract_matches(text, pattern)).cast("bigint")
