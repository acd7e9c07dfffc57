"""Data quality rules. Violations become error records, so bad data is never silently dropped."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, to_json

from bindery.functions.columns import sql_text
from bindery.sources.scratch import materialize


class DataQualityError(RuntimeError):
    """Raised when a load violates a table constraint and is not published."""


class ErrorType(StrEnum):
    """Error categories recorded in the error logs."""

    DUPLICATE_BUSINESS_KEY = "DUPLICATE_BUSINESS_KEY"
    FK_NOT_FOUND = "FK_NOT_FOUND"
    INVALID_DATE = "INVALID_DATE"
    INVALID_EMAIL = "INVALID_EMAIL"
    INVALID_PRICE = "INVALID_PRICE"
    INVALID_QUANTITY = "INVALID_QUANTITY"
    INVALID_RATING = "INVALID_RATING"
    INVALID_STATUS = "INVALID_STATUS"
    MISSING_REQUIRED_FIELD = "MISSING_REQUIRED_FIELD"
    PARSE_ERROR = "PARSE_ERROR"
    SCHEMA_MISMATCH = "SCHEMA_MISMATCH"
    UNKNOWN_OPERATION = "UNKNOWN_OPERATION"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row must meet. As in a ``CHECK`` constraint, null passes."""

    column: str
    holds: str
    error_type: ErrorType
    message: str

    @classmethod
    def required(cls, column: str) -> Rule:
        """Require the column to be non-null."""
        condition = f"{column} IS NOT NULL"
        return cls(
            column,
            condition,
            ErrorType.MISSING_REQUIRED_FIELD,
            f"{column} has no value",
        )

    @classmethod
    def one_of(cls, column: str, allowed_values: Sequence[str]) -> Rule:
        """Require the column to equal one of the allowed values."""
        condition = f"{column} IN ({', '.join(map(sql_text, allowed_values))})"
        message = f"{column} must be one of {', '.join(allowed_values)}"
        return cls(column, condition, ErrorType.INVALID_STATUS, message)

    @classmethod
    def positive(cls, column: str, error_type: ErrorType) -> Rule:
        """Require the column to be greater than 0."""
        return cls(column, f"{column} > 0", error_type, f"{column} must be above 0")

    @classmethod
    def length(cls, column: str, expected_length: int) -> Rule:
        """Require the column to have exactly ``expected_length`` characters."""
        condition = f"length({column}) = {expected_length}"
        message = f"{column} must have {expected_length} characters"
        return cls(column, condition, ErrorType.SCHEMA_MISMATCH, message)

    @classmethod
    def email(cls, column: str) -> Rule:
        """Require the column to contain exactly one @."""
        condition = f"regexp_count({column}, '@') = 1"
        return cls(
            column,
            condition,
            ErrorType.INVALID_EMAIL,
            f"{column} must hold exactly one @",
        )

    @property
    def failure_case(self) -> str:
        """A SQL ``WHEN`` clause that returns the error details if the rule is violated."""
        return (
            f"WHEN NOT ({self.holds}) THEN named_struct('column_name', {sql_text(self.column)}, "
            f"'error_type', {sql_text(self.error_type)}, 'error_message', {sql_text(self.message)})"
        )


def first_failure(rules: Iterable[Rule]) -> Column:
    """Return the first violation (``column_name``, ``error_type``, ``error_message``), or null."""
    return expr(f"CASE {' '.join(rule.failure_case for rule in rules)} END")


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.where(" AND ".join(f"({rule.holds}) IS NOT FALSE" for rule in rules))


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule violation, with the source row as JSON in ``raw_payload``."""
    case_exprs = ", ".join(f"CASE {rule.failure_case} END" for rule in rules)
    return (
        df.where(" OR ".join(f"NOT ({rule.holds})" for rule in rules))
        .withColumn("raw_payload", row_as_json())
        .selectExpr("*", f"inline(array_compact(array({case_exprs})))")
    )


def row_as_json(*columns: str) -> Column:
    """Serialize the given columns (all columns by default) as JSON for an error log."""
    return to_json(
        struct(*columns or "*"), {"timeZone": "UTC", "ignoreNullFields": "false"}
    )


def find_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows with a duplicate non-null key, with the key's count in ``occurrences``.

    Key counts are aggregated and joined back, so no group has to fit in one task.
    """
    counts_df = df.groupBy(*key_cols).agg(F.count(lit(1)).alias("occurrences"))
    return df.join(materialize(counts_df.where("occurrences > 1")), list(key_cols))


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise :class:`DataQualityError` if ``violations`` is not empty."""
    count, example = violations.agg(F.count(lit(1)), F.min(row_as_json())).first()
    if count:
        raise DataQualityError(f"{message}: {count} found, such as {example}")
