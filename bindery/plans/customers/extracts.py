"""Cleaning, validation and deduplication of the monthly customer extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lower, trim

from bindery.functions.parsing import parse_instant
from bindery.operators.merge import get_latest_records
from bindery.operators.quality import ErrorType, Rule
from bindery.plans.metadata import build_rule_errors

ATTRIBUTES = ("full_name", "email", "country", "city", "segment")
# Order by change time so late-arriving rows cannot replace newer ones; raw_event_id breaks ties.
CHANGE_ORDER = ("changed_at", "raw_event_id")

_RULES = (
    Rule.required("source_customer_id"),
    Rule(
        "created_at",
        "created_at IS NULL OR created_at_read IS NOT NULL",
        ErrorType.INVALID_DATE,
        "created_at is unreadable",
    ),
)


def clean_extracts(raw: DataFrame) -> DataFrame:
    """Drop rows without a customer ID, trim attributes, lowercase emails and parse timestamps."""
    return raw.where("source_customer_id IS NOT NULL").select(
        col("source_customer_id").alias("customer_id"),
        *(
            trim(lower(name) if name == "email" else name).alias(name)
            for name in ATTRIBUTES
        ),
        parse_instant(trim("created_at")).alias("created_at"),
        "raw_event_id",
        "batch_id",
        coalesce("updated_at", "ingested_at").alias("changed_at"),
    )


def customer_states(raw: DataFrame) -> DataFrame:
    """Return the cleaned extracts with only the columns needed for SCD versioning."""
    return clean_extracts(raw).drop("created_at", "batch_id")


def get_latest_states(raw: DataFrame) -> DataFrame:
    """Return the latest state for each customer."""
    return get_latest_records(customer_states(raw), ["customer_id"], CHANGE_ORDER)


def find_extract_errors(raw: DataFrame) -> DataFrame:
    """Return error records for rows with a missing customer ID or unparseable ``created_at``."""
    parsed = raw.withColumn("created_at_read", parse_instant(trim("created_at")))
    return build_rule_errors(parsed, "customers_raw", "raw_event_id", _RULES)
