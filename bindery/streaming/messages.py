"""Decode and validate the JSON CDC messages from the contact topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from bindery.functions.dates import from_epoch_millis
from bindery.functions.parsing import parse_instant, parse_json_object
from bindery.operators.merge import descending_sort_key
from bindery.operators.quality import ErrorType, Rule, first_failure

MESSAGE_KEY = ("topic_partition", "topic_offset")
CHANGE_KEY = ("id", "source_lsn")
CONTACT_ATTRIBUTES = ("customer_name", "email", "status")

_ROW_SCHEMA = "struct<id bigint, customer_name string, email string, status string, updated_at string>"
_ENVELOPE_SCHEMA = f"before {_ROW_SCHEMA}, after {_ROW_SCHEMA}, source struct<lsn bigint, ts_ms bigint>, op string"
_VALIDATION_RULES = (
    Rule(
        "message_value",
        "is_object",
        ErrorType.PARSE_ERROR,
        "not one complete JSON object",
    ),
    Rule(
        "op",
        "(op IN ('r', 'c', 'u', 'd')) IS TRUE",
        ErrorType.UNKNOWN_OPERATION,
        "op must be r, c, u or d",
    ),
    *map(Rule.required, ("source.lsn", "source.ts_ms", "image.id")),
)


def decode(messages_df: DataFrame) -> DataFrame:
    """Parse messages into typed columns, skipping tombstones; ``error_type`` flags invalid rows.

    Values come from the before image for deletes and the after image for all other operations.
    """
    envelope = parse_json_object("message_value", _ENVELOPE_SCHEMA)
    # Spark does not push filters through a generator, so each message is parsed only once.
    parsed_df = (
        messages_df.where("message_value IS NOT NULL")
        .select("*", explode(array(envelope)).alias("envelope"))
        .selectExpr("*", "envelope.*", "envelope IS NOT NULL AS is_object")
        .withColumn("image", expr("if(op = 'd', before, after)"))
        .withColumn("failure", first_failure(_VALIDATION_RULES))
    )
    return parsed_df.select(
        *MESSAGE_KEY,
        "op",
        expr("source.lsn AS source_lsn"),
        from_epoch_millis("source.ts_ms").alias("source_time"),
        *(f"image.{name}" for name in ("id", *CONTACT_ATTRIBUTES)),
        expr("if(op = 'u', before.status, NULL) AS old_status"),
        parse_instant("image.updated_at").alias("updated_at"),
        "received_at",
        "failure.error_type",
        "failure.error_message",
        expr("if(failure IS NULL, NULL, message_value) AS rejected_value"),
    )


def get_valid_changes(messages_df: DataFrame) -> DataFrame:
    """Return the valid messages as contact change records, which may contain duplicates."""
    return (
        decode(messages_df)
        .where("error_type IS NULL")
        .selectExpr(
            *CHANGE_KEY,
            *CONTACT_ATTRIBUTES,
            "op = 'd' AS is_deleted",
            "source_time",
            *MESSAGE_KEY,
            "received_at",
        )
    )


def get_message_dedup_ordering() -> list[Column]:
    """Return deduplication sort keys that keep the first (authoritative) message of each change."""
    return [descending_sort_key("topic_offset"), descending_sort_key("topic_partition")]
