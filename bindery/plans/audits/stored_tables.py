"""Validation rule, foreign key and business key audits for the five shop tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, expr, isnotnull, lit

from bindery.jobs import job
from bindery.operators.merge import union_all
from bindery.operators.quality import ErrorType, Rule, find_duplicates, row_as_json
from bindery.plans.entities import (
    AUTHORS,
    BOOKS,
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    Entity,
)
from bindery.plans.metadata import log_errors, build_rule_errors
from bindery.session import run_in_parallel
from bindery.sources.inputs import ShopTables, filter_active
from bindery.sources.scratch import materialize
from bindery.sources.warehouse import Warehouse

_SOFT_DELETE_RULE = Rule(
    "deleted_at",
    "is_deleted = (deleted_at IS NOT NULL)",
    ErrorType.INVALID_DATE,
    "deleted_at must be set exactly when the row is deleted",
)
# Each entry is (child entity, foreign key column, parent entity).
_FOREIGN_KEYS = (
    *((entity, parent.key, parent) for entity in ENTITIES for parent in entity.parents),
    (AUTHORS, "mentor_id", AUTHORS),
)
# SQL expressions for each table's business key, which must be unique among active rows.
_BUSINESS_KEYS = {
    CUSTOMERS: ("lower(email)",),
    BOOKS: ("isbn",),
    ORDER_ITEMS: ("order_id", "book_id"),
}


def find_rule_violations(shop: ShopTables) -> DataFrame:
    """Return one error per row and failed validation rule, including soft-deleted rows."""
    return union_all(
        build_rule_errors(
            entity.rows_in(shop),
            entity.table,
            entity.key,
            [*entity.rules, _SOFT_DELETE_RULE],
        )
        for entity in ENTITIES
    )


def find_foreign_key_violations(shop: ShopTables) -> DataFrame:
    """Return one error per active row and foreign key with ``parent_state`` MISSING or DELETED."""

    def check_foreign_key(child: Entity, fk_col: str, parent: Entity) -> DataFrame:
        child_df = filter_active(child.rows_in(shop)).where(isnotnull(fk_col))
        parent_df = parent.rows_in(shop).selectExpr(
            f"{parent.key} AS {fk_col}", "is_deleted AS gone"
        )
        orphaned_df = child_df.join(parent_df, fk_col, "left").where(
            "gone IS NOT FALSE"
        )
        return orphaned_df.select(
            lit(child.table).alias("source_table"),
            col(child.key).alias("row_id"),
            lit(fk_col).alias("column_name"),
            col(fk_col).alias("parent_id"),
            expr("if(gone, 'DELETED', 'MISSING') AS parent_state"),
            lit(ErrorType.FK_NOT_FOUND.value).alias("error_type"),
            concat(lit(f"{parent.table} has no active row "), fk_col).alias(
                "error_message"
            ),
            row_as_json(child.key, fk_col).alias("raw_payload"),
        )

    return union_all(check_foreign_key(*foreign_key) for foreign_key in _FOREIGN_KEYS)


def find_duplicate_business_keys(shop: ShopTables) -> DataFrame:
    """Return one error per active row with a duplicate ``business_key``, with its ``occurrences``."""

    def check_uniqueness(entity: Entity, key_exprs: tuple[str, ...]) -> DataFrame:
        active_df = filter_active(entity.rows_in(shop))
        key_cols = {
            f"key_{index}": expr(key_expr) for index, key_expr in enumerate(key_exprs)
        }
        return find_duplicates(active_df.withColumns(key_cols), list(key_cols)).select(
            lit(entity.table).alias("source_table"),
            col(entity.key).alias("row_id"),
            lit(", ".join(key_exprs)).alias("column_name"),
            concat_ws(":", *key_cols).alias("business_key"),
            "occurrences",
            lit(ErrorType.DUPLICATE_BUSINESS_KEY.value).alias("error_type"),
            expr("concat(occurrences, ' active rows share this key') AS error_message"),
            row_as_json(*entity.required).alias("raw_payload"),
        )

    checks = (
        partial(check_uniqueness, entity, key_exprs)
        for entity, key_exprs in _BUSINESS_KEYS.items()
    )
    return union_all(run_in_parallel(shop.books.sparkSession, *checks))


@job
def silver_rule_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check the stored tables against their validation rules; list and log each violation."""
    errors = materialize(find_rule_violations(ShopTables.read(spark, data_dir)))
    log_errors(Warehouse(spark, target), errors)
    return errors.selectExpr(
        "source_table",
        "row_id AS business_key",
        "column_name",
        "error_type",
        "error_message",
    )


@job
def foreign_key_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List the stored rows whose parent is missing or deleted; log those with a missing parent."""
    errors = materialize(find_foreign_key_violations(ShopTables.read(spark, data_dir)))
    log_errors(Warehouse(spark, target), errors.where("parent_state = 'MISSING'"))
    return errors.selectExpr(
        "source_table",
        "row_id AS business_key",
        "column_name",
        "parent_id",
        "parent_state",
    )


@job
def duplicate_business_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List and log active rows with a duplicate email, ISBN or (order, book) pair."""
    errors = materialize(find_duplicate_business_keys(ShopTables.read(spark, data_dir)))
    log_errors(Warehouse(spark, target), errors)
    return errors.select("source_table", "row_id", "business_key", "occurrences")
