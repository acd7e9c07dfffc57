"""SCD Type 2 customer dimension: adds a version whenever a customer's attributes change."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from bindery.functions.columns import is_distinct_from
from bindery.jobs import job
from bindery.operators.merge import filter_new_keys
from bindery.operators.quality import ErrorType, Rule
from bindery.operators.scd import VALIDITY_COLUMNS, Scd2Spec, as_current_versions
from bindery.plans.customers.extracts import (
    ATTRIBUTES,
    CHANGE_ORDER,
    clean_extracts,
    find_extract_errors,
    get_latest_states,
)
from bindery.plans.metadata import log_errors, build_rule_errors
from bindery.sources.inputs import filter_active, read_table
from bindery.sources.scratch import materialize, stage
from bindery.sources.table import Table
from bindery.sources.warehouse import Warehouse

VERSIONING = Scd2Spec("customer_id", ATTRIBUTES, ignore_case=("email",))
_EXACT_VERSIONING = Scd2Spec("customer_id", ATTRIBUTES)

_NOT_STALE_RULE = Rule(
    "changed_at",
    f"NOT ({Scd2Spec.stale_condition('changed_at')})",
    ErrorType.INVALID_DATE,
    "the change is not later than the start of the current version",
)


class CustomerDimension:
    """Maintains ``dim_customer``. Input rows need the tracked attributes and ``source_lsn``."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(
            "dim_customer", ["customer_id", "valid_from"], "customer_key"
        )

    def current(self) -> DataFrame:
        """Return each customer's current version."""
        return self.table.read().where("is_current")

    def add_new(self, customers: DataFrame, valid_from: Column) -> int:
        """Insert a current version for each customer that does not have one."""
        if self.table.exists():
            customers = filter_new_keys(customers, self.current(), ["customer_id"])
        columns = ("customer_id", *ATTRIBUTES, *VALIDITY_COLUMNS, "source_lsn")
        return self.table.append(
            as_current_versions(customers, valid_from).select(*columns)
        ).count

    def merge(self, incoming: DataFrame, source_table: str, row_id: str) -> int:
        """Merge one row per customer as of ``changed_at``; return the number of versions written.

        Expired and new versions are committed atomically, and only if no customer ends up with
        multiple current versions. A change at or before the current version's start would make its
        validity interval empty, so it is logged as an error for ``row_id`` of ``source_table``.
        """
        if not self.table.exists():
            return self.add_new(incoming, col("changed_at"))
        changes = materialize(
            VERSIONING.detect_changes(self.table.near(incoming), incoming)
        )
        errors = build_rule_errors(changes, source_table, row_id, [_NOT_STALE_RULE])
        rows_written, _ = self.warehouse.together(
            partial(self._write_versions, changes),
            partial(log_errors, self.warehouse, errors),
        )
        return rows_written

    def follow(self, customers: DataFrame) -> int:
        """Sync current versions with silver ``customers``; return the number of versions written.

        The change log has already ordered these rows, so none is rejected as stale. A version
        starts at its row's ``updated_at``. If that is null or not after the previous version's
        start, it falls back to ``ingested_at``, then to one microsecond after that start.
        """
        if not self.table.exists():
            return self.add_new(customers, last_change_time())
        previous_start = col("stored.valid_from")
        candidate_starts = (
            when(ts > previous_start, ts)
            for ts in map(col, ("updated_at", "ingested_at"))
        )
        valid_from = coalesce(
            *candidate_starts,
            previous_start + expr("INTERVAL 1 MICROSECOND"),
            last_change_time(),
        )
        changes = _EXACT_VERSIONING.detect_changes(
            self.table.near(customers), customers
        )
        changes = stage(changes.withColumn("changed_at", valid_from))
        return self._write_versions(changes.rows) if changes.count else 0

    def _write_versions(self, changes: DataFrame) -> int:
        updates = VERSIONING.version_updates(
            changes, "changed_at", carry=["source_lsn"]
        )
        with self.warehouse.transaction():
            result = self.table.upsert(updates)
            VERSIONING.require_single_current(
                self.table.matching(changes.select("customer_id"))
            )
        return result.count


def last_change_time() -> Column:
    """Return the best available last-modified timestamp for a shop customer row."""
    return coalesce("updated_at", "created_at", "loaded_at")


def backfill_current_versions(
    dimension: Table, source: DataFrame, key: str, column: str
) -> None:
    """Add ``column`` to a dimension table and backfill its current versions from ``source``.

    Historical versions stay null because their value at the time is unknown. Only rows whose
    value changes are written.
    """
    values = source.select(key, col(column).alias("_value"))
    with dimension.warehouse.transaction():
        dimension.add_column(column, source.schema[column].dataType)
        current = dimension.read().where("is_current").join(values, key)
        updates = current.where(is_distinct_from(column, "_value")).withColumn(
            column, col("_value")
        )
        dimension.upsert(updates.drop("_value"))


def _with_null_lsn(states: DataFrame) -> DataFrame:
    """Add a null ``source_lsn``, since extracts do not come from the change log."""
    return states.withColumn("source_lsn", lit(None).cast("string"))


@job
def dim_customer_initial_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert an initial current version for each active customer not yet in the dimension."""
    dimension = CustomerDimension(Warehouse(spark, target))
    dimension.add_new(
        filter_active(read_table(spark, data_dir, "shop_customers")), last_change_time()
    )
    return dimension.table.read()


@job
def customers_bronze_to_silver(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean and deduplicate extracts into silver, and add new customers to the dimension."""
    warehouse = Warehouse(spark, target)
    silver = warehouse.table("silver_extracted_customers", ["customer_id"])
    raw = read_table(spark, data_dir, "customers_raw")

    def load_customers() -> None:
        silver.advance(clean_extracts(raw), CHANGE_ORDER)
        CustomerDimension(warehouse).add_new(
            _with_null_lsn(silver.read()), col("changed_at")
        )

    warehouse.together(
        load_customers, lambda: log_errors(warehouse, find_extract_errors(raw))
    )
    return silver.read().drop("changed_at")


@job
def customer_staging_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged customers that are new or differ from the shop table, with old and new values."""
    customers = filter_active(read_table(spark, data_dir, "shop_customers"))
    current = customers.select(
        "customer_id", *ATTRIBUTES, lit(True).alias("is_current")
    )
    staged = get_latest_states(read_table(spark, data_dir, "customers_raw"))
    column_pairs = (
        (f"stored.{name} AS old_{name}", f"{name} AS new_{name}") for name in ATTRIBUTES
    )
    return VERSIONING.detect_changes(current, staged).selectExpr(
        "customer_id",
        "change_type",
        *(column for pair in column_pairs for column in pair),
    )


@job
def scd2_customer_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Seed the dimension from the shop table, then merge each customer's latest extract row."""
    dimension = CustomerDimension(Warehouse(spark, target))
    customers = filter_active(read_table(spark, data_dir, "shop_customers"))
    dimension.add_new(customers, coalesce("updated_at", "loaded_at"))
    incoming = get_latest_states(read_table(spark, data_dir, "customers_raw"))
    dimension.merge(_with_null_lsn(incoming), "customers_raw", "raw_event_id")
    return dimension.table.read().drop("source_lsn")
