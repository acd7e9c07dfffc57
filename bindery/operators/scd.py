"""SCD Type 2 dimensions: one row per version, valid from ``valid_from`` until ``valid_to``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from bindery.functions.columns import is_distinct_from
from bindery.operators.merge import get_latest_records
from bindery.operators.ordered import Lag, Lead, OrderedFunction, OrderedRows
from bindery.operators.quality import require_empty

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


def as_current_versions(df: DataFrame, valid_from: Column) -> DataFrame:
    """Add validity columns that mark each row as a current, open-ended version."""
    valid_to = lit(None).cast("timestamp_ltz")
    return df.withColumns(
        dict(zip(VALIDITY_COLUMNS, (valid_from, valid_to, lit(True))))
    )


@dataclass(frozen=True)
class Scd2Spec:
    """A dimension's business key and the tracked attributes whose changes create a new version.

    With ``close_deleted``, an incoming row flagged ``is_deleted`` closes the key's current version,
    and a later row opens a new one. Otherwise the latest version stays current indefinitely.
    """

    key: str
    attributes: tuple[str, ...]
    ignore_case: tuple[str, ...] = ()
    close_deleted: bool = False

    def _state(self, prefix: str = "") -> Column:
        """Return the tracked attributes as a struct, normalised for comparison."""
        return struct(
            *(
                (lower if name in self.ignore_case else col)(prefix + name).alias(name)
                for name in self.attributes
            )
        )

    def detect_changes(self, dimension: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the rows of ``incoming`` (one per key) not yet reflected in the dimension.

        Adds ``change_type`` (NEW, CHANGED or DELETED) and ``stored``, a struct holding the key's
        latest version, if any.
        """
        if self.close_deleted:
            latest = get_latest_records(dimension, [self.key], ["valid_from"])
            is_deleted = col("is_deleted")
        else:
            latest = dimension.where("is_current")
            is_deleted = lit(False)
        has_current = coalesce("stored.is_current", lit(False))
        change_type = (
            when(is_deleted, when(has_current, "DELETED"))
            .when(~has_current, "NEW")
            .when(is_distinct_from(self._state(), self._state("stored.")), "CHANGED")
        )
        return (
            incoming.join(
                latest.select(self.key, struct("*").alias("stored")), self.key, "left"
            )
            .withColumn("change_type", change_type)
            .where("change_type IS NOT NULL")
        )

    @staticmethod
    def stale_condition(changed_at: str) -> str:
        """Return a SQL predicate matching changes no newer than the version they would close."""
        return f"change_type <> 'NEW' AND {changed_at} <= stored.valid_from"

    def version_updates(
        self, changes: DataFrame, changed_at: str, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Build the closed and new versions for detected changes, skipping stale changes.

        New versions take the tracked attributes and the ``carry`` columns from the incoming row.
        """
        applicable_changes = changes.where(f"NOT ({self.stale_condition(changed_at)})")
        closed_versions = (
            applicable_changes.where("change_type <> 'NEW'")
            .selectExpr("stored.*", f"{changed_at} AS _end")
            .withColumns({"valid_to": col("_end"), "is_current": lit(False)})
            .drop("_end")
        )
        valid_from = greatest(changed_at, "stored.valid_to")
        new_versions = as_current_versions(
            applicable_changes.where("change_type <> 'DELETED'"), valid_from
        )
        new_versions = new_versions.select(
            self.key, *self.attributes, *carry, *VALIDITY_COLUMNS
        )
        return closed_versions.unionByName(new_versions, allowMissingColumns=True)

    def history(
        self,
        change_log: DataFrame,
        order_by: Sequence[str],
        changed_at: str,
        row_count: int | None = None,
        **window_functions: OrderedFunction,
    ) -> DataFrame:
        """Build the full version history from a log of row states, ordered by ``order_by``.

        Consecutive duplicate states do not create new versions. ``window_functions`` are evaluated
        over each key's versions. Even a heavily skewed key is distributed across tasks.
        """
        is_active = ~col("is_deleted") if self.close_deleted else lit(True)
        states = change_log.withColumn("_state", when(is_active, self._state()))
        state_changes = (
            OrderedRows.of(states, [self.key], order_by, row_count)
            .compute(_before=Lag("_state"))
            .where(is_distinct_from("_state", "_before"))
            .compute(_next=Lead(struct(changed_at)), **window_functions)
        )
        validity = (col(changed_at), col("_next")[changed_at], isnull("_next"))
        versions = state_changes.rows.where(is_active).withColumns(
            dict(zip(VALIDITY_COLUMNS, validity))
        )
        return versions.drop("_state", "_before", "_next")

    def audit(self, dimension: DataFrame) -> DataFrame:
        """Return keys with multiple current versions or an empty or inverted validity period."""
        counts = dimension.groupBy(self.key).agg(
            expr("count(*) AS versions"),
            expr("count_if(is_current) AS current_versions"),
            expr("count_if(valid_to <= valid_from) AS bad_periods"),
        )
        return counts.where("current_versions > 1 OR bad_periods > 0")

    def require_single_current(self, dimension: DataFrame) -> None:
        """Fail if any key has more than one current version."""
        current_counts = dimension.where("is_current").groupBy(self.key).count()
        require_empty(
            current_counts.where("count > 1"), "members with several current versions"
        )

    def require_seamless(self, dimension: DataFrame) -> None:
        """Fail unless each key's validity periods are contiguous and end in a current version.

        No sort is needed. If every period has a positive duration, no two periods share a start
        or share an end, and every non-null end is also a start, then the periods form chains that
        each end in an open version. A single open version therefore implies a single chain.
        """
        endpoints = dimension.selectExpr(
            self.key,
            "valid_to <= valid_from OR is_current <> (valid_to IS NULL) AS impossible",
            "stack(2, valid_from, true, valid_to, false) AS (instant, is_start)",
        )
        endpoint_counts = endpoints.groupBy(self.key, "instant").agg(
            expr("count_if(is_start) AS starting"),
            expr("count_if(NOT is_start) AS ending"),
            expr("bool_or(impossible) AS impossible"),
        )
        is_invalid = "impossible OR starting > 1 OR ending > 1 OR starting = 0 AND instant IS NOT NULL"
        require_empty(
            endpoint_counts.where(is_invalid),
            "empty, overlapping or interrupted periods",
        )
