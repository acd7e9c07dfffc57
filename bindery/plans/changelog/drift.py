"""Detect drift from lost or rejected changes by comparing before-images with the table state."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    expr,
    get,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, TimestampType

from bindery.functions import wal
from bindery.functions.columns import is_distinct_from
from bindery.functions.parsing import parse_as
from bindery.jobs import job
from bindery.operators.merge import among, union_all
from bindery.operators.ordered import Lag, OrderedRows
from bindery.plans.changelog.changes import (
    lookup_by_table,
    validate_changes,
    field_text,
    get_logged_column_types,
    get_parent_entities,
    with_image_fields,
)
from bindery.plans.changelog.events import LOG_ORDER, get_table_events
from bindery.plans.entities import ENTITIES, Entity
from bindery.sources.inputs import ShopTables, filter_active, read_table
from bindery.sources.scratch import stage

_COMPARED_ENTITIES = [replace(entity, timestamps=()) for entity in ENTITIES]
_ROW_KEY = ("source_table", "row_key")


def find_drifted_changes(log: DataFrame, shop: ShopTables) -> DataFrame:
    """Return the valid changes whose before-image differs from the replayed row state.

    Each key's changes are replayed in log order, starting from its stored row. Skewed keys are
    split across tasks.
    """
    parent_keys = {
        parent: parent.rows_in(shop) for parent in get_parent_entities(ENTITIES)
    }
    valid = validate_changes(
        get_table_events(log), _COMPARED_ENTITIES, parent_keys
    ).valid
    changes = stage(_with_before_after_states(valid))
    snapshot = union_all(
        filter_active(entity.rows_in(shop)).select(
            lit(entity.name).alias("source_table"),
            col(entity.key).alias("row_key"),
            _state(entity).alias("after"),
        )
        for entity in _COMPARED_ENTITIES
    )
    snapshot = stage(among(snapshot, changes.rows.select(*_ROW_KEY).distinct()))
    history = changes.rows.unionByName(snapshot.rows, allowMissingColumns=True)
    ordered_history = OrderedRows.of(
        history, _ROW_KEY, LOG_ORDER, changes.count + snapshot.count
    )

    finding_sql = """CASE
        WHEN operation = 'INSERT' THEN if(held IS NULL, NULL, 'ALREADY_PRESENT')
        WHEN held IS NULL THEN 'ROW_MISSING'
        WHEN held <> before THEN 'VALUES_DIFFER' END"""
    column_names = lookup_by_table(
        {entity: lit(sorted(entity.logged_columns)) for entity in _COMPARED_ENTITIES}
    )
    diff_columns = F.filter(
        column_names, lambda _, i: is_distinct_from(get("held", i), get("before", i))
    )
    diff_columns_csv = when(
        col("finding") == "VALUES_DIFFER", array_join(diff_columns, ",")
    )
    return (
        ordered_history.compute(held=Lag("after"))
        .rows.withColumn("finding", expr(finding_sql))
        .where("operation IS NOT NULL AND finding IS NOT NULL")
        .select(
            "source_slot",
            "source_lsn",
            "source_xid",
            "raw_change",
            "source_table",
            col("row_key").alias("business_key"),
            "finding",
            diff_columns_csv.alias("differing_columns"),
        )
    )


def _state(
    entity: Entity,
    get_value: Callable[[str, DataType], Column] = lambda name, _: col(name),
) -> Column:
    """Serialize a row to a string array ordered by column name, so all tables share one schema."""

    def to_string(name: str, data_type: DataType) -> Column:
        value = get_value(name, data_type)
        return (unix_micros(value) if data_type == TimestampType() else value).cast(
            "string"
        )

    return array(
        *(
            to_string(*column)
            for column in sorted(get_logged_column_types([entity]).items())
        )
    )


def _with_before_after_states(changes: DataFrame) -> DataFrame:
    """Return each change with its expected ``before`` state and resulting ``after`` state."""

    def parse_old_value(name: str, data_type: DataType) -> Column:
        return parse_as(field_text("old", name), data_type)

    images = {
        "image": lookup_by_table(
            {entity: _state(entity) for entity in _COMPARED_ENTITIES}
        ),
        "old_image": lookup_by_table(
            {entity: _state(entity, parse_old_value) for entity in _COMPARED_ENTITIES}
        ),
    }
    parsed = with_image_fields(changes, "old", wal.old_image("raw_change")).withColumns(
        images
    )
    return parsed.selectExpr(
        *_ROW_KEY,
        *LOG_ORDER,
        "operation",
        "CASE operation WHEN 'UPDATE' THEN old_image WHEN 'DELETE' THEN image END AS before",
        "if(operation = 'DELETE', NULL, image) AS after",
    )


@job
def silver_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log over the stored tables and report changes that conflict with the row state."""
    return find_drifted_changes(
        read_table(spark, data_dir, "wal_changes"), ShopTables.read(spark, data_dir)
    )
