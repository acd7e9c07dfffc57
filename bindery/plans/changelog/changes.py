"""Parse change events into typed rows and validate them against table rules and foreign keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, isnotnull, lit, when
from pyspark.sql.types import DataType, DateType, TimestampType

from bindery.functions import wal
from bindery.functions.parsing import parse_as
from bindery.operators.merge import among, filter_new_keys, union_all
from bindery.operators.quality import ErrorType, Rule, first_failure
from bindery.plans.changelog.events import EVENT_KEY, filter_by_tables
from bindery.plans.entities import Entity
from bindery.sources.inputs import schema_of
from bindery.sources.scratch import materialize, stage

_LINE_RULES = (
    Rule(
        "operation",
        "operation IS NOT NULL",
        ErrorType.UNKNOWN_OPERATION,
        "not a row change",
    ),
    Rule(
        "raw_change",
        "image_names IS NOT NULL",
        ErrorType.PARSE_ERROR,
        "the line is malformed",
    ),
)


@dataclass(frozen=True)
class ValidatedEvents:
    """Validated events with typed columns and ``row_key``. Already parsed, so cheap to reuse.

    Rows in ``rejected`` have an ``error_type`` and an ``error_message``.
    """

    valid: DataFrame
    rejected: DataFrame
    counts: Mapping[Entity, int]
    rejected_count: int

    @property
    def count(self) -> int:
        """The total number of valid and rejected events across all tables."""
        return sum(self.counts.values())


def get_parent_entities(entities: Sequence[Entity]) -> list[Entity]:
    """Return the distinct parent entities referenced by ``entities``."""
    return list(
        dict.fromkeys(parent for entity in entities for parent in entity.parents)
    )


def get_logged_column_types(entities: Sequence[Entity]) -> dict[str, DataType]:
    """Map each logged column of ``entities`` to its data type in the table schema."""
    return {
        name: schema_of(entity.table)[name].dataType
        for entity in entities
        for name in entity.logged_columns
    }


def with_image_fields(events: DataFrame, name: str, image: Column) -> DataFrame:
    """Split a row image into the array columns ``<name>_names`` and ``<name>_values``.

    Both are null if the line is malformed.
    """
    field_arrays = {
        f"{name}_names": wal.parse_field_names(name),
        f"{name}_values": wal.parse_field_values(name),
    }
    return events.withColumn(name, image).withColumns(field_arrays).drop(name)


def field_text(image: str, name: Column | str) -> Column:
    """Return a field's text value from a row image split by :func:`with_image_fields`."""
    return wal.get_field_value(f"{image}_names", f"{image}_values", name)


def with_typed_columns(
    events: DataFrame,
    column_types: Mapping[str, DataType],
    get_text: Callable[[str], Column],
) -> DataFrame:
    """Add each column's raw text as ``<column>_text`` and its typed value (null if unparseable)."""
    typed_columns = {
        name: parse_as(f"{name}_text", data_type)
        for name, data_type in column_types.items()
    }
    return events.withColumns(
        {f"{name}_text": get_text(name) for name in column_types}
    ).withColumns(typed_columns)


def validate_changes(
    events: DataFrame,
    entities: Sequence[Entity],
    parent_keys: Mapping[Entity, DataFrame],
) -> ValidatedEvents:
    """Parse and validate the events of ``entities``.

    ``parent_keys`` maps each parent table to check to a DataFrame of its existing keys. A parent
    key also counts as existing if ``events`` has any change to that row, regardless of the
    change's order or validity.
    """
    is_target = col("source_table").isin([entity.name for entity in entities])
    validated = stage(
        _parse_and_validate(events, entities, list(parent_keys)),
        rejected=count_if(is_target & isnotnull("error_type")),
        **{
            entity.name: count_if(col("source_table") == entity.name)
            for entity in entities
        },
    )
    changes = validated.rows.where(is_target)
    valid = changes.where("error_type IS NULL")
    rejected = changes.where("error_type IS NOT NULL")
    rejected_count = validated.metrics["rejected"]
    if parent_keys:
        orphans = stage(_find_orphans(validated.rows, parent_keys))
        error_columns = {
            "error_type": lit(ErrorType.FK_NOT_FOUND.value),
            "error_message": col("why"),
        }
        fk_violations = (
            valid.join(orphans.rows, list(EVENT_KEY))
            .withColumns(error_columns)
            .drop("why")
        )
        valid = filter_new_keys(valid, orphans.rows, EVENT_KEY)
        rejected = rejected.unionByName(fk_violations)
        rejected_count = rejected_count + orphans.count
    counts = {entity: validated.metrics[entity.name] for entity in entities}
    return ValidatedEvents(valid, rejected, counts, rejected_count)


def _build_change_rules(entity: Entity) -> Iterator[Rule]:
    """Yield the validation rules for the entity's changes, most basic checks first."""
    yield from _LINE_RULES
    for name in entity.required:
        condition = f"array_contains(image_names, '{name}')"
        yield Rule(name, condition, ErrorType.SCHEMA_MISMATCH, f"{name} is absent")
    for name, data_type in get_logged_column_types([entity.required_only()]).items():
        if isinstance(data_type, (DateType, TimestampType)):
            condition = f"{name} IS NOT NULL OR {name}_text IS NULL"
            yield Rule(name, condition, ErrorType.INVALID_DATE, f"{name} is unreadable")
    yield from map(Rule.required, entity.required)
    yield from entity.rules


def lookup_by_table(values: Mapping[Entity, Column]) -> Column:
    """Return the value mapped to the event's ``source_table``, or null if there is none."""
    table = col("source_table")
    return coalesce(
        *(when(table == entity.name, value) for entity, value in values.items())
    )


def _parse_and_validate(
    events: DataFrame, entities: Sequence[Entity], parents: Sequence[Entity]
) -> DataFrame:
    """Parse and validate all tables in one wide DataFrame, so the log is parsed in a single pass.

    For tables that appear only in ``parents``, just the key is parsed.
    """

    def get_text(name: str) -> Column:
        tables = [entity.name for entity in entities if name in entity.logged_columns]
        tables += [parent.name for parent in parents if name == parent.key]
        return when(col("source_table").isin(tables), field_text("image", name))

    validation_columns = {
        "row_key": lookup_by_table(
            {entity: col(entity.key) for entity in (*entities, *parents)}
        ),
        "failure": lookup_by_table(
            {entity: first_failure(_build_change_rules(entity)) for entity in entities}
        ),
    }
    column_types = get_logged_column_types(entities)
    table_events = filter_by_tables(events, [*entities, *parents])
    fields = with_image_fields(table_events, "image", wal.new_image("raw_change"))
    return (
        with_typed_columns(fields, column_types, get_text)
        .withColumns(validation_columns)
        .select(
            *events.columns,
            *column_types,
            "row_key",
            "failure.error_type",
            "failure.error_message",
        )
    )


def _find_orphans(
    changes: DataFrame, parent_keys: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Find otherwise valid changes that reference a missing parent, with the reason in ``why``."""
    stack_args = ", ".join(f"'{parent.name}', {parent.key}" for parent in parent_keys)
    key_refs = changes.selectExpr(
        "*", f"stack({len(parent_keys)}, {stack_args}) AS (parent, id)"
    )
    key_refs = key_refs.where("id IS NOT NULL")
    keys_not_in_log = (
        key_refs.groupBy("parent", "id")
        .agg(expr("bool_or(source_table = parent) AS in_log"))
        .where("NOT in_log")
        .drop("in_log")
    )
    stored_keys = union_all(
        df.selectExpr(f"'{parent.name}' AS parent", f"{parent.key} AS id")
        for parent, df in parent_keys.items()
    )
    # Filter the stored keys to the referenced ones first to avoid shuffling a large parent table.
    missing_keys = filter_new_keys(
        keys_not_in_log, among(stored_keys, keys_not_in_log), ["parent", "id"]
    )
    orphans = among(key_refs.where("error_type IS NULL"), materialize(missing_keys))
    return orphans.groupBy(*EVENT_KEY).agg(
        expr("min(concat(parent, ' has no row ', id)) AS why")
    )
