"""Small helpers for combining and comparing columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    equal_null,
    get,
    lit,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(operator.and_, conditions)


def is_distinct_from(left: ColumnLike, right: ColumnLike) -> Column:
    """Test ``IS DISTINCT FROM``: two nulls are equal, and null differs from any other value."""
    return ~equal_null(left, right)


def null_safe_match(join_keys: Sequence[str], struct_name: str) -> Column:
    """Build a null-safe join condition matching each key to the struct field of the same name."""
    return all_of(equal_null(key, f"{struct_name}.{key}") for key in join_keys)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return get(transform(array(value), lambda x: body(x)), 0)


def sum_or_zero(column: ColumnLike, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``; return 0 if there are none."""
    values = column if where is None else when(where, as_column(column))
    return zeroifnull(F.sum(values))


def map_values(column: ColumnLike, mapping: Mapping[str, object]) -> Column:
    """Look up the column's string value in ``mapping``; return null if the key is missing."""
    lookup_map = create_map(*(lit(x) for pair in mapping.items() for x in pair))
    return try_element_at(lookup_map, as_column(column))


def bucketize(
    column: ColumnLike, edges: Sequence[float], labels: Sequence[object]
) -> Column:
    """Return the value's bucket label. ``edges`` are ascending, inclusive lower bounds."""
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    value = as_column(column)
    case_expr = when(value.isNull(), None)
    for edge, label in zip(edges, labels):
        case_expr = case_expr.when(value < edge, label)
    return case_expr.otherwise(labels[-1])


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
