"""Exact window functions over groups that are too large for one task.

A Spark window processes each group in a single task, which does not scale to a global ordering or
a heavily skewed key. This module range-partitions the few large groups into slices and runs the
window within each group and slice. Each slice of a split group is aggregated to one summary row,
and a window over those summaries gives the carry-over that each slice needs from the others.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from bindery.functions.columns import ColumnLike, as_column, null_safe_match
from bindery.operators.slicing import SliceBoundaries

_SLICE_COL = "_slice"
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class OrderedFunction(ABC):
    """A window function that can be computed slice by slice.

    ``among`` is a prefix of the sort columns. It restricts the function to peer rows: rows of a
    group that have equal values in those columns.
    """

    among: tuple[str, ...] = ()

    @abstractmethod
    def in_slice(self, window: WindowSpec) -> Column:
        """Compute the partial result within a single slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate one slice, whose rows are ordered by ``sort_key``."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a slice's carry-over from the summaries of the other slices in its group."""

    @abstractmethod
    def combine(self, partial: Column, carry: Column) -> Column:
        """Combine the partial result with ``carry``, which is null if there is no carry-over."""


class RowNumber(OrderedFunction):
    """One-based row number within the group."""

    def in_slice(self, window):
        return row_number().over(window).cast("bigint")

    def summary(self, sort_key):
        return count(lit(1))

    def carry(self, summary, summary_window):
        return F.sum(summary).over(summary_window.rowsBetween(*_PRECEDING_FRAME))

    def combine(self, partial, carry):
        return partial + zeroifnull(carry)


@dataclass
class RunningSum(OrderedFunction):
    """Cumulative sum up to and including the current row; nulls count as 0."""

    value: ColumnLike

    def in_slice(self, window):
        return F.sum(self.value).over(window.rowsBetween(*_RUNNING_FRAME))

    def summary(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(summary_window.rowsBetween(*_PRECEDING_FRAME))

    def combine(self, partial, carry):
        return zeroifnull(partial) + zeroifnull(carry)


@dataclass
class RemainingSum(RunningSum):
    """Sum of the rows following the current row; nulls count as 0.

    Computed over peer rows and added to a :class:`RunningSum`, it gives SQL's ``RANGE`` frame.
    """

    among: tuple[str, ...] = ()

    def in_slice(self, window):
        return self._after(self.value, window)

    def carry(self, summary, summary_window):
        return self._after(summary, summary_window)

    @staticmethod
    def _after(value: ColumnLike, window: WindowSpec) -> Column:
        # A frame that starts at the next row would make Spark recompute the sum for every row.
        total, running_total = (
            zeroifnull(F.sum(value).over(window.rowsBetween(*frame)))
            for frame in (_FULL_FRAME, _RUNNING_FRAME)
        )
        return total - running_total


@dataclass
class RunningMin(OrderedFunction):
    """Minimum non-null value up to and including the current row."""

    value: ColumnLike

    def in_slice(self, window):
        return F.min(self.value).over(window.rowsBetween(*_RUNNING_FRAME))

    def summary(self, sort_key):
        return F.min(self.value)

    def carry(self, summary, summary_window):
        return F.min(summary).over(summary_window.rowsBetween(*_PRECEDING_FRAME))

    def combine(self, partial, carry):
        return least(partial, carry)


@dataclass
class Lag(OrderedFunction):
    """Value from the previous row; null for the group's first row."""

    value: ColumnLike

    @property
    def _boxed(self) -> Column:
        """The value wrapped in a struct, to distinguish a null value from a missing row."""
        return struct(as_column(self.value).alias("value"))

    def in_slice(self, window):
        return lag(self._boxed).over(window)

    def summary(self, sort_key):
        return max_by(self._boxed, sort_key)

    def carry(self, summary, summary_window):
        return lag(summary).over(summary_window)

    def combine(self, partial, carry):
        return coalesce(partial, carry)["value"]


class Lead(Lag):
    """Value from the next row; null for the group's last row."""

    def in_slice(self, window):
        return lead(self._boxed).over(window)

    def summary(self, sort_key):
        return min_by(self._boxed, sort_key)

    def carry(self, summary, summary_window):
        return lead(summary).over(summary_window)


class LastValue(Lag):
    """Value from the group's last row."""

    def in_slice(self, window):
        return last(self._boxed).over(window.rowsBetween(*_FULL_FRAME))

    def carry(self, summary, summary_window):
        return last(summary).over(summary_window.rowsBetween(*_FULL_FRAME))

    def combine(self, partial, carry):
        return coalesce(carry, partial)["value"]


@dataclass
class RunningLast(OrderedFunction):
    """Last non-null value up to and including the current row (forward fill)."""

    value: ColumnLike

    def in_slice(self, window):
        return last(self.value, ignorenulls=True).over(
            window.rowsBetween(*_RUNNING_FRAME)
        )

    def summary(self, sort_key):
        return max_by(self.value, when(isnotnull(self.value), sort_key))

    def carry(self, summary, summary_window):
        return last(summary, ignorenulls=True).over(
            summary_window.rowsBetween(*_PRECEDING_FRAME)
        )

    def combine(self, partial, carry):
        return coalesce(partial, carry)


@dataclass
class RunningFirst(OrderedFunction):
    """First non-null value up to and including the current row."""

    value: ColumnLike

    def in_slice(self, window):
        return first(self.value, ignorenulls=True).over(
            window.rowsBetween(*_RUNNING_FRAME)
        )

    def summary(self, sort_key):
        return min_by(self.value, when(isnotnull(self.value), sort_key))

    def carry(self, summary, summary_window):
        return first(summary, ignorenulls=True).over(
            summary_window.rowsBetween(*_PRECEDING_FRAME)
        )

    def combine(self, partial, carry):
        return coalesce(carry, partial)


@dataclass(frozen=True)
class OrderedRows:
    """Groups of rows, each sorted ascending with nulls first. Chained steps share one shuffle::

        OrderedRows.of(orders, ["customer_id"], ["placed_at", "order_id"]).compute(
            seq=RowNumber(), previous=Lag("amount"), spent=RunningSum("amount")
        ).rows

    ``order_by`` should be unique within a group: ties stay in the same slice, in arbitrary order.
    """

    sliced: DataFrame
    partition_by: tuple[str, ...]
    order_by: tuple[str, ...]
    slicing: SliceBoundaries

    @classmethod
    def of(
        cls,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> OrderedRows:
        """Sample ``df`` and split it into slices. An approximate ``row_count`` avoids a count."""
        boundaries = SliceBoundaries.of(df, partition_by, order_by, row_count)
        return cls(
            boundaries.assign(df, _SLICE_COL),
            tuple(partition_by),
            tuple(order_by),
            boundaries,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns computed so far."""
        return self.sliced.drop(_SLICE_COL)

    def where(self, condition: Column) -> OrderedRows:
        """Filter the rows; subsequent window functions see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def compute(self, **functions: OrderedFunction) -> OrderedRows:
        """Add a column for each window function."""
        df = self.sliced
        for peer_cols in sorted({func.among for func in functions.values()}, key=len):
            window_functions = {
                name: func
                for name, func in functions.items()
                if func.among == peer_cols
            }
            df = self._with_results(df, peer_cols, window_functions)
        return replace(self, sliced=df)

    def _with_results(
        self,
        df: DataFrame,
        peer_cols: tuple[str, ...],
        functions: dict[str, OrderedFunction],
    ) -> DataFrame:
        if peer_cols != self.order_by[: len(peer_cols)]:
            raise ValueError(f"{peer_cols} does not lead the order {self.order_by}")
        group_cols = [*self.partition_by, *peer_cols]
        order_by = self.order_by[len(peer_cols) :]
        window = Window.partitionBy(*self.partition_by, _SLICE_COL, *peer_cols).orderBy(
            *order_by
        )
        df = df.withColumns(
            {name: func.in_slice(window) for name, func in functions.items()}
        )

        carry_cols = dict.fromkeys(functions, lit(None))
        if self.slicing.cut_count:
            # Safe to broadcast: at most two rows per slice boundary, regardless of data size.
            carries_df = broadcast(self._carries(group_cols, order_by, functions))
            df = df.join(
                carries_df, null_safe_match([*group_cols, _SLICE_COL], "_carry"), "left"
            )
            carry_cols = {name: col(f"_carry.{name}") for name in functions}
        return df.withColumns(
            {
                name: func.combine(col(name), carry_cols[name])
                for name, func in functions.items()
            }
        ).drop("_carry")

    def _carries(
        self,
        group_cols: Sequence[str],
        order_by: Sequence[str],
        functions: dict[str, OrderedFunction],
    ) -> DataFrame:
        """Return one struct of carry-over values per slice of each split group."""
        split_groups_df = self.slicing.divided(self.sliced, group_cols)
        sort_key = struct(*order_by)
        summaries_df = split_groups_df.groupBy(*group_cols, _SLICE_COL).agg(
            *(func.summary(sort_key).alias(name) for name, func in functions.items())
        )
        summary_window = Window.partitionBy(*group_cols).orderBy(_SLICE_COL)
        carries_df = summaries_df.withColumns(
            {
                name: func.carry(col(name), summary_window)
                for name, func in functions.items()
            }
        )
        return carries_df.select(struct("*").alias("_carry"))
