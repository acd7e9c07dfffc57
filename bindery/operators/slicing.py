"""Range partitioning of large groups into ordered slices of similar size, without a full sort."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

MIN_SLICE_ROWS_SETTING = "spark.bindery.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 2_000
MAX_SLICES = 20_000
SLICES_PER_SHUFFLE_PARTITION = 4
SAMPLES_PER_SLICE = 20

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries in the ascending, nulls-first order of ``columns``.

    Boundaries are chosen from a sample, which affects only how balanced the slices are. They are
    then stored as a literal of fewer than ``MAX_SLICES`` entries, so slice assignment depends only
    on a row's values and is deterministic when lost partitions are recomputed.
    """

    columns: tuple[str, ...]
    cut_count: int = 0
    cuts: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> SliceBoundaries:
        """Choose boundaries that split the groups larger than one slice."""
        columns = (*group_by, *order_by)
        row_count = df.count() if row_count is None else row_count
        num_slices = _slice_count(df.sparkSession, row_count)
        if num_slices < 2:
            return cls(columns)

        sort_keys = df.select(*columns)
        sample = sort_keys.sample(
            min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0
        )
        candidates = _select_boundaries(sample, group_by, num_slices)
        counts_by_group = Counter(key for key, _ in candidates)
        boundaries = {
            boundary
            for key, boundary in candidates
            if counts_by_group[key] > 1 or not group_by
        }
        return cls(
            columns,
            len(boundaries),
            parse_sorted_boundaries(boundaries, sort_keys.schema),
        )

    def assign(self, df: DataFrame, slice_col: str) -> DataFrame:
        """Add the slice index as ``slice_col``: the number of boundaries at or before each row.

        The binary search is unrolled into one projection per step. Unlike a loop in a higher-order
        function, projections benefit from whole-stage code generation.
        """
        df = df.withColumn(slice_col, lit(0))
        for power in reversed(range(self.cut_count.bit_length())):
            candidate = col(slice_col) + 2**power
            boundary_reached = get(self.cuts, candidate - 1) <= struct(*self.columns)
            df = df.withColumn(
                slice_col, when(boundary_reached, candidate).otherwise(col(slice_col))
            )
        return df

    def divided(self, df: DataFrame, group_by: Sequence[str]) -> DataFrame:
        """Filter to the groups that contain a boundary. ``group_by`` is a prefix of ``columns``.

        Groups are matched on a hash of their key because Spark pushes that filter down to the
        scan, whereas a join would run after everything else has been computed for the rows.
        """
        if not group_by:
            return df
        hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in group_by)})"
        boundaries_df = df.sparkSession.range(0, 1, numPartitions=1).select(
            inline(self.cuts)
        )
        group_hashes = sorted(
            {value for (value,) in boundaries_df.selectExpr(hash_expr).collect()}
        )
        return df.where(f"{hash_expr} IN ({', '.join(map(str, group_hashes))})")


def serialize_boundary(columns: Sequence[str]) -> Column:
    """Serialize the columns to JSON so their values round-trip through Python losslessly."""
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)


def parse_sorted_boundaries(serialized: Iterable[str], schema: StructType) -> Column:
    """Parse :func:`serialize_boundary` output into a constant, ascending array of structs."""
    json_array = lit(f"[{','.join(sorted(serialized))}]")
    return sort_array(from_json(json_array, ArrayType(schema), _LOSSLESS_JSON_OPTIONS))


def _slice_count(spark: SparkSession, row_count: int) -> int:
    """Return a slice count that uses every shuffle partition, subject to the minimum slice size."""
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        row_count // min_rows, SLICES_PER_SHUFFLE_PARTITION * num_partitions, MAX_SLICES
    )


def _select_boundaries(
    sample: DataFrame, group_by: Sequence[str], num_slices: int
) -> list[tuple[str, str]]:
    """Return (group key, boundary) JSON pairs for evenly spaced rows of the sorted sample."""
    json_cols = {
        "_group": serialize_boundary(group_by),
        "_point": serialize_boundary(sample.columns),
    }
    sort_order = [(name, "ascending") for name in sample.columns]
    table = (
        sample.withColumns(json_cols)
        .toArrow()
        .sort_by(sort_order, null_placement="at_start")
    )
    positions = (
        len(table) * index // num_slices for index in range(1, num_slices) if len(table)
    )
    return [
        (table["_group"][position].as_py(), table["_point"][position].as_py())
        for position in positions
    ]
