"""Semi and anti joins of a large table with a key batch that avoid shuffling unmatched rows."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    flatten,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from bindery.operators.merge import among, filter_new_keys

_KEYS_PER_CELL = 4
_CELLS_PER_BLOCK = 1 << 14
_MAX_CELLS = 1 << 21
_BIT_SHIFTS = (46, 52, 58)
_BYTES_PER_NUMBER = 16
_BYTES_PER_TEXT = 48


@dataclass(frozen=True)
class KeySet:
    """A set of join keys, where ``count`` is an upper bound on the number of rows in ``keys``.

    Keys that fit the session's broadcast threshold are broadcast. Otherwise, each task gets a Bloom
    filter of at most 16 MB, and only the rows that pass it are shuffled for the exact join.
    """

    keys: DataFrame
    count: int

    @cached_property
    def may_hold(self) -> Column:
        """Bloom filter predicate: true for all matches and a few false positives; never null."""
        num_cells = min(self.count // _KEYS_PER_CELL + 1, _MAX_CELLS)
        key_hash = xxhash64(
            *(col(field.name).try_cast(field.dataType) for field in self.keys.schema)
        )
        cell_index = pmod(key_hash, lit(num_cells))
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        )
        bits = (
            call_function("shiftleft", expr("1L"), position)
            for position in bit_positions
        )
        mask = reduce(lambda left, right: left.bitwiseOR(right), bits)

        zero_cells_df = self.keys.sparkSession.range(
            0, num_cells, numPartitions=1
        ).selectExpr("id", "0L")
        masks_df = self.keys.select(cell_index.alias("cell"), mask.alias("bits")).union(
            zero_cells_df
        )
        cells_df = masks_df.groupBy("cell").agg(bit_or("bits").alias("bits"))
        by_block = cells_df.groupBy(expr(f"cell DIV {_CELLS_PER_BLOCK}").alias("block"))
        blocks_df = by_block.agg(_collect_ordered_bits("cell").alias("bits"))
        bloom_filter = blocks_df.agg(flatten(_collect_ordered_bits("block"))).scalar()
        return get(bloom_filter, cell_index.cast("int")).bitwiseAND(mask) == mask

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self._is_small:
            return among(df, broadcast(self.keys))
        return among(df.where(self.may_hold), self.keys)

    def others(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the unmatched rows in two parts: those that need no shuffle and those that do."""
        if self._is_small:
            return filter_new_keys(
                df, broadcast(self.keys), self.keys.columns
            ), df.limit(0)
        candidates_df = df.where(self.may_hold)
        return df.where(~self.may_hold), filter_new_keys(
            candidates_df, self.keys, self.keys.columns
        )

    @property
    def _is_small(self) -> bool:
        dtypes = (dtype for _, dtype in self.keys.dtypes)
        row_bytes = sum(
            _BYTES_PER_TEXT if dtype == "string" else _BYTES_PER_NUMBER
            for dtype in dtypes
        )
        return self.count * row_bytes <= _get_broadcast_threshold(
            self.keys.sparkSession
        )


def _collect_ordered_bits(index_col: str) -> Column:
    return sort_array(collect_list(struct(index_col, "bits")))["bits"]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp])?", setting).groups("b")
    return int(number) * 1024 ** "bkmgtp".index(unit)
