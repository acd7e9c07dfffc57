"""A Bloom filter over 64-bit hashes that lets tasks skip keys known to be absent from a table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql.functions import bit_or, expr, lit, pmod

from bindery.sources.scratch import WriteResult

_KEYS_PER_CELL = 6
_MAX_CELLS = 1 << 21
_BIT_SHIFTS = (46, 52, 58)
# Sized so that a batch of keys and its intermediate arrays fit in the CPU cache.
_KEYS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class KeyFilter:
    """Bloom filter over a table's keys, with no false negatives.

    Its size is capped, so larger tables have a higher false positive rate.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, table: WriteResult) -> KeyFilter:
        """Build a filter from the table's ``key`` column."""
        num_cells = 1 << (table.count // _KEYS_PER_CELL).bit_length()
        cells = np.zeros(min(num_cells, _MAX_CELLS), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        by_cell = table.rows.groupBy(pmod("key", lit(len(cells))).alias("cell"))
        cell_masks = by_cell.agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the table."""
        might_contain = np.empty(len(keys), bool)
        for start in range(0, len(keys), _KEYS_PER_BATCH):
            batch = keys[start : start + _KEYS_PER_BATCH]
            cells = self.cells.take(batch & len(self.cells) - 1)
            all_bits_set = 1
            for shift in _BIT_SHIFTS:
                all_bits_set &= cells >> (batch >> shift & 63)
            might_contain[start : start + _KEYS_PER_BATCH] = all_bits_set
        return might_contain
