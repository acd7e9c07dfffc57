"""Helpers for processing Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_SEED = 42


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each ``text`` column exceeds ``max_bytes`` by less than one value."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def tokenize_lowercase(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield each text's UTF-8 tokens, lowercasing A-Z and splitting on ASCII whitespace only."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").lower().split()


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
