"""Hamming distance search over 64-bit fingerprints, using a hierarchical Gray code index.

Neighbours in Gray code order share most of their leading bits. The sorted fingerprints are grouped
into a tree in which each node stores a ``mask`` of the bits common to its subtree, and their
values as ``pattern``. The tree is self-joined top-down: a node pair is pruned, along with its
subtrees, once the Hamming distance over the bits in both masks exceeds the limit.

Spark sorts the fingerprints, builds and traverses the upper levels, and sends each candidate
block pair to a task, which traverses the lower levels. No task holds more than two blocks,
however densely the fingerprints cluster.

A single tree prunes poorly near its root, so ``max_distance + 1`` trees are built, each with a
different bit segment rotated to the front. Two fingerprints within the limit match exactly in at
least one segment, so each tree can also prune pairs that differ in its leading segment without
losing an edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

from bindery.llm.components import merge_labels
from bindery.operators.ordered import OrderedRows, RowNumber
from bindery.sources.scratch import materialize

_UPPER_FANOUT = 32
_LOWER_FANOUT = 4
_PAIRS_PER_STEP = 1 << 15


def find_hamming_edges(
    fingerprints: DataFrame, count: int, max_distance: int, block_size: int = 8_192
) -> DataFrame:
    """Return edges ``(a, b)`` that transitively connect fingerprints within ``max_distance`` bits.

    ``fingerprints`` has ``count`` distinct values of ``fingerprint``. The matches in each block
    pair are reduced to a spanning forest, which preserves the connected components exactly without
    emitting every pair of a dense cluster.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    limit = _HammingLimit(max_distance, 64 // (max_distance + 1))
    blocks = materialize(_build_sorted_blocks(fingerprints, count, limit, block_size))
    pairs = _find_candidate_block_pairs(
        blocks.drop("members"), -(-count // block_size), limit
    )
    for side in ("a", "b"):
        members = blocks.selectExpr("tree", f"node AS {side}", f"members AS in_{side}")
        pairs = pairs.join(members, ["tree", side])

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_struct_array():
                left, right = (
                    pair[side].values.to_numpy() for side in ("in_a", "in_b")
                )
                a, b = _find_spanning_edges(left, right, pair["a"] == pair["b"], limit)
                yield pa.record_batch(
                    {"tree": pa.repeat(pair["tree"], len(a)), "a": a, "b": b}
                )

    edges = pairs.mapInArrow(emit_edges, "tree int, a long, b long")
    return edges.select(
        *(_rotate_left(side, f"-tree * {limit.part_bits}").alias(side) for side in "ab")
    )


@dataclass(frozen=True)
class _HammingLimit:
    """Match threshold: up to ``max_distance`` differing bits, none in the leading ``part_bits``."""

    max_distance: int
    part_bits: int

    @property
    def leading_mask(self) -> int:
        return -1 << (64 - self.part_bits)


def _rotate_left(bits: str, shift: str) -> Column:
    """Rotate ``bits`` left by ``shift``. Relies on the JVM taking shift distances modulo 64."""
    return expr(f"shiftleft({bits}, {shift}) | shiftrightunsigned({bits}, -({shift}))")


def with_gray_rank(df: DataFrame, code_col: str) -> DataFrame:
    """Add ``gray_rank``: the position of ``code_col`` in the reflected Gray code, minus 2^63."""
    df = df.withColumn("gray_rank", col(code_col))
    rank = col("gray_rank")
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "gray_rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    return df.withColumn("gray_rank", rank.bitwiseXOR(-1 << 63))


def _build_sorted_blocks(
    fingerprints: DataFrame, count: int, limit: _HammingLimit, block_size: int
) -> DataFrame:
    """Sort each tree's fingerprints in Gray code order and split them into numbered blocks."""
    num_trees = limit.max_distance + 1
    rotated = fingerprints.withColumn(
        "tree", explode(lit(list(range(num_trees))))
    ).select(
        "tree",
        _rotate_left("fingerprint", f"tree * {limit.part_bits}").alias("pattern"),
    )
    ranked = with_gray_rank(rotated, "pattern")
    ordered = OrderedRows.of(ranked, ["tree"], ["gray_rank"], num_trees * count)
    leaves = ordered.compute(place=RowNumber()).rows.selectExpr(
        "tree", "place - 1 AS node", "-1L AS mask", "pattern"
    )
    members = sort_array(collect_list(struct("node", "pattern")))["pattern"]
    return _parents(leaves, block_size, members.alias("members"))


def _parents(nodes: DataFrame, fanout: int, *extra_aggs: Column) -> DataFrame:
    """Aggregate every ``fanout`` consecutive nodes into a parent holding their common bits."""
    return nodes.groupBy("tree", expr(f"node DIV {fanout}").alias("node")).agg(
        expr("bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))").alias("mask"),
        bit_and("pattern").alias("pattern"),
        *extra_aggs,
    )


def _find_candidate_block_pairs(
    nodes: DataFrame, width: int, limit: _HammingLimit
) -> DataFrame:
    """Return node pairs ``a <= b`` that may contain matches, given ``width`` nodes per tree."""
    if width <= 1:
        return nodes.selectExpr("tree", "node AS a", "node AS b")
    pairs = _find_candidate_block_pairs(
        _parents(nodes, _UPPER_FANOUT), -(-width // _UPPER_FANOUT), limit
    )
    for side in ("a", "b"):
        children = nodes.selectExpr(
            "tree",
            f"node DIV {_UPPER_FANOUT} AS {side}",
            f"struct(node, mask, pattern) AS below_{side}",
        )
        pairs = pairs.join(children, ["tree", side])
    diff_bits = expr(
        "(below_a.pattern ^ below_b.pattern) & below_a.mask & below_b.mask"
    )
    return (
        pairs.where(bit_count(diff_bits) <= limit.max_distance)
        .where(diff_bits.bitwiseAND(limit.leading_mask) == 0)
        .selectExpr("tree", "below_a.node AS a", "below_b.node AS b")
        .where("a <= b")
    )


def _build_lower_levels(
    block: np.ndarray, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the masks and patterns of each tree level within a block, from the leaves up."""
    levels = [(np.full_like(block, -1), block)]
    for _ in range(depth):
        masks, patterns = levels[-1]
        starts = np.arange(0, len(masks), _LOWER_FANOUT)
        and_bits = np.bitwise_and.reduceat(patterns, starts)
        or_bits = np.bitwise_or.reduceat(patterns, starts)
        levels.append(
            (np.bitwise_and.reduceat(masks, starts) & ~(and_bits ^ or_bits), and_bits)
        )
    return levels


def _iter_close_pairs(
    left: np.ndarray, right: np.ndarray, same_block: bool, limit: _HammingLimit
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs from two blocks that are within ``limit``, in bounded batches."""
    depth = 1
    while _LOWER_FANOUT**depth < max(len(left), len(right)):
        depth += 1
    levels = list(
        zip(_build_lower_levels(left, depth), _build_lower_levels(right, depth))
    )
    child_a, child_b = np.divmod(np.arange(_LOWER_FANOUT**2), _LOWER_FANOUT)

    stack = [(depth, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            yield a, b
            continue
        (masks_a, patterns_a), (masks_b, patterns_b) = levels[level - 1]
        a = (a[:, None] * _LOWER_FANOUT + child_a).ravel()
        b = (b[:, None] * _LOWER_FANOUT + child_b).ravel()
        is_valid = (
            (a < len(masks_a)) & (b < len(masks_b)) & ((a <= b) | (not same_block))
        )
        a, b = a[is_valid], b[is_valid]
        diff_bits = (patterns_a[a] ^ patterns_b[b]) & masks_a[a] & masks_b[b]
        within_distance = (
            np.bitwise_count(diff_bits.view(np.uint64)) <= limit.max_distance
        )
        candidates = np.flatnonzero(
            within_distance & (diff_bits & limit.leading_mask == 0)
        )
        for start in range(0, len(candidates), _PAIRS_PER_STEP):
            batch = candidates[start : start + _PAIRS_PER_STEP]
            stack.append((level - 1, a[batch], b[batch]))


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, same_block: bool, limit: _HammingLimit
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root fingerprint in two blocks to its component's root.

    The root is the first member of the connected component.
    """
    members = left if same_block else np.concatenate([left, right])
    labels = np.arange(len(members))
    for a, b in _iter_close_pairs(left, right, same_block, limit):
        labels = merge_labels(labels, a, b + len(members) - len(right))
    is_non_root = labels != np.arange(len(members))
    return members[is_non_root], members[labels[is_non_root]]
