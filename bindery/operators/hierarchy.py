"""Cycle-safe queries for depths, paths and subtree totals in parent-child hierarchies of any depth.

A recursive query needs one join per level. This module uses pointer jumping instead: each step
replaces a node's ancestor pointer with that ancestor's pointer, doubling the distance covered. A
chain of a million nodes takes twenty steps, and the transitive closure is never materialized.

After step k, a node's state is:

* ``up``: the ancestor exactly 2^k edges away, or null if there is none;
* ``size`` and ``below``: the count and value sum of descendants fewer than 2^k edges away;
* any columns accumulated along the path from the node to ``up``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from bindery.functions.columns import ColumnLike, as_column
from bindery.functions.numbers import TOTAL_TYPE
from bindery.operators.merge import union_all
from bindery.sources.scratch import WriteResult, materialize, stage

# A node with no incoming or outgoing pointer is final and cannot affect other nodes.
_ACTIVE_CONDITION = "up IS NOT NULL OR pointed_to"


def _add_ignoring_nulls(left: ColumnLike, right: ColumnLike) -> Column:
    """Add two values, ignoring nulls as ``SUM`` does."""
    return coalesce(as_column(left) + as_column(right), left, right).cast(TOTAL_TYPE)


def _init_state(
    nodes: DataFrame,
    node_col: str,
    parent: Column,
    value: ColumnLike,
    **accumulators: Column,
) -> DataFrame:
    return nodes.select(
        col(node_col).alias("node"),
        parent.alias("up"),
        as_column(value).cast(TOTAL_TYPE).alias("own"),
        lit(0).cast("bigint").alias("size"),
        lit(None).cast(TOTAL_TYPE).alias("below"),
        *(initial.alias(name) for name, initial in accumulators.items()),
    )


def _pointer_jump(state: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Run one step. ``updates`` combines a node's columns with those of its ancestor, ``far``."""
    ancestors_df = state.select(
        col("node").alias("up"), struct("up", *updates).alias("far")
    )
    contributions_df = (
        state.where("up IS NOT NULL")
        .groupBy(col("up").alias("node"))
        .agg(
            F.sum(col("size") + 1).alias("more_size"),
            F.sum(_add_ignoring_nulls("own", "below")).alias("more_below"),
        )
    )
    return (
        state.join(ancestors_df, "up", "left")
        .join(contributions_df, "node", "left")
        .select(
            "node",
            "far.up",
            "own",
            F.expr("size + coalesce(more_size, 0) AS size"),
            _add_ignoring_nulls("below", "more_below").alias("below"),
            F.expr("more_size IS NOT NULL AS pointed_to"),
            *(expr.alias(name) for name, expr in updates.items()),
        )
    )


def _iter_states(
    state: DataFrame, updates: Mapping[str, Column], **metrics: Column
) -> Iterator[WriteResult]:
    """Yield the state after each step, covering only the nodes that were active in that step."""
    while True:
        step = stage(_pointer_jump(state, updates), climbing=count("up"), **metrics)
        yield step
        if not step.metrics["climbing"]:
            return
        state = step.rows.where(_ACTIVE_CONDITION)


def _build_final_state(steps: list[WriteResult]) -> DataFrame:
    inactive_dfs = (
        step.rows.where(f"NOT ({_ACTIVE_CONDITION})") for step in steps[:-1]
    )
    return union_all([steps[-1].rows, *inactive_dfs])


def flatten_hierarchy(
    nodes: DataFrame,
    node_col: str,
    parent_col: str,
    is_root: Column,
    label: ColumnLike | None = None,
    value: ColumnLike | None = None,
    separator: str = " > ",
) -> DataFrame:
    """Flatten the hierarchy, keeping roots and nodes that reach a root through ``parent_col``.

    Returns ``node_col`` with its ``depth`` (0 for a root), its ``path`` of labels from the root
    (null if any label is null), and ``total_below``, the sum of ``value`` over its descendants
    (null if no descendant has a value).
    """
    is_root = coalesce(is_root, lit(False))
    parent = when(~is_root, col(parent_col))
    state = _init_state(
        nodes,
        node_col,
        parent,
        lit(None) if value is None else value,
        rooted=is_root,
        depth=isnotnull(parent).cast("int"),
        path=lit(None).cast("string") if label is None else as_column(label),
    )
    extended_path = concat("far.path", lit(separator), "path")
    updates = {
        "rooted": coalesce("far.rooted", "rooted"),
        "depth": F.expr("depth + coalesce(far.depth, 0)"),
        "path": when(isnull("far"), col("path")).otherwise(extended_path),
    }

    steps = []
    for step in _iter_states(
        state, updates, deepest=F.expr("max(if(rooted, depth, 0))")
    ):
        steps.append(step)
        # If the deepest level covered so far has no rooted node, no deeper level has one either,
        # so the unresolved nodes will never reach a root.
        if (step.metrics["deepest"] or 0) < 2 ** len(steps) - 1:
            break
    rooted_df = _build_final_state(steps).where("rooted")
    return rooted_df.selectExpr(
        f"node AS {node_col}", "depth", "path", "below AS total_below"
    )


def aggregate_descendants(
    nodes: DataFrame, node_col: str, parent_col: str, value: ColumnLike
) -> DataFrame:
    """Aggregate each node's descendants: the other nodes that reach it through ``parent_col``.

    Returns ``node_col`` with their count, ``descendants``, and ``descendant_total``, the sum of
    their ``value`` (0 if none). For a node in a cycle, the descendants are all other members of
    the cycle and all subtrees attached to the cycle.
    """
    state = _init_state(
        nodes,
        node_col,
        col(parent_col),
        zeroifnull(value),
        lowest=col(node_col),
        cycle=col(node_col),
        improved=lit(False),
    )
    updates = {
        "lowest": least("lowest", "far.lowest"),
        "cycle": col("far.lowest"),
        "improved": F.expr("far.lowest < lowest"),
    }

    # Once the set of pointer targets stops shrinking, it contains exactly the cycle members.
    # Once no node finds a lower ancestor ID, each cycle is identified by its minimum node ID.
    steps = []
    metrics = {"targets": count_if("pointed_to"), "improving": count_if("improved")}
    for step in _iter_states(state, updates, **metrics):
        targets_stable = (
            steps and step.metrics["targets"] == steps[-1].metrics["targets"]
        )
        steps.append(step)
        if targets_stable and not step.metrics["improving"]:
            break

    state = _build_final_state(steps)
    is_in_cycle = F.expr("up IS NOT NULL AND pointed_to")
    components_df = (
        state.where("up IS NOT NULL")
        .groupBy("cycle")
        .agg(count(lit(1)).alias("members"), F.sum("own").alias("total"))
    )
    tree_nodes_df = state.where(~is_in_cycle).selectExpr(
        "node", "size", "coalesce(below, 0) AS below"
    )
    cycle_nodes_df = (
        state.where(is_in_cycle)
        .join(materialize(components_df), "cycle")
        .selectExpr("node", "members - 1 AS size", "total - own AS below")
    )
    return tree_nodes_df.unionByName(cycle_nodes_df).toDF(
        node_col, "descendants", "descendant_total"
    )
