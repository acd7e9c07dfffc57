"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from bindery.llm.joins import lookup_join
from bindery.sources.scratch import WriteResult, stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``label`` for each node with a neighbour in the edge list ``(a, b)``.

    The label is one of the component's nodes. Each iteration ranks the nodes in a new pseudorandom
    order, assigns each node the lowest-ranked of itself and its neighbours, and contracts the edges.
    This removes at least a quarter of the nodes on average, so even a path graph takes O(log n)
    iterations. Only aggregations and salted joins are used, so a high-degree node's edges are never
    collected in one task.
    """
    leader_stack = []
    remaining_edges = stage(edges_df.where("a <> b"))
    while remaining_edges.count:
        leader_stack.append(
            stage(_select_leaders(remaining_edges.rows, seed=len(leader_stack)))
        )
        remaining_edges = stage(_contract_edges(remaining_edges.rows, leader_stack[-1]))

    labels_df = (
        leader_stack.pop().rows
        if leader_stack
        else remaining_edges.rows.toDF("node", "label")
    )
    for leaders in reversed(leader_stack):
        final_labels_df = labels_df.toDF("label", "final")
        labels_df = leaders.rows.join(final_labels_df, "label", "left")
        labels_df = labels_df.selectExpr("node", "coalesce(final, label) AS label")
    return labels_df


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    candidate = least(rank_node("a"), rank_node("b")).alias("offer")
    candidates_df = edges_df.select(explode(array("a", "b")).alias("node"), candidate)
    return candidates_df.groupBy("node").agg(
        min_by("offer.node", "offer.rank").alias("label")
    )


def _contract_edges(edges_df: DataFrame, leaders: WriteResult) -> DataFrame:
    for endpoint in "ab":
        joined_df = lookup_join(
            edges_df.withColumnRenamed(endpoint, "node"), leaders, ["node"]
        )
        edges_df = joined_df.withColumnsRenamed(
            {"node": f"former_{endpoint}", "label": endpoint}
        )
    non_loop_df = edges_df.where("a <> b")
    return non_loop_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges ``(a, b)`` within a task and label each node with its component's lowest index."""
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
