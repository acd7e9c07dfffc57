from random import Random

import pytest
from pyspark.sql.functions import isnull

from bindery.operators.hierarchy import aggregate_descendants, flatten_hierarchy
from tests.comparison import assert_same_rows


def generate_parent_links(seed):
    """Assign each node a random parent, producing trees, cycles, self-loops and orphans."""
    rng = Random(seed)
    return {node: rng.choice([None, *range(125)]) for node in range(120)}


PARENT_LINKS = {
    "random": generate_parent_links(3),
    "random with two roots": generate_parent_links(4) | {0: None, 7: None},
    "deep chain": {node: node - 1 if node else None for node in range(700)},
    "chain of 16 beside a ring": {0: None, 16: 60}
    | {n: n - 1 for n in range(1, 61) if n != 16},
    "long tail on a short ring": {0: 2} | {node: node - 1 for node in range(1, 40)},
}


def get_ancestors(parents, node):
    """Return the ancestors of ``node``, nearest first, excluding the node itself."""
    visited = {node: None}
    while parents[node] in parents and parents[node] not in visited:
        node = parents[node]
        visited[node] = None
    return list(visited)[1:]


def get_node_value(node):
    return node if node % 3 else None


@pytest.fixture(params=PARENT_LINKS.values(), ids=PARENT_LINKS)
def graph(request, spark):
    parents = request.param
    rows = [
        (node, parent, f"n{node}", get_node_value(node))
        for node, parent in parents.items()
    ]
    descendant_values = {node: [] for node in parents}
    for node in parents:
        for ancestor in get_ancestors(parents, node):
            descendant_values[ancestor].append(get_node_value(node))
    return (
        spark.createDataFrame(rows, "id long, parent long, name string, pay int"),
        parents,
        descendant_values,
    )


def test_flatten_hierarchy_matches_per_node_traversal(graph):
    nodes_df, parents, descendant_values = graph
    expected = []
    for node in parents:
        lineage = [node, *get_ancestors(parents, node)]
        if parents[lineage[-1]] is None:
            path = " > ".join(f"n{node_id}" for node_id in reversed(lineage))
            expected.append(
                (
                    node,
                    len(lineage) - 1,
                    path,
                    sum(filter(None, descendant_values[node])) or None,
                )
            )
    result_df = flatten_hierarchy(
        nodes_df, "id", "parent", isnull("parent"), label="name", value="pay"
    )
    assert_same_rows(result_df, expected)


def test_aggregate_descendants_counts_each_node_in_cycle_once(graph):
    nodes_df, _, descendant_values = graph
    expected = [
        (node, len(values), sum(filter(None, values)))
        for node, values in descendant_values.items()
    ]
    assert_same_rows(aggregate_descendants(nodes_df, "id", "parent", "pay"), expected)
