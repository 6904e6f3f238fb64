"""Connected components by iterative graph contraction.

Each iteration sorts the edges by node, merges connected nodes within each Arrow batch, and keeps
only the edges between batches. Nearby ids tend to be connected, so two or three iterations usually
suffice. Regardless of the ids, every node merges with at least a randomly ranked neighbour, which
removes a constant fraction of the nodes per iteration: a path of length n takes about log n
iterations rather than n (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). During an iteration, a task holds only one batch at a time, regardless of component size.
The final iterations would need as many stages as the first for very few rows, so a small remaining
graph is resolved in a single step instead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablemart.storage.workspace import materialize

# Stop iterating once at most this many edges remain (8 MB including their ranks).
LAST_STEP_LINKS = 250_000

_ROOTS_SCHEMA = "node bigint, root bigint, is_home boolean"


def find_component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map nodes 0 to ``size`` - 1 to the lowest node in their component, given edges ``(a, b)``."""
    root = np.arange(size)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _merge_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, rank_a, rank_b = (column.to_numpy() for column in batch.columns)
        endpoints = np.concatenate([a, b])
        ranks = np.concatenate([rank_a, rank_b])
        # Hashing a single bigint is bijective, so equal ranks imply equal nodes.
        _, first_indices, local_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = nodes[
            find_component_roots(len(nodes), local_ids[: len(a)], local_ids[len(a) :])
        ]
        yield pa.record_batch(
            {"node": nodes, "root": roots, "is_home": first_indices < len(a)}
        )


def _merge_across_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _merge_within_batches(
        pa.Table.from_batches(batches).combine_chunks().to_batches()
    )


def _with_hash_ranks(links: DataFrame, seed: int) -> DataFrame:
    return links.selectExpr(
        "a",
        "b",
        *(f"xxhash64({seed}, {endpoint}) AS rank_{endpoint}" for endpoint in "ab"),
    )


def _resolve_remaining_components(links: DataFrame) -> DataFrame:
    roots = (
        _with_hash_ranks(links, seed=0)
        .coalesce(1)
        .mapInArrow(_merge_across_batches, _ROOTS_SCHEMA)
    )
    return roots.selectExpr("node", "root AS component")


def _contract(links: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract once, returning each node's ``component`` and the edges left between components."""
    symmetric_edges = links.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    sorted_edges = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
        "a", "b"
    )
    roots = materialize(
        _with_hash_ranks(sorted_edges, seed).mapInArrow(
            _merge_within_batches, _ROOTS_SCHEMA
        )
    )
    labels = (
        roots.filter("is_home").groupBy("node").agg(F.min("root").alias("component"))
    )
    conflicting_roots = roots.join(labels, "node").filter("root <> component")
    contracted_edges = conflicting_roots.selectExpr(
        "least(root, component) AS a", "greatest(root, component) AS b"
    )
    return labels, materialize(contracted_edges.distinct())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by an arbitrary member node.

    Node ids are bigints. A self-loop includes a node in the output without connecting it to others.
    """
    remaining_edges = links.selectExpr(
        f"bigint({a}) AS a", f"bigint({b}) AS b"
    ).distinct()
    label_history = []
    while (
        not label_history or (edge_count := remaining_edges.count()) > LAST_STEP_LINKS
    ):
        labels, remaining_edges = _contract(remaining_edges, seed=len(label_history))
        label_history.append(labels)
    components = (
        _resolve_remaining_components(remaining_edges)
        if edge_count
        else label_history.pop()
    )
    for labels in reversed(label_history):
        # Materialize so Spark can broadcast a small mapping, or else split skewed partitions.
        component_mapping = materialize(components.toDF("component", "merged"))
        components = labels.join(component_mapping, "component", "left").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components
