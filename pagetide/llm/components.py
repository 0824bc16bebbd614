"""Connected components of a graph whose nodes are row keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagetide.llm.frames import map_batches, store
from pagetide.operators.graphs import connected_components

# This many edges take 8 MB, and a single task labels them faster than the cluster could start one distributed pass.
MAX_EDGES_PER_TASK = 250_000

_ROW_KEY_TYPE = "STRUCT<doc_id: LONG, text_hash: LONG>"


def label_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, the smallest reachable row key.

    Self-loops are ignored. This triggers a count of the edges: above ``max_edges_per_task``, distributed graph
    contraction is used instead of a single task, with the same result. The result is materialized.
    """
    edges = store(edges.where("a != b"), "links")
    if edges.count() > max_edges_per_task:
        labels = connected_components(edges).select("node", "component")
    else:
        labels = map_batches(
            edges.coalesce(1),
            _label_partition,
            f"node {_ROW_KEY_TYPE}, component {_ROW_KEY_TYPE}",
        )
    return store(labels, "components")


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """For each node in ``range(num_nodes)``, return the smallest node reachable via the edges ``(left, right)``."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    if batches := list(batches):
        endpoints = pa.concat_arrays(pa.concat_batches(batches).columns)
        keys = np.column_stack([field.to_numpy() for field in endpoints.flatten()])
        _, first_indices, node_ids = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        nodes = endpoints.take(first_indices)
        yield [
            nodes,
            nodes.take(find_component_roots(*node_ids.reshape(2, -1), len(nodes))),
        ]
