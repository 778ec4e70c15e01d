"""Connected components of the edges within a single task.

This module is serialized with the task and shipped to executors, so it imports nothing else from the package.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``range(size)``."""
    root = np.arange(size)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
    return root


class _Forest:
    """Edges from a ``node`` to a smaller ``parent``, with nodes indexed in ascending order.

    Each node is hashed to one of ``homes`` partitions, and ``home`` holds its partition id.
    """

    def __init__(self, batches: list[pa.RecordBatch], homes: int):
        edges = pa.Table.from_batches(batches)
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["parent"].to_numpy()]
        )
        self.nodes, node_indices = np.unique(endpoints, return_inverse=True)
        self.upper, self.lower = np.split(node_indices, 2)
        self.root = find_component_roots(len(self.nodes), self.upper, self.lower)
        hashes = self.nodes.view(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        ) >> np.uint64(32)
        self.home = (hashes % np.uint64(homes)).astype(np.int32)

    def shallow_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Link each node to the smallest in its component and partition, and each such local root to the component root."""
        _, local_roots, group = np.unique(
            self.root << 31 | self.home, return_index=True, return_inverse=True
        )
        parent = local_roots[group]
        parent[local_roots] = self.root[local_roots]
        node = np.flatnonzero(parent != np.arange(len(parent)))
        return node, parent[node]

    def batch(
        self, node: np.ndarray, parent: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"node": self.nodes[node], "parent": self.nodes[parent], **columns}
        )


def thin_out(batches: Iterable[pa.RecordBatch], homes: int) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of edges to a forest, routing each edge to the partition of its larger endpoint."""
    for batch in batches:
        forest = _Forest([batch], homes)
        node, parent = forest.shallow_links()
        yield forest.batch(node, parent, home=forest.home[node])


def join_parents(
    batches: Iterable[pa.RecordBatch], homes: int
) -> Iterator[pa.RecordBatch]:
    """Reduce one partition's edges to a forest, routing each edge to the partitions of both endpoints."""
    if batches := list(batches):
        forest = _Forest(batches, homes)
        node, parent = forest.shallow_links()
        yield forest.batch(node, parent, home=forest.home[node])
        cross_partition = forest.home[node] != forest.home[parent]
        yield forest.batch(
            node[cross_partition],
            parent[cross_partition],
            home=forest.home[parent[cross_partition]],
        )


def hand_on(batches: Iterable[pa.RecordBatch], homes: int) -> Iterator[pa.RecordBatch]:
    """Reparent one partition's nodes and their children to the smallest locally known node in their component.

    ``settled`` is the convergence flag: true if every cross-partition edge already pointed to such a node.
    """
    if batches := list(batches):
        forest = _Forest(batches, homes)
        is_local = forest.home == batches[0]["home"][0].as_py()
        boundary_parents = forest.lower[
            forest.home[forest.upper] != forest.home[forest.lower]
        ]
        converged = np.array_equal(forest.root[boundary_parents], boundary_parents)
        should_emit = is_local & (forest.root != np.arange(len(is_local)))
        should_emit[forest.upper] = True
        node = np.flatnonzero(should_emit)
        flags = {"at_home": is_local[node], "settled": np.full(len(node), converged)}
        yield forest.batch(node, forest.root[node], home=forest.home[node], **flags)
