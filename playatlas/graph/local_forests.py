"""Partition-local spanning forests, used as a map-side combine before shuffling edges."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 2_000_000


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(offset, chunk_size))
            n_rows += buffer[-1].num_rows
            if n_rows >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _spanning_forest(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes, tree labels and edge mask of a forest spanning ``(left, right)``, preferring earlier edges."""
    nodes, ends = np.unique(
        [edges["left"].to_numpy(), edges["right"].to_numpy()], return_inverse=True
    )
    ends = ends.reshape(2, -1)
    node_indices = np.arange(len(nodes))
    tree_labels = node_indices
    edge_mask = np.zeros(edges.num_rows, dtype=bool)
    while (crossing_edges := np.flatnonzero(ends[0] != ends[1])).size:
        best_edge = np.full(len(nodes), edges.num_rows)
        for side in ends:
            np.minimum.at(best_edge, side[crossing_edges], crossing_edges)
        active_roots = np.flatnonzero(best_edge < edges.num_rows)
        edge_mask[best_edge[active_roots]] = True
        parent = node_indices.copy()
        parent[active_roots] = (
            ends[:, best_edge[active_roots]].sum(axis=0) - active_roots
        )
        parent = np.where(
            parent[parent] == node_indices, np.minimum(parent, node_indices), parent
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
        tree_labels = parent[tree_labels]
        ends = parent[ends]
    return nodes, tree_labels, edge_mask


def local_roots(
    batches: Iterator[pa.RecordBatch], seed: int, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` to a ``root``: the node reachable in its chunk with the lowest pseudo-random ``priority``."""
    multiplier = np.random.default_rng(seed).integers(2**63) | 1
    for edges in _iter_chunks(batches, chunk_size):
        nodes, tree_labels, _ = _spanning_forest(edges)
        priority = nodes * multiplier
        priority = (priority ^ (priority >> 32)) * multiplier
        by_priority = np.argsort(priority)
        unique_labels, first_indices = np.unique(
            tree_labels[by_priority], return_index=True
        )
        root_indices = by_priority[first_indices][
            np.searchsorted(unique_labels, tree_labels)
        ]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[root_indices],
                "priority": priority[root_indices],
            }
        )


def without_local_cycles(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Drop the lowest-weight edge of every cycle within a chunk, as it cannot be in the maximum spanning forest."""
    for edges in _iter_chunks(batches, chunk_size):
        edges = edges.sort_by(
            [("weight", "descending"), ("source", "ascending"), ("target", "ascending")]
        )
        yield from edges.filter(_spanning_forest(edges)[2]).to_batches()
