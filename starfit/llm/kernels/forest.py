"""In-memory union-find over a bounded set of links within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Approximate number of links a task buffers before running union-find.
LINKS_PER_CHUNK = 2**20


def stars(pairs: np.ndarray) -> np.ndarray:
    """Reduce pairs to star graphs that link each node to the smallest node in its component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    parent = np.arange(len(nodes))
    edges = edges.reshape(-1, 2)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    return np.column_stack([nodes, nodes[parent]])[nodes != nodes[parent]]


def sparsify_links(pair_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of pairs to (``node``, ``other``) batches with the same components."""
    buffered, n_buffered = [], 0
    for pairs in pair_arrays:
        buffered.append(pairs)
        n_buffered += len(pairs)
        if n_buffered > LINKS_PER_CHUNK:
            yield _links(buffered)
            buffered, n_buffered = [], 0
    if buffered:
        yield _links(buffered)


def _links(pair_arrays: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(stars(np.concatenate(pair_arrays)).T.copy()), ["node", "other"]
    )


def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``sparsify_links`` to record batches of links.

    Inputs of up to ``LINKS_PER_CHUNK`` links are fully reduced to star graphs.
    """
    return sparsify_links(
        np.column_stack([batch["node"], batch["other"]]) for batch in batches
    )
