"""LSH signatures of vectors and cosine similarity within bounded blocks, in double precision."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfit.llm.kernels.arrays import (
    flatten,
    from_bytes,
    ranges,
    raw_bytes,
    to_list_array,
)
from starfit.llm.kernels.forest import stars

SIGNATURE_BITS = 256
SIGNATURE_BYTES = SIGNATURE_BITS // 8
LEADING_BITS = 32
ROWS_PER_CHUNK = 128


def _to_unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors of the same dimension into a matrix with L2-normalized rows."""
    matrix = (
        flatten(vectors.combine_chunks())[0].astype(float).reshape(len(vectors), -1)
    )
    # Scale by a power of two to prevent overflow without introducing rounding error.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _random_hyperplanes(dim: int, seed: Sequence[int]) -> np.ndarray:
    """Generate random hyperplanes.

    The leading ones determine the sort order and are orthogonal, so each halves the remaining space.
    """
    planes = np.random.default_rng(seed).standard_normal((dim, SIGNATURE_BITS))
    leading = slice(min(dim, LEADING_BITS))
    planes[:, leading] = np.linalg.qr(planes[:, leading]).Q
    return planes


def signatures(
    batches: Iterator[pa.Array], seeds: Sequence[Sequence[int]]
) -> Iterator[pa.Array]:
    """Compute a bit-packed random hyperplane signature for each vector and seed."""
    for vectors in batches:
        values, offsets = flatten(vectors)
        packed = np.empty((len(vectors), len(seeds), SIGNATURE_BYTES), np.uint8)
        for dim in np.unique(np.diff(offsets)):
            rows = np.flatnonzero(np.diff(offsets) == dim)
            matrix = values[ranges(offsets[rows], np.full(len(rows), dim))].reshape(
                -1, dim
            )
            for seed_index, seed in enumerate(seeds):
                packed[rows, seed_index] = np.packbits(
                    matrix @ _random_hyperplanes(dim, seed) > 0, axis=1
                )
        byte_offsets = np.arange(0, packed.size + 1, SIGNATURE_BYTES)
        signature_array = from_bytes(packed.ravel(), byte_offsets, pa.binary())
        yield to_list_array(signature_array, np.arange(len(vectors) + 1) * len(seeds))


def screen(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Null out ``signature`` in sorted rows that have no close signature within ``window`` rows.

    Two signatures are close if their Hamming distance is at most the smaller ``max_bits`` of the
    two rows. Rows whose window crosses a batch boundary always keep their signature, so no pair is
    missed. Also adds ``reach``: the length in bits of the shortest signature prefix that no row
    outside the window shares.
    """
    for batch in batches:
        data, _ = raw_bytes(batch["signature"])
        words = data.view(np.uint64).reshape(-1, SIGNATURE_BITS // 64).T.copy()
        max_bits = batch["max_bits"].to_numpy().astype(np.uint16)
        is_candidate = np.ones(len(batch), bool)
        is_candidate[window:-window] = False
        for lag in range(1, window + 1):
            distances = np.bitwise_count(words[:, lag:] ^ words[:, :-lag]).sum(
                0, dtype=np.uint16
            )
            is_close = distances <= np.minimum(max_bits[lag:], max_bits[:-lag])
            is_candidate[lag:] |= is_close
            is_candidate[:-lag] |= is_close

        signature_bytes = data.reshape(-1, SIGNATURE_BYTES)
        outer_lag = window + 1
        prefix_lengths = _common_prefix_length(
            signature_bytes[outer_lag:], signature_bytes[:-outer_lag]
        )
        reach = np.zeros(len(batch), np.int32)
        reach[outer_lag:] = prefix_lengths + 1
        reach[:-outer_lag] = np.maximum(reach[:-outer_lag], prefix_lengths + 1)
        masked = pc.if_else(is_candidate, batch["signature"], None)
        field_index = batch.schema.get_field_index("signature")
        yield batch.set_column(field_index, "signature", masked).append_column(
            "reach", pa.array(reach)
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differs = np.unpackbits(left ^ right, axis=1).view(bool)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), SIGNATURE_BITS)


def window_links(
    block: pa.Table, window: int, threshold: float, dense_threshold: float
) -> pa.Table:
    """Compare each vector with the next ``window`` and return links spanning same-label matches.

    If a vector's cosine similarity to the last vector in its window reaches ``dense_threshold``,
    that threshold is used for the vector instead of ``threshold``.
    """
    block = block.sort_by("place")
    unit_vectors = _to_unit_vectors(block["vector"])
    nodes = block["node"].to_numpy()
    labels = block["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    matches = []
    for start in range(0, len(unit_vectors), ROWS_PER_CHUNK):
        chunk = unit_vectors[start : start + ROWS_PER_CHUNK + window]
        cosines = chunk[:ROWS_PER_CHUNK] @ chunk.T
        row_thresholds = np.full((len(cosines), 1), float(threshold))
        row_thresholds[np.flatnonzero(cosines.diagonal(window) >= dense_threshold)] = (
            dense_threshold
        )
        matches.append(
            start + np.argwhere(np.tril(np.triu(cosines >= row_thresholds, 1), window))
        )
    pairs = np.concatenate(matches)
    links = stars(nodes[pairs[labels[pairs[:, 0]] == labels[pairs[:, 1]]]])
    return pa.table(list(links.T.copy()), ["node", "other"])


def component_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Link components that have a pair of similar vectors across the two blocks of a tile."""
    blocks = tile["block"].to_numpy()
    sides = [
        tile.filter(blocks == tile[side].to_numpy()) for side in ("first", "second")
    ]
    if min(map(len, sides)) == 0:
        return pa.table({name: pa.array([], pa.int64()) for name in ("node", "other")})
    left_ids, right_ids = (side["component"].to_numpy() for side in sides)
    adjacency = (
        _to_unit_vectors(sides[0]["vector"]) @ _to_unit_vectors(sides[1]["vector"]).T
        >= threshold
    )
    links = _spanning_links(
        adjacency & (left_ids[:, None] != right_ids), left_ids, right_ids
    )
    return pa.table(list(links.T.copy()), ["node", "other"])


def tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Find and count links between a boundary (non-core) block and a block of the same component.

    Each output row either holds a link count ``n`` for ``node``, or links ``node`` to ``other``.
    Boundary vectors count their links only when on the first side, since every boundary block is
    also processed as the first side.
    """
    boundary, other = (
        tile.filter(tile["is_first"].to_numpy() == side) for side in (True, False)
    )
    if min(len(boundary), len(other)) == 0:
        return pa.table(
            {name: pa.array([], pa.int64()) for name in ("node", "other", "n")}
        )
    adjacency = (
        _to_unit_vectors(boundary["vector"]) @ _to_unit_vectors(other["vector"]).T
        >= threshold
    )
    adjacency |= boundary["node"].to_numpy()[:, None] == other["node"].to_numpy()
    boundary_counts = adjacency @ other["copies"].to_numpy()
    core_counts = (
        boundary["copies"].to_numpy() @ adjacency * other["is_core"].to_numpy()
    )
    nodes = np.concatenate([boundary["node"], other["node"]])
    links = _spanning_links(
        adjacency, boundary["node"].to_numpy(), other["node"].to_numpy()
    )
    counts = np.concatenate(
        [boundary_counts, core_counts, np.zeros(len(links), np.int64)]
    )
    endpoints = np.concatenate([np.column_stack([nodes, nodes]), links]).T.copy()
    return pa.table([*endpoints, counts], ["node", "other", "n"])


def _spanning_links(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Reduce an adjacency matrix to a sparse set of links with the same connected components.

    Each row is represented by its first matching column.
    """
    representatives, (rows, columns) = adjacency.argmax(axis=1), np.nonzero(adjacency)
    right_adjacency = np.zeros((len(right_ids), len(right_ids)), bool)
    right_adjacency[representatives[rows], columns] = True
    left_links = np.column_stack([left_ids, right_ids[representatives]])[
        adjacency.any(axis=1)
    ]
    return stars(np.concatenate([left_links, right_ids[np.argwhere(right_adjacency)]]))
