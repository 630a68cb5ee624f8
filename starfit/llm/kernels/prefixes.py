"""LSH forest for maximum inner product search over one task's size-bounded shard of vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starfit.kernels.batches import Batches, groups
from starfit.llm.kernels.arrays import (
    flatten,
    lengths_to_offsets,
    offsets_to_group_ids,
    ranges,
)

HASH_BITS = 48
# Number of inner products or vector components held in memory at a time.
CELLS_PER_CHUNK = 2**20
# Matrix product rounding varies with position in the matrix, by far less than this relative error.
ROUNDING_TOLERANCE = 1e-12

QueryHandler = Callable[["Forest", np.ndarray, np.ndarray], pa.RecordBatch]


def in_shards(
    batches: Batches, answer: QueryHandler, n_trees: int, seed: int
) -> Batches:
    """Build a forest per shard and vector dimension, then call ``answer`` on the shard's queries."""
    for _, rows in groups(batches, "shard"):
        forests = {}
        for is_query, group in groups(rows, "is_query"):
            for table in group if is_query else [pa.concat_batches(list(group))]:
                for dim, ids, vectors in _group_by_dimension(table):
                    if not is_query:
                        forests[dim] = Forest.plant(ids, vectors, n_trees, seed)
                    elif dim in forests:
                        yield answer(forests[dim], ids, vectors)


@dataclass(frozen=True)
class Forest:
    """Distinct vectors with their ascending ids, and each tree's sorted hashes in ``strings``."""

    vectors: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray
    planes: np.ndarray
    strings: np.ndarray
    rows: np.ndarray

    @classmethod
    def plant(
        cls, ids: np.ndarray, vectors: np.ndarray, n_trees: int, seed: int
    ) -> Forest:
        """Build the forest, hashing the vectors with an extra component that equalises their norms.

        That component is 0 for queries, so a larger inner product corresponds to a smaller angle.
        """
        vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
        scaled = vectors / np.abs(vectors).max()
        sq_norms = np.einsum("ij,ij->i", scaled, scaled)
        planes = _random_hyperplanes(n_trees, vectors.shape[1] + 1, seed)
        hashes = _compute_lsh_hashes(
            np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)]), planes
        )
        rows = np.argsort(hashes, axis=1).astype(np.int32)
        ids = ids[np.lexsort((ids, inverse))]
        offsets = lengths_to_offsets(np.bincount(inverse))
        return cls(
            vectors, ids, offsets, planes, np.take_along_axis(hashes, rows, 1), rows
        )

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, k: int, effort: float
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` among the candidates retrieved at the given ``effort``."""
        starts, ends = self.candidates(
            _compute_lsh_hashes(queries, self.planes[:, :-1]), k + 1, effort
        )
        query_idx, _, neighbors = self._best(ids, queries, starts, ends, k)
        return pa.record_batch({"query_id": ids[query_idx], **neighbors})

    def efforts(self, ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
        """Return each query's exact top ``k``, with the ``effort`` needed to retrieve each result."""
        full_scan_ends = np.full((1, len(queries)), len(self.vectors))
        query_idx, row, neighbors = self._best(
            ids, queries, 0 * full_scan_ends, full_scan_ends, k
        )
        query_hashes = _compute_lsh_hashes(queries, self.planes[:, :-1])[:, query_idx]
        row_hashes = np.empty_like(self.strings)
        np.put_along_axis(row_hashes, self.rows, self.strings, 1)
        starts, ends = self._spans(
            query_hashes, self._first_step(query_hashes ^ row_hashes[:, row])
        )
        effort = (ends - starts).sum(axis=0) / len(self.vectors)
        return pa.record_batch(
            {"query_id": ids[query_idx], **neighbors, "effort": effort}
        )

    def candidates(
        self, query_hashes: np.ndarray, min_matches: int, effort: float
    ) -> np.ndarray:
        """Return, per tree and query, the start and end of the hashes sharing its final prefix.

        Each query starts at its longest prefix match. The prefix is then shortened round-robin
        across trees, one bit of one tree per step, until the total matches reach ``effort`` times
        the number of vectors and a single tree has at least ``min_matches``. Match counts never
        decrease, so that step is found by binary search.
        """
        n = len(self.vectors)
        positions = np.array(
            [
                tree.searchsorted(hashes)
                for tree, hashes in zip(self.strings, query_hashes)
            ]
        )
        adjacent = [
            np.take_along_axis(self.strings, (positions - x).clip(0, n - 1), 1)
            for x in (0, 1)
        ]
        low = self._first_step(
            np.minimum(*(query_hashes ^ hashes for hashes in adjacent))
        )
        high = np.full_like(low, HASH_BITS * len(self.strings))
        while (low < high).any():
            middle = (low + high) // 2
            [sizes] = np.diff(self._spans(query_hashes, middle), axis=0)
            max_size = sizes.max(axis=0)
            is_enough = (max_size == n) | (max_size >= min_matches) & (
                sizes.sum(axis=0) / n >= effort
            )
            low = np.where(is_enough, low, middle + 1)
            high = np.where(is_enough, middle, high)
        return self._spans(query_hashes, high)

    def _first_step(self, diff_bits: np.ndarray) -> np.ndarray:
        """Return the first step at which any tree has dropped all differing bits from its prefix."""
        n_trees = len(self.strings)
        n_bits = np.frexp(diff_bits)[1].astype(np.int64)
        return (
            ((n_bits - 1) * n_trees + np.arange(1, n_trees + 1)[:, None])
            .min(axis=0)
            .clip(0)
        )

    def _spans(self, query_hashes: np.ndarray, steps: np.ndarray) -> np.ndarray:
        dropped_bits = (steps + np.arange(len(query_hashes))[::-1, None]) // len(
            query_hashes
        )
        prefixes = query_hashes >> dropped_bits
        bounds = np.stack(
            [prefixes << dropped_bits, (prefixes + 1) << dropped_bits], axis=1
        )
        return np.stack(
            [
                tree.searchsorted(tree_bounds)
                for tree, tree_bounds in zip(self.strings, bounds)
            ],
            axis=1,
        )

    def _best(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """Return the query index, row, ``vec_id`` and ``score`` of the top ``k`` in the spans."""
        limit = k + np.unique(self.ids, return_counts=True)[1].max()
        tolerance = (
            ROUNDING_TOLERANCE
            * np.abs(queries).sum(axis=1)
            * np.abs(self.vectors).max()
        )
        thresholds = np.full(len(queries), -np.inf)
        pending = []
        n_pending = 0
        for block_queries, rows in self._blocks(starts, ends):
            products = queries[block_queries] @ self.vectors[rows].T
            if len(rows) > limit and np.isinf(thresholds[block_queries]).any():
                cutoff = (
                    np.partition(products, -limit)[:, -limit] - tolerance[block_queries]
                )
                thresholds[block_queries] = np.maximum(
                    thresholds[block_queries], cutoff
                )
            query_idx, row = np.nonzero(products >= thresholds[block_queries, None])
            pending.append(block_queries[query_idx] * len(self.vectors) + rows[row])
            if (n_pending := n_pending + len(row)) > 2 * limit * len(queries):
                query_idx, row, scores = self._leaders(queries, pending, limit)
                is_last = _rank_within_groups(query_idx) == limit - 1
                thresholds[query_idx[is_last]] = (scores - tolerance[query_idx])[
                    is_last
                ]
                pending = [query_idx * len(self.vectors) + row]
                n_pending = 0

        query_idx, row, scores = self._leaders(queries, pending, limit)
        n_copies = np.minimum(np.diff(self.offsets)[row], k + 1)
        vec_ids = self.ids[ranges(self.offsets[row], n_copies)]
        pair_idx = offsets_to_group_ids(lengths_to_offsets(n_copies))
        order = np.lexsort((vec_ids, -scores[pair_idx], query_idx[pair_idx]))
        order = order[(vec_ids != ids[query_idx[pair_idx]])[order]]
        order = order[_rank_within_groups(query_idx[pair_idx[order]]) < k]
        pair_idx = pair_idx[order]
        return (
            query_idx[pair_idx],
            row[pair_idx],
            {"vec_id": vec_ids[order], "score": scores[pair_idx]},
        )

    def _blocks(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield size-bounded blocks of queries that share a span in a tree, with the span's rows."""
        for rows, tree_starts, tree_ends in zip(self.rows, starts, ends):
            span_keys = tree_starts * (len(rows) + 1) + tree_ends
            order = np.argsort(span_keys)
            for query_idx in np.split(
                order, np.flatnonzero(np.diff(span_keys[order])) + 1
            ):
                span = rows[tree_starts[query_idx[0]] : tree_ends[query_idx[0]]]
                step = CELLS_PER_CHUNK // (len(span) + 1) + 1
                yield from (
                    (query_idx[i : i + step], span)
                    for i in range(0, len(query_idx), step)
                )

    def _leaders(
        self, queries: np.ndarray, pairs: list[np.ndarray], limit: int
    ) -> tuple[np.ndarray, ...]:
        """Score each encoded (query, row) pair and return each query's top ``limit``, best first."""
        pairs = np.sort(np.concatenate(pairs))
        query_idx, row = np.divmod(
            pairs[np.diff(pairs, prepend=-1) != 0], len(self.vectors)
        )
        scores = np.empty(len(row))
        step = CELLS_PER_CHUNK // queries.shape[1] + 1
        for chunk in (slice(i, i + step) for i in range(0, len(row), step)):
            scores[chunk] = np.einsum(
                "ij,ij->i", queries[query_idx[chunk]], self.vectors[row[chunk]]
            )
        order = np.lexsort((self.ids[self.offsets[row]], -scores, query_idx))
        order = order[_rank_within_groups(query_idx) < limit]
        return query_idx[order], row[order], scores[order]


def _group_by_dimension(
    rows: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    dims = rows["vector"].value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        group = rows.filter(dims == dim)
        values = flatten(group["vector"])[0].astype(float)
        yield dim, group["vec_id"].to_numpy(), values.reshape(-1, dim)


def _random_hyperplanes(n_trees: int, dim: int, seed: int) -> np.ndarray:
    """Draw random hyperplanes, orthogonal where possible, to balance the prefix buckets."""
    shape = -(HASH_BITS // -dim), n_trees, dim, min(dim, HASH_BITS)
    blocks = np.linalg.qr(np.random.default_rng(seed).standard_normal(shape)).Q
    return np.concatenate(blocks, axis=2)[:, :, :HASH_BITS]


def _compute_lsh_hashes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return each vector's hash per tree: one sign bit per hyperplane, most significant first."""
    bit_values = 2.0 ** np.arange(HASH_BITS)[::-1]
    return np.array(
        [
            (vectors @ tree_planes > 0).astype(float) @ bit_values
            for tree_planes in planes
        ],
        np.int64,
    )


def _rank_within_groups(sorted_groups: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_groups)) - np.searchsorted(sorted_groups, sorted_groups)
