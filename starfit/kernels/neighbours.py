"""Item-item cosine similarity kernels. Similarities are summed by tile and looked up by stripe.

A movie's index is ``block * block_size + slot``, where ``slot`` is its offset within the block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starfit.kernels.batches import Batches, groups
from starfit.kernels.vectors import flat

# Chunk sizes per task: the approximate number of products computed, and of movies emitted, at once.
PRODUCTS_PER_CHUNK = 2**20
MOVIES_PER_CHUNK = 256
# Values of the ``kind`` column, in the order in which a task must receive its rows.
MOVIES, COSINES, USERS = range(3)


def tile_shares(tile: int, batches: Batches, size: int) -> Batches:
    """Compute partial cosine sums between two blocks over a subset of users.

    Emits one row per movie in either block. Tiles are numbered (0, 0), (0, 1), (1, 1), (0, 2) and
    so on.
    """
    col_block = (math.isqrt(8 * tile + 1) - 1) // 2
    row_block, block_stats = tile - math.comb(col_block + 1, 2), {}
    products = np.zeros((size, size))
    counts = np.zeros((size, size), np.int64)

    def normalize_block(
        users: pa.RecordBatch, block: int
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        prefix = "" if block == row_block else "other_"
        slot_lists = users[f"{prefix}slots"]
        ratings = users[f"{prefix}stars"]
        # Slots arrive as 16-bit integers; upcast them to avoid overflow in index arithmetic.
        slots, (baselines, norms) = (
            flat(slot_lists).astype(np.int32),
            block_stats[block],
        )
        return (
            slot_lists,
            slots,
            _residuals(users, ratings, baselines[slots]) / norms[slots],
        )

    for kind, kind_batches in groups(batches, "kind"):
        if kind == MOVIES:
            block_stats = _load_levels_and_norms(kind_batches)
            continue
        for users in kind_batches:
            left_lists, left_slots, left_values = normalize_block(users, row_block)
            right_lists, right_slots, right_values = normalize_block(users, col_block)
            for left_idx, right_idx in _crossed(left_lists, right_lists):
                flat_idx = left_slots[left_idx] * size + right_slots[right_idx]
                np.add.at(
                    products.ravel(),
                    flat_idx,
                    left_values[left_idx] * right_values[right_idx],
                )
                np.add.at(counts.ravel(), flat_idx, 1)
    if row_block == col_block:
        np.fill_diagonal(counts, 0)
    else:
        yield from _batch_products_by_movie(
            products.T, counts.T, col_block * size, row_block * size
        )
    yield from _batch_products_by_movie(
        products, counts, row_block * size, col_block * size
    )


def nearest(shares: Batches, k: int, decimals: int) -> Batches:
    """Yield each movie's top ``k`` positive cosines, with ties, from sorted ``tile_shares`` output."""
    for index, neighbours, cosines, counts in _aggregate_similarities(shares, decimals):
        scores = cosines.round(decimals)
        top_k = np.flatnonzero(scores >= np.sort(scores)[-k:][0])
        columns = {
            "other": neighbours[top_k],
            "n_common": counts[top_k],
            "similarity": cosines[top_k],
        }
        yield pa.record_batch({"index": np.full(len(top_k), index), **columns})


def positive_cosines(shares: Batches, decimals: int) -> Batches:
    """Yield one row per movie with all its positive cosines, from sorted ``tile_shares`` output."""
    for index, neighbours, cosines, _ in _aggregate_similarities(shares, decimals):
        list_cols = {"others": [neighbours.astype(np.int32)], "cosines": [cosines]}
        yield pa.record_batch({"index": [index], **list_cols})


def corrections(
    stripe: int,
    batches: Batches,
    shape: tuple[int, int],
    k: int,
    damping: float,
    decimals: int,
) -> Batches:
    """Compute the k-NN correction for each requested (user, movie) pair in a stripe.

    The correction is the damped, similarity-weighted mean of the user's residuals on the ``k`` most
    similar movies they have rated. Ties are broken by position in the user's ``rated`` list.
    """
    cosines = np.zeros(shape)
    stripe_start = stripe * shape[0]
    baselines = None
    for kind, kind_batches in groups(batches, "kind"):
        if kind == MOVIES:
            block_stats = _load_levels_and_norms(kind_batches)
            baselines = np.concatenate(
                [block_stats[block][0] for block in sorted(block_stats)]
            )
        elif kind == COSINES:
            for movies in kind_batches:
                left_idx = (
                    movies["index"].to_numpy().repeat(movies["others"].value_lengths())
                )
                cosines[left_idx - stripe_start, flat(movies["others"])] = flat(
                    movies["cosines"]
                )
        else:
            for users in kind_batches:
                user_ids = (
                    users["user_id"].to_numpy().repeat(users["asked"].value_lengths())
                )
                targets = flat(users["asked"])
                rated = flat(users["rated"])
                residuals = _residuals(users, users["stars"], baselines[rated])
                for left_idx, right_idx in _crossed(users["asked"], users["rated"]):
                    similarities = cosines[
                        targets[left_idx] - stripe_start, rated[right_idx]
                    ]
                    top_k = _top_k_per_group(left_idx, similarities.round(decimals), k)
                    scored_idx, _, group_ids, n_neighbours = np.unique_all(
                        left_idx[top_k]
                    )
                    weighted_sums = np.bincount(
                        group_ids, similarities[top_k] * residuals[right_idx[top_k]]
                    )
                    correction = weighted_sums / (
                        np.bincount(group_ids, similarities[top_k]) + damping
                    )
                    key_cols = {
                        "user_id": user_ids[scored_idx],
                        "index": targets[scored_idx],
                    }
                    value_cols = {
                        "n_neighbours": n_neighbours.astype(np.int32),
                        "correction": correction,
                    }
                    yield pa.record_batch(key_cols | value_cols)


def _load_levels_and_norms(batches: Batches) -> dict[int, np.ndarray]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return {row["block"]: np.array([row["levels"], row["lengths"]]) for row in rows}


def _residuals(
    users: pa.RecordBatch, ratings: pa.Array, baselines: np.ndarray
) -> np.ndarray:
    return flat(ratings) - (
        baselines + users["user_effect"].to_numpy().repeat(ratings.value_lengths())
    )


def _crossed(
    left_lists: pa.Array, right_lists: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the Cartesian product of each user's two lists, as indices into the flattened lists.

    Pairs are yielded in bounded chunks. All pairs for one left element stay in the same chunk.
    """
    left_lengths = left_lists.value_lengths().to_numpy()
    right_lengths = right_lists.value_lengths().to_numpy().astype(np.int64)
    right_starts = np.repeat(right_lengths.cumsum() - right_lengths, left_lengths)
    right_lengths = right_lengths.repeat(left_lengths)
    pair_offsets = right_lengths.cumsum() - right_lengths
    chunk_starts = np.flatnonzero(
        np.diff(pair_offsets // PRODUCTS_PER_CHUNK, prepend=-1)
    )
    for start, end in pairwise([*chunk_starts, len(right_lengths)]):
        left_idx = np.arange(start, end).repeat(right_lengths[start:end])
        yield left_idx, np.arange(len(left_idx)) + (
            right_starts[left_idx] - pair_offsets[left_idx] + pair_offsets[start]
        )


def _batch_products_by_movie(
    products: np.ndarray, counts: np.ndarray, row_start: int, col_start: int
) -> Batches:
    for chunk_start in range(0, len(counts), MOVIES_PER_CHUNK):
        rows, slots = np.nonzero(counts[chunk_start : chunk_start + MOVIES_PER_CHUNK])
        movies, offsets = np.unique(rows + chunk_start, return_index=True)
        offsets, coords = np.append(offsets, len(rows)), (rows + chunk_start, slots)
        sums = {"products": products[coords], "counts": counts[coords]}
        list_cols = {"slots": slots.astype(np.int16), **sums}
        key_cols = {
            "index": row_start + movies,
            "start": np.full(len(movies), col_start),
        }
        yield pa.record_batch(
            key_cols
            | {
                name: pa.ListArray.from_arrays(offsets, list_cols[name])
                for name in list_cols
            }
        )


def _aggregate_similarities(shares: Batches, decimals: int) -> Iterator[tuple]:
    """Yield each movie's index with its neighbours' indices, cosines and co-rater counts."""
    for index, movie_batches in groups(shares, "index"):
        partials = pa.Table.from_batches(movie_batches).combine_chunks().to_batches()[0]
        candidates = partials["start"].to_numpy().repeat(
            partials["slots"].value_lengths()
        ) + flat(partials["slots"])
        cosines = np.bincount(candidates, flat(partials["products"])).clip(0, 1)
        counts = np.bincount(candidates, flat(partials["counts"])).astype(np.int64)
        if len(neighbours := np.flatnonzero(cosines.round(decimals) > 0)):
            yield index, neighbours, cosines[neighbours], counts[neighbours]


def _top_k_per_group(group_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest positive scores in each group, ordered by group."""
    indices = np.flatnonzero(scores > 0)
    indices = indices[np.lexsort((-scores[indices], group_ids[indices]))]
    ranks = np.arange(len(indices)) - np.searchsorted(
        group_ids[indices], group_ids[indices]
    )
    return indices[ranks < k]
