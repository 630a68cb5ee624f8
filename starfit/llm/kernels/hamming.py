"""Hamming similarity search over fingerprints using the generalised pigeonhole principle.

If the bits are split into m parts whose thresholds sum to ``distance - (m - 1)``, any two
fingerprints within the distance are within the threshold in at least one part. A threshold of -1
skips that part (Qin et al., "GPH: Similarity search in Hamming space", 2018).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa

from starfit.llm.kernels.arrays import (
    flatten,
    offsets_to_group_ids,
    ranges,
    slice_by_size,
)
from starfit.llm.kernels.forest import sparsify_links

Batches = Iterator[pa.RecordBatch]
FINGERPRINT_BITS = 64
# Parts are split into pieces of at most this many bits, each with its own histogram.
PIECE_BITS = 11
# Shuffling one probe costs about as much as comparing this many candidates.
PROBE_COST = 50
ITEMS_PER_CHUNK = 2**20


def to_bit_matrix(values: np.ndarray | pa.Array) -> np.ndarray:
    """Unpack each 64-bit value into a row of bits, least significant first."""
    data = np.asarray(values, "<i8").view(np.uint8)
    return np.unpackbits(data, bitorder="little").reshape(-1, FINGERPRINT_BITS)


def bits_to_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64))


def _to_count_batch(totals: np.ndarray) -> pa.RecordBatch:
    cells = np.flatnonzero(totals)
    return pa.record_batch({"cell": cells, "n": totals.ravel()[cells].astype(np.int64)})


def count_bit_pairs(batches: Batches) -> Batches:
    """For each pair of bits, count the fingerprints in this partition that have both set."""
    cooccurrence = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    for batch in batches:
        bits = to_bit_matrix(batch["fingerprint"]).astype(float)
        cooccurrence += bits.T @ bits
    yield _to_count_batch(cooccurrence)


def split_into_pieces(part: Sequence[int]) -> list[tuple[int, ...]]:
    """Split a part evenly into pieces of at most ``PIECE_BITS`` bits, preserving bit order."""
    return [
        tuple(piece.tolist())
        for piece in np.array_split(part, -(len(part) // -PIECE_BITS))
    ]


def _piece_values(bits: np.ndarray, piece: Sequence[int]) -> np.ndarray:
    return bits[:, piece] @ (1 << np.arange(len(piece)))


def count_pieces(batches: Batches, pieces: Sequence[Sequence[int]]) -> Batches:
    """Compute a histogram of each piece's values for this partition."""
    counts = np.zeros((len(pieces), 2**PIECE_BITS), np.int64)
    for batch in batches:
        bits = to_bit_matrix(batch["fingerprint"])
        counts += [
            np.bincount(_piece_values(bits, p), minlength=2**PIECE_BITS) for p in pieces
        ]
    yield _to_count_batch(counts)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each row's lowest-cost thresholds that miss no pair, using dynamic programming.

    ``costs[row, part, k]`` is the cost of threshold ``k - 1``, for ``k`` up to ``distance + 1``.
    The chosen values of ``k`` must sum to ``distance + 1`` across all parts.
    """
    n_rows, n_parts, n_options = costs.shape
    prev_budget = np.arange(n_options)[:, None] - np.arange(n_options)
    min_costs = np.tile([0.0] + [np.inf] * (n_options - 1), (n_rows, 1))
    choices = []
    for part in range(n_parts):
        totals = np.where(
            prev_budget >= 0,
            min_costs[:, prev_budget] + costs[:, part, None, :],
            np.inf,
        )
        min_costs = totals.min(axis=2)
        choices.append(totals.argmin(axis=2))
    budgets = np.empty((n_rows, n_parts), np.int64)
    remaining = np.full(n_rows, n_options - 1)
    for part in reversed(range(n_parts)):
        budgets[:, part] = choices[part][np.arange(n_rows), remaining]
        remaining = remaining - budgets[:, part]
    return budgets - 1


@dataclass(frozen=True)
class ProbePlanner:
    """Chooses the cells each fingerprint probes, based on estimated candidate counts.

    ``shares`` maps each piece of ``parts`` to the fraction of fingerprints with each value.
    """

    parts: Sequence[Sequence[int]]
    shares: dict[tuple[int, ...], np.ndarray]
    n_fingerprints: int
    distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's per-part thresholds, lower where it has many close neighbours."""
        bits = to_bit_matrix(fingerprints)
        costs = np.zeros((len(bits), len(self.parts), self.distance + 2))
        for part_index, part in enumerate(self.parts):
            n_probes = np.array(
                [comb(len(part), n_flips) for n_flips in range(self.distance + 1)]
            )
            cost_by_distance = (
                self.n_fingerprints * self._neighbours(bits, part)
                + PROBE_COST * n_probes
            )
            costs[:, part_index, 1:] = cost_by_distance.cumsum(axis=1)
        return allocate_thresholds(costs)

    def _neighbours(self, bits: np.ndarray, part: Sequence[int]) -> np.ndarray:
        """Estimate the fraction of fingerprints at each distance within a part.

        Assumes that the part's pieces are independent.
        """
        distances = range(self.distance + 1)
        part_pmf = [1.0] + [0.0] * self.distance
        for piece in split_into_pieces(part):
            all_values, row_values = np.arange(2 ** len(piece))[:, None], _piece_values(
                bits, piece
            )
            neighbours_by_distance = [
                all_values ^ _bit_flip_masks(range(len(piece)), n) for n in distances
            ]
            piece_pmf = [
                self.shares[piece][values].sum(axis=1)[row_values]
                for values in neighbours_by_distance
            ]
            part_pmf = [
                sum(part_pmf[n - k] * piece_pmf[k] for k in range(n + 1))
                for n in distances
            ]
        return np.column_stack(part_pmf)

    def entries(self, batches: Batches) -> Batches:
        """Emit each fingerprint as a member of its own cell per part and as a probe of nearby cells."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for part_index, thresholds in enumerate(self.thresholds(fingerprints).T):
                for n_flips in range(thresholds.max(initial=0) + 1):
                    yield from self._entries(
                        fingerprints, thresholds >= n_flips, part_index, n_flips
                    )

    def _entries(
        self,
        fingerprints: np.ndarray,
        is_probe: np.ndarray,
        part_index: int,
        n_flips: int,
    ) -> Batches:
        part = self.parts[part_index]
        is_member = n_flips == 0
        selected = np.flatnonzero(is_probe | is_member)
        flip_masks = _bit_flip_masks(part, n_flips)
        for chunk in slice_by_size(
            np.full(len(selected), len(flip_masks)), ITEMS_PER_CHUNK
        ):
            rows = selected[chunk].repeat(len(flip_masks))
            keys = fingerprints[rows] & bits_to_mask(part) ^ np.tile(
                flip_masks, chunk.stop - chunk.start
            )
            role_columns = {
                "is_member": np.full(len(rows), is_member),
                "is_probe": is_probe[rows],
            }
            cell_columns = {"part": np.full(len(rows), part_index), "key": keys}
            yield pa.record_batch(
                {**cell_columns, "fingerprint": fingerprints[rows], **role_columns}
            )


def _bit_flip_masks(bits: Sequence[int], n: int) -> np.ndarray:
    return np.array(
        [bits_to_mask(subset) for subset in combinations(bits, n)], np.int64
    )


def deal_bits(batches: Iterator[pa.Array], hands: int) -> Iterator[pa.Array]:
    """Distribute the set bits of each mask round-robin across ``hands`` disjoint masks."""
    for masks in batches:
        bits = to_bit_matrix(masks)
        submask_bits = bits[:, None] & (
            bits.cumsum(axis=1)[:, None] % hands == np.arange(hands)[:, None]
        )
        values = np.packbits(submask_bits, bitorder="little").view("<i8")
        yield pa.FixedSizeListArray.from_arrays(values, hands).cast(
            pa.list_(pa.int64())
        )


def verify(batches: Batches, distance: int) -> Batches:
    """Compare probes with members in each size-bounded cell and yield links spanning the matches."""
    return sparsify_links(
        pairs for batch in batches for pairs in _find_close_pairs(batch, distance)
    )


def _find_close_pairs(cells: pa.RecordBatch, distance: int) -> Iterator[np.ndarray]:
    probes, probe_offsets = flatten(cells["probes"])
    members, member_offsets = flatten(cells["members"])
    cell_ids = offsets_to_group_ids(probe_offsets)
    starts = member_offsets[cell_ids]
    lengths = np.diff(member_offsets)[cell_ids]
    for chunk in slice_by_size(lengths, ITEMS_PER_CHUNK):
        left = probes[chunk].repeat(lengths[chunk])
        right = members[ranges(starts[chunk], lengths[chunk])]
        is_close = (np.bitwise_count((left ^ right).view(np.uint64)) <= distance) & (
            left != right
        )
        yield np.column_stack([left[is_close], right[is_close]])
