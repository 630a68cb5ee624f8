"""Wavelet matrix over a shard's tokens (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015).

Bit plane 0 holds the most significant bit of each token. Each later plane holds the next bit, after
stably partitioning the tokens by the previous plane's bit, zeros first. Rank queries map a position
from one plane to the next, so individual tokens can be accessed, counted and located without
decoding the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK


@dataclass(frozen=True)
class WaveletMatrix:
    """Bit ``planes`` indexed by (level, block, word); ``ranks`` counts the set bits before each block."""

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        """Build a matrix from non-negative tokens, with one plane per bit of the largest token."""
        max_token = int(tokens.max(initial=1))
        tokens = tokens.astype(np.min_scalar_type(max_token))
        n_levels = max_token.bit_length()
        planes = np.zeros(
            (n_levels, (len(tokens) // BLOCK_BITS + 1) * BLOCK_BITS // 8), np.uint8
        )
        for plane, shift in zip(planes, reversed(range(n_levels)), strict=True):
            bits = tokens & (1 << shift) != 0
            plane[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
            tokens = np.concatenate([tokens.compress(~bits), tokens.compress(bits)])
        planes = planes.view("<u8").reshape(n_levels, -1, WORDS_PER_BLOCK)
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(tokens), planes, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_buffers(cls, length: int, planes: bytes, ranks: bytes) -> WaveletMatrix:
        """Deserialize a matrix from the raw bytes of its arrays."""
        n_blocks = length // BLOCK_BITS + 1
        words = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, WORDS_PER_BLOCK)
        return cls(length, words, np.frombuffer(ranks, "<u4").reshape(-1, n_blocks))

    def rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in a plane."""
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        shifts = 64 - np.clip(
            bit_offsets[:, None] - 64 * np.arange(WORDS_PER_BLOCK), 0, 64
        )
        popcounts = np.bitwise_count(
            self.planes[level, blocks] << shifts.astype(np.uint64)
        )
        return self.ranks[level, blocks] + (popcounts * (shifts < 64)).sum(
            axis=1, dtype=np.int64
        )

    def select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` in a plane for each zero-based k in ``ranks``."""
        block_ranks = self.ranks[level].astype(np.int64)
        block_ranks = (
            block_ranks
            if bit
            else BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        )
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.planes[level, blocks] if bit else ~self.planes[level, blocks]
        counts = np.bitwise_count(words).astype(np.int64)
        ranks = ranks - block_ranks[blocks]
        is_before_target = counts.cumsum(axis=1) <= ranks[:, None]
        word_indices = is_before_target.sum(axis=1)
        ranks = ranks - (counts * is_before_target).sum(axis=1)
        word_bytes = words[np.arange(len(words)), word_indices].view(np.uint8)
        counts = (
            np.unpackbits(word_bytes, bitorder="little")
            .reshape(-1, 64)
            .cumsum(1, np.uint8)
        )
        return (
            blocks * BLOCK_BITS
            + word_indices * 64
            + (counts <= ranks[:, None]).sum(axis=1)
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        tokens = np.zeros(len(positions), np.int64)
        for level in range(len(self.planes)):
            bits = self.rank(level, positions + 1) - self.rank(level, positions)
            tokens = 2 * tokens + bits
            positions = self._follow(level, bits, positions)
        return tokens

    def count(self, token: int) -> int:
        """Count the occurrences of a token."""
        start, end = self._final_range(token)
        return int(end - start)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        positions = np.arange(*self._final_range(token))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = token >> shift & 1
            positions = self.select(level, bit, positions - bit * self._zeros(level))
        return positions

    def tokens(self) -> np.ndarray:
        """Decode all tokens by inverting each level's permutation."""
        tokens = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(plane.view(np.uint8), bitorder="little")[
                : self.length
            ].view(bool)
            zero_positions = np.flatnonzero(~bits)
            reordered = tokens
            tokens = np.empty_like(tokens)
            tokens[zero_positions] = reordered[: len(zero_positions)]
            tokens[np.flatnonzero(bits)] = reordered[len(zero_positions) :] | (
                1 << shift
            )
        return tokens

    def _zeros(self, level: int) -> int:
        return self.length - int(self.rank(level, np.array([self.length]))[0])

    def _follow(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        n_ones = self.rank(level, positions)
        return np.where(bits, self._zeros(level) + n_ones, positions - n_ones)

    def _final_range(self, token: int) -> np.ndarray:
        """Return the half-open range of a token's occurrences after the last permutation."""
        bounds = np.array([0, self.length if 0 <= token < 2 ** len(self.planes) else 0])
        for level, shift in enumerate(reversed(range(len(self.planes)))):
            bounds = self._follow(level, token >> shift & 1, bounds)
        return bounds
