"""Split texts into dictionary-encoded words so that expensive work runs once per distinct word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfit.llm.kernels.arrays import (
    code_points,
    from_bytes,
    lengths_to_offsets,
    ranges,
    raw_bytes,
)

# Non-ASCII Unicode whitespace code points.
WIDE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CACHE_BYTES = 2**25


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: ``codes`` index into ``distinct``, and ``offsets`` group them by text.

    Each word includes its leading whitespace, so concatenating a text's words reproduces the text.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, marks: bytes = b"") -> EncodedWords:
        """Split before each whitespace run, and between an ASCII letter and any of ``marks``."""
        data, text_offsets = raw_bytes(texts)
        is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = is_space[1:] > is_space[:-1]
        after_non_ascii = np.flatnonzero(is_start[1:] & (data >= 0x80)) + 1
        for space in (chr(point).encode() for point in WIDE_SPACES):
            byte_matches = [
                data[after_non_ascii - distance] == byte
                for distance, byte in enumerate(space[::-1], 1)
            ]
            is_start[after_non_ascii[np.all(byte_matches, axis=0)]] = False
        if marks:
            is_letter = (data | 0x20) - ord("a") < 26
            ends = np.flatnonzero(is_letter[:-1] > (is_letter | is_space)[1:]) + 1
            is_start[ends[np.isin(data[ends], list(marks))]] = True
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        dict_encoded = from_bytes(data, word_offsets, pa.string()).dictionary_encode()
        return cls(
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )

    def cut(self, split_mask: np.ndarray) -> EncodedWords:
        """Split words further, before each character of ``distinct`` selected by ``split_mask``."""
        data, word_offsets = raw_bytes(self.distinct)
        boundaries = np.union1d(
            word_offsets, np.flatnonzero(data & 0xC0 != 0x80)[split_mask]
        )
        pieces = from_bytes(data, boundaries, pa.string()).dictionary_encode()
        piece_offsets = np.searchsorted(boundaries, word_offsets)
        lengths = np.diff(piece_offsets)[self.codes]
        codes = pieces.indices.to_numpy()[ranges(piece_offsets[self.codes], lengths)]
        return EncodedWords(
            pieces.dictionary, codes, lengths_to_offsets(lengths)[self.offsets]
        )

    def positions(self) -> np.ndarray:
        """Return each word's character offset within the batch, followed by the total length."""
        return lengths_to_offsets(pc.utf8_length(self.distinct).to_numpy()[self.codes])


def classify_characters(points: np.ndarray, rule: Callable[[str], int]) -> np.ndarray:
    """Map each code point to an integer, calling ``rule`` once per distinct character."""
    table = np.bincount(points, minlength=1).astype(np.uint32)
    distinct_points = np.flatnonzero(table)
    table[distinct_points] = [rule(chr(point)) for point in distinct_points]
    return table[points]


def normalize_words(words: pa.Array, categories: str) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and their offsets, padding each word with 0 on both sides.

    Characters outside the given major Unicode categories are also mapped to 0.
    """
    points, offsets = code_points(
        pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
    )
    return (
        classify_characters(
            points, lambda c: ord(c) * (unicodedata.category(c)[0] in categories)
        ),
        offsets,
    )


def ngram_hashes(chars: np.ndarray, orders: Sequence[int]) -> Iterator[np.ndarray]:
    """For each order, yield the n-gram hash at every position, or 0 if it is not within one word.

    An n-gram may start or end with the 0 that marks a word boundary.
    """
    hashes = np.zeros(len(chars), np.uint64)
    is_within_word = np.ones(len(chars), bool)
    padded = np.pad(chars, (0, max(orders)))
    for order in range(1, max(orders) + 1):
        last_chars = padded[order - 1 : order - 1 + len(chars)]
        hashes = (hashes + last_chars + np.uint64(1)) * MULTIPLIER
        if order in orders:
            yield hashes * (is_within_word if order > 2 else (chars | last_chars) != 0)
        if order > 1:
            is_within_word &= last_chars != 0


class WordCache:
    """Encodes texts word by word, caching token ids for roughly ``CACHE_BYTES`` of words."""

    def __init__(
        self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    ) -> None:
        self.encode_words = encode
        self._forget()

    def encode(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words and their per-text offsets."""
        if self.known.nbytes > CACHE_BYTES:
            self._forget()
        matched_codes = pc.index_in(self.known, words.distinct).fill_null(-1).to_numpy()
        slots = np.full(len(words.distinct), -1)
        slots[matched_codes[matched_codes >= 0]] = np.flatnonzero(matched_codes >= 0)
        if len(cache_misses := np.flatnonzero(slots < 0)):
            slots[cache_misses] = len(self.known) + np.arange(len(cache_misses))
            self._learn(words.distinct.take(cache_misses))
        starts = self.offsets[slots]
        lengths = (self.offsets[slots + 1] - starts)[words.codes]
        return (
            self.ids[ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _learn(self, words: pa.Array) -> None:
        ids, offsets = self.encode_words(words.to_numpy(zero_copy_only=False).tolist())
        self.known = pa.concat_arrays([self.known, words])
        self.offsets = np.concatenate([self.offsets, len(self.ids) + offsets[1:]])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.offsets, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)
