"""SimHash fingerprinting for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from starfit.llm.kernels.arrays import (
    iter_chunks,
    group_sums,
    lengths_to_offsets,
    offsets_to_group_ids,
    ranges,
    to_list_array,
)

# Matches the seed used by Spark's built-in ``xxhash64``.
SEED = 42


def fingerprint_texts(
    batches: Iterator[pa.Array], shingle_words: int
) -> Iterator[pa.Array]:
    """Yield each text's SimHash: a bit is set if more than half of its shingle hashes set it."""
    for texts in iter_chunks(batches, 2**18):
        hashes, offsets = _shingle_hashes(texts, shingle_words)
        # Count two bit positions per sum, one in each 32-bit half.
        packed_counts = [
            group_sums(hashes >> bit & (1 << 32 | 1), offsets) for bit in range(32)
        ]
        bit_counts = np.column_stack(
            [n & 0xFFFFFFFF for n in packed_counts] + [n >> 32 for n in packed_counts]
        )
        majority_bits = 2 * bit_counts > np.diff(offsets)[:, None]
        yield pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and their per-text offsets.

    All words are joined with single spaces up front, so each shingle is a slice of one buffer.
    """
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    lengths = pc.binary_length(split_texts.values).to_numpy()
    words = split_texts.values.filter(lengths > 0).cast(pa.binary())
    joined = pc.binary_join(to_list_array(words, np.array([0, len(words)])), b" ")[
        0
    ].as_py()
    byte_offsets = lengths_to_offsets(lengths[lengths > 0] + 1)
    text_offsets = lengths_to_offsets(lengths > 0)[split_texts.offsets]

    n_words = np.diff(text_offsets)
    offsets = lengths_to_offsets(np.maximum(n_words - shingle_words + 1, n_words > 0))
    first_words = ranges(text_offsets[:-1], np.diff(offsets))
    ends = (
        byte_offsets[
            np.minimum(
                first_words + shingle_words,
                text_offsets[1:][offsets_to_group_ids(offsets)],
            )
        ]
        - 1
    )
    shingles = [
        joined[start:end]
        for start, end in zip(byte_offsets[first_words].tolist(), ends.tolist())
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles)
    )
    return hashes.view(np.int64), offsets
