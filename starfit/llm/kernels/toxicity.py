"""Toxicity scoring over sliding windows of words, using whole-word and character n-gram features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfit.llm.kernels.arrays import (
    iter_chunks,
    from_bytes,
    group_sums,
    lengths_to_offsets,
    offsets_to_group_ids,
    ranges,
    raw_bytes,
    slice_by_bytes,
    to_struct_array,
)
from starfit.llm.kernels.gru import Parameters, forward, sigmoid
from starfit.llm.kernels.words import (
    MULTIPLIER,
    EncodedWords,
    ngram_hashes,
    normalize_words,
)

ORDERS = (3, 4, 5, 6, 7)
WINDOWS_PER_PASS = 512
# Bytes of words hashed per chunk. Their n-grams need roughly 300 times as much memory.
SPELLED_BYTES = 2**15
COUNTED_BYTES = 2**18
LONGEST_WORD = 64
# Characters shared by adjacent pieces of an overlong word, so no n-gram is lost at a split.
OVERLAP = 16


@dataclass(frozen=True)
class WordPieces(EncodedWords):
    """Words that may overlap or omit whitespace; ``widths`` counts the source characters each covers."""

    widths: np.ndarray

    def positions(self) -> np.ndarray:
        return lengths_to_offsets(self.widths)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on whitespace, breaking words over ``LONGEST_WORD`` characters into pieces."""
    words = EncodedWords.of(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    if lengths.max(initial=0) <= LONGEST_WORD:
        return words
    trimmed_lengths = pc.utf8_length(
        pc.utf8_ltrim_whitespace(words.distinct)
    ).to_numpy()
    piece_offsets = lengths_to_offsets(
        np.maximum(1, -(trimmed_lengths // -LONGEST_WORD))
    )
    word_ids = offsets_to_group_ids(piece_offsets)
    n_spaces = lengths - trimmed_lengths
    starts = (
        n_spaces[word_ids]
        + (np.arange(len(word_ids)) - piece_offsets[word_ids]) * LONGEST_WORD
    )
    ends = np.minimum(starts + LONGEST_WORD + OVERLAP, lengths[word_ids])
    widths = np.minimum(ends - starts, LONGEST_WORD)
    widths[piece_offsets[:-1]] += n_spaces
    starts[piece_offsets[:-1]] -= np.where(
        lengths > LONGEST_WORD, n_spaces > 0, n_spaces
    )

    data, _ = raw_bytes(words.distinct)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    starts, ends = (
        byte_offsets[lengths_to_offsets(lengths)[word_ids] + pos]
        for pos in (starts, ends)
    )
    pieces = from_bytes(
        data[ranges(starts, ends - starts)],
        lengths_to_offsets(ends - starts),
        pa.string(),
    )
    pieces = pieces.dictionary_encode()
    counts = np.diff(piece_offsets)[words.codes]
    piece_ids = ranges(piece_offsets[words.codes], counts)
    offsets = lengths_to_offsets(counts)[words.offsets]
    return WordPieces(
        pieces.dictionary,
        pieces.indices.to_numpy()[piece_ids],
        offsets,
        widths[piece_ids],
    )


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the whole-word and character n-gram hashes of each word, and their offsets."""
    chars, offsets = normalize_words(words, "LMN")
    ngrams = list(ngram_hashes(chars, ORDERS))
    mixed_hashes = (ngrams[0] ^ ngrams[0] >> np.uint64(29)) * MULTIPLIER
    word_hashes = np.zeros_like(mixed_hashes)
    word_hashes[offsets[:-1]] = group_sums(mixed_hashes, offsets)
    hashes = np.stack([word_hashes, *ngrams], axis=1).ravel()
    nonzero = np.flatnonzero(hashes != 0)
    return hashes[nonzero].view(np.int64), np.searchsorted(
        nonzero, offsets * (len(ORDERS) + 1)
    )


def count_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per ``feature``, where a use is a distinct (text, word) pair that has it.

    A stem therefore counts once per word form, but repeating a word within a text does not inflate
    its count. ``lowest`` and ``highest`` are the minimum and maximum hash of the toxic texts that
    use the feature, so ``lowest < highest`` means that more than one does.
    """
    for batch in batches:
        for text_slice in slice_by_bytes(batch["text"], COUNTED_BYTES):
            words = split_words(batch["text"][text_slice])
            texts = batch[text_slice].select(["text_hash", "label"])
            pairs = np.sort(
                words.codes.astype(np.int64) << 32 | offsets_to_group_ids(words.offsets)
            )
            codes, text_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 2**32)
            for word_slice in slice_by_bytes(words.distinct, COUNTED_BYTES):
                pair_slice = slice(
                    *np.searchsorted(codes, [word_slice.start, word_slice.stop])
                )
                yield _count_feature_uses(
                    words.distinct[word_slice],
                    codes[pair_slice] - word_slice.start,
                    texts.take(text_ids[pair_slice]),
                )


def _count_feature_uses(
    words: pa.Array, codes: np.ndarray, users: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute one batch of ``count_uses``; row ``i`` of ``users`` is a text containing ``words[codes[i]]``."""
    hashes, offsets = word_features(words)
    features = pa.array(hashes).dictionary_encode()
    lengths = np.diff(offsets)[codes]
    feature_ids = features.indices.to_numpy()[ranges(offsets[codes], lengths)]
    is_toxic = users["label"].to_numpy() == 1
    n_features = len(features.dictionary)
    toxic_feature_ids = feature_ids[is_toxic.repeat(lengths)]
    counts = [
        np.bincount(ids, minlength=n_features)
        for ids in (feature_ids, toxic_feature_ids)
    ]
    text_hashes = users["text_hash"].to_numpy().repeat(lengths * is_toxic)
    min_hashes = np.full(n_features, 2**63 - 1)
    max_hashes = np.full(n_features, -(2**63))
    np.minimum.at(min_hashes, toxic_feature_ids, text_hashes)
    np.maximum.at(max_hashes, toxic_feature_ids, text_hashes)
    names = ["feature", "uses", "toxic_uses", "lowest", "highest"]
    return pa.record_batch(
        [features.dictionary, *counts, min_hashes, max_hashes], names
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier's feature vocabulary, network weights, window size and stride.

    Each vocabulary feature has its own embedding row. Out-of-vocabulary features are hashed into
    the shared rows that follow.
    """

    vocabulary: np.ndarray
    weights: Parameters
    window: int
    stride: int

    def known_features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's embedding row indices and their offsets, plus a final padding word."""
        rows, lengths = [np.zeros(0, np.int32)], []
        n_shared = len(self.weights["embedding"]) - len(self.vocabulary)
        for chunk in iter_chunks([words], SPELLED_BYTES):
            hashes, offsets = word_features(chunk)
            row_ids = (
                pc.index_in(hashes, pa.array(self.vocabulary)).fill_null(-1).to_numpy()
            )
            if n_shared:
                shared_row_ids = (
                    len(self.vocabulary) + (hashes >> 32).astype(np.int32) % n_shared
                )
                row_ids = np.where(row_ids >= 0, row_ids, shared_row_ids)
            valid_indices = np.flatnonzero(row_ids >= 0)
            rows.append(row_ids[valid_indices])
            lengths.append(np.diff(np.searchsorted(valid_indices, offsets)))
        return np.concatenate(rows), lengths_to_offsets(np.concatenate([*lengths, [0]]))

    def lay_out(
        self, words: EncodedWords, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a (time step, window) matrix of word codes, filled out with the padding word."""
        indices = starts + np.arange(self.window)[:, None]
        codes = np.full(indices.shape, len(words.distinct))
        codes[indices < ends] = words.codes[indices[indices < ends]]
        return codes

    def score(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the ``score`` and character span of each text's most toxic window."""
        for texts in iter_chunks(batches, 2**20):
            yield self._score(split_words(texts))

    def _vectors(self, words: pa.Array) -> np.ndarray:
        """Sum each word's feature embeddings and append a zero vector for the padding word."""
        embedding, sums = self.weights["embedding"], []
        for chunk in iter_chunks([words], SPELLED_BYTES):
            rows, offsets = self.known_features(chunk)
            sums.append(group_sums(embedding.take(rows, axis=0), offsets[:-1]))
        return np.concatenate(
            [*sums, np.zeros((1, embedding.shape[1]), embedding.dtype)]
        )

    def _score(self, words: EncodedWords) -> pa.Array:
        vectors = self._vectors(words.distinct)
        max_starts = np.maximum(np.diff(words.offsets) - self.window, 0)
        window_offsets = lengths_to_offsets(1 - max_starts // -self.stride)
        text_ids = offsets_to_group_ids(window_offsets)
        # Align the last window with the end of the text so it is as long as the others.
        relative_starts = np.minimum(
            (np.arange(len(text_ids)) - window_offsets[text_ids]) * self.stride,
            max_starts[text_ids],
        )
        starts = words.offsets[text_ids] + relative_starts
        ends = np.minimum(starts + self.window, words.offsets[text_ids + 1])

        logits = np.empty(len(starts))
        for batch_start in range(0, len(starts), WINDOWS_PER_PASS):
            batch_slice = slice(batch_start, batch_start + WINDOWS_PER_PASS)
            codes = self.lay_out(words, starts[batch_slice], ends[batch_slice])
            inputs = vectors.take(codes, axis=0).mT.copy()
            logits[batch_slice] = forward(
                self.weights, inputs, codes < len(words.distinct)
            )
        top_windows = np.lexsort((-logits, text_ids))[window_offsets[:-1]]
        positions = words.positions()
        text_starts = positions[words.offsets[:-1]]
        return to_struct_array(
            score=sigmoid(logits[top_windows]) * (ends > starts)[top_windows],
            worst_start=(positions[starts[top_windows]] - text_starts).astype(np.int32),
            worst_end=(positions[ends[top_windows]] - text_starts).astype(np.int32),
        )
