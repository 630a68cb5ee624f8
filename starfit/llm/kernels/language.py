"""Per-word language scoring with character n-grams, and Viterbi decoding of the scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starfit.llm.kernels.arrays import (
    iter_chunks,
    code_points,
    group_sums,
    lengths_to_offsets,
    offsets_to_group_ids,
    ranges,
    slice_by_size,
    slice_by_bytes,
    to_list_array,
    to_struct_array,
)
from starfit.llm.kernels.words import (
    EncodedWords,
    classify_characters,
    ngram_hashes,
    normalize_words,
)

# Unicode blocks of widely used scripts. All other letters are grouped into one extra script.
SCRIPTS = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
# Script index 0 is reserved for non-letters.
N_SCRIPTS = len(SCRIPTS) + 2
# Scripts written without spaces, and the number of their letters treated as one word.
UNSPACED = ("Thai", "Lao", "Myanmar", "Khmer", "Kana", "Han")
UNSPACED_WORD = 3
ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 17
N_BUCKETS = 2**BUCKET_BITS
# Maximum penalty, in nats, that one word can give a language that uses its script.
WORD_LIMIT = 5.0
UNDETERMINED = "und"
# Limit on text bytes times languages per chunk, which bounds the size of the Viterbi table.
CHUNK_CELLS = 2**24
LANE_WORDS = 1024
# Number of languages stored densely. The rest are sparse and store only observed n-grams.
DENSE_LANGUAGES = 32
ENTRIES_AT_ONCE = 2**20


def _script_index(character: str) -> int:
    if not character.isalpha():
        return 0
    for index, blocks in enumerate(SCRIPTS.values(), 1):
        if any(first <= ord(character) <= last for first, last in blocks):
            return index
    return N_SCRIPTS - 1


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on whitespace, and split runs of ``UNSPACED`` scripts into short words."""
    words = EncodedWords.of(texts)
    points, offsets = code_points(words.distinct)
    scripts = classify_characters(points, _script_index)
    letters = np.flatnonzero(scripts)
    is_unspaced = np.isin(["none", *SCRIPTS, "other"], UNSPACED)[scripts[letters]]
    if not is_unspaced.any():
        return words
    is_word_start = np.diff(offsets_to_group_ids(offsets)[letters], prepend=-1) != 0
    is_run_start = is_word_start | np.diff(is_unspaced, prepend=False)
    positions = np.arange(len(letters))
    run_offset = positions - np.maximum.accumulate(positions * is_run_start)
    is_split = np.zeros(len(points), bool)
    is_split[letters] = ~is_word_start & (
        is_run_start | is_unspaced & (run_offset % UNSPACED_WORD == 0)
    )
    return words.cut(is_split)


def _ngram_buckets(chars: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash buckets for each n-gram order. Positions with no n-gram map to bucket 0."""
    for hashes in ngram_hashes(chars, ORDERS):
        yield (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's counts by ``lang`` and ``feature`` (n-gram buckets, followed by scripts)."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for code, language in enumerate(languages.dictionary.to_pylist()):
            if language not in totals and len(totals) == DENSE_LANGUAGES:
                yield _to_feature_count_batch(*totals.popitem())
            counts = totals.setdefault(language, np.zeros(N_BUCKETS + N_SCRIPTS))
            texts = batch["text"].filter(languages.indices.to_numpy() == code)
            for chunk in slice_by_bytes(texts, 2**23):
                words = split_words(texts[chunk])
                chars, offsets = normalize_words(words.distinct, "LM")
                word_freqs = np.bincount(words.codes).astype(float)[
                    offsets_to_group_ids(offsets)
                ]
                counts[N_BUCKETS:] += np.bincount(
                    classify_characters(chars, _script_index), word_freqs, N_SCRIPTS
                )
                for buckets in _ngram_buckets(chars):
                    counts[:N_BUCKETS] += np.bincount(buckets, word_freqs, N_BUCKETS)
    yield from (_to_feature_count_batch(*entry) for entry in totals.items())


def _to_feature_count_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    counts[[0, N_BUCKETS]] = 0
    observed = np.flatnonzero(counts)
    names = pa.repeat(language, len(observed))
    return pa.record_batch({"lang": names, "feature": observed, "n": counts[observed]})


def viterbi(
    scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's labels that maximise ``scores[label, code]`` minus a per-switch penalty.

    Texts are split into lanes of at most ``LANE_WORDS`` words, which are decoded in lockstep. The
    forward and backward passes are then recomputed from the split points until they converge,
    usually within a few words. The path is therefore exact, and a long text takes only slightly
    more steps than a single lane.
    """
    split_points = np.setdiff1d(np.arange(0, len(codes), LANE_WORDS), offsets)
    cell_idx, widths = _time_major_layout(np.union1d(offsets, split_points))
    is_continuation = np.ones(len(codes) + 1, bool)
    is_continuation[offsets] = False
    time_major_codes = np.empty_like(codes)
    time_major_codes[cell_idx] = codes
    table = scores.take(time_major_codes, axis=1)
    start = 0

    def transition_scores(previous: np.ndarray) -> np.ndarray:
        return np.maximum(previous - previous.max(axis=0), -penalty)

    for prev_width, n in pairwise(widths):
        previous, start = table[:, start : start + n], start + prev_width
        table[:, start : start + n] += transition_scores(previous)
    positions = split_points
    while len(positions):
        corrected = scores[:, codes[positions]] + transition_scores(
            table[:, cell_idx[positions - 1]]
        )
        changed = (corrected != table[:, cell_idx[positions]]).any(axis=0)
        table[:, cell_idx[positions]] = corrected
        positions = positions[changed & is_continuation[positions + 1]] + 1

    labels = table.argmax(axis=0)
    keeps_label = table - table.max(axis=0) >= -penalty
    all_cells = np.arange(len(codes))
    prev_start = start
    for n, prev_width in pairwise(reversed(widths)):
        start = prev_start
        prev_start = prev_start - prev_width
        next_labels = labels[start : start + n]
        unchanged = keeps_label[next_labels, all_cells[prev_start : prev_start + n]]
        np.copyto(labels[prev_start : prev_start + n], next_labels, where=unchanged)
    positions = split_points - 1
    while len(positions):
        cells = cell_idx[positions]
        next_labels = labels[cell_idx[positions + 1]]
        corrected = np.where(
            keeps_label[next_labels, cells], next_labels, table[:, cells].argmax(axis=0)
        )
        positions = (
            positions[(corrected != labels[cells]) & is_continuation[positions]] - 1
        )
        labels[cells] = corrected
    return labels[cell_idx]


def _time_major_layout(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each word's index in time-major order, and the number of active lanes per step.

    Lanes are sorted longest first, so that each step works on one contiguous slice.
    """
    lengths = np.diff(offsets)
    lane = offsets_to_group_ids(offsets)
    widths = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    return (
        lengths_to_offsets(widths)[np.arange(len(lane)) - offsets[lane]] + rank[lane],
        widths.tolist(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities and scripts for each language, most frequent language first.

    Languages beyond ``DENSE_LANGUAGES`` are stored sparsely in ``rare``. Its entries are sorted by
    ``bucket``, and hold each ``language`` that observed the bucket and its log-probability
    ``gain`` over an ``unseen`` bucket.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    rare: dict[str, np.ndarray] = field(default_factory=dict)

    def label(self, batches: Iterator[pa.Array], penalty: float) -> Iterator[pa.Array]:
        """Yield ``lang_pred``, ``score`` and ``spans`` for each text."""
        for texts in iter_chunks(batches, CHUNK_CELLS // max(len(self.languages), 4)):
            yield self._label(split_words(texts), penalty)

    def word_scores(
        self, words: pa.Array, penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's score per language (0 for the best) and whether it has a letter.

        The candidates are the languages that use all of a word's known scripts, or all languages if
        none does. Excluded languages score low enough that switching away and back is cheaper.
        """
        chars, offsets = normalize_words(words, "LM")
        script_bits = np.bitwise_or.reduceat(
            1 << classify_characters(chars, _script_index), offsets[:-1]
        )
        used_bits = self.uses_script @ (1 << np.arange(N_SCRIPTS))
        known_bits = script_bits & np.bitwise_or.reduce(used_bits)
        excluded = (known_bits[:, None] & ~used_bits) != 0
        excluded[excluded.all(axis=1)] = False

        per_position = sum(
            self.log_probabilities.take(b, axis=0) for b in _ngram_buckets(chars)
        )
        scores = group_sums(per_position, offsets)
        if self.rare:
            scores = np.column_stack([scores, self._rare_scores(chars, offsets)])
        scores = scores * (known_bits[:, None] != 0) / len(ORDERS)
        scores -= np.where(excluded, -np.inf, scores).max(axis=1, keepdims=True)
        scores = np.where(
            excluded, -2 * penalty - WORD_LIMIT, np.maximum(scores, -WORD_LIMIT)
        )
        return scores, script_bits > 1

    def _rare_scores(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        word_idx = offsets_to_group_ids(offsets)
        n_languages = len(self.languages)
        scores = np.zeros((len(offsets) - 1, n_languages), np.float32)
        for buckets in _ngram_buckets(chars):
            scores += (
                np.bincount(word_idx, buckets > 0, len(scores))[:, None]
                * self.rare["unseen"]
            )
            starts, ends = (
                self.rare["bucket"].searchsorted(buckets + shift) for shift in (0, 1)
            )
            for chunk in slice_by_size(ends - starts, ENTRIES_AT_ONCE):
                lengths = ends[chunk] - starts[chunk]
                entries = ranges(starts[chunk], lengths)
                flat_idx = (
                    word_idx[chunk].repeat(lengths) * n_languages
                    + self.rare["language"][entries]
                )
                np.add.at(scores.ravel(), flat_idx, self.rare["gain"][entries])
        return scores[:, self.log_probabilities.shape[1] :]

    def _label(self, words: EncodedWords, penalty: float) -> pa.Array:
        scores, has_letter = self.word_scores(words.distinct, penalty)
        labels = viterbi(scores.T.copy(), words.codes, words.offsets, penalty)
        n_texts = len(words.offsets) - 1
        n_languages = len(self.languages)
        text_idx = offsets_to_group_ids(words.offsets)
        span_starts = np.flatnonzero(
            np.diff(text_idx * n_languages + labels, prepend=-1)
        )
        span_offsets = np.append(span_starts, len(labels))
        text_idx = text_idx[span_starts]
        labels = labels[span_starts]

        n_words = group_sums(has_letter[words.codes].astype(np.int32), span_offsets)
        span_scores = group_sums(scores.take(words.codes, axis=0), span_offsets).astype(
            float
        )
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = (
            odds[np.arange(len(labels)), labels]
            / odds.sum(axis=1)
            * self.uses_script.any()
        )
        votes, weighted_votes = np.zeros((2, n_texts, n_languages))
        np.add.at(votes, (text_idx, labels), n_words)
        np.add.at(weighted_votes, (text_idx, labels), n_words * confidence)
        top_language = votes.argmax(axis=1)
        total = votes.sum(axis=1)

        names = pa.array([*self.languages, UNDETERMINED])
        positions = words.positions()
        spans = to_struct_array(
            start=(
                positions[span_offsets[:-1]] - positions[words.offsets[text_idx]]
            ).astype(np.int32),
            end=(
                positions[span_offsets[1:]] - positions[words.offsets[text_idx]]
            ).astype(np.int32),
            lang=names.take(np.where(total[text_idx] > 0, labels, n_languages)),
        )
        return to_struct_array(
            lang_pred=names.take(np.where(total > 0, top_language, n_languages)),
            score=weighted_votes[np.arange(n_texts), top_language]
            / np.maximum(total, 1),
            spans=to_list_array(spans, np.searchsorted(span_starts, words.offsets)),
        )
