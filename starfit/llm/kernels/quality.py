"""Text statistics, and a kernel ridge quality model over them using random Fourier features."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starfit.llm.kernels.arrays import (
    iter_chunks,
    code_points,
    flatten,
    group_sums,
    offsets_to_group_ids,
    to_struct_array,
)
from starfit.llm.kernels.words import MULTIPLIER, EncodedWords, classify_characters

Batches = Iterator[pa.RecordBatch]
CHAR_CLASSES = (
    "letters",
    "capitals",
    "digits",
    "stops",
    "commas",
    "symbols",
    "breaks",
    "spaces",
)
# The character class fractions come first.
STATISTICS = (
    *CHAR_CLASSES,
    "log_words",
    "log_word_length",
    "words_without_letters",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
)
BLOCK_ROWS = 4096


def _char_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        char_class = "capitals" if category == "Lu" else "letters"
    elif category[0] == "N":
        char_class = "digits"
    elif character.isspace():
        char_class = "breaks" if character == "\n" else "spaces"
    else:
        char_class = (
            "stops"
            if character in ".?。"
            else "commas" if character in ",;:、" else "symbols"
        )
    return CHAR_CLASSES.index(char_class)


def _count_duplicates(
    text_idx: np.ndarray, values: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the 32-bit values in each text that duplicate an earlier value."""
    keys = np.sort(text_idx << 32 | values.astype(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_texts)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of ``STATISTICS`` per text. Fractions are square-rooted to spread small values."""
    words = EncodedWords.of(texts)
    n_texts = len(texts)
    n_classes = len(CHAR_CLASSES)
    points, offsets = code_points(words.distinct)
    flat_idx = offsets_to_group_ids(offsets) * n_classes + classify_characters(
        points, _char_class
    )
    class_counts = np.bincount(
        flat_idx, minlength=len(words.distinct) * n_classes
    ).reshape(-1, n_classes)
    per_word = np.column_stack(
        [class_counts, class_counts[:, :2].sum(axis=1) == 0]
    ).astype(np.int32)
    sums = group_sums(per_word.take(words.codes, axis=0), words.offsets)
    n_characters = sums[:, :n_classes].sum(axis=1)
    n_words = np.diff(words.offsets)

    text_idx = offsets_to_group_ids(words.offsets)
    codes = words.codes
    is_doubled = (codes[1:] == codes[:-1]) & (text_idx[1:] == text_idx[:-1])
    trigrams = np.zeros(len(codes[2:]), np.uint64)
    is_within_text = text_idx[2:] == text_idx[:-2]
    for shifted in (codes[:-2], codes[1:-1], codes[2:]):
        trigrams = (trigrams + shifted.astype(np.uint64)) * MULTIPLIER
    trigrams = pa.array(trigrams[is_within_text]).dictionary_encode().indices.to_numpy()
    word_counts = np.column_stack(
        [
            sums[:, n_classes],
            _count_duplicates(text_idx, codes, n_texts),
            np.bincount(text_idx[1:][is_doubled], minlength=n_texts),
            _count_duplicates(text_idx[2:][is_within_text], trigrams, n_texts),
        ]
    )
    return np.column_stack(
        [
            np.sqrt(sums[:, :n_classes] / np.maximum(n_characters, 1)[:, None]),
            np.log1p(n_words),
            np.log1p(n_characters / np.maximum(n_words, 1)),
            np.sqrt(word_counts / np.maximum(n_words, 1)[:, None]),
        ]
    )


def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each text's ``STATISTICS`` as a struct with one field per statistic."""
    for texts in iter_chunks(batches):
        yield to_struct_array(
            **dict(
                zip(STATISTICS, compute_text_statistics(texts).T.copy(), strict=True)
            )
        )


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel (Rahimi and Recht, 2007)."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, size: int, seed: int) -> FourierFeatures:
        """Sample ``size`` features for a kernel with the given per-axis standard deviations."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(bandwidths), size)) / bandwidths[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, size))

    def of(self, rows: np.ndarray) -> np.ndarray:
        """Transform each row into its Fourier features."""
        return np.sqrt(2 / len(self.phases)) * np.cos(
            rows @ self.frequencies + self.phases
        )

    def normal_equations(self, batches: Batches, folds: int) -> Batches:
        """Yield a task's partial normal equations per ``fold``, with the right-hand side last."""
        size = len(self.phases)
        sums = np.zeros((folds, size, size + 1))
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch[start : start + BLOCK_ROWS]
                features = self.of(
                    np.column_stack([block[name] for name in STATISTICS])
                )
                augmented = np.column_stack([features, block["label"]])
                for fold in range(folds):
                    fold_rows = augmented[block["fold"].to_numpy() == fold]
                    sums[fold] += fold_rows[:, :size].T @ fold_rows
        rows = sums.reshape(folds * size, size + 1)
        yield _to_equation_batch(
            {row: rows[row] for row in np.flatnonzero(rows.any(axis=1))}
        )


def add_equations(batches: Batches) -> Batches:
    """Merge the partial sums of each ``equation`` in a single streaming pass."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        terms, offsets = flatten(batch["terms"])
        for equation, partial_sum in zip(
            batch["equation"].to_pylist(), np.split(terms, offsets[1:-1])
        ):
            sums[equation] = sums.get(equation, 0) + partial_sum
    yield _to_equation_batch(sums)


def _to_equation_batch(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    schema = pa.schema({"equation": pa.int64(), "terms": pa.list_(pa.float64())})
    return pa.record_batch([list(rows), list(rows.values())], schema=schema)


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over the features, and a monotonic calibration from scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the calibrated ``score`` and the raw ``ridge_score`` of each text."""
        for texts in iter_chunks(batches):
            raw_scores = self.features.of(compute_text_statistics(texts)) @ self.weights
            yield to_struct_array(
                score=np.interp(raw_scores, self.knots, self.probabilities),
                ridge_score=raw_scores,
            )


def score_out_of_fold(
    batches: Batches, features: FourierFeatures, weights: np.ndarray
) -> Batches:
    """Yield each row's ``label`` and its ``ridge_score`` from weights fitted without its fold."""
    for batch in batches:
        rows = features.of(np.column_stack([batch[name] for name in STATISTICS]))
        scores = (rows @ weights.T)[np.arange(len(batch)), batch["fold"]]
        yield pa.record_batch({"label": batch["label"], "ridge_score": scores})
