"""Compare the model and sampling operators end to end with naive reference implementations.

All test texts are synthetic.
"""

import math
import random
import re
import struct
from collections import Counter, defaultdict
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from starfit.llm import language, quality
from starfit.llm.kernels import gru
from starfit.llm.kernels import language as languages
from starfit.llm.kernels.quality import CHAR_CLASSES, FourierFeatures, _char_class
from starfit.llm.kernels.toxicity import ToxicityModel
from starfit.llm.kernels.words import MULTIPLIER
from starfit.llm.mixing import plan_mix
from tests.llm import test_quality
from tests.llm.corpus import DOCS_SCHEMA, documents, generate_prose
from tests.support import create_df, collect_sorted

UINT64_MODULUS = 2**64


def words(text):
    return re.findall(r"\s*\S+", text)


def compute_ngram_hashes(word, orders, is_word_char=str.isalpha):
    code_points = [
        ord(character) * is_word_char(character) for character in f" {word.lower()} "
    ]
    for order in orders:
        for ngram in zip(*(code_points[start:] for start in range(order))):
            if any(ngram) and all(ngram[1:-1]):
                powers = (int(MULTIPLIER) ** n for n in range(order, 0, -1))
                yield sum(
                    (x + 1) * power for x, power in zip(ngram, powers)
                ) % UINT64_MODULUS


def spark_xxhash64(*parts):
    """Compute Spark's ``xxhash64`` of byte-encoded values."""
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return (state + UINT64_MODULUS // 2) % UINT64_MODULUS - UINT64_MODULUS // 2


@pytest.mark.parametrize("n_dense", [32, 1])
def test_language_spans_and_scores_match_reference(spark, monkeypatch, n_dense):
    monkeypatch.setattr(language, "DENSE_LANGUAGES", n_dense)
    rng = random.Random(0)
    langs = ["sch", "ka"]
    penalty = 6.0
    rows = [
        (n, generate_prose(rng, 30, lang), lang)
        for n, lang in enumerate([*langs * 5, "sch"])
    ]

    def hash_to_buckets(word):
        return [
            x >> 64 - languages.BUCKET_BITS
            for x in compute_ngram_hashes(word, languages.ORDERS)
        ]

    counts = defaultdict(Counter)
    for _, text, lang in rows:
        counts[lang].update(
            bucket for word in words(text) for bucket in hash_to_buckets(word)
        )

    def score_word(word):
        probs = [
            [counts[lang][b] / counts[lang].total() for b in hash_to_buckets(word)]
            for lang in langs
        ]
        log_probs = (
            np.log(0.99 * np.array(probs) + 0.01 / languages.N_BUCKETS).sum(axis=1) / 4
        )
        return np.maximum(log_probs - log_probs.max(), -languages.WORD_LIMIT)

    parts = (
        generate_prose(rng, rng.randint(1, 6), rng.choice(langs)) for _ in range(90)
    )
    docs = documents(spark, enumerate(map(" ".join, batched(parts, 3))))
    model = language.fit_language_model(
        documents(spark, rows, f"{DOCS_SCHEMA}, lang STRING")
    )
    for row in language.identify_languages(docs, model, penalty).collect():
        paths = [(0.0, [])] * 2
        for scores in map(score_word, words(row.text)):
            best_paths = [
                max(paths[n], (paths[1 - n][0] - penalty, paths[1 - n][1]))
                for n in (0, 1)
            ]
            paths = [
                (total + scores[n], [*path, (n, *scores)])
                for n, (total, path) in enumerate(best_paths)
            ]
        runs = groupby(max(paths)[1], lambda step: step[0])
        spans = [(n, np.array(list(run))[:, 1:]) for n, run in runs]
        word_counts, confidence_sums = np.zeros((2, 2))
        for n, run in spans:
            word_counts[n] += len(run)
            confidence_sums[n] += (
                len(run) / np.exp(run.sum(axis=0) - run[:, n].sum()).sum()
            )
        assert [span.lang for span in row.spans] == [langs[n] for n, _ in spans]
        assert row.lang_pred == langs[word_counts.argmax()]
        assert row.score == pytest.approx(
            confidence_sums[word_counts.argmax()] / word_counts.sum(), abs=1e-5
        )


def test_quality_scores_match_reference(spark):
    def compute_statistics(text):
        tokens = words(text)
        class_counts = Counter(
            CHAR_CLASSES[_char_class(character)] for character in text
        )
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        noise_counts = sum(not any(map(str.isalpha, word)) for word in tokens), len(
            tokens
        ) - len(set(tokens))
        noise_counts += sum(a == b for a, b in pairwise(tokens)), len(trigrams) - len(
            set(trigrams)
        )
        log_lengths = math.log1p(len(tokens)), math.log1p(len(text) / len(tokens))
        class_ratios = [
            class_counts[char_class] / len(text) for char_class in CHAR_CLASSES
        ]
        return [
            *np.sqrt(class_ratios),
            *log_lengths,
            *np.sqrt(np.divide(noise_counts, len(tokens))),
        ]

    texts, labels = zip(*test_quality.generate_labelled_texts(7, 150))
    labels = np.array(labels) ^ (np.arange(150) % 9 == 0)
    text_stats = np.array(list(map(compute_statistics, texts)))
    feature_map = FourierFeatures.draw(
        4 * text_stats.std(axis=0).clip(quality.MIN_SPREAD), 256, 0
    )
    features = np.cos(
        text_stats @ feature_map.frequencies + feature_map.phases
    ) / math.sqrt(128)

    def compute_ridge_scores(train_mask):
        kernel = features @ features[train_mask].T
        regularised_kernel = kernel[train_mask] + 0.05 * np.eye(sum(train_mask))
        return kernel @ np.linalg.solve(regularised_kernel, labels[train_mask])

    folds = np.array(
        [spark_xxhash64(text.encode()) % quality.N_FOLDS for text in texts]
    )
    cv_scores = np.choose(
        folds, [compute_ridge_scores(folds != n) for n in range(quality.N_FOLDS)]
    ).clip(0, 1)
    bin_ids = np.unique(
        cv_scores * quality.CALIBRATION_STEPS // 1, return_inverse=True
    )[1]
    bins = range(bin_ids.max() + 1)
    pooled_means = {
        (a, b): labels[(a <= bin_ids) & (bin_ids <= b)].mean()
        for a in bins
        for b in bins[a:]
    }
    curve = [
        max(min(pooled_means[a, b] for b in bins[n:]) for a in bins[: n + 1])
        for n in bins
    ]
    expected = np.interp(
        compute_ridge_scores(folds >= 0),
        [cv_scores[bin_ids == n].mean() for n in bins],
        curve,
    )

    docs = documents(spark, enumerate(texts))
    model = quality.fit_quality(
        docs, create_df(spark, enumerate(labels.tolist()), test_quality.LABELS_SCHEMA)
    )
    actual = collect_sorted(
        quality.score_quality(docs, model).select("doc_id", "score")
    )
    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-6)


def test_mix_copy_counts_match_reference(spark):
    rng, fan_in = random.Random(1), 4
    rows = [(n, "w " * rng.randint(1, 30), rng.choice("aab")) for n in range(80)]

    def run_pivotal_sampling(candidates, level):
        """Return the selected keys and the undecided candidate as (key, size, residual quota)."""
        (pivot, *others), selected = sorted(candidates), []
        for other in others:
            total_quota = pivot[2] + other[2]
            random_hash = spark_xxhash64(
                struct.pack("<i", level), struct.pack("<q", other[0])
            )
            lower = max(total_quota - other[1], 0)
            upper = min(total_quota, pivot[1])
            pivot_wins = (
                lower + (random_hash / UINT64_MODULUS + 0.5) * (upper - lower)
                < pivot[2]
            )
            winner, loser = (pivot, other) if pivot_wins else (other, pivot)
            selected += winner[:1] * (total_quota >= winner[1])
            pivot = (
                (*loser[:2], total_quota - winner[1])
                if total_quota >= winner[1]
                else (*winner[:2], total_quota)
            )
        return selected, pivot

    expected = {}
    n_words = sum(len(text.split()) for _, text, _ in rows)
    for source in "ab":
        sizes, ids = {}, {}
        for n, text, _ in filter(lambda row: row[2] == source, rows):
            key_parts = (
                struct.pack("<q", part) for part in (n, spark_xxhash64(text.encode()))
            )
            key = spark_xxhash64(bytes(4), *key_parts)
            sizes[key], ids[key] = len(text.split()), n
        rate, n_leaves = n_words / 2 / sum(sizes.values()), math.ceil(
            len(sizes) / fan_in
        )
        candidates, sampled_keys = [
            (k % n_leaves, (k, n, n * (rate % 1))) for k, n in sizes.items()
        ], []
        for level in range(3):
            nodes = groupby(sorted(candidates), lambda candidate: candidate[0])
            results = [
                (node // fan_in, *run_pivotal_sampling([x for _, x in group], level))
                for node, group in nodes
            ]
            sampled_keys += [key for _, selected, _ in results for key in selected]
            candidates = [(node, undecided) for node, _, undecided in results]
        sampled_keys += [
            key for _, (key, size, quota) in candidates if 2 * quota >= size
        ]
        expected |= {n: int(rate) + (key in sampled_keys) for key, n in ids.items()}
    plan = plan_mix(
        documents(spark, rows, f"{DOCS_SCHEMA}, source STRING"), [1], fan_in=fan_in
    )
    assert dict(collect_sorted(plan.select("doc_id", "copies"))) == expected


def test_toxicity_scores_match_reference_and_ties_select_first_window():
    rng, hidden_size = np.random.default_rng(2), 3
    shapes = {
        name: x.shape for name, x in gru.init_parameters(4, hidden_size, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    weights["embedding"] = rng.normal(size=(97, 4)) / 4

    def embed_word(word):
        ngram_hashes = list(compute_ngram_hashes(word, range(3, 8), str.isalnum))
        trigram_hashes = compute_ngram_hashes(word, [3], str.isalnum)
        word_hash = (
            sum(x ^ x >> 29 for x in trigram_hashes) * int(MULTIPLIER) % UINT64_MODULUS
        )
        rows = (
            np.array([word_hash, *ngram_hashes], np.uint64).view(np.int64) >> 32
        ) % 97
        return weights["embedding"][rows].sum(axis=0)

    def run_gru(vectors, direction):
        state = np.zeros(hidden_size)
        for vector in vectors:
            input_proj = (
                weights["input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0]
            ).reshape(3, -1)
            hidden_proj = (weights["recurrent"][direction] @ state).reshape(3, -1)
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def score_window(window):
        padded = [*map(embed_word, window), *np.zeros((8 - len(window), 4))]
        states = np.hstack([[*run_gru(padded, 0)], [*run_gru(padded[::-1], 1)][::-1]])[
            : len(window)
        ]
        pooled = np.average(
            states, axis=0, weights=np.exp(states @ weights["attention"])
        )
        return 1 / (1 + math.exp(-pooled @ weights["output"] - weights["bias"][0]))

    texts = [generate_prose(random.Random(n), n) for n in range(1, 40, 3)] + [
        " same" * 23
    ]
    [actual] = ToxicityModel(np.zeros(0, np.int64), weights, 8, 5).score(
        [pa.array(texts)]
    )
    for text, result in zip(texts, actual.to_pylist(), strict=True):
        tokens, last_start = words(text), max(len(words(text)) - 8, 0)
        start = max(
            [*range(0, last_start, 5), last_start],
            key=lambda i: score_window(tokens[i : i + 8]),
        )
        span = [len("".join(tokens[:end])) for end in (start, start + 8)]
        assert list(result.values()) == pytest.approx(
            [score_window(tokens[start : start + 8]), *span]
        )
