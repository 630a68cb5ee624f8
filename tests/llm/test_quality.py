import random
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pytest

from starfit.llm.kernels.quality import (
    STATISTICS,
    FourierFeatures,
    compute_text_statistics,
)
from starfit.llm.quality import fit_quality, isotonic_regression, score_quality
from starfit.llm.store import load_model, save_model
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    generate_words,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def generate_labelled_texts(seed, n):
    """Yield (text, label) pairs of prose (1) and three kinds of deliberately corrupted text (0)."""
    rng = random.Random(seed)
    for _ in range(n):
        words = generate_words(rng, rng.randint(30, 200))
        corrupted = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:2] * len(words)),
        ]
        yield (
            (generate_prose(rng, len(words)), 1)
            if rng.random() < 0.7
            else (rng.choice(corrupted), 0)
        )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(0, 300))
    invalid_labels = [(300, 0), (300, 1), (301, None), (302, 7), (None, 1), (999, 0)]
    docs = documents(
        spark, enumerate([*texts, "disputed", "unmarked", "off the scale"])
    )
    return fit_quality(
        docs,
        create_df(
            spark, [*enumerate(labels), (0, labels[0]), *invalid_labels], LABELS_SCHEMA
        ),
    )


def test_statistics_of_short_text():
    actual = dict(
        zip(
            STATISTICS,
            compute_text_statistics(pa.array(["Go go go go 1.\n#", None]))[0],
        )
    )
    expected = {
        "letters": 7 / 16,
        "capitals": 1 / 16,
        "digits": 1 / 16,
        "spaces": 4 / 16,
    }
    expected |= {
        "words_without_letters": 2 / 6,
        "repeated_words": 2 / 6,
        "doubled_words": 2 / 6,
    }
    assert {name: actual[name] ** 2 for name in expected} == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    rows = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0).of(rows)
    kernel = np.exp(-0.5 * (((rows[:, None] - rows) / bandwidths) ** 2).sum(axis=2))
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_regression_matches_minimax_formula():
    values, weights = np.random.default_rng(0).random((2, 25))

    def weighted_mean(first, last):
        return np.average(values[first : last + 1], weights=weights[first : last + 1])

    expected = [
        max(min(weighted_mean(a, b) for b in range(n, 25)) for a in range(n + 1))
        for n in range(25)
    ]
    np.testing.assert_allclose(isotonic_regression(values, weights), expected)


def test_aggregated_normal_equations_match_ridge_solution_on_valid_labels(model):
    texts, labels = zip(*generate_labelled_texts(0, 300))
    features = model.features.of(compute_text_statistics(pa.array(texts)))
    dual = np.linalg.solve(features @ features.T + 0.05 * np.eye(300), labels)
    np.testing.assert_allclose(model.weights, features.T @ dual, atol=1e-8)


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*generate_labelled_texts(1, 200))
    rows = (
        score_quality(documents(spark, enumerate(texts)), model)
        .orderBy("ridge_score")
        .collect()
    )
    assert np.mean([(row.score >= 0.3) == labels[row.doc_id] for row in rows]) >= 0.98
    assert [row.score for row in rows] == sorted(row.score for row in rows)


def test_training_and_scoring_handle_edge_case_rows(spark, model):
    docs = documents(spark, make_edge_case_rows())
    edge_case_model = fit_quality(
        docs, documents(spark, [(n, n % 2) for n in range(17)], LABELS_SCHEMA)
    )
    for fitted_model in (model, edge_case_model):
        rows = score_quality(docs, fitted_model).collect()
        assert len(rows) == len(make_edge_case_rows()) and all(
            0 <= row.score <= 1 for row in rows
        )
        assert np.ptp([row.ridge_score for row in rows if not row.text]) < 1e-12


def test_empty_input(spark, model):
    assert score_quality(documents(spark, []), model).count() == 0
    untrained_model = fit_quality(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_quality(documents(spark, [(1, None)]), untrained_model).first().score
        == 0.5
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    texts = [pa.array([generate_prose(random.Random(0), 50)])]
    np.testing.assert_equal(asdict(loaded), asdict(model))
    assert list(loaded.score(texts)) == list(model.score(texts))
