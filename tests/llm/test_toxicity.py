import random
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pytest

from starfit.llm.kernels import gru, toxicity
from starfit.llm.store import load_model, save_model
from starfit.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    TOXIC_WORDS,
    documents,
    make_edge_case_rows,
    generate_prose,
    generate_words,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
SMALL_SETTINGS = TrainingConfig(max_texts_per_label=150, window=32, stride=24)


def generate_labelled_texts(seed, n):
    rng = random.Random(seed)
    for i in range(n):
        n_words = rng.randint(5, 200)
        is_toxic = i % 4 == 0
        toxic_words = rng.choices(TOXIC_WORDS, k=is_toxic * (2 + n_words // 40))
        yield generate_prose(rng, n_words, rng.choice(["ka", "sch"]), toxic_words), int(
            is_toxic
        )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(0, 400))
    labels_df = create_df(spark, enumerate(labels), LABELS_SCHEMA)
    return fit_toxicity(
        documents(spark, enumerate(texts)), labels_df, settings=SMALL_SETTINGS
    )


def scored(spark, model, texts):
    return (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape for name, values in gru.init_parameters(3, 2, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 4))
    output_grads = rng.normal(size=4)
    tape = []
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    gru.forward(weights, inputs, mask, tape)
    weight_grads, input_grads = gru.backward(weights, inputs, tape, output_grads)
    for values, grad in [
        (inputs, input_grads),
        *[(weights[n], weight_grads[n]) for n in weights],
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(weights, inputs, mask) @ output_grads
            values[index] += 1e-7
            delta = gru.forward(weights, inputs, mask) @ output_grads - baseline
            values[index] -= 1e-7
            assert delta / 1e-7 == pytest.approx(grad[index], abs=1e-5)


def test_classifies_unseen_texts(spark, model):
    texts, labels = zip(*generate_labelled_texts(1, 200))
    predicted = [row.score >= 0.3 for row in scored(spark, model, texts)]
    assert np.mean(np.equal(predicted, labels)) >= 0.98


def test_label_noise_does_not_cause_false_positives(spark):
    texts, labels = zip(*generate_labelled_texts(5, 400))
    noisy_labels = [(n, label ^ (n % 33 == 1)) for n, label in enumerate(labels)]
    fitted_model = fit_toxicity(
        documents(spark, enumerate(texts)),
        create_df(spark, noisy_labels, LABELS_SCHEMA),
    )
    texts, labels = zip(*generate_labelled_texts(6, 200))
    assert [row.score >= 0.3 for row in scored(spark, fitted_model, texts)] == list(
        labels
    )


def test_learns_toxic_word_from_few_labelled_examples(spark):
    rng, rare_words = random.Random(10), [
        "quaxvyth"
    ]  # Synthetic, and unlike any other toxic word.
    examples = [(generate_prose(rng, 60, extra=rare_words), 1) for _ in range(4)]
    texts, labels = zip(*generate_labelled_texts(11, 400), *examples)
    labels_df = create_df(spark, enumerate(labels), LABELS_SCHEMA)
    fitted_model = fit_toxicity(
        documents(spark, enumerate(texts)), labels_df, settings=SMALL_SETTINGS
    )
    unseen_texts = [
        generate_prose(rng, 60, extra=rare_words * (n % 2)) for n in range(40)
    ]
    assert [row.score >= 0.3 for row in scored(spark, fitted_model, unseen_texts)] == [
        False,
        True,
    ] * 20


def test_all_word_features_are_passed_to_network(model):
    words = pa.array(["unheard", *TOXIC_WORDS, *generate_words(random.Random(12), 50)])
    _, offsets = model.known_features(words)
    assert np.array_equal(offsets[:-1], toxicity.word_features(words)[1])


def test_features_are_independent_of_hashing_batch_size(model, monkeypatch):
    words = pa.array(
        [*TOXIC_WORDS, "", "?!", *generate_words(random.Random(7), 200), *TOXIC_WORDS]
    )
    expected = model.known_features(words)
    monkeypatch.setattr(toxicity, "SPELLED_BYTES", 10)
    assert len(expected[0]) and all(
        map(np.array_equal, expected, model.known_features(words))
    )


def test_detects_toxic_span_at_any_position(model):
    words = generate_words(random.Random(2), 110)
    texts = [
        " ".join([*words[:n], *TOXIC_WORDS[:2], *words[n:]])
        for n in range(len(words) + 1)
    ]
    [results] = model.score([pa.array(texts)])
    for text, result in zip(texts, results.to_pylist(), strict=True):
        worst_span = text[result["worst_start"] : result["worst_end"]]
        assert result["score"] >= 0.3 and any(
            word in worst_span for word in TOXIC_WORDS
        )


def test_feature_counts_are_independent_of_batch_size(monkeypatch):
    texts, labels = zip(*generate_labelled_texts(8, 12))
    batch = pa.record_batch({"text": texts, "label": labels, "text_hash": range(-6, 6)})
    aggregations = [
        ("uses", "sum"),
        ("toxic_uses", "sum"),
        ("lowest", "min"),
        ("highest", "max"),
    ]

    def aggregate_counts():
        partial_counts = pa.Table.from_batches(toxicity.count_uses([batch]))
        return (
            partial_counts.group_by("feature")
            .aggregate(aggregations)
            .sort_by("feature")
        )

    expected = aggregate_counts()
    monkeypatch.setattr(toxicity, "COUNTED_BYTES", 50)
    assert aggregate_counts() == expected
    assert set(expected["lowest_min"].to_pylist()) == {-6, -2, 2, 2**63 - 1}


def test_text_without_whitespace_is_scored_in_windows(model):
    clean_text = "/".join(generate_words(random.Random(9), 5000))
    toxic_text = "/".join([clean_text, *TOXIC_WORDS, clean_text])
    [(clean_row, toxic_row)] = [
        batch.to_pylist() for batch in model.score([pa.array([clean_text, toxic_text])])
    ]
    worst_span = toxic_text[toxic_row["worst_start"] : toxic_row["worst_end"]]
    assert clean_row["score"] < 0.3 <= toxic_row["score"]
    assert len(worst_span) == SMALL_SETTINGS.window * toxicity.LONGEST_WORD
    assert any(word in worst_span for word in TOXIC_WORDS)


def test_score_is_independent_of_whitespace_before_word(model):
    texts = [f"kami toru{' ' * n}{TOXIC_WORDS[0]} nase" for n in (1, 60, 64, 100_000)]
    [results] = [batch.to_pylist() for batch in model.score([pa.array(texts)])]
    assert [row["score"] for row in results] == pytest.approx(
        [results[0]["score"]] * 4, abs=1e-7
    )
    assert [row["worst_end"] for row in results] == list(map(len, texts))


def test_splitting_long_token_keeps_embedded_word_intact():
    texts = [f"é\t {'ü' * n}{TOXIC_WORDS[3]}{'x' * 70} \n" for n in range(140)] + [
        " " * 99,
        None,
    ]
    words = toxicity.split_words(pa.array(texts))
    tokens = words.distinct.take(words.codes).to_pylist()
    for start, end in zip(words.offsets, words.offsets[1:141]):
        assert any(TOXIC_WORDS[3] in token for token in tokens[start:end])
    assert np.diff(words.positions()[words.offsets]).tolist() == [
        len(text or "") for text in texts
    ]


def test_long_text_is_flagged_for_toxic_suffix_but_not_for_length(spark, model):
    clean_text = generate_prose(random.Random(3), 40_000)
    clean_row, toxic_row = scored(
        spark, model, [clean_text, f"{clean_text} {' '.join(TOXIC_WORDS)}"]
    )
    assert clean_row.score < 0.3 <= toxic_row.score


def test_character_features_detect_unseen_word_variants(spark, model):
    text = generate_prose(
        random.Random(4), 20, extra=["GRUBNOSES!", "dimwoggled", "superfopdoodle"]
    )
    assert scored(spark, model, [text])[0].score >= 0.3


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(spark, model):
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (99, " ".join(TOXIC_WORDS)),
            (None, " ".join(TOXIC_WORDS)),
        ],
    )
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == docs_df.count() and all(
        0 <= row.score <= bool(row.text) for row in rows
    )
    filtered_df = drop_toxic(docs_df, model, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(map(repr, make_edge_case_rows())) == sorted(
        repr(row[:2]) for row in filtered_df.collect()
    )


def test_training_on_edge_cases_is_independent_of_row_order(spark):
    labels_df = documents(
        spark, [(n, n % 2) for n in range(17)] + [(None, 1), (3, None)], LABELS_SCHEMA
    )
    config = TrainingConfig(window=8, stride=6, alternations=1, steps=3)
    input_dfs = [
        documents(spark, make_edge_case_rows()),
        documents(spark, make_edge_case_rows()[::-1]).coalesce(1),
    ]
    first, second = (
        fit_toxicity(df, labels_df, settings=config).weights for df in input_dfs
    )
    assert all(np.array_equal(first[name], second[name]) for name in first)


@pytest.mark.parametrize("marks, score", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_insufficient_labels_produce_constant_model(spark, marks, score):
    docs_df = documents(spark, [(0, "some text")] * len(marks))
    constant_model = fit_toxicity(docs_df, create_df(spark, marks, LABELS_SCHEMA))
    assert [
        row.score for row in scored(spark, constant_model, ["other words", None])
    ] == [score, 0]


def test_empty_input_produces_no_rows(spark, model):
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    texts = [pa.array([generate_prose(random.Random(0), 50)])]
    np.testing.assert_equal(asdict(loaded), asdict(model))
    assert list(loaded.score(texts)) == list(model.score(texts))
