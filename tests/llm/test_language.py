import random
from dataclasses import asdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from starfit.llm.kernels import language as kernel
from starfit.llm.kernels.arrays import lengths_to_offsets
from starfit.llm.kernels.language import viterbi, split_words
from starfit.llm.language import fit_language_model, identify_languages
from starfit.llm.store import load_model, save_model
from tests.llm.corpus import (
    DOCS_SCHEMA,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_prose,
)

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_prose(rng, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES, "sch"] * 20)
    ]
    rows += [(None, None, "ka"), (100, "no label", None), (101, "123", "no letters")]
    return fit_language_model(documents(spark, rows, LABELLED_DOCS_SCHEMA))


def collect_language_predictions(spark, model, texts, **options):
    docs_df = documents(spark, enumerate(texts))
    return identify_languages(docs_df, model, **options).orderBy("doc_id").collect()


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 7, 40))
    scores = rng.normal(size=(3, 20))
    codes = rng.integers(0, 20, offsets[-1])

    def score_path(path, words):
        return scores[list(path), words].sum() - 0.8 * sum(
            a != b for a, b in pairwise(path)
        )

    labels = viterbi(scores, codes, offsets, 0.8)
    for start, end in pairwise(offsets):
        best_score = max(
            score_path(path, codes[start:end])
            for path in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], codes[start:end]) == pytest.approx(
            best_score
        )


@pytest.mark.parametrize("penalty", [0.5, 10.0, 1000.0])
@pytest.mark.parametrize("lengths", [[0, 0], [1], [0, 700, 1, 0, 13, 286]])
def test_viterbi_path_is_independent_of_lane_size(monkeypatch, lengths, penalty):
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(lengths)
    scores = rng.normal(size=(3, 20)).round(1) * (np.arange(20) < 12)
    codes = rng.integers(0, 20, offsets[-1])
    expected = viterbi(scores, codes, offsets, penalty)
    for lane_words in (1, 7, 100):
        monkeypatch.setattr(kernel, "LANE_WORDS", lane_words)
        assert np.array_equal(viterbi(scores, codes, offsets, penalty), expected)


def test_predicts_language_of_unseen_texts(spark, model):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 30
    rows = collect_language_predictions(
        spark,
        model,
        [generate_prose(rng, rng.randint(3, 60), lang) for lang in languages],
    )
    assert [row.lang_pred for row in rows] == languages
    assert all(0.9 < row.score <= 1 and len(row.spans) == 1 for row in rows)


def test_segments_multilingual_text_but_ignores_isolated_foreign_words(spark, model):
    rng = random.Random(2)
    segments = [
        generate_prose(rng, 30, "sch"),
        " " + generate_prose(rng, 5000, "ka"),
        " " + generate_prose(rng, 20, "ру"),
    ]
    loanword_text = generate_prose(rng, 40, "ka", extra=["schungkeit"])
    mixed_row, loanword_row = collect_language_predictions(
        spark, model, ["".join(segments), loanword_text]
    )
    assert [
        mixed_row.text[span.start : span.end] for span in mixed_row.spans
    ] == segments
    assert [span.lang for span in mixed_row.spans] == ["sch", "ka", "ру"]
    assert (mixed_row.lang_pred, mixed_row.score) == ("ka", pytest.approx(5000 / 5050))
    assert (
        len(loanword_row.spans)
        == 1
        < len(
            collect_language_predictions(spark, model, [loanword_text], penalty=1.0)[
                0
            ].spans
        )
    )


def test_falls_back_to_script_for_unseen_ngrams(spark, model):
    cyrillic, unknown = collect_language_predictions(spark, model, ["щщщ ъъъ", "ไทย"])
    assert (cyrillic.lang_pred, cyrillic.score) == ("ру", pytest.approx(1))
    assert (unknown.lang_pred, unknown.score) == ("sch", pytest.approx(1 / 3))


def test_splits_unspaced_scripts_into_short_words():
    words = split_words(
        pa.array(["see 山川日月火水木。Spark的人 été", None, "กี่ขคง x"])
    )
    tokens = words.distinct.take(words.codes).to_pylist()
    assert [tokens[start:end] for start, end in pairwise(words.offsets)] == [
        ["see", " 山川日", "月火水", "木。", "Spark", "的人", " été"],
        [],
        ["กี่ขค", "ง", " x"],
    ]


def test_unspaced_passages_are_segmented_and_weighted_by_length(spark):
    rng = random.Random(3)
    han = "山川日月火水木金土人大小"
    alphabets = {"han": han, "kana": han + "のはをにがでとも" * 2}

    def generate_unspaced_text(language, length):
        return "".join(rng.choices(alphabets[language], k=length))

    rows = [
        (n, generate_unspaced_text(lang, 200), lang)
        for n, lang in enumerate([*alphabets] * 10)
    ]
    model = fit_language_model(
        documents(
            spark, [*rows, (99, generate_prose(rng, 900), "ka")], LABELLED_DOCS_SCHEMA
        )
    )
    segments = [
        generate_unspaced_text("han", 300),
        "kami toru nase hoyu",
        generate_unspaced_text("kana", 90),
    ]
    [row] = collect_language_predictions(spark, model, ["".join(segments)])
    assert row.lang_pred == "han"
    assert [row.text[span.start : span.end] for span in row.spans] == segments
    assert [span.lang for span in row.spans] == ["han", "ka", "kana"]


def test_fits_saves_and_predicts_with_hundreds_of_languages(spark, tmp_path):
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    syllables = {
        f"l{n}": ["".join(rng.sample(letters, 3)) for _ in range(6)] for n in range(300)
    }

    def generate_text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(30))

    rows = [(n, generate_text(lang), lang) for n, lang in enumerate(syllables)]
    save_model(
        spark,
        fit_language_model(documents(spark, rows, LABELLED_DOCS_SCHEMA)),
        str(tmp_path),
    )
    model = load_model(spark, str(tmp_path))
    assert model.log_probabilities.nbytes <= 2**24
    assert [
        row.lang_pred
        for row in collect_language_predictions(
            spark, model, map(generate_text, syllables)
        )
    ] == [*syllables]


def test_fit_counts_duplicate_rows_and_does_not_truncate_long_texts(spark):
    rows = [(*row, "odd") for row in make_edge_case_rows()] + [
        (1, "zyzzy", "repeated")
    ] * 30
    rows.append(
        (99, generate_prose(random.Random(5), 50_000, "sch") + " qwxq" * 99, "long")
    )
    model = fit_language_model(documents(spark, rows, LABELLED_DOCS_SCHEMA))
    assert model.languages == ("repeated", "odd", "long")
    assert collect_language_predictions(spark, model, ["qwxq"])[0].lang_pred == "long"


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(spark, make_edge_case_rows())
    predictions_df = identify_languages(docs_df, model)
    assert sorted(predictions_df.columns) == sorted(
        {*docs_df.columns, "lang_pred", "score", "spans"}
    )
    rows = predictions_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        text = row.text or ""
        assert row.lang_pred in (SYLLABLES if any(map(str.isalpha, text)) else ["und"])
        assert 0 <= row.score <= (row.lang_pred != "und")
        assert "".join(text[span.start : span.end] for span in row.spans) == text
    assert [
        row.lang_pred for row in collect_language_predictions(spark, model, [None, ""])
    ] == ["und", "und"]


def test_handles_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    [row] = collect_language_predictions(
        spark,
        fit_language_model(documents(spark, [], LABELLED_DOCS_SCHEMA)),
        ["some words"],
    )
    assert (row.lang_pred, row.score) == ("und", 0)


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    texts = [pa.array([generate_prose(random.Random(0), 50)])]
    np.testing.assert_equal(asdict(loaded), asdict(model))
    assert list(loaded.label(texts, 10.0)) == list(model.label(texts, 10.0))
