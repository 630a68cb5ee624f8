"""Test queries on six synthetic ratings against results derived by hand from their definitions.

The global mean is 3. Movie 1 has residuals 2, 1 and 0, and movie 2 has 0, -1 and -2. With movie
regularization p, their effects are +/-3 / (3 + p). Every user rated both movies, so these cancel,
and with user regularization q the effects of users 1, 2 and 3 are 2 / (2 + q), 0 and -2 / (2 + q).
"""

from math import log2, sqrt
from statistics import mean

import pytest
from pytest import approx

from starfit import schemas
from starfit.queries import effects, profiles, scoring, splits
from tests import odd_tables
from tests.support import collect_sorted

# Unix timestamps for noon on the first Sunday of 2001 and first Monday of 2002, both divisible by 5.
SUNDAY, MONDAY = 978_868_800, 1_010_404_800
RATINGS = [
    (1, 1, 5.0, SUNDAY),
    (1, 2, 3.0, SUNDAY + 1),
    (2, 1, 4.0, SUNDAY + 2),
    (2, 2, 2.0, MONDAY + 2),
    (3, 1, 3.0, MONDAY + 2),
    (3, 2, 1.0, MONDAY + 2),
]
# Only the first two rows can be scored. The first and last are leaked from the training set.
PROBE = [
    (1, 1, 5.0, SUNDAY),
    (3, 2, 2.0, MONDAY),
    (9, 1, 4.0, 0),
    (9, 9, 4.0, 0),
    (1, 1, None, 0),
]
MOVIES = [
    (1, "Mr. Ox (1950)", "Drama|Dark Comedy"),
    (2, "Mrs Ox (1960)", "Drama|Drama|"),
]
CANDIDATES = [(1, "nobody", "Mr.*"), (2, "both", " Ox"), (3, "also both", "(19")]


def rms(*errors):
    return sqrt(mean(error**2 for error in errors))


def expected_probe_rmse(movie_reg, user_reg, sunday=0.0, monday=0.0):
    total_effect = 3 / (3 + movie_reg) + 2 / (2 + user_reg)
    return rms(2 - total_effect - sunday, total_effect - 1 - monday)


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    tables = {"ratings": [*RATINGS, (1, 1, None, 0)], "movies": MOVIES}
    tables["title_candidates"] = CANDIDATES
    tables["probe_ratings"] = [(row_id, *row) for row_id, row in enumerate(PROBE)]
    data_dir = odd_tables.write(tmp_path_factory.mktemp("six"), tables)
    return lambda query: collect_sorted(query(spark, data_dir))


def test_genre_counts(answer):
    assert answer(profiles.genre_counts) == [
        ("", 3, 2),
        ("Dark Comedy", 3, 3),
        ("Drama", 9, 1),
    ]


def test_most_rated_candidate(answer):
    expected = [
        (1, "nobody", 0, False),
        (2, "both", 6, True),
        (3, "also both", 6, False),
    ]
    assert answer(profiles.most_rated_candidate) == expected


def test_dataset_questions(answer):
    actual = {}
    for question, item, rating, count in answer(profiles.dataset_questions):
        actual.setdefault(question, {})[rating or item] = count
    assert actual == {
        "shape": {"rows": 6, "columns": 6},
        "rating_equals": {"0": 0, "3": 2},
        "distinct": {"movies": 2, "users": 3},
        "genre_match": {"Drama": 6, "Comedy": 3, "Thriller": 0, "Romance": 0},
        "genre": {"Drama": 9, "Dark Comedy": 3, "": 3},
        "most_rated": {"both": 6},
        "rating": {1: 1, 2: 1, 3: 2, 4: 1, 5: 1},
        "stars": {"whole": 6, "fractional": 0, "total": 6},
    }


def test_holdout_coverage_and_leakage_removal(answer):
    assert answer(splits.holdout_coverage) == [
        (False, False, 1, 1, 1, 0),
        (False, True, 1, 1, 1, 0),
        (True, False, 0, 0, 0, 0),
        (True, True, 2, 2, 2, 2),
    ]
    assert answer(splits.holdout_without_leaks) == [(i, *PROBE[i]) for i in (1, 2, 3)]


def test_backfitting_converges_to_joint_fit(spark, tmp_path):
    # The user-movie pairs are disjoint, with residuals +/-1. The movie and user effect magnitudes
    # follow m = (1 - u) / 5 and u = (1 - m) / 5, which converge to 1 / 6.
    data_dir = odd_tables.write(tmp_path, {"ratings": [(1, 1, 4.0, 0), (2, 2, 2.0, 0)]})
    assert collect_sorted(effects.backfit_effects(spark, data_dir)) == [
        (
            entity_type,
            entity_id,
            1,
            approx(sign * initial_effect),
            approx(sign / 6, abs=1e-12),
        )
        for entity_type, initial_effect in (("movie", 1 / 5), ("user", 4 / 25))
        for entity_id, sign in ((1, 1), (2, -1))
    ]


def test_clamp_gain(spark, tmp_path):
    # The global mean is 11 / 3. Movie 1's effect raises the prediction to 5. User 2 rated movie 2
    # two stars above its mean, so the user effect raises the prediction to 7.
    ratings = [(1, 1, 5.0, 0), (2, 2, 5.0, 0), (3, 2, 1.0, 0)]
    data_dir = odd_tables.write(
        tmp_path, {"ratings": ratings, "probe_ratings": [(1, 2, 1, 4.0, 0)]}
    )
    expected = [
        (11 / 3, 11 / 3, 0, 1 / 3, 1 / 3),
        (5, 5, 0, 1, 1),
        *[(7, 7, 1, 3, 1)] * 3,
    ]
    actual = collect_sorted(scoring.clamp_gain(spark, data_dir))
    assert [row[1:] for row in actual] == [*map(approx, expected)]


def test_extra_effect_gain(answer):
    # Residuals sum to 3 - 3/7 - 2/3 = 40/21 for the three Sunday (2001) ratings, -40/21 for the rest.
    baseline_rmse = expected_probe_rmse(4, 4)
    weekday_rmse = expected_probe_rmse(4, 4, sunday=40 / 147, monday=-40 / 147)
    expected = dict.fromkeys(["none", "week", "category"], baseline_rmse)
    expected |= {"weekday": weekday_rmse, "year": weekday_rmse}
    assert dict(answer(scoring.extra_effect_gain)) == approx(expected)


def test_error_by_support(answer):
    errors = approx(sqrt(1 / 2)), approx(rms(26 / 21, 5 / 21))
    assert answer(scoring.error_by_support) == [
        ("movie", 1, 2, *errors),
        ("user", 1, 2, *errors),
    ]
