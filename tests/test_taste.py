"""Validate recommendations and trained models using dense NumPy references or holdout accuracy."""

import random

import numpy as np
import pandas as pd
import pytest

from starfit import schemas
from starfit.models import genre_weights
from starfit.models.additive import fit
from starfit.models.effects import movie_and_user_effects
from starfit.models.recommend import recommend_unseen
from starfit.models.segments import segment_users
from starfit.models.similarity import find_similar_movies
from starfit.models.spectrum import TOLERANCE, compute_principal_components
from tests import brute_force, odd_tables
from tests.support import create_df, collect_sorted

RATING_ROWS = odd_tables.generate_rating_rows(4000, seed=5, n_users=150, n_movies=200)
# User 1000 has rated every movie, and user 1001 all but a few.
RATING_ROWS += [(1000, movie, 3.0, 0) for movie in range(200)]
RATING_ROWS += [(1001, movie, 4.0, 0) for movie in range(200) if movie % 50]
MOVIES = [(movie, None, None) for movie in range(190)]


def make_noise_ratings() -> list[tuple]:
    """Generate random ratings with one hot movie; near-equal singular values slow convergence."""
    rng = random.Random(1)
    movies = [rng.randrange(1, 600) if i % 3 else 0 for i in range(30_000)]
    return [(rng.randrange(6000), movie, rng.uniform(0.5, 5), 0) for movie in movies]


def to_dense_matrix(residuals: pd.DataFrame) -> pd.DataFrame:
    return residuals.pivot_table("residual", "user_id", "movie_id")


def assert_top_k_unrated(recommendations, scores: pd.DataFrame, k: int):
    """Assert each user gets their top ``k`` unrated movies by ``scores`` (users x catalogue movies)."""
    rated_pairs, expected = {row[:2] for row in RATING_ROWS}, []
    for user, row in scores.iterrows():
        unrated = sorted(
            (-round(s, 9), m) for m, s in row.items() if (user, m) not in rated_pairs
        )
        expected += [
            (user, rank, m, -s) for rank, (s, m) in enumerate(unrated[:k], start=1)
        ]
    actual = collect_sorted(recommendations)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        np.clip([row[3] for row in expected], 1, 5)
    )


def to_indexed_pandas(df, key: str) -> pd.DataFrame:
    return df.toPandas().set_index(key).sort_index()


def compute_additive_scores(model) -> pd.DataFrame:
    user_effects, movie_effects = (
        to_indexed_pandas(model.table(kind), f"{kind}_id").effect
        for kind in ("user", "movie")
    )
    scores = model.mean + np.add.outer(user_effects.values, movie_effects.values)
    return pd.DataFrame(scores, user_effects.index, movie_effects.index)


@pytest.fixture(scope="module")
def ratings(spark):
    return create_df(spark, RATING_ROWS)


@pytest.fixture(scope="module")
def base(ratings):
    return fit(ratings, movie_and_user_effects())


@pytest.mark.parametrize("k", [10, 70])
def test_additive_recommendations_match_brute_force(spark, ratings, base, k):
    recommendations = recommend_unseen(
        ratings, create_df(spark, MOVIES, schemas.MOVIES_SCHEMA), k
    )
    assert_top_k_unrated(
        recommendations, compute_additive_scores(base)[range(len(MOVIES))], k
    )


@pytest.mark.parametrize("min_raters", [8, 18], ids=["many tiles", "many shards"])
def test_sharded_similarities_match_dense_matrix_product(ratings, base, min_raters):
    matrix = to_dense_matrix(brute_force.residuals(RATING_ROWS)).dropna(
        axis="columns", thresh=min_raters
    )
    unit_vectors = matrix.fillna(0) / np.sqrt((matrix**2).sum())
    cosines = unit_vectors.T @ unit_vectors
    n_common = matrix.notna().astype(int).T @ matrix.notna().astype(int)
    expected = []
    for movie, row in cosines.iterrows():
        nearest = sorted(
            (-round(c, 9), neighbour)
            for neighbour, c in row.drop(movie).items()
            if c > 0
        )[:4]
        for rank, (_, neighbour) in enumerate(nearest, start=1):
            expected.append(
                (movie, rank, neighbour, n_common.loc[movie, neighbour], row[neighbour])
            )
    actual = collect_sorted(
        find_similar_movies(base, ratings, 4, min_raters, entries_per_shard=50)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], abs=1e-9
    )


@pytest.mark.parametrize(
    ("rows", "tolerance"),
    [
        (RATING_ROWS, TOLERANCE),
        ([(u, m, 1.0 + u * m % 4, 0) for u in (1, 2) for m in range(12)], TOLERANCE),
        (
            RATING_ROWS
            + [(2000 + user, 999, 1.0 + user % 5, 0) for user in range(40_000)],
            TOLERANCE,
        ),
        (make_noise_ratings(), 1e-7),
    ],
    ids=["noisy", "rank two", "blockbuster", "flat spectrum"],
)
def test_principal_components_match_dense_svd(spark, rows, tolerance):
    ratings = create_df(spark, rows)
    matrix = to_dense_matrix(brute_force.residuals(rows)).fillna(0)
    actual = compute_principal_components(
        fit(ratings, movie_and_user_effects()), ratings, 3, tolerance
    ).toPandas()
    loadings = actual.pivot(index="movie_id", columns="component", values="loading")
    expected = pytest.approx(
        [*np.linalg.svd(matrix, compute_uv=False), 0][:3], rel=1e-3, abs=1e-6
    )
    assert actual.groupby("component").singular_value.first().tolist() == expected
    assert np.linalg.norm(matrix @ loadings, axis=0).tolist() == expected
    assert (loadings.T @ loadings).values == pytest.approx(np.eye(3), abs=1e-6)


def test_genre_regression_stays_exact_with_thousands_of_genres(spark):
    rng = random.Random(0)
    genres = [{m % 3, *range(3 + 14 * m, 21 + 14 * m)} for m in range(300)]
    movies = [
        (m, "", "|".join(map(str, movie_genres)))
        for m, movie_genres in enumerate(genres)
    ]
    rows = [
        (1, m, rng.randint(1, 10) / 2, 0) for m in range(300) for _ in range(1 + m % 2)
    ]
    assert len(set().union(*genres)) > 4096
    # Solve the same normal equations in dual form, with the intercept as a constraint.
    genre_overlap = np.array(
        [
            [len(movie_genres & genres[row[1]]) for row in rows]
            for movie_genres in genres
        ]
    )
    kernel = genre_overlap[[row[1] for row in rows]] + 4 * np.eye(len(rows))
    ones = np.ones((len(rows), 1))
    system = np.block([[kernel, ones], [ones.T, 0]])
    *duals, intercept = np.linalg.solve(system, [*[row[2] for row in rows], 0])
    movies_df = create_df(spark, movies, schemas.MOVIES_SCHEMA)
    actual = genre_weights.predict_from_genres(create_df(spark, rows), movies_df)
    assert [row[2] for row in collect_sorted(actual)] == pytest.approx(
        genre_overlap @ duals + intercept, abs=1e-9
    )


def test_conjugate_gradients_raises_if_not_converged(monkeypatch):
    monkeypatch.setattr(genre_weights, "MAX_STEPS", 2)
    with pytest.raises(ArithmeticError):
        genre_weights.conjugate_gradients(
            lambda x: x * np.arange(1, 6), lambda x: x, np.ones(5)
        )


def test_users_with_identical_features_form_one_segment(spark):
    features_df = create_df(spark, [(1, 0.5), (2, 0.5)], "user_id BIGINT, drama DOUBLE")
    assert collect_sorted(segment_users(features_df, 5)) == [(1, 0.5, 0), (2, 0.5, 0)]
