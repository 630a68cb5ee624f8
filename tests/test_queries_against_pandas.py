"""Compare queries with pandas reference implementations independent of the library and its SQL."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from starfit.models.additive import fit
from starfit.models.effects import movie_and_user_effects
from starfit.models.similarity import predict_from_neighbours
from starfit.queries.registry import get_all_queries
from starfit.schemas import RATING_COLUMNS
from starfit.sources.tables import Tables
from tests import plain_models as plain
from tests.support import assert_same_rows

PANDAS_REFERENCES = {}
COUNT_AND_MEAN = {"n": ("rating", "size"), "mean_rating": ("rating", "mean")}


def definition(function):
    PANDAS_REFERENCES[function.__name__] = function
    return function


def group_by(df, *keys):
    return df.groupby(list(keys), dropna=False, as_index=False)


def explode_genres(df):
    genre_lists = [list(set(text.split("|")) - {""}) for text in df.genres.fillna("")]
    return df.assign(genre=genre_lists).explode("genre").dropna(subset="genre")


def rank_top_k(df, scores, tiebreaker, k=None):
    sorted_df = df.iloc[np.lexsort((df[tiebreaker], -scores.round(9)))[:k]]
    return sorted_df.assign(place=range(1, len(sorted_df) + 1))


def compute_movie_scores(ratings, penalty):
    movies = group_by(ratings, "movie_id", "title", "genres").agg(**COUNT_AND_MEAN)
    deviation = movies.mean_rating - ratings.rating.mean()
    return movies.assign(
        effect=deviation * movies.n / (movies.n + penalty), penalty=penalty
    )


@definition
def title_search(tables):
    return tables.ratings[
        tables.ratings.title.str.contains(r"Quorvale.*\(19\d\d\)", na=False)
    ]


@definition
def week_centered_ratings(tables):
    df = tables.ratings.assign(week=(tables.ratings.day - 1) // 7 + 1)
    week_mean = df.groupby("week").rating.transform("mean")
    return df.assign(week_mean=week_mean, gap=df.rating - week_mean)


@definition
def ratings_per_movie(tables):
    movies = group_by(tables.ratings, "movie_id", "title")
    movies = movies.agg(**COUNT_AND_MEAN, n_users=("user_id", "nunique"))
    return rank_top_k(movies, movies.n, "movie_id")


@definition
def release_year_stats(tables):
    year = (
        tables.movies.title.astype(object)
        .str.extract(r"\(([0-9]{4})\) *\Z")[0]
        .astype(float)
    )
    df = tables.movies.assign(release_year=year).merge(
        tables.ratings, "left", "movie_id"
    )
    df["rated"] = df.movie_id.where(df.rating.notna())
    count_aggs = {
        "n_movies": ("movie_id", "nunique"),
        "n_rated_movies": ("rated", "nunique"),
    }
    return group_by(df, "release_year").agg(
        **count_aggs, **{**COUNT_AND_MEAN, "n": ("rating", "count")}
    )


@definition
def ratings_quality_report(tables):
    df = tables.all_ratings
    known_movie_ids = tables.movies.movie_id
    issue_counts = {
        f"null_{name}": df[name].isna().sum() for name in RATING_COLUMNS
    } | {
        "incomplete": len(df) - len(df.dropna()),
        "off_scale": sum(~df.rating.dropna().isin(np.arange(1, 11) / 2)),
        "unknown_movie": sum(~df.movie_id.dropna().isin(known_movie_ids)),
        "unrated_movie": len(set(known_movie_ids) - set(df.movie_id.dropna())),
        "exact_copy": df.dropna().duplicated().sum(),
        "rated_again": df.dropna()
        .drop_duplicates()
        .duplicated(["user_id", "movie_id"])
        .sum(),
    }
    return pd.DataFrame(issue_counts.items(), columns=["issue", "n"])


@definition
def user_activity(tables):
    time_aggs = {"first_at": ("rated_at", "min"), "last_at": ("rated_at", "max")}
    rating_aggs = {"n_movies": ("movie_id", "nunique"), "sd_rating": ("rating", "std")}
    return group_by(tables.ratings, "user_id").agg(
        **COUNT_AND_MEAN, **rating_aggs, **time_aggs
    )


@definition
def user_genre_profile(tables):
    df = group_by(explode_genres(tables.ratings), "user_id", "genre").agg(
        **COUNT_AND_MEAN
    )
    ratings_by_user = tables.ratings.groupby("user_id").rating
    share = df.n / df.user_id.map(ratings_by_user.size())
    return df.assign(user_mean=df.user_id.map(ratings_by_user.mean()), share=share)


@definition
def genre_year_trend(tables):
    df = group_by(explode_genres(tables.ratings), "genre", "rating_year").agg(
        **COUNT_AND_MEAN
    )
    df["share"] = df.n / df.rating_year.map(tables.ratings.rating_year.value_counts())
    lagged_df = df[["genre"]].assign(
        rating_year=df.rating_year + 1, previous_share=df.share
    )
    return df.merge(lagged_df, "left")


@definition
def cold_start_repair(tables):
    train, probe = tables.ratings, tables.probe
    is_seen = probe.user_id.isin(train.user_id) & probe.movie_id.isin(train.movie_id)
    labelled_probe = probe.assign(split=np.where(is_seen, "holdout", "train"))
    return pd.concat([train.assign(split="train"), labelled_probe])


@definition
def fold_in_new_users(tables):
    model = plain.Model.fit(tables.ratings, plain.EFFECT_KEYS[:1])
    df = tables.probe[~tables.probe.user_id.isin(tables.ratings.user_id)]
    predictions = model.predict(df)
    df = df.assign(
        left=df.rating - predictions.fillna(model.mean), n_new_movie=predictions.isna()
    )
    users = group_by(df.assign(n=1), "user_id")[["n", "n_new_movie", "left"]].sum()
    return users.assign(effect=users.left / (users.n + 4))


def compute_probe_errors(tables):
    raw_predictions = plain.Model.fit(tables.ratings).predict(tables.probe)
    df = tables.probe.assign(
        raw=raw_predictions, prediction=raw_predictions.clip(1, 5)
    ).dropna(subset="raw")
    return df.assign(error=df.rating - df.prediction)


@definition
def error_by_genre(tables):
    metric_aggs = {"mae": lambda x: x.abs().mean(), "rmse": plain.rms}
    errors = group_by(explode_genres(compute_probe_errors(tables)), "genre").error
    return errors.agg(n="size", mean_error="mean", **metric_aggs)


@definition
def largest_errors(tables):
    df = compute_probe_errors(tables)
    for kind in ("movie", "user"):
        df[f"{kind}_n"] = df[f"{kind}_id"].map(
            tables.ratings[f"{kind}_id"].value_counts()
        )
    return rank_top_k(df, df.error.abs(), "probe_id", 100)


@definition
def best_and_worst_movies(tables):
    return pd.concat(
        rank_top_k(movies, sign * movies.effect, "movie_id", 10).assign(side=side)
        for movies in (
            compute_movie_scores(tables.ratings, penalty) for penalty in (0, 4)
        )
        for side, sign in (("best", 1), ("worst", -1))
    )


@definition
def top_movies_per_genre(tables):
    movies = compute_movie_scores(tables.ratings, 4)
    genres = explode_genres(
        movies.assign(score=movies.effect + tables.ratings.rating.mean())
    )
    return pd.concat(
        rank_top_k(group, group.score, "movie_id", 10)
        for _, group in genres.groupby("genre")
    )


@definition
def neighbour_predictions(tables):
    return plain.from_neighbours(tables.ratings, tables.probe, k=20, min_raters=50)


@definition
def study_to_predictions(tables):
    model, penalty, rmse = plain.study(tables.ratings, tables.movies)
    df = tables.all_probe[["probe_id"]].assign(penalty=penalty, validation_rmse=rmse)
    scorable = plain.enrich_ratings(tables.all_probe.assign(rating=0.0), tables.movies)
    return df.merge(
        scorable.assign(prediction=model.predict(scorable).clip(1, 5)), "left"
    )


@pytest.fixture(scope="module")
def tables(odd_folder):
    ratings, probe, movies = plain.read(odd_folder)
    datasets = {"ratings": ratings, "probe": probe}
    enriched = {name: plain.enrich_ratings(df, movies) for name, df in datasets.items()}
    return SimpleNamespace(
        all_ratings=ratings, all_probe=probe, movies=movies, **enriched
    )


@pytest.fixture(scope="module")
def runs(spark, odd_folder):
    def run_query(name):
        return get_all_queries()[name](spark, odd_folder).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_query, name) for name in reversed(PANDAS_REFERENCES)
        }


def assert_matches(actual, expected):
    columns = [
        pa.array(expected[field.name]).cast(field.type) for field in actual.schema
    ]
    assert len(actual) > 0
    assert_same_rows(actual, pa.table(columns, actual.column_names))


@pytest.mark.parametrize("name", PANDAS_REFERENCES)
def test_query_matches_pandas_reference(name, tables, runs):
    assert_matches(runs[name].result(), PANDAS_REFERENCES[name](tables))


def test_sharded_neighbour_predictions_match_pandas_reference(
    no_broadcast, odd_folder, tables
):
    catalog = Tables(no_broadcast, odd_folder)
    params = {"k": 3, "min_raters": 110}
    args = (
        fit(catalog.ratings, movie_and_user_effects()),
        catalog.ratings,
        catalog.probe,
    )
    actual = predict_from_neighbours(*args, entries_per_shard=500, **params).toArrow()
    assert_matches(
        actual, plain.from_neighbours(tables.ratings, tables.probe, **params)
    )
