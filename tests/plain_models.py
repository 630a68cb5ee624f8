"""Reference implementations of the library's models in pandas and NumPy."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd

from starfit.schemas import RATING_COLUMNS
from tests import brute_force

EFFECT_KEYS = ("movie_id", "user_id", "weekday", "category")
RATING_DTYPES = dict(zip(RATING_COLUMNS, (np.int64, np.int64, float, np.int64)))


def read(folder: str) -> list[pd.DataFrame]:
    """Read the ratings, probe ratings and movies tables, preserving nulls."""
    paths = [
        f"{folder}/{name}.parquet" for name in ("ratings", "probe_ratings", "movies")
    ]
    return [pd.read_parquet(path, dtype_backend="numpy_nullable") for path in paths]


def enrich_ratings(ratings: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
    """Drop ratings containing nulls, then add movie metadata and date features."""
    df = ratings.dropna().merge(movies, "left", "movie_id").astype(RATING_DTYPES)
    dt = df.rated_at.astype("datetime64[s]").dt
    date_features = {
        "weekday": dt.dayofweek,
        "day": dt.dayofyear,
        "rating_year": dt.year,
    }
    return df.assign(
        category=df.genres.fillna("(null)").astype(object), **date_features
    )


def rms(errors: pd.Series) -> float:
    return np.sqrt(np.mean(errors.to_numpy() ** 2))


@dataclass(frozen=True)
class Model:
    mean: float
    effects: dict[str, pd.Series]

    @classmethod
    def fit(
        cls, df: pd.DataFrame, keys=EFFECT_KEYS[:2], penalty: float = 4, damped=True
    ) -> Model:
        model = cls(df.rating.mean(), {})
        for key in keys:
            model = model.plus(key, df, df.rating - model.predict(df), penalty, damped)
        return model

    def plus(self, key, df, residuals, penalty: float, damped=True) -> Model:
        groups = residuals.groupby(df[key])
        effect = groups.mean() if damped and key in EFFECT_KEYS[2:] else groups.sum()
        effect *= (groups.size() >= 1000 * (key == "category")) / (
            groups.size() + penalty
        )
        return Model(self.mean, {**self.effects, key: effect})

    def predict(self, df: pd.DataFrame) -> pd.Series:
        return sum(
            (df[key].map(effect) for key, effect in self.effects.items()), self.mean
        )


def study(ratings: pd.DataFrame, movies: pd.DataFrame) -> tuple[Model, float, float]:
    """Return the final model, its tuned penalty and its validation RMSE on predictions clipped to 1-5."""
    rows = list(ratings[list(RATING_COLUMNS)].itertuples(index=False, name=None))
    working, validation = brute_force.split_holdout(rows, Fraction(1, 10), "1:outer")
    splits = (
        working,
        validation,
        *brute_force.split_holdout(working, Fraction(1, 5), "1:inner"),
    )
    working, validation, train, test = (
        enrich_ratings(pd.DataFrame(split, columns=RATING_COLUMNS), movies)
        for split in splits
    )
    residuals = train.rating - Model.fit(
        train, EFFECT_KEYS[:3], 0, damped=False
    ).predict(train)

    def compute_test_rmse(penalty: float) -> float:
        model = Model.fit(train, EFFECT_KEYS[:3], penalty).plus(
            "category", train, residuals, penalty
        )
        return rms(test.rating - model.predict(test))

    penalty = min(np.arange(41) / 4, key=compute_test_rmse)
    model = Model.fit(working, EFFECT_KEYS, penalty)
    return model, penalty, rms(validation.rating - model.predict(validation).clip(1, 5))


def from_neighbours(
    ratings: pd.DataFrame, probe: pd.DataFrame, k: int, min_raters: int
):
    """Predict probe ratings with item-based k-NN over a dense cosine similarity matrix."""
    model = Model.fit(ratings)
    residuals_df = ratings.assign(left=ratings.rating - model.predict(ratings))
    residual_matrix = residuals_df.pivot_table("left", "user_id", "movie_id").dropna(
        axis=1, thresh=min_raters
    )
    unit_vectors = (residual_matrix / np.sqrt((residual_matrix**2).sum())).fillna(0)
    similarities = (unit_vectors.T @ unit_vectors) * (1 - np.eye(unit_vectors.shape[1]))

    def compute_correction(user: int, movie: int) -> tuple[int, float]:
        if movie not in similarities:
            return 0, 0.0
        user_residuals = residual_matrix.loc[user].to_numpy()
        weights = similarities[movie].to_numpy() * ~np.isnan(user_residuals)
        top_k = [
            n
            for n in np.argsort(-weights.round(9), kind="stable")[:k]
            if weights[n].round(9) > 0
        ]
        return len(top_k), weights[top_k] @ user_residuals[top_k] / (
            weights[top_k].sum() + 0.1
        )

    scored_df = probe.assign(raw=model.predict(probe)).dropna(subset="raw")
    counts, corrections = map(
        np.array, zip(*map(compute_correction, scored_df.user_id, scored_df.movie_id))
    )
    clipped = {
        "baseline": scored_df.raw.clip(1, 5),
        "prediction": (scored_df.raw + corrections).clip(1, 5),
    }
    return scored_df.assign(n_neighbours=counts, **clipped)
