"""Fold new users into a fitted model without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from starfit.models.additive import AdditiveModel
from starfit.models.effects import DEFAULT_PENALTY, movie_and_user_effects


def fold_in_users(
    movie_model: AdditiveModel,
    known_users: DataFrame,
    new_ratings: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Estimate an effect for each user not in ``known_users``, using only their own ratings.

    ``movie_model`` supplies the mean and the movie effects, and is not refitted. Unseen movies get
    an effect of 0, and their ratings are counted in ``n_new_movie``.
    """
    _, user_effect = movie_and_user_effects(penalty)
    residual = col("rating") - movie_model.prediction()
    users = (
        movie_model.with_fallback()
        .attach(new_ratings)
        .groupBy("user_id")
        .agg(
            count("*").alias("n"),
            count_if(col("movie_n").isNull()).alias("n_new_movie"),
            user_effect.estimate(F.sum(residual), count("*")).alias("effect"),
        )
    )
    return users.join(known_users.select("user_id").distinct(), "user_id", "left_anti")
