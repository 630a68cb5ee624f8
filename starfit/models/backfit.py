"""Backfitting: alternately refit movie and user effects to approach their joint regularized fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starfit.functions.numeric import double
from starfit.models.additive import fit
from starfit.models.effects import DEFAULT_PENALTY, Effect, movie_and_user_effects
from starfit.models.matrix import Transform, matrix_for_passes
from starfit.operators.groups import SkewAwareGroups
from starfit.operators.lookup import Lookup
from starfit.operators.reshape import union_entities
from starfit.operators.skew import HotKeys
from starfit.schemas import USER_MOVIE_KEY
from starfit.sources.scratch import checkpoint

DEFAULT_PASSES = 10


def backfit(
    ratings: DataFrame, passes: int = DEFAULT_PASSES, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return movie and user effects after the first pass (``first_effect``) and the last (``effect``).

    Each pass fits the movie effects given the user effects, which start at 0, and then vice versa.
    """
    movie_effect, user_effect = movie_and_user_effects(penalty)
    model = fit(ratings, [movie_effect])
    centred_ratings = ratings.select(
        *USER_MOVIE_KEY, (col("rating") - double(model.mean)).alias("gap")
    )
    refit_steps = _make_refit_step(user_effect, "effect"), _make_refit_step(
        movie_effect, "effect"
    )
    user_groups = SkewAwareGroups.around(
        centred_ratings, HotKeys.of(centred_ratings, ["user_id"]).in_small_partitions()
    )
    with matrix_for_passes(user_groups, model.table("movie"), width=2) as matrix:
        current_effects = model.lookup("movie").select("effect")
        for _ in range(passes - 1):
            current_effects = Lookup.of(
                matrix.through_users(current_effects, *refit_steps).drop("n"),
                "movie_id",
            )
        first_pass = model.table("movie").withColumnRenamed("effect", "first_effect")
        movies = Lookup.of(
            first_pass.join(current_effects.rows, "movie_id"), "movie_id"
        )
        users = checkpoint(
            matrix.per_user(
                movies, _make_refit_step(user_effect, "first_effect", "effect")
            )
        )
    return union_entities(movies.rows, users)


def _make_refit_step(effect: Effect, *columns: str) -> Transform:
    """Build a transform that refits ``effect`` given the other entity's effects in ``columns``."""
    n = count("*")
    estimates = [
        effect.estimate(F.sum(col("gap") - col(c)), n).alias(c) for c in columns
    ]
    return lambda df: df.groupBy(effect.key).agg(n.alias("n"), *estimates)
