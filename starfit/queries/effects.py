"""Queries for the fitted movie, user, weekday and category effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starfit.models import evaluation
from starfit.models.additive import fit
from starfit.models.backfit import backfit
from starfit.models.effects import (
    CATEGORY_EFFECT,
    MOVIE_EFFECT,
    USER_EFFECT,
    WEEKDAY_EFFECT,
    movie_and_user_effects,
    plain,
    regularized,
)
from starfit.models.newcomers import fold_in_users
from starfit.models.season import SeasonalModel
from starfit.operators.enrich import build_category_lookup
from starfit.plans.refresh import apply_batch, compare_effects
from starfit.sources.scratch import new_folder
from starfit.sources.tables import Tables


def movie_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each movie's mean deviation from the global mean rating."""
    return fit(Tables(spark, folder).ratings, [MOVIE_EFFECT]).table("movie")


def user_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's mean residual after movie effects."""
    ratings = Tables(spark, folder).ratings
    return fit(ratings, [MOVIE_EFFECT]).next_effect(ratings, USER_EFFECT)


def weekday_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each weekday's mean residual after movie and user effects."""
    ratings = Tables(spark, folder).ratings
    return fit(ratings, [MOVIE_EFFECT, USER_EFFECT]).next_effect(
        ratings, WEEKDAY_EFFECT
    )


def category_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's mean residual after movie, user and weekday effects.

    Categories below the minimum support are excluded.
    """
    tables = Tables(spark, folder)
    model = fit(tables.ratings, plain(), build_category_lookup(tables.movies))
    return model.table("category").filter(col("n") >= CATEGORY_EFFECT.min_support)


def regularized_movie_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute movie effects, shrunk towards 0 for movies with few ratings."""
    movie_spec, _ = movie_and_user_effects()
    return fit(Tables(spark, folder).ratings, [movie_spec]).table("movie")


def regularized_user_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute user effects, shrunk towards 0 for users with few ratings."""
    ratings = Tables(spark, folder).ratings
    movie_spec, user_spec = movie_and_user_effects()
    return fit(ratings, [movie_spec]).next_effect(ratings, user_spec)


def regularized_weekday_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final model's damped weekday effects and their undamped values."""
    ratings = Tables(spark, folder).ratings
    movie_spec, user_spec, weekday_spec, _ = regularized()
    weekday_effects = fit(ratings, [movie_spec, user_spec]).next_effect(
        ratings, weekday_spec
    )
    return weekday_effects.withColumn("summed_effect", col("effect") * col("n"))


def regularized_category_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final model's damped effect and mean residual for every category."""
    tables = Tables(spark, folder)
    model = fit(tables.ratings, regularized(), build_category_lookup(tables.movies))
    return model.lookup("category").rows


def effect_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the range and magnitude of each of the four unregularized effects."""
    tables = Tables(spark, folder)
    return evaluation.effect_sizes(
        fit(tables.ratings, plain(), build_category_lookup(tables.movies))
    )


def backfit_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the initial movie and user effects with those after ten backfitting iterations."""
    return backfit(Tables(spark, folder).ratings)


def refresh_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compare saved movie and user effects before and after adding the probe set as a batch."""
    tables = Tables(spark, folder)
    model_path = new_folder(spark, "model")
    previous = apply_batch(spark, model_path, "ratings", tables.ratings)
    return compare_effects(
        previous, apply_batch(spark, model_path, "probe_ratings", tables.probe)
    )


def fold_in_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate effects for users first seen in the probe set, without refitting the model."""
    tables = Tables(spark, folder)
    movie_spec, _ = movie_and_user_effects()
    return fold_in_users(
        fit(tables.ratings, [movie_spec]), tables.ratings, tables.probe
    )


def smooth_seasonal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a smooth annual curve after movie and user effects, and evaluate it on the probe set."""
    tables = Tables(spark, folder)
    model = SeasonalModel.fit(
        fit(tables.ratings, movie_and_user_effects()), tables.ratings
    )
    return model.curve(tables.probe)
