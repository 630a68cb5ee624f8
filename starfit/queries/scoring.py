"""Queries that score the probe ratings and analyze the prediction errors."""

from pyspark.sql import DataFrame, SparkSession

from starfit.functions.numeric import double
from starfit.models import evaluation
from starfit.models.additive import fit
from starfit.models.bootstrap import rmse_intervals
from starfit.models.effects import (
    DEFAULT_PENALTY,
    Effect,
    movie_and_user_effects,
    plain,
    regularized,
)
from starfit.models.intervals import Calibration, coverage_by_band
from starfit.models.store import load_model, save_model
from starfit.operators.enrich import build_category_lookup, with_calendar_features
from starfit.operators.sketches import approx_percentiles
from starfit.operators.skew import spread
from starfit.operators.splitting import stored_split
from starfit.schemas import RATING_COLUMNS
from starfit.sources.scratch import new_folder
from starfit.sources.tables import Tables


def mean_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error of always predicting the global mean, the baseline any model must beat."""
    tables = Tables(spark, folder)
    return evaluation.mean_baseline(tables.ratings, tables.probe)


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unregularized four-effect model's predictions and each effect's contribution."""
    tables = Tables(spark, folder)
    category_lookup = build_category_lookup(tables.movies)
    model = fit(tables.ratings, plain(), category_lookup)
    contribution_cols = [
        double(model.mean).alias("mu"),
        *[effect.column for effect in model.tables],
    ]
    predictions = model.predict(category_lookup.attach(tables.probe))
    return predictions.select(
        "probe_id", *contribution_cols, "raw_prediction", "prediction"
    )


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload the final model, then use it to score all probe rows."""
    tables = Tables(spark, folder)
    model_path = new_folder(spark, "model")
    category_lookup = build_category_lookup(tables.movies)
    save_model(spark, fit(tables.ratings, regularized(), category_lookup), model_path)
    predictions = load_model(spark, model_path).predict(
        category_lookup.attach(tables.read("probe_ratings"))
    )
    return predictions.select("probe_id", "prediction")


def clamp_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Separate each unregularized effect's error reduction from that of clamping predictions."""
    tables = Tables(spark, folder)
    category_lookup = build_category_lookup(tables.movies)
    return evaluation.clamp_gain(
        fit(tables.ratings, plain(), category_lookup),
        category_lookup.attach(tables.probe),
    )


def extra_effect_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekday, week, year and category effects as additions to the movie and user model."""
    tables = Tables(spark, folder)
    *base_specs, weekday_spec, category_spec = regularized(damped=False)
    week_spec = Effect("week", "week", DEFAULT_PENALTY)
    year_spec = Effect("year", "rating_year", DEFAULT_PENALTY)
    model = fit(tables.ratings, base_specs)
    candidates = [weekday_spec, week_spec, year_spec, category_spec]
    category_lookup = build_category_lookup(tables.movies)
    return evaluation.extra_effect_gain(
        model, tables.ratings, tables.probe, candidates, category_lookup
    )


def error_by_support(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the error with and without regularization, by movie or user training count."""
    tables = Tables(spark, folder)
    return evaluation.error_by_support(tables.ratings, tables.probe)


def error_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bias and error of the movie and user model per genre."""
    tables = Tables(spark, folder)
    model = fit(tables.ratings, movie_and_user_effects())
    return evaluation.error_by_genre(model, tables.probe, tables.movies)


def largest_errors(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Return the ``k`` probe ratings with the largest errors under the movie and user model."""
    tables = Tables(spark, folder)
    model = fit(tables.ratings, movie_and_user_effects())
    return evaluation.largest_errors(model, tables.probe, tables.movies, k)


def rmse_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap 95% RMSE confidence intervals for the mean, movie-only and two-effect models."""
    tables = Tables(spark, folder)
    return rmse_intervals(
        fit(tables.ratings, movie_and_user_effects()), spread(tables.probe)
    )


def approx_residual_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-year percentiles of the residuals after movie and user effects."""
    ratings = Tables(spark, folder).ratings
    residuals = fit(ratings, movie_and_user_effects()).with_residual(
        with_calendar_features(ratings, "rating_year")
    )
    return approx_percentiles(residuals, "rating_year", "residual")


def prediction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 90% prediction interval for each validation rating.

    The model is fitted on the train split and calibrated on the test split.
    """
    tables = Tables(spark, folder)
    split = stored_split(tables.ratings)
    category_lookup = build_category_lookup(tables.movies)
    model = fit(split.train, regularized(), category_lookup).for_rows_like_fitted()
    calibration = Calibration.of(model.predict(category_lookup.attach(split.test)))
    intervals = calibration.around(
        model.predict(category_lookup.attach(split.validation))
    )
    return intervals.select(
        *RATING_COLUMNS, "band", "prediction", "half_width", "low", "high"
    )


def interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the validation coverage of the 90% prediction intervals, per band and overall."""
    return coverage_by_band(prediction_intervals(spark, folder))
