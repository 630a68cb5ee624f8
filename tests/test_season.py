import numpy as np
import pytest

from starfit.models.additive import fit
from starfit.models.effects import movie_and_user_effects
from starfit.models.season import DAYS_IN_LEAP_YEAR, SeasonalModel, cyclic_spline_basis
from starfit.queries import effects
from tests import plain_models as plain


def b_spline(x, degree):
    """Evaluate a B-spline using the Cox-de Boor recursion, with integer knots starting at 0."""
    if degree == 0:
        return 1.0 * ((0 <= x) & (x < 1))
    return (
        x * b_spline(x, degree - 1) + (degree + 1 - x) * b_spline(x - 1, degree - 1)
    ) / degree


def build_design_matrix(days, knots=12):
    return b_spline(
        ((np.asarray(days)[:, None] - 1) * knots / DAYS_IN_LEAP_YEAR - range(knots) + 2)
        % knots,
        3,
    )


@pytest.mark.parametrize("knots", [4, 12, 31])
def test_cyclic_basis_matches_cubic_b_splines(knots):
    np.testing.assert_allclose(
        cyclic_spline_basis(knots),
        build_design_matrix(range(1, DAYS_IN_LEAP_YEAR + 1), knots),
        atol=1e-12,
    )


def test_seasonal_effect_matches_dense_least_squares(spark, odd_folder):
    ratings, probe, movies = plain.read(odd_folder)
    ratings = plain.enrich_ratings(ratings, movies)
    probe = plain.enrich_ratings(probe, movies)
    baseline = plain.Model.fit(ratings)
    curvature_penalty = np.sqrt(1000) * np.array(
        [np.roll([1, -2, 1, *[0] * 9], n) for n in range(12)]
    )
    targets = np.append(ratings.rating - baseline.predict(ratings), np.zeros(12))
    weights = np.linalg.lstsq(
        np.vstack([build_design_matrix(ratings.day), curvature_penalty]), targets
    )[0]
    errors = probe.rating - baseline.predict(probe)

    actual = (
        effects.smooth_seasonal_effect(spark, odd_folder)
        .toPandas()
        .sort_values("day_of_year")
    )
    assert (
        actual.n.tolist()
        == np.bincount(ratings.day, minlength=DAYS_IN_LEAP_YEAR + 1)[1:].tolist()
    )
    np.testing.assert_allclose(
        actual.effect,
        build_design_matrix(range(1, DAYS_IN_LEAP_YEAR + 1)) @ weights,
        atol=1e-11,
    )
    np.testing.assert_allclose(actual.baseline_rmse, plain.rms(errors.dropna()))
    errors -= build_design_matrix(probe.day) @ weights
    np.testing.assert_allclose(actual.rmse, plain.rms(errors.dropna()))


def test_recovers_synthetic_seasonality_even_on_days_without_ratings(spark):
    days = spark.range(60_000).selectExpr("id", "pmod(hash(id), 340) + 10 AS day")
    rating_expr = (
        "3 + 0.4 * cos(2 * pi() * day / 366) + hash(id, 1) / pow(2, 32) AS rating"
    )
    ratings = days.selectExpr(
        "id % 53 user_id", "id % 47 movie_id", rating_expr, "day * 86400L rated_at"
    )
    model = SeasonalModel.fit(fit(ratings, movie_and_user_effects()), ratings)
    true_effects = 0.4 * np.cos(
        2 * np.pi * np.arange(DAYS_IN_LEAP_YEAR) / DAYS_IN_LEAP_YEAR
    )
    assert not model.counts[:10].any()
    np.testing.assert_allclose(
        model.effects, true_effects - true_effects[10:350].mean(), atol=0.03
    )
