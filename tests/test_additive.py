"""Test the additive model on eight synthetic ratings against values derived as exact fractions."""

import pytest
from pyspark.sql.functions import col

from starfit import schemas
from starfit.functions.aggregates import rmse
from starfit.models import effects
from starfit.models.additive import fit
from starfit.models.grid import get_best_penalty
from starfit.models.sweep import SweepConfig, sweep
from tests.support import create_df, collect_sorted

MIN_SUPPORT = 3
GENRES = {1: "Comedy|Drama|Romance", 2: "Action|Thriller", 3: "Drama", 4: "Drama"}
SATURDAY = 1104537600
SUNDAY = 1104624000
MONDAY = 1104710400
FRIDAY = 1105056000
TRAIN = [
    (1, 1, 5.0, SATURDAY),
    (1, 2, 3.0, SUNDAY),
    (1, 3, 4.5, FRIDAY),
    (2, 1, 4.0, SUNDAY),
    (2, 2, 0.5, 1105142400),
    (2, 4, 5.0, 1230681600),
    (3, 1, 3.0, FRIDAY),
    (3, 3, 2.0, SATURDAY),
]
TEST = [(1, 4, 5.0, SATURDAY), (2, 3, 3.5, FRIDAY), (3, 2, 1.0, SUNDAY)]


def rated(spark, rows):
    with_genres = [(*row, GENRES.get(row[1])) for row in rows]
    return create_df(spark, with_genres, f"{schemas.RATINGS_SCHEMA}, genres STRING")


def values(model, effect_name):
    return [row[-1] for row in collect_sorted(model.table(effect_name))]


def collect_raw_predictions(model, df):
    return [
        row[1]
        for row in collect_sorted(model.predict(df).select("user_id", "raw_prediction"))
    ]


def approx_loose(expected):
    return pytest.approx(expected, abs=1e-6)


def approx_strict(expected):
    return pytest.approx(expected, abs=1e-14)


@pytest.fixture(scope="module")
def plain_model(spark):
    return fit(rated(spark, TRAIN), effects.plain(MIN_SUPPORT))


@pytest.fixture(scope="module")
def final_model(spark):
    return fit(rated(spark, TRAIN), effects.regularized(2, MIN_SUPPORT))


def test_unregularized_effects(spark, plain_model):
    assert plain_model.mean == 27 / 8
    assert values(plain_model, "movie") == approx_strict(
        [5 / 8, -13 / 8, -1 / 8, 13 / 8]
    )
    assert values(plain_model, "user") == approx_strict([7 / 6, -5 / 12, -9 / 8])
    assert values(plain_model, "weekday") == approx_strict(
        [1 / 4, 5 / 12, 5 / 48, -3 / 8]
    )
    assert values(plain_model, "category") == approx_strict([0, 19 / 144, 11 / 144])
    assert collect_raw_predictions(plain_model, rated(spark, TEST)) == approx_loose(
        [5.868056, 3.013889, 0.875]
    )


def test_regularized_effects_damp_weekday_and_category(spark, final_model):
    assert values(final_model, "movie") == approx_strict(
        [3 / 8, -13 / 16, -1 / 16, 13 / 24]
    )
    assert values(final_model, "user") == approx_strict([23 / 40, -7 / 48, -33 / 64])
    weekday_effects = [31 / 960, 59 / 144, 121 / 2560, -1957 / 14400]
    assert values(final_model, "weekday") == approx_strict(weekday_effects)
    assert values(final_model, "category") == approx_strict(
        [0, 102851 / 1728000, 83371 / 1728000]
    )
    predictions = collect_raw_predictions(final_model, rated(spark, TEST))
    assert predictions == approx_loose([4.404011, 3.262179, 2.079167])


def test_effects_can_be_fitted_in_any_order(spark):
    model = fit(
        rated(spark, TRAIN),
        [effects.Effect("category", "genres"), effects.MOVIE_EFFECT],
    )
    assert values(model, "category") == approx_strict([-13 / 8, 5 / 8, 11 / 24])
    assert values(model, "movie") == approx_strict([0, 0, -7 / 12, 7 / 6])


def test_unseen_group_predicts_null_unless_fallback_is_enabled(spark, plain_model):
    unseen_df = rated(
        spark, [(1, 9, 3.0, SUNDAY), (2, 2, 3.0, MONDAY), (9, 2, 3.0, SUNDAY)]
    )
    assert collect_raw_predictions(plain_model, unseen_df) == [None, None, None]
    assert collect_raw_predictions(
        plain_model.with_fallback(), unseen_df
    ) == approx_strict([115 / 24, 4 / 3, 2])


@pytest.mark.parametrize(
    ("form", "errors"),
    [
        (SweepConfig.STUDY, {0: 0.718408, 2: 0.737906}),
        (SweepConfig.FINAL, {2: 0.724882}),
        (SweepConfig.SUMMED, {0: 0.578921, 2: 0.767116}),
    ],
)
def test_sweep_rmse_for_each_config(spark, form, errors):
    splits = rated(spark, TRAIN), rated(spark, TEST)
    sweep_df = sweep(
        *splits, penalties=list(errors), form=form, min_support=MIN_SUPPORT
    )
    assert {row.penalty: row.rmse for row in sweep_df.collect()} == approx_loose(errors)


def test_final_sweep_config_matches_direct_fit(spark, final_model):
    scored_df = final_model.predict(rated(spark, TEST))
    (actual_rmse,) = scored_df.agg(rmse(col("rating"), col("raw_prediction"))).first()
    assert actual_rmse == approx_loose(0.724882)


def test_rmse_tie_selects_smallest_penalty(spark):
    constant_df = rated(
        spark, [(user, movie, 3.1, rated_at) for user, movie, _, rated_at in TRAIN]
    )
    assert (
        get_best_penalty(sweep(constant_df, rated(spark, TEST), penalties=[3, 1, 2]))
        == 1
    )


def test_sweep_rmse_is_null_for_unseen_weekday(spark):
    holdout_df = rated(spark, [*TEST, (1, 1, 3.0, MONDAY)])
    sweep_df = sweep(rated(spark, TRAIN), holdout_df, penalties=[1, 2])
    assert collect_sorted(sweep_df) == [(1, None, True), (2, None, False)]


def test_sweep_rejects_negative_penalty(spark):
    with pytest.raises(ValueError, match="below 0"):
        sweep(rated(spark, TRAIN), rated(spark, TEST), penalties=[-1])
