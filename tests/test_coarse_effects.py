from starfit.models.additive import fit
from starfit.models.effects import WEEKDAY_EFFECT, movie_and_user_effects
from tests.long_tail import make_long_tail_ratings
from tests.support import assert_same_rows, shuffles


def test_large_user_join_shuffles_ratings_without_movie_effects(spark):
    effects = [*movie_and_user_effects(), WEEKDAY_EFFECT]
    with shuffles(spark) as shuffled_columns:
        model = fit(make_long_tail_ratings(spark, 15_000), effects)
    assert not model.lookup("user").is_small
    assert shuffled_columns and not any(
        {"rating", "movie_effect"} <= columns for columns in shuffled_columns
    )
    expected = fit(make_long_tail_ratings(spark), effects)
    assert_same_rows(
        model.table("weekday").toArrow(), expected.table("weekday").toArrow()
    )
