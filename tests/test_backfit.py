from starfit.models.backfit import backfit
from tests.long_tail import make_long_tail_ratings
from tests.support import assert_same_rows, broadcasts


def test_backfit_broadcasts_only_popular_movie_effects(spark):
    with broadcasts(spark) as broadcast_sizes:
        actual = backfit(make_long_tail_ratings(spark, 500_000), passes=2).toArrow()
    assert max(broadcast_sizes) == 10
    assert_same_rows(actual, backfit(make_long_tail_ratings(spark), passes=2).toArrow())
