from starfit.models.tuning import cross_validate
from tests.long_tail import N_RATINGS, make_long_tail_ratings
from tests.support import assert_same_rows, traffic


def test_ratings_are_shuffled_once_when_movies_exceed_broadcast_limit(spark):
    with traffic(spark) as metrics:
        actual = cross_validate(make_long_tail_ratings(spark, 50_000), [0, 4]).toArrow()
    assert metrics["shuffleWriteRecords"] < 1.5 * N_RATINGS
    assert_same_rows(
        actual, cross_validate(make_long_tail_ratings(spark), [0, 4]).toArrow()
    )
