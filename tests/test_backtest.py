from starfit.models.backtest import yearly_backtest
from tests.long_tail import N_RATINGS, make_long_tail_ratings
from tests.support import assert_same_rows, traffic


def test_ratings_stay_partitioned_by_user_when_movies_exceed_broadcast_limit(spark):
    with traffic(spark) as metrics:
        actual = yearly_backtest(make_long_tail_ratings(spark, 50_000)).toArrow()
    assert metrics["shuffleWriteRecords"] < 2 * N_RATINGS
    assert_same_rows(actual, yearly_backtest(make_long_tail_ratings(spark)).toArrow())
