from starfit import schemas
from starfit.plans import merge
from tests.long_tail import make_long_tail_ratings
from tests.support import create_df, traffic


def test_with_merge_outcomes_does_not_shuffle_target_table(spark, tmp_path):
    ratings = make_long_tail_ratings(spark, 0)
    table = merge.create_ratings_table(ratings, str(tmp_path))
    # Synthetic lines: an insert for a new user and an update to an existing (user, movie) key.
    lines = [(1, "a.dat", "9999::1::4::5"), (2, "a.dat", "7::1::4::2000000000")]
    batch_df = create_df(
        ratings.sparkSession, lines, schemas.TABLE_SCHEMAS["rating_lines"]
    )
    changes = merge.merge_rating_lines(table, batch_df)
    with traffic(spark) as metrics:
        actual = merge.with_merge_outcomes(table, changes).toPandas()
    assert metrics["shuffleWriteRecords"] < len(actual) / 10
    n_unchanged = ratings.select(*schemas.USER_MOVIE_KEY).distinct().count() - 1
    assert actual.outcome.value_counts().to_dict() == {
        "kept": n_unchanged,
        "inserted": 1,
        "updated": 1,
    }
