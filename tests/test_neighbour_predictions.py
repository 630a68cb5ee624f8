from starfit.models.additive import fit
from starfit.models.effects import movie_and_user_effects
from starfit.models.similarity import predict_from_neighbours
from tests.long_tail import make_long_tail_ratings
from tests.support import shuffles


def test_each_prediction_runs_in_one_task_without_shuffling_neighbours(spark):
    ratings = make_long_tail_ratings(spark)
    model = fit(ratings, movie_and_user_effects())
    holdout = ratings.where("rated_at % 9 = 0")
    with shuffles(spark) as shuffled_columns:
        actual = predict_from_neighbours(model, ratings, holdout).toPandas()
    assert shuffled_columns and not any(
        {"cosines", "residuals"} <= columns for columns in shuffled_columns
    )
    assert len(actual) == holdout.count() and actual.n_neighbours.any()
    assert ((actual.prediction == actual.baseline) == (actual.n_neighbours == 0)).all()
