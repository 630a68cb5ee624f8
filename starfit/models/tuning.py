"""Penalty tuning for the movie and user effects. Rows with an unseen id are not scored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    stddev_samp,
    when,
)

from starfit.functions.numeric import double
from starfit.models.grid import PENALTIES, PenaltyGrid, mark_best
from starfit.operators.groups import SkewAwareGroups
from starfit.operators.lookup import Lookup, size_in_bytes
from starfit.operators.skew import HotKeys
from starfit.sources.scratch import checkpoint_with_metrics


def evaluate_penalty_grid(
    train: DataFrame,
    holdout: DataFrame,
    movie_penalties: Sequence[float],
    user_penalties: Sequence[float],
) -> DataFrame:
    """Return the holdout ``rmse`` per (movie, user) penalty pair, with an ``is_best`` flag."""
    grid = PenaltyGrid(movie_penalties)
    exploded_penalties = explode(PenaltyGrid(user_penalties).values())
    scored = grid.attach_effects(train, holdout).withColumn(
        "user_penalty", exploded_penalties
    )
    errors = grid.errors(scored, "user_penalty", user_penalty="user_penalty")
    rmse = grid.rmse_by(errors, "user_penalty").withColumnRenamed(
        "penalty", "movie_penalty"
    )
    return mark_best(
        rmse, "rmse", movie_penalty=movie_penalties, user_penalty=user_penalties
    )


def cross_validate(
    ratings: DataFrame, penalties: Sequence[float] = PENALTIES, n_folds: int = 5
) -> DataFrame:
    """Return the mean and standard deviation of the fold RMSEs per ``penalty``, and ``is_best``.

    A row's fold is its timestamp modulo ``n_folds``, which keeps duplicates in the same fold. All
    folds and penalties share one shuffle, because rows are exploded per fold only after it.
    """
    grid = PenaltyGrid(penalties)
    # A nullable fold would add a filter to the scoring side and prevent reuse of the fit's shuffle.
    ratings = ratings.withColumn(
        "own_fold", expr(f"coalesce(int(pmod(rated_at, {n_folds})), 0)")
    )
    exploded_folds = explode(lit(list(range(n_folds))))
    movies, means = _compute_out_of_fold_totals(ratings, n_folds)

    def with_movie_stats(df: DataFrame, fold: Column) -> DataFrame:
        mean, n, total = (
            get(by_fold, "fold") for by_fold in (means, "counts", "totals")
        )
        stats = {"mean": mean, "movie_n": n, "movie_total": total - n * mean}
        return df.withColumn("fold", fold).withColumns(stats).filter("movie_n > 0")

    def fit_user_effects(df: DataFrame) -> DataFrame:
        return grid.user_effects(
            with_movie_stats(df, exploded_folds).filter("fold != own_fold"), "fold"
        )

    hot_users = HotKeys.of(ratings, ["user_id"]).in_small_partitions()
    groups = SkewAwareGroups.with_lookup(ratings, hot_users, movies)
    held_out = groups.transform(
        lambda df: with_movie_stats(df, col("own_fold")).drop("fold")
    )
    joined = held_out.join(groups.transform(fit_user_effects), "user_id").rows()
    # A plain equality would make the fold a join key, and both sides would be shuffled on it.
    errors = grid.errors(joined.filter("fold - own_fold = 0"), "fold")
    rmse_aggs = avg("rmse").alias("mean_rmse"), stddev_samp("rmse").alias("sd_rmse")
    by_penalty = grid.rmse_by(errors, "fold").groupBy("penalty").agg(*rmse_aggs)
    return mark_best(by_penalty, "mean_rmse", penalty=penalties)


def _compute_out_of_fold_totals(
    ratings: DataFrame, n_folds: int
) -> tuple[Lookup, Column]:
    """Return out-of-fold movie ``counts`` and ``totals`` and global means, as arrays by fold."""
    train_filters = [col("own_fold") != fold for fold in range(n_folds)]
    movies = ratings.groupBy("movie_id").agg(
        count("*").alias("n"),
        array(*map(count_if, train_filters)).alias("counts"),
        array(
            *[F.sum(when(is_train, col("rating"))) for is_train in train_filters]
        ).alias("totals"),
    )
    means = [
        expr(f"try_divide(sum(totals[{i}]), sum(counts[{i}]))") for i in range(n_folds)
    ]
    movies, [size_bytes, *means] = checkpoint_with_metrics(
        movies, size_in_bytes(movies), *means
    )
    lookup = (
        Lookup(movies, ["movie_id"], size_bytes)
        .long_tailed("n")
        .select("counts", "totals")
    )
    return lookup, array(*map(double, means))
