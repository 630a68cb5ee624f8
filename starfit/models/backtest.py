"""Expanding-window backtest of movie and user effects: train on earlier years, predict the next.

``given_in`` is the year a rating was made. Each rating is replicated for every ``rating_year``
in which it is used for training or evaluation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lit,
    when,
)

from starfit.functions.aggregates import rmse_from_sse, shifted_sse
from starfit.functions.calendar import utc_year
from starfit.models.effects import DEFAULT_PENALTY, Effect, movie_and_user_effects
from starfit.operators.enrich import aggregate_rating_totals, roll_up_totals
from starfit.operators.groups import SkewAwareGroups
from starfit.operators.lookup import Lookup
from starfit.operators.skew import HotKeys
from starfit.sources.scratch import checkpoint


def yearly_backtest(ratings: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Return the RMSE for each ``rating_year`` after the first, training on all earlier years.

    Unseen users and movies get an effect of 0, and ``n_cold`` counts these cold-start rows. All
    years are computed in one pass, using each rating only for the years its user is active in.
    """
    movie_effect, user_effect = movie_and_user_effects(penalty)
    ratings = ratings.withColumn("given_in", utc_year(col("rated_at")))
    totals = checkpoint(aggregate_rating_totals(ratings, "movie_id", "given_in"))
    years = _training_means(totals)
    movies = _movie_effects(totals, years, movie_effect)

    hot_keys = HotKeys.of(ratings, ["user_id"]).in_small_partitions()
    active_years = SkewAwareGroups.around(ratings, hot_keys).transform(_active_years)
    groups = SkewAwareGroups.with_lookup(ratings, hot_keys, movies).join(
        active_years, "user_id"
    )
    user_year_stats = groups.transform(
        partial(_aggregate_user_years, years=years)
    ).rows()

    n, is_fitted = col("n"), col("fitted_n") > 0
    user_bias = when(
        is_fitted, user_effect.estimate(col("fitted_total"), col("fitted_n"))
    )
    sse = shifted_sse(col("squares"), col("total"), n, user_bias.otherwise(0.0))
    return user_year_stats.groupBy("rating_year", "n_train").agg(
        F.sum(n).alias("n_scored"),
        F.sum(when(is_fitted, col("n_new_movie")).otherwise(n)).alias("n_cold"),
        rmse_from_sse(col("gap_squares"), n).alias("baseline_rmse"),
        rmse_from_sse(sse, n).alias("rmse"),
    )


def _training_means(totals: DataFrame) -> Lookup:
    """Return the count and mean of earlier ratings for each ``rating_year`` after the first.

    ``turn`` is the zero-based index of the year among those returned.
    """
    prior_years = Window.orderBy("given_in").rowsBetween(Window.unboundedPreceding, -1)
    years = roll_up_totals(totals, "given_in").select(
        col("given_in").alias("rating_year"),
        (count("*").over(prior_years) - 1).cast("int").alias("turn"),
        F.sum("n").over(prior_years).alias("n_train"),
        (F.sum("total").over(prior_years) / F.sum("n").over(prior_years)).alias("mean"),
    )
    return Lookup.of(years.filter(col("n_train").isNotNull()), "rating_year")


def _movie_effects(totals: DataFrame, years: Lookup, movie_effect: Effect) -> Lookup:
    """Return each movie's ``effects`` array, indexed by ``turn``; null without earlier ratings."""

    def effect_as_of(year: Row) -> Column:
        is_train = col("given_in") < year.rating_year
        n, total = (F.sum(when(is_train, col(name))) for name in ("n", "total"))
        return movie_effect.estimate(total - n * year.mean, n)

    effects = array(*map(effect_as_of, sorted(years.rows.collect()))).cast(
        "array<double>"
    )
    # Repartition before aggregating so the shuffle moves narrow rows.
    by_movie = totals.repartition("movie_id").groupBy("movie_id")
    movies = Lookup.of(
        by_movie.agg(F.sum("n").alias("n"), effects.alias("effects")), "movie_id"
    )
    return movies.long_tailed("n").select("effects")


def _active_years(ratings: DataFrame) -> DataFrame:
    """Collect each user's active years into ``active_in``, bounded by the number of years."""
    return ratings.groupBy("user_id").agg(collect_set("given_in").alias("active_in"))


def _aggregate_user_years(ratings: DataFrame, years: Lookup) -> DataFrame:
    """Aggregate training and test residuals after movie effects, per user and year."""
    df = ratings.withColumn("rating_year", explode("active_in"))
    # Safe to broadcast: there is only one row per calendar year.
    df = df.filter("given_in <= rating_year").join(broadcast(years.rows), "rating_year")
    df = df.withColumn("movie_effect", get("effects", "turn"))
    is_train = col("given_in") < col("rating_year")
    deviation = col("rating") - col("mean")
    residual = deviation - coalesce("movie_effect", lit(0.0))
    return df.groupBy("user_id", "rating_year", "n_train").agg(
        count_if(is_train).alias("fitted_n"),
        F.sum(when(is_train, residual)).alias("fitted_total"),
        count_if(~is_train).alias("n"),
        count_if(~is_train & col("movie_effect").isNull()).alias("n_new_movie"),
        F.sum(when(~is_train, residual)).alias("total"),
        F.sum(when(~is_train, residual * residual)).alias("squares"),
        F.sum(when(~is_train, deviation * deviation)).alias("gap_squares"),
    )
