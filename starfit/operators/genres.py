"""Rating aggregates by individual genre and by category (a movie's full genres string).

``movie_totals`` arguments need ``genres``, ``n`` and ``total``, as from ``aggregate_by_movie``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    stddev_samp,
    when,
)

from starfit.functions.aggregates import sum_where
from starfit.functions.text import split_genres, distinct_genres
from starfit.operators.enrich import (
    build_category_lookup,
    aggregate_rating_totals,
    roll_up_totals,
    with_calendar_features,
)
from starfit.operators.groups import SkewAwareGroups
from starfit.operators.ranking import with_place
from starfit.operators.reshape import summarise

MAIN_GENRES = ("Drama", "Comedy", "Thriller", "Romance")
# Minimum number of ratings for a category's mean to be considered reliable.
MIN_CATEGORY_SUPPORT = 1000


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per verbatim ``genre``. A null string yields one null row."""
    return df.withColumn("genre", explode_outer(split_genres(col("genres")))).drop(
        "genres"
    )


def genre_counts(movie_totals: DataFrame) -> DataFrame:
    """Count ratings per genre and add ``place``, the rank by descending count."""
    counts = explode_genres(movie_totals).groupBy("genre").agg(F.sum("n").alias("n"))
    return with_place(counts, [desc("n"), asc_nulls_last("genre")])


def count_genre_matches(
    movie_totals: DataFrame, words: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """For each ``word``, count the ratings whose genres string contains it as a substring."""
    genres, n = col("genres"), col("n")
    counts = [
        {"word": word, "n": sum_where(genres.contains(word), n)} for word in words
    ]
    return summarise(movie_totals, counts)


def compute_category_stats(ratings: DataFrame) -> DataFrame:
    """Compute count, mean and sample standard deviation per category. Requires ``genres``."""
    return ratings.groupBy("genres").agg(
        count("*").alias("n"),
        avg("rating").alias("mean_rating"),
        stddev_samp("rating").alias("sd_rating"),
    )


def compute_category_error_bars(
    ratings: DataFrame, min_support: int = MIN_CATEGORY_SUPPORT
) -> DataFrame:
    """Return categories meeting ``min_support`` with one-standard-deviation bars, ranked by mean."""
    mean = col("mean_rating")
    sd = col("sd_rating")
    error_bars = (
        compute_category_stats(ratings)
        .filter(col("n") >= min_support)
        .withColumns({"bar_low": mean - sd, "bar_high": mean + sd})
    )
    return with_place(error_bars, ["mean_rating", asc_nulls_last("genres")])


def _genres_with_overall_key() -> Column:
    """Explode a movie's distinct genres plus a null key that counts every rating exactly once."""
    return explode(
        array_append(distinct_genres(col("genres")), lit(None).cast("string"))
    )


def _with_overall_stats(totals: DataFrame, key: str) -> DataFrame:
    """Derive ``overall_mean`` and ``share`` from each key's null-genre row, then drop that row."""

    def get_overall(value: Column) -> Column:
        return F.max(when(col("genre").isNull(), value)).over(Window.partitionBy(key))

    mean, n = col("total") / col("n"), col("n")
    stat_cols = {
        "mean_rating": mean,
        "overall_mean": get_overall(mean),
        "share": n / get_overall(n),
    }
    return totals.withColumns(stat_cols).filter(col("genre").isNotNull())


def compute_user_genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count, mean and share per user and genre, with the user's overall mean."""
    category_lookup = build_category_lookup(movies)

    def build_profiles(df: DataFrame) -> DataFrame:
        exploded = category_lookup.attach(df).withColumn(
            "genre", _genres_with_overall_key()
        )
        return _with_overall_stats(
            aggregate_rating_totals(exploded, "user_id", "genre"), "user_id"
        )

    profiles = SkewAwareGroups.of(ratings, "user_id").transform(build_profiles).rows()
    user_mean = col("overall_mean").alias("user_mean")
    return profiles.select("user_id", "genre", "n", "mean_rating", user_mean, "share")


def compute_genre_year_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the mean rating, share and previous year's share per genre and ``rating_year``."""
    exploded = (
        build_category_lookup(movies)
        .attach(
            aggregate_rating_totals(
                with_calendar_features(ratings, "rating_year"),
                "movie_id",
                "rating_year",
            )
        )
        .withColumn("genre", _genres_with_overall_key())
    )
    previous_year_window = (
        Window.partitionBy("genre").orderBy("rating_year").rangeBetween(-1, -1)
    )
    return _with_overall_stats(
        roll_up_totals(exploded, "genre", "rating_year"), "rating_year"
    ).select(
        "genre",
        "rating_year",
        "n",
        "mean_rating",
        "share",
        F.max("share").over(previous_year_window).alias("previous_share"),
    )
