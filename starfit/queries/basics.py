"""Standalone queries over the ratings, for when a full profile or study is not needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from starfit.functions.aggregates import rmse
from starfit.models.additive import fit
from starfit.models.effects import MOVIE_EFFECT, USER_EFFECT
from starfit.operators import genres, popularity, profile
from starfit.operators.enrich import (
    build_category_lookup,
    join_movie_metadata,
    aggregate_rating_totals,
)
from starfit.operators.holdout import scorable
from starfit.plans.questions import DEFAULT_RATING_VALUES
from starfit.sources.tables import Tables


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row and column counts of the ratings joined with titles and genres."""
    tables = Tables(spark, folder)
    return profile.get_table_shape(join_movie_metadata(tables.ratings, tables.movies))


def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating count and the global mean rating."""
    return Tables(spark, folder).ratings.agg(
        count("*").alias("n"), avg("rating").alias("mu")
    )


def ratings_with_stars(
    spark: SparkSession, folder: str, stars: float = 3.0
) -> DataFrame:
    """Return all ratings equal to ``stars``."""
    return Tables(spark, folder).ratings.filter(col("rating") == stars)


def star_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the zero-star and three-star ratings."""
    counts = profile.value_counts(Tables(spark, folder).ratings)
    return profile.select_value_counts(counts, DEFAULT_RATING_VALUES)


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct user IDs in the ratings."""
    return Tables(spark, folder).ratings.select("user_id").distinct()


def user_and_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact distinct counts of users and movies."""
    columns = {"users": "user_id", "movies": "movie_id"}
    return profile.count_distinct_values(Tables(spark, folder).ratings, columns)


def popularity_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum rating counts across rated movies."""
    return popularity.popularity_range(
        aggregate_rating_totals(Tables(spark, folder).ratings, "movie_id")
    )


def category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, mean and standard deviation per genre combination, with no minimum support."""
    tables = Tables(spark, folder)
    return genres.compute_category_stats(
        build_category_lookup(tables.movies).attach(tables.ratings)
    )


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per rating and genre, for tools that expect long format."""
    tables = Tables(spark, folder)
    return genres.explode_genres(
        build_category_lookup(tables.movies).attach(tables.ratings)
    )


def scorable_probe_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probe ratings whose user and movie each appear in the training ratings."""
    tables = Tables(spark, folder)
    return scorable(tables.probe, tables.ratings)


def movie_user_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probe RMSE and prediction range of the unregularized movie and user model."""
    tables = Tables(spark, folder)
    return (
        fit(tables.ratings, [MOVIE_EFFECT, USER_EFFECT])
        .predict(tables.probe, known_only=True)
        .agg(
            count("*").alias("n_scored"),
            F.min("raw_prediction").alias("min_prediction"),
            F.max("raw_prediction").alias("max_prediction"),
            rmse(col("rating"), col("raw_prediction")).alias("rmse"),
        )
    )
