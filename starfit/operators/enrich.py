"""Enrich ratings with movie metadata and calendar features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starfit.functions.calendar import CALENDAR_FEATURES
from starfit.operators.lookup import Lookup


def catalogue(movies: DataFrame) -> Lookup:
    """Build a lookup of title and genres, keyed by ``movie_id``."""
    return Lookup.of_stored(movies.select("movie_id", "title", "genres"), "movie_id")


def build_category_lookup(movies: DataFrame) -> Lookup:
    """Build a lookup of each movie's category (its full genres string), keyed by ``movie_id``."""
    return Lookup.of_stored(movies.select("movie_id", "genres"), "movie_id")


def join_movie_metadata(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres`` to every rating; both are null if the movie is unknown."""
    return catalogue(movies).attach(ratings)


def with_calendar_features(ratings: DataFrame, *feature_names: str) -> DataFrame:
    """Add the named features derived from ``rated_at``; see ``CALENDAR_FEATURES``."""
    return ratings.withColumns(
        {name: CALENDAR_FEATURES[name](col("rated_at")) for name in feature_names}
    )


def aggregate_rating_totals(
    ratings: DataFrame, *keys: str, of: Column | str = "rating"
) -> DataFrame:
    """Return the row count ``n`` and the sum ``total`` of the ``of`` column for each group."""
    return ratings.groupBy(*keys).agg(count("*").alias("n"), F.sum(of).alias("total"))


def roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up ``n`` and ``total`` to a coarser grain."""
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def aggregate_by_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per rated movie, with ``n``, ``total``, ``title`` and ``genres``.

    Title and genre queries start from this aggregate, so that string matching and splitting run
    once per movie rather than once per rating.
    """
    return aggregate_rating_totals(ratings, "movie_id").join(movies, "movie_id", "left")
