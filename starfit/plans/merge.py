"""Upsert deliveries into the stored ratings and movies tables.

Merges write only changed rows and are atomic and idempotent: an interrupted merge leaves the table
unchanged, and replaying a delivery changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from starfit.operators.groups import SkewAwareGroups
from starfit.operators.lookup import Lookup
from starfit.operators.skew import HotKeys
from starfit.schemas import USER_MOVIE_KEY
from starfit.sources.lines import parse_movie_lines, parse_rating_lines
from starfit.sources.saved import KeyedTable
from starfit.sources.scratch import materialize_with_metrics

# The latest rating of a user-movie pair is chosen by timestamp, with ties broken by rating value.
RECENCY_COLUMNS = ("rated_at", "rating")


def recency_key() -> Column:
    """Return ``RECENCY_COLUMNS`` as a single comparable struct."""
    return struct(*RECENCY_COLUMNS)


def current_ratings(ratings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest rating per user-movie pair, plus any ``aggregates`` over the pair's rows."""
    pairs = ratings.groupBy(*USER_MOVIE_KEY).agg(
        F.max(recency_key()).alias("current"), *aggregates
    )
    aggregate_columns = pairs.drop(*USER_MOVIE_KEY, "current").columns
    return pairs.select(
        *USER_MOVIE_KEY, "current.rating", "current.rated_at", *aggregate_columns
    )


def open_ratings_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the current ratings table in ``folder``."""
    return KeyedTable(spark, folder, USER_MOVIE_KEY)


def open_movies_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the movies table in ``folder``."""
    return KeyedTable(spark, folder, ["movie_id"])


def create_ratings_table(ratings: DataFrame, folder: str) -> KeyedTable:
    """Create the current ratings table by deduplicating a rating history without nulls.

    Duplicate pairs are rare, so only hot users are deduplicated before the shuffle. Each other
    user's ratings stay co-located, so both the shuffle data and the table compress well.
    """
    table = open_ratings_table(ratings.sparkSession, folder)
    by_user = SkewAwareGroups.around(
        ratings, HotKeys.of(ratings, ["user_id"]).in_small_partitions()
    )
    table.replace(by_user.transform(current_ratings).rows())
    return table


def create_movies_table(movies: DataFrame, folder: str) -> KeyedTable:
    """Create the movies table in ``folder``."""
    table = open_movies_table(movies.sparkSession, folder)
    table.replace(movies)
    return table


def merge_rating_lines(table: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert the valid lines; a stale line never replaces a newer rating.

    Returns the changed rows, each with its ``outcome``: inserted or updated.
    """
    incoming = current_ratings(parse_rating_lines(lines))
    return _upsert(table, incoming, recency_key(), recency_key() > col("stored"))


def merge_movie_lines(table: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert the valid lines, keeping the one with the highest ``line_id`` for each movie.

    Returns the changed rows, each with its ``outcome``: inserted or updated.
    """
    attributes = struct("title", "genres")
    incoming = (
        parse_movie_lines(lines)
        .groupBy("movie_id")
        .agg(max_by(attributes, "line_id").alias("last"))
        .select("movie_id", "last.*")
    )
    return _upsert(table, incoming, attributes, ~attributes.eqNullSafe(col("stored")))


def with_merge_outcomes(table: KeyedTable, changes: DataFrame) -> DataFrame:
    """Return the full merged table with an ``outcome`` column, set to ``kept`` for unchanged rows."""
    outcomes = Lookup.of_stored(changes.select(*table.keys, "outcome"), *table.keys)
    return (
        outcomes.without_skew()
        .sieved()
        .attach(table.read())
        .fillna({"outcome": "kept"})
    )


def _upsert(
    table: KeyedTable, incoming: DataFrame, values: Column, update_condition: Column
) -> DataFrame:
    """Insert new rows, update those that meet ``update_condition``, and return the changes.

    The condition compares an incoming row with ``stored``, which holds the existing row's
    ``values``. The table is first semi-joined to the incoming keys to avoid shuffling other rows.
    """
    incoming_lookup = Lookup.of(incoming, *table.keys).without_skew().sieved()
    stored = incoming_lookup.attach(table.read(), "left_semi").select(
        *table.keys, values.alias("stored")
    )
    outcome = when(col("stored").isNull(), "inserted").when(update_condition, "updated")
    changes, [n_changes] = materialize_with_metrics(
        incoming_lookup.rows.join(stored, table.keys, "left")
        .select(*incoming.columns, outcome.alias("outcome"))
        .filter(col("outcome").isNotNull()),
        count("*"),
    )
    if n_changes:
        table.upsert(changes.drop("outcome"))
    table.keep_cheap_to_read()
    return changes
