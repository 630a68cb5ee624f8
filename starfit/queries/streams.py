"""Queries that run each streaming job by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from starfit.models.additive import fit
from starfit.models.effects import movie_and_user_effects
from starfit.sources.scratch import new_folder
from starfit.sources.tables import Tables
from starfit.streaming.aggregates import (
    GenreCounts,
    LatestRatings,
    MovieEffects,
    WeeklyRatings,
)
from starfit.streaming.ingest import IngestRatings
from starfit.streaming.scoring import ErrorMonitor, Predictions
from starfit.streaming.sources import replay


def stream_ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest valid rating lines, enriched with title and genres, and quarantine invalid lines."""
    tables = Tables(spark, folder)
    job = IngestRatings(spark, new_folder(spark, "ingest"), tables.movies)
    return job.catch_up(replay(tables, "rating_lines")).drop("file_name")


def stream_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest rating per user and movie, handling duplicates and late-arriving rows."""
    job = LatestRatings(spark, new_folder(spark, "latest-ratings"))
    return job.catch_up(replay(Tables(spark, folder), "ratings"))


def stream_movie_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running mean rating and each movie's regularized effect."""
    job = MovieEffects(spark, new_folder(spark, "movie-effects"))
    return job.catch_up(replay(Tables(spark, folder), "ratings"))


def stream_weekly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running count and mean of ratings per year and week."""
    job = WeeklyRatings(spark, new_folder(spark, "weekly-ratings"))
    return job.catch_up(replay(Tables(spark, folder), "ratings"))


def stream_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running count and mean of ratings per individual genre."""
    tables = Tables(spark, folder)
    job = GenreCounts(spark, new_folder(spark, "genre-counts"), tables.movies)
    return job.catch_up(replay(tables, "ratings"))


def stream_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score each incoming probe row, with a fallback for cold-start users and movies."""
    tables = Tables(spark, folder)
    model = fit(tables.ratings, movie_and_user_effects())
    job = Predictions(spark, new_folder(spark, "predictions"), model)
    return job.catch_up(replay(tables, "probe_ratings"))


def stream_rmse_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Track a fixed model's monthly coverage, bias and RMSE on incoming probe ratings."""
    tables = Tables(spark, folder)
    model = fit(tables.ratings, movie_and_user_effects())
    job = ErrorMonitor(spark, new_folder(spark, "monitor"), model)
    return job.catch_up(replay(tables, "probe_ratings"))
