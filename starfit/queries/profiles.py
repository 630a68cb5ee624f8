"""Queries that profile the ratings by value, movie, user, genre and time."""

from pyspark.sql import DataFrame, SparkSession

from starfit.models.effects import DEFAULT_PENALTY
from starfit.operators import (
    genres,
    history,
    popularity,
    profile,
    seasons,
    sketches,
    titles,
)
from starfit.operators.components import find_connected_components
from starfit.operators.enrich import (
    build_category_lookup,
    aggregate_by_movie,
    aggregate_rating_totals,
    with_calendar_features,
)
from starfit.plans.questions import answer_questions
from starfit.sources.tables import Tables

# Use wide buckets for the most-rated movies and narrow buckets for the long tail.
BUCKET_WIDTHS = (popularity.BUCKET_WIDTH, 20)
TITLE_PATTERN = r"Quorvale.*\(19[0-9][0-9]\)"


def dataset_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard summary statistics on dataset size, genres, titles and rating values."""
    tables = Tables(spark, folder)
    return answer_questions(
        tables.ratings, tables.movies, tables.read("title_candidates")
    )


def ratings_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, invalid rating values, duplicates, re-ratings, and unknown or unrated movies."""
    tables = Tables(spark, folder)
    return profile.build_quality_report(tables.read("ratings"), tables.movies)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count of each rating value, ranked by frequency and by value."""
    return profile.rank_values(profile.value_counts(Tables(spark, folder).ratings))


def whole_vs_half_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Count the whole-star and fractional ratings."""
    return profile.count_whole_and_fractional(
        profile.value_counts(Tables(spark, folder).ratings)
    )


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's rating and movie counts, mean, stddev, and first and last timestamps."""
    return profile.compute_user_activity(Tables(spark, folder).ratings)


def ratings_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all rated movies by rating count."""
    tables = Tables(spark, folder)
    return popularity.rank_movies(tables.ratings, tables.movies)


def popularity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of per-movie rating counts at two bucket widths."""
    movie_totals = aggregate_rating_totals(Tables(spark, folder).ratings, "movie_id")
    return popularity.popularity_histogram(movie_totals, BUCKET_WIDTHS)


def release_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute movie count, rating count and mean rating per release year parsed from the title."""
    tables = Tables(spark, folder)
    return popularity.release_year_stats(tables.ratings, tables.movies)


def title_search(
    spark: SparkSession, folder: str, pattern: str = TITLE_PATTERN
) -> DataFrame:
    """Return all ratings of movies whose title matches a regular expression."""
    tables = Tables(spark, folder)
    return titles.search_titles(tables.ratings, tables.movies, pattern)


def most_rated_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ratings for each candidate title and flag the most rated."""
    tables = Tables(spark, folder)
    movie_totals = aggregate_by_movie(tables.ratings, tables.movies)
    return titles.count_candidate_ratings(movie_totals, tables.read("title_candidates"))


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank genres by descending rating count; a rating counts towards each genre of its movie."""
    tables = Tables(spark, folder)
    return genres.genre_counts(aggregate_by_movie(tables.ratings, tables.movies))


def genre_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ratings whose genres string contains Drama, Comedy, Thriller or Romance."""
    tables = Tables(spark, folder)
    return genres.count_genre_matches(aggregate_by_movie(tables.ratings, tables.movies))


def category_error_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean rating +/- one standard deviation per genre combination with enough ratings."""
    tables = Tables(spark, folder)
    return genres.compute_category_error_bars(
        build_category_lookup(tables.movies).attach(tables.ratings)
    )


def user_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rating count and mean per user and genre, with the user's overall mean."""
    tables = Tables(spark, folder)
    return genres.compute_user_genre_profile(tables.ratings, tables.movies)


def genre_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each genre's share of ratings and mean rating by year."""
    tables = Tables(spark, folder)
    return genres.compute_genre_year_trend(tables.ratings, tables.movies)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add the UTC time, week of year and weekday to every rating, including incomplete rows."""
    return with_calendar_features(
        Tables(spark, folder).read("ratings"), "rated_time", "week", "day_of_week"
    )


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add movie and user features to every rating, computed from strictly earlier ratings."""
    return history.compute_point_in_time_features(
        Tables(spark, folder).ratings, DEFAULT_PENALTY
    )


def weekly_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating per week of year, across all years."""
    return seasons.weekly_means(Tables(spark, folder).ratings)


def week_centered_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rating with its weekly mean and its deviation from it, to remove seasonality."""
    return seasons.center_on_week(Tables(spark, folder).ratings)


def weekday_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each weekday's mean deviation from the weekly mean rating."""
    return seasons.weekday_gaps(Tables(spark, folder).ratings)


def rating_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the bipartite user-movie rating graph."""
    return find_connected_components(Tables(spark, folder).ratings)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each genre's distinct user and movie counts, per year and overall."""
    tables = Tables(spark, folder)
    return sketches.estimate_genre_reach(tables.ratings, tables.movies)


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the movies and users (e.g. shared accounts) with at least 0.5% of all ratings."""
    return sketches.find_heavy_hitters(Tables(spark, folder).ratings)
