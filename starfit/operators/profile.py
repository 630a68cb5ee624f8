"""Profile a ratings table: shape, rating distribution, user activity and data quality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    stddev_samp,
)

from starfit.functions.aggregates import sum_where
from starfit.functions.numeric import is_valid_rating, is_whole_number
from starfit.operators.groups import SkewAwareGroups
from starfit.operators.ranking import with_place
from starfit.operators.reshape import union_tables, summarise
from starfit.schemas import USER_MOVIE_KEY, RATING_COLUMNS
from starfit.sources.tables import filter_complete_ratings


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_columns``."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def count_distinct_values(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return the exact distinct count ``n`` of each ``item``'s column. Null counts as a value."""
    return union_tables(
        summarise(df.select(column).distinct(), [{"item": item, "n": count("*")}])
        for item, column in columns.items()
    )


def value_counts(ratings: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each ``rating`` value."""
    return ratings.groupBy("rating").agg(count("*").alias("n"))


def select_value_counts(counts: DataFrame, values: Sequence[float]) -> DataFrame:
    """Select the count of each given value from ``value_counts`` output, defaulting to 0."""
    rating, n = col("rating"), col("n")
    records = [
        {"rating": float(value), "n": sum_where(rating == value, n)} for value in values
    ]
    return summarise(counts, records)


def rank_values(counts: DataFrame) -> DataFrame:
    """Rank ``value_counts`` output by descending frequency and by ascending rating."""
    ranked_by_frequency = with_place(counts, [desc("n"), "rating"], "frequency_place")
    return with_place(ranked_by_frequency, ["rating"], "value_place")


def count_whole_and_fractional(counts: DataFrame) -> DataFrame:
    """Aggregate ``value_counts`` output into one row of whole, fractional and total counts."""
    is_whole = is_whole_number(col("rating"))
    n = col("n")
    return counts.agg(
        sum_where(is_whole, n).alias("n_whole"),
        sum_where(~is_whole, n).alias("n_fractional"),
        sum_where(lit(True), n).alias("n_total"),
    )


def compute_user_activity(ratings: DataFrame) -> DataFrame:
    """Compute each user's counts, rating mean and standard deviation, and first and last timestamps."""

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            count("*").alias("n"),
            count_distinct("movie_id").alias("n_movies"),
            avg("rating").alias("mean_rating"),
            stddev_samp("rating").alias("sd_rating"),
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
        )

    return SkewAwareGroups.of(ratings, "user_id").transform(aggregate_by_user).rows()


def build_quality_report(raw_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per data quality ``issue`` that could affect a model, with its count ``n``."""
    return union_tables(
        [
            _count_field_issues(raw_ratings, movies),
            _count_duplicate_issues(filter_complete_ratings(raw_ratings)),
        ]
    )


def _summarise_issues(df: DataFrame, issue_counts: Mapping[str, Column]) -> DataFrame:
    return summarise(
        df,
        [
            {"issue": issue, "n": coalesce(n, lit(0))}
            for issue, n in issue_counts.items()
        ],
    )


def _count_field_issues(raw_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    issue_conditions = {f"null_{name}": col(name).isNull() for name in RATING_COLUMNS}
    issue_conditions["incomplete"] = greatest(*issue_conditions.values())
    issue_conditions["off_scale"] = ~is_valid_rating(col("rating"))
    movie_counts = raw_ratings.groupBy("movie_id").agg(
        count("movie_id").alias("n"),
        *[
            count_if(condition).alias(issue)
            for issue, condition in issue_conditions.items()
        ],
    )
    known_movies = movies.select("movie_id", lit(True).alias("listed"))
    issue_counts = {issue: F.sum(issue) for issue in issue_conditions}
    issue_counts["unknown_movie"] = sum_where(col("listed").isNull(), col("n"))
    issue_counts["unrated_movie"] = count_if(col("n").isNull())
    return _summarise_issues(
        movie_counts.join(known_movies, "movie_id", "full"), issue_counts
    )


def _count_duplicate_issues(ratings: DataFrame) -> DataFrame:
    def count_per_pair(df: DataFrame) -> DataFrame:
        row_counts = df.groupBy(*RATING_COLUMNS).count()
        return row_counts.groupBy(*USER_MOVIE_KEY).agg(
            F.sum("count").alias("n"), count("*").alias("different")
        )

    pair_counts = (
        SkewAwareGroups.of(ratings, *USER_MOVIE_KEY).transform(count_per_pair).rows()
    )
    issue_counts = {
        "exact_copy": F.sum("n") - F.sum("different"),
        "rated_again": F.sum("different") - count("*"),
    }
    return _summarise_issues(pair_counts, issue_counts)
