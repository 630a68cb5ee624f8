"""Upsert rating and movie deliveries and report their impact on each genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from starfit.concurrency import run_concurrently
from starfit.functions.aggregates import sum_where
from starfit.operators.enrich import aggregate_by_movie, roll_up_totals
from starfit.operators.genres import explode_genres
from starfit.operators.reshape import union_with_label
from starfit.plans import merge
from starfit.sources.saved import SavedTable
from starfit.sources.tables import Tables


def apply_deliveries(
    initial_tables: Tables, rating_lines: DataFrame, movie_lines: DataFrame, output: str
) -> DataFrame:
    """Upsert both deliveries and return each genre's count and mean rating before and after.

    Writes ``ratings`` and ``movies`` to the output folder, so any query can run against it, along
    with ``genres_before`` and ``genre_report``. The first run seeds the folder from
    ``initial_tables``. Each step is atomic and the baseline is saved before any merge, so an
    interrupted run is safe to retry and later deliveries are compared with the same baseline.
    """
    spark = initial_tables.spark
    ratings = merge.open_ratings_table(spark, f"{output}/ratings")
    movies = merge.open_movies_table(spark, f"{output}/movies")
    baseline = SavedTable(spark, f"{output}/genres_before")

    def compute_genre_totals() -> DataFrame:
        return roll_up_totals(
            explode_genres(aggregate_by_movie(ratings.read(), movies.read())), "genre"
        )

    if not ratings.exists():
        merge.create_ratings_table(initial_tables.ratings, ratings.folder.path)
    if not movies.exists():
        movies.replace(initial_tables.movies)
    if not baseline.exists():
        baseline.replace(compute_genre_totals())
    run_concurrently(
        spark,
        lambda: merge.merge_rating_lines(ratings, rating_lines),
        lambda: merge.merge_movie_lines(movies, movie_lines),
    )

    states = {"before": baseline.read(), "after": compute_genre_totals()}
    metrics = []
    for state in states:
        n, total = (
            sum_where(col("state") == state, col(name)) for name in ("n", "total")
        )
        metrics += [n.alias(f"n_{state}"), try_divide(total, n).alias(f"mean_{state}")]
    report = SavedTable(spark, f"{output}/genre_report")
    report.replace(union_with_label("state", states).groupBy("genre").agg(*metrics))
    return report.read()
