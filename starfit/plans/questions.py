"""Answer the standard profiling questions about a ratings table in a single run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_replace

from starfit.operators import genres, profile, titles
from starfit.operators.reshape import union_tables, union_with_label, summarise
from starfit.schemas import RATING_COLUMNS
from starfit.sources.scratch import checkpoint

DEFAULT_RATING_VALUES = (0, 3)
MOVIE_METADATA_COLUMNS = ("title", "genres")


def answer_questions(
    ratings: DataFrame,
    movies: DataFrame | None,
    candidates: DataFrame,
    rating_values: Sequence[float] = DEFAULT_RATING_VALUES,
    genre_keywords: Sequence[str] = genres.MAIN_GENRES,
    regex: bool = False,
) -> DataFrame:
    """Return profiling results as rows of ``question``, ``item``, ``rating`` and ``answer``.

    The ratings are scanned twice: once for distinct users, and once for counts per movie and rating
    value, from which all other answers are derived. If ``movies`` is None, each rating must include
    ``title`` and ``genres``, which may differ between ratings of the same movie. If ``regex`` is
    set, candidate fragments are treated as regular expressions.
    """
    movie_columns = ["movie_id", *(MOVIE_METADATA_COLUMNS if movies is None else ())]
    counts = checkpoint(
        ratings.groupBy(*movie_columns, "rating").agg(count("*").alias("n"))
    )
    rating_count = F.sum("n").alias("n")
    movie_counts = counts.groupBy(*movie_columns).agg(rating_count)
    per_movie = checkpoint(
        movie_counts
        if movies is None
        else movie_counts.join(movies, "movie_id", "left")
    )
    shape = [
        {"item": "rows", "n": coalesce(F.sum("n"), lit(0))},
        {"item": "columns", "n": len(RATING_COLUMNS + MOVIE_METADATA_COLUMNS)},
    ]
    rating_label = regexp_replace(col("rating").cast("string"), r"\.0$", "")
    most_rated = titles.count_candidate_ratings(per_movie, candidates, regex).filter(
        "is_top"
    )
    star_counts = profile.count_whole_and_fractional(counts).toDF(
        "whole", "fractional", "total"
    )
    item_counts = {
        "shape": summarise(counts, shape),
        "rating_equals": profile.select_value_counts(counts, rating_values).select(
            rating_label, "n"
        ),
        "distinct": union_tables(
            [
                profile.count_distinct_values(per_movie, {"movies": "movie_id"}),
                profile.count_distinct_values(ratings, {"users": "user_id"}),
            ]
        ),
        "genre_match": genres.count_genre_matches(per_movie, genre_keywords),
        "genre": genres.explode_genres(per_movie).groupBy("genre").agg(rating_count),
        "most_rated": most_rated.select("label", "n"),
        "stars": star_counts.unpivot([], star_counts.columns, "item", "n"),
    }
    answers = {question: df.toDF("item", "n") for question, df in item_counts.items()}
    answers["rating"] = counts.groupBy("rating").agg(rating_count)
    return union_with_label("question", answers).select(
        "question", "item", "rating", col("n").alias("answer")
    )
