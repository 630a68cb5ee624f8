"""Ranking metrics for recommendations, using highly rated holdout movies as ground truth."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    least,
    lit,
    log2,
    try_divide,
    when,
)

from starfit.operators.holdout import flag_overlap
from starfit.operators.lookup import Lookup
from starfit.operators.reshape import union_tables
from starfit.schemas import USER_MOVIE_KEY
from starfit.sources.scratch import checkpoint

MIN_RELEVANT_RATING = 4.0


def get_relevant_items(
    ratings: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    min_rating: float = MIN_RELEVANT_RATING,
) -> DataFrame:
    """Return the highly rated user-movie pairs in the holdout that could have been recommended.

    The movie must be in the catalogue, and the user and movie must each appear in ``ratings``,
    but not as a pair.
    """
    catalogue = Lookup.of_stored(movies.select("movie_id"), "movie_id")
    relevant = catalogue.attach(
        holdout.filter(col("rating") >= min_rating), "left_semi"
    )
    flagged = flag_overlap(
        checkpoint(relevant.select(*USER_MOVIE_KEY).distinct()), ratings
    )
    return flagged.filter("user_seen AND movie_seen AND NOT pair_seen").select(
        *USER_MOVIE_KEY
    )


def evaluate_recommendations(
    recommendations: Mapping[str, DataFrame], relevant: DataFrame, k: int
) -> DataFrame:
    """Return mean precision, recall and NDCG at ``k``, and distinct movie count, per ``method``.

    Metrics are averaged over the ``n_users`` with at least one relevant movie. Each is a sum over
    hits, so a method's recommendations are read once and never grouped by user.
    """
    relevant = checkpoint(relevant)
    users = Lookup.of(
        relevant.groupBy("user_id").agg(count("*").alias("n_liked")), "user_id"
    )
    ground_truth = Lookup.of(users.attach(relevant), *USER_MOVIE_KEY).without_skew()
    n_users = users.rows.count()
    ideal_dcgs = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = element_at(ideal_dcgs, least("n_liked", lit(k)).cast("int"))
    hit_scores = {
        f"precision_at_{k}": lit(1 / k),
        f"recall_at_{k}": 1 / col("n_liked"),
        f"ndcg_at_{k}": 1 / log2(col("place") + 1) / ideal_dcg,
    }
    is_hit = col("n_liked").isNotNull()
    sums = [
        F.sum(when(is_hit, score).otherwise(0.0)).alias(name)
        for name, score in hit_scores.items()
    ]
    means = [try_divide(F.sum(name), lit(n_users)).alias(name) for name in hit_scores]

    def evaluate_method(method: str) -> DataFrame:
        per_movie = (
            ground_truth.attach(recommendations[method]).groupBy("movie_id").agg(*sums)
        )
        labels = lit(method).alias("method"), lit(n_users).cast("bigint").alias(
            "n_users"
        )
        return per_movie.agg(*labels, *means, count("*").alias("n_movies"))

    return union_tables(map(evaluate_method, recommendations))
