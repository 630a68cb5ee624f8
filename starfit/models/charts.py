"""Rankings of the best and worst movies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit, when

from starfit.functions.numeric import round_for_ranking, double
from starfit.functions.text import distinct_genres
from starfit.models.additive import AdditiveModel, centre
from starfit.models.effects import MOVIE_EFFECT
from starfit.operators.enrich import aggregate_rating_totals
from starfit.operators.ranking import top_k_per_group


def best_and_worst_movies(
    ratings: DataFrame, movies: DataFrame, penalties: Sequence[float], k: int
) -> DataFrame:
    """Return the ``k`` best and ``k`` worst movies by effect per ``penalty``, tagged by ``side``."""
    _, totals = centre(aggregate_rating_totals(ratings, "movie_id"))
    effect = round_for_ranking(col("effect"))
    candidates = (
        totals.rows.withColumn("penalty", explode(lit(list(penalties))))
        .withColumn(
            "effect", MOVIE_EFFECT.estimate(col("total"), col("n"), col("penalty"))
        )
        .withColumn("side", explode(lit(["best", "worst"])))
        .withColumn("extremity", when(col("side") == "best", effect).otherwise(-effect))
    )
    ranked = top_k_per_group(
        candidates, ["penalty", "side"], [desc("extremity"), "movie_id"], k
    )
    return ranked.join(movies, "movie_id", "left").select(
        "penalty", "side", "place", "movie_id", "title", "n", "effect"
    )


def top_per_genre(model: AdditiveModel, movies: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` movies per individual genre by ``score`` (mean plus movie effect)."""
    candidates = (
        model.table("movie")
        .join(movies, "movie_id")
        .withColumn("score", double(model.mean) + col("effect"))
        .withColumn("merit", round_for_ranking(col("score")))
        .withColumn("genre", explode(distinct_genres(col("genres"))))
    )
    ranked = top_k_per_group(candidates, ["genre"], [desc("merit"), "movie_id"], k)
    return ranked.select("genre", "place", "movie_id", "title", "n", "score")
